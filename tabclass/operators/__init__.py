"""Table operators: running totals, row de-duplication, vocabularies, encoding,
evaluation, coefficient ranking, learners and tuning."""
