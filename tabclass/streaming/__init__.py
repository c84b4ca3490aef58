"""Structured Streaming jobs: ingest and score the new release feed, and keep
views of the prediction, cross-validation and export logs current."""
