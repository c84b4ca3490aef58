"""Column expressions shared by the operators: folds, metric formulas, CSV field counting."""
