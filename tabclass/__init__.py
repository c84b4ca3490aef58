"""tabclass: binary classification of wide, categorical tables on Spark.

The library reads a table, codes its string columns by frequency rank, tunes
logistic regression, linear SVM and multilayer perceptron models by k-fold grid
search, and reports predictions, confusion matrices, weighted metrics, ranked
coefficients and model comparisons as ordinary DataFrames.  It also audits the
logs such jobs leave behind (prediction, cross-validation and weight logs),
ingests raw CSV exports and keeps streaming views of those logs current.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
