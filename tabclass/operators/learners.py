"""Learners for binary classification on coded features, and scoring with linear
weights kept in a table.

The three model families are Spark ML's own: elastic-net logistic regression,
linear SVM (hinge loss, L2) and a multilayer perceptron (sigmoid hidden layers,
softmax output).  Both linear models standardize internally (sample standard
deviation), penalize the standardized weights, leave the intercept unpenalized
and report weights on the features' own scale.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_ITER = 100
TOL = 1e-6
# Logistic fits converge in a few dozen iterations, so a tight tolerance costs
# little and brings the weights to the objective's minimum.
LOGISTIC_TOL = 1e-9
# Hinge loss is not smooth; reaching its minimum takes several hundred iterations.
SVM_CONVERGED_MAX_ITER = 1000
SVM_CONVERGED_TOL = 1e-9
MLP_SEED = 123
MLP_BLOCK_SIZE = 128


def logistic(reg_param: float, elastic_net_param: float, max_iter: int = MAX_ITER) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=float(reg_param),
        elasticNetParam=float(elastic_net_param),
        maxIter=max_iter,
        tol=LOGISTIC_TOL,
        standardization=True,
        fitIntercept=True,
        family="binomial",
    )


def linear_svm(reg_param: float, max_iter: int = MAX_ITER, tol: float = TOL) -> LinearSVC:
    return LinearSVC(
        featuresCol="features",
        labelCol="label",
        regParam=float(reg_param),
        maxIter=max_iter,
        tol=tol,
        standardization=True,
        fitIntercept=True,
    )


def perceptron(layers: Sequence[int], max_iter: int = MAX_ITER, seed: int = MLP_SEED) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(
        featuresCol="features",
        labelCol="label",
        layers=[int(x) for x in layers],
        maxIter=max_iter,
        tol=TOL,
        seed=seed,
        blockSize=MLP_BLOCK_SIZE,
    )


def perceptron_layers(width: int, hidden: Sequence[int] = (64, 32), classes: int = 2) -> list[int]:
    """Layer sizes sized from the feature vector: input width, hidden layers, classes."""
    return [int(width), *[int(h) for h in hidden], int(classes)]


def perceptron_weight_count(layers: Sequence[int]) -> int:
    """Weights plus biases of a fully connected network with these layer sizes."""
    return sum((a + 1) * b for a, b in zip(layers[:-1], layers[1:]))


def weights_table(
    spark: SparkSession, model, features: Sequence[str], extra: dict | None = None
) -> DataFrame:
    """(position, feature, weight) of a linear model, plus an intercept row with null position."""
    coefs = [float(x) for x in model.coefficients.toArray()]
    rows = [(i, f, w) for i, (f, w) in enumerate(zip(features, coefs))]
    rows.append((None, "intercept", float(model.intercept)))
    df = spark.createDataFrame(rows, "position int, feature string, weight double")
    for name, value in (extra or {}).items():
        df = df.withColumn(name, F.lit(value))
    return df


@dataclass
class LinearModel:
    """A linear model as logged: run, family, intercept and a weight per feature name."""

    run_id: int
    family: str
    intercept: float
    weights: dict[str, float]


def logged_linear_models(weights: DataFrame, families: Sequence[str]) -> list[LinearModel]:
    """For each family, the logged model with the smallest run_id.

    Only the chosen runs' weight rows reach the driver: one row per feature.
    """
    first = weights.where(F.col("family").isin(*families)).groupBy("family").agg(
        F.min("run_id").alias("run_id")
    )
    rows = weights.join(first, ["family", "run_id"]).dropDuplicates(["run_id", "position"]).collect()
    models: dict[int, LinearModel] = {}
    for r in rows:
        m = models.setdefault(r["run_id"], LinearModel(r["run_id"], r["family"], float(r["intercept"]), {}))
        m.weights[r["feature"]] = float(r["weight"])
    return [models[k] for k in sorted(models)]


def linear_margin(model: LinearModel, features: Sequence[str], prefix: str) -> F.Column:
    """intercept + sum of weight times the coded column of the weight's feature."""
    index = {f: i for i, f in enumerate(features)}
    terms = [F.lit(model.intercept)]
    for feature, w in model.weights.items():
        if feature in index:
            terms.append(F.lit(w) * F.col(f"{prefix}{index[feature]}"))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def score_with_linear_models(
    coded: DataFrame,
    features: Sequence[str],
    models: Sequence[LinearModel],
    keep: Sequence[str],
    prefix: str,
) -> DataFrame:
    """One row per model and input row: run_id, keep..., margin, probability
    (logistic only) and prediction (1.0 when the margin is positive).

    All models are evaluated in one projection and exploded, so the coded rows
    are read once however many models there are.
    """
    per_model = []
    for m in models:
        margin = linear_margin(m, features, prefix)
        prob = (1.0 / (1.0 + F.exp(-margin))) if m.family == "logistic" else F.lit(None).cast("double")
        per_model.append(
            F.struct(
                F.lit(m.run_id).cast("long").alias("run_id"),
                margin.alias("margin"),
                prob.alias("probability"),
            )
        )
    exploded = coded.select(*keep, F.explode(F.array(*per_model)).alias("_m"))
    return exploded.select(
        "_m.run_id",
        *keep,
        "_m.margin",
        "_m.probability",
        F.when(F.col("_m.margin") > 0, 1.0).otherwise(0.0).alias("prediction"),
    )
