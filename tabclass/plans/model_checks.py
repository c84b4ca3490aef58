"""Jobs that judge the Top 50 model on rows it has not seen.

``top50_yearly_backtest`` asks whether past charts predict the next year,
``feature_removal_loss`` what each feature is worth, ``out_of_fold_predictions`` scores
every training row with a model that never saw it, and ``retrain_and_promote`` lets a fresh
model replace the deployed one if it does better.  All fit L2 logistic regression with the
deployed penalty (see ``tabclass.operators.related_models``).
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions import metrics as M
from tabclass.functions.folds import fold_of
from tabclass.operators import tuning as T
from tabclass.operators.dedup import label_quarantine
from tabclass.operators.encoding import CategoryFeaturizer, CategoryFeaturizerModel
from tabclass.operators.evaluation import COUNT_COLS, classification_report, confusion_counts
from tabclass.operators.learners import logged_linear_models
from tabclass.operators.model_store import ModelStore
from tabclass.operators.related_models import LogisticModels, ModelPlan, fit_models, mean_losses
from tabclass.operators.vocabulary import cutoff_vocabularies, string_columns
from tabclass.plans.experiments import DEPLOYED_LOGISTIC, KEY, LABEL, TABLE, prepare
from tabclass.session import run_dir
from tabclass.sources.tables import read_table

PENALTY = DEPLOYED_LOGISTIC[0]
# The out-of-fold scores use the folds of this grid row, the published search's winner.
WINNING_CANDIDATE = 3


def with_years(rows: DataFrame) -> DataFrame:
    """Add ``year``, in which a track-market first charts, and ``known_from``, the first year
    at whose start its whole charting period is past."""
    last = F.greatest(F.year("first_seen"), F.year("last_seen"))
    return rows.withColumn("year", F.year("first_seen")).withColumn("known_from", last + 1)


def top50_yearly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """For every year: train on track-markets whose charting ended before it, and test on
    those that first charted in it.

    The vocabularies of all years come from one count of the table.  Each year's scored test
    rows are written as ``scored/year=<year>``, rows without a usable label as ``quarantine``.
    """
    out = run_dir(spark, "top50_yearly_backtest")
    usable, rejected = label_quarantine(read_table(spark, root, TABLE), LABEL)
    rejected.write.parquet(f"{out}/quarantine")
    rows = with_years(usable)
    features = string_columns(usable, exclude=[LABEL])
    # At most one row for each pair of years and label.
    sizes = rows.groupBy("year", "known_from", F.col(LABEL).alias("label")).count().collect()
    trained = {}
    for year in sorted({r["year"] for r in sizes}):
        known = [r for r in sizes if r["known_from"] <= year]
        if {r["label"] for r in known} == {0, 1}:
            trained[year] = sum(r["count"] for r in known)
    schema = (
        "year int, train_rows bigint, test_rows bigint, positives bigint, log_loss double, "
        "tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, weighted_f1 double"
    )
    if not trained:
        return spark.createDataFrame([], schema)
    cutoff_vocabularies(rows, features, "known_from", list(trained)).write.partitionBy("cutoff").parquet(f"{out}/vocabularies")
    vocabularies = spark.read.parquet(f"{out}/vocabularies")
    values = {(r["cutoff"], r["feature"]): r["count"] for r in vocabularies.groupBy("cutoff", "feature").count().collect()}
    plan = ModelPlan(tuple(range(len(features))), (0,), PENALTY)
    for year in trained:
        known = {f: values.get((year, f), 0) for f in features}
        coder = CategoryFeaturizerModel(features, vocabularies.where(F.col("cutoff") == year), known)
        label = F.col(LABEL).cast("double").alias("label")
        past = rows.where(F.col("known_from") <= year).select(*features, label, F.lit(0).alias("fold"))
        past = T.keep_for_training(coder.feature_array(past, ["label", "fold"]))
        try:
            model = fit_models(past, [plan])
        finally:
            past.unpersist()
        tested = rows.where(F.col("year") == year).select(*features, "exported_at", label)
        margin = coder.feature_array(tested, [*KEY, "exported_at", "label"]).withColumn("margin", model.margin("features"))
        margin.select(
            *KEY, "exported_at", "label",
            (1 / (1 + F.exp(-F.col("margin")))).alias("probability"),
            F.when(F.col("margin") > 0, 1.0).otherwise(0.0).alias("prediction"),
            M.log_loss(F.col("label"), F.col("margin")).alias("log_loss"),
        ).write.parquet(f"{out}/scored/year={year}")
    scored = spark.read.parquet(f"{out}/scored")
    losses = scored.groupBy("year").agg(F.avg("log_loss").alias("log_loss"))
    counts = confusion_counts(scored, ["year"]).join(losses, "year")
    train_rows = spark.createDataFrame(list(trained.items()), "year int, train_rows bigint")
    cells = [F.col(c) for c in ("tn", "fp", "fn", "tp")]
    return counts.join(F.broadcast(train_rows), "year").select(
        "year", "train_rows", sum(cells[1:], cells[0]).alias("test_rows"), (F.col("fn") + F.col("tp")).alias("positives"), "log_loss",
        *cells, M.accuracy(*cells).alias("accuracy"), M.weighted_f1(*cells).alias("weighted_f1"),
    )


def feature_removal_loss(spark: SparkSession, root: str, test_fold: int = 2) -> DataFrame:
    """Loss on the held-out fold with all features and without each one.

    All these models are fitted together, in passes that they share."""
    ts = prepare(spark, root)
    everything = tuple(range(len(ts.features)))
    folds = tuple(f for f in range(3) if f != test_fold)
    plans = [ModelPlan(everything, folds, PENALTY)]
    plans += [ModelPlan(tuple(j for j in everything if j != i), folds, PENALTY) for i in everything]
    try:
        data = ts.data.select(vector_to_array("features").alias("features"), "label", "fold")
        losses = mean_losses(data.where(F.col("fold") == test_fold), fit_models(data, plans)).tolist()
    finally:
        ts.release()
    return spark.createDataFrame(
        [(i, f, losses[0], losses[i + 1], losses[i + 1] - losses[0]) for i, f in enumerate(ts.features)],
        "position int, feature string, log_loss_all double, log_loss_without double, increase double",
    )


def out_of_fold_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every training row with the probability given by the model fitted on the other folds.

    Number and seed of the folds are those of the winning grid candidate.  The fold models are
    fitted together; the scored rows and the rows without a usable label are written as tables."""
    grid = {c.candidate: c for c in T.read_grid(spark, root, "logistic")}[WINNING_CANDIDATE]
    out = run_dir(spark, "out_of_fold_predictions")
    ts = prepare(spark, root, quarantine_to=f"{out}/quarantine", keep=["exported_at", LABEL])
    everything = tuple(range(len(ts.features)))
    plans = [ModelPlan(everything, tuple(f for f in range(grid.folds) if f != fold), PENALTY) for fold in range(grid.folds)]
    try:
        data = ts.data.withColumn("features", vector_to_array("features")).withColumn("fold", fold_of(KEY, grid.fold_seed, grid.folds))
        margin = fit_models(data, plans).margin("features", F.col("fold"))
        scored = data.select(*KEY, "exported_at", LABEL, "fold", (1 / (1 + F.exp(-margin))).alias("probability"))
        scored.write.parquet(f"{out}/scored")
    finally:
        ts.release()
    return spark.read.parquet(f"{out}/scored")


def retrain_and_promote(spark: SparkSession, root: str, store: ModelStore | None = None, run_id: int | None = None, test_fold: int = 2) -> DataFrame:
    """Fit a candidate on all folds but one, compare it there with the deployed model, and
    promote the better one in ``store`` (the deployed one if they are equally good).

    The deployed model is a logged logistic run, by default the one with the smallest run_id."""
    out = run_dir(spark, "retrain_and_promote")
    store = store or ModelStore(f"{out}/models")
    table = read_table(spark, root, TABLE)
    usable, rejected = label_quarantine(table, LABEL)
    rejected.write.parquet(f"{out}/quarantine")
    coder = CategoryFeaturizer(label=LABEL).fit(table)
    rows = usable.select(*coder.features, F.col(LABEL).cast("double").alias("label")).withColumn("fold", fold_of(KEY))
    rows = T.keep_for_training(coder.feature_array(rows, ["label", "fold"]))
    logged = read_table(spark, root, "model_weights")
    deployed = logged_linear_models(logged if run_id is None else logged.where(F.col("run_id") == run_id), ["logistic"])
    try:
        plan = ModelPlan(tuple(range(len(coder.features))), tuple(f for f in range(3) if f != test_fold), PENALTY)
        models = {"candidate": (None, fit_models(rows, [plan]))}
        for m in deployed:
            weights = np.array([[m.weights.get(f, 0.0) for f in coder.features]])
            models["deployed"] = (m.run_id, LogisticModels(np.array([m.intercept]), weights))
        predictions = F.array(*[
            F.struct(F.lit(name).alias("model"), F.when(model.margin("features") > 0, 1.0).otherwise(0.0).alias("prediction"))
            for name, (_, model) in models.items()
        ])
        tested = rows.where(F.col("fold") == test_fold).select("label", F.explode(predictions).alias("_p")).select("label", "_p.*")
        report = {r["model"]: r for r in classification_report(tested, ["model"]).collect()}
    finally:
        rows.unpersist()
    score = {name: report[name]["roc_auc"] if name in report else None for name in models}
    better = "deployed" not in models or (score["candidate"] or 0) > (score["deployed"] or 0)
    chosen = "candidate" if better else "deployed"
    weights = models[chosen][1]
    named = [*enumerate(zip(coder.features, weights.weights[0].tolist())), (None, ("intercept", float(weights.intercepts[0])))]
    store.promote(spark, store.save(spark.createDataFrame([(i, f, w) for i, (f, w) in named], "position int, feature string, weight double")))
    return spark.createDataFrame(
        [
            (name, models[name][0], *[report[name][c] if name in report else 0 for c in ("rows", *COUNT_COLS)], score[name], name == chosen)
            for name in models
        ],
        "model string, run_id bigint, test_rows bigint, tn bigint, fp bigint, fn bigint, tp bigint, roc_auc double, promoted boolean",
    )
