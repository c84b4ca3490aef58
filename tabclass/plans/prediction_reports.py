"""Quality reports over the prediction log of past scoring runs.

Every report counts a re-logged identical row once and, where it compares labels
with predictions, ignores rows whose label or prediction is missing or not 0/1.
All count-based metrics come from one aggregation of confusion counts per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass.operators import evaluation as E
from tabclass.operators.calibration import isotonic_fit
from tabclass.operators.dedup import distinct_rows, latest_per_key
from tabclass.operators.joins import broadcast_if_small
from tabclass.operators.sequence import dense_row_numbers
from tabclass.sources.tables import read_table

LOG = "prediction_log"


def _run_report(spark: SparkSession, root: str) -> DataFrame:
    rows = E.counted_predictions(read_table(spark, root, LOG))
    # The heavy aggregation groups on (run, family) so it stays hash-based; the
    # small result then rolls up to one row per run, naming the run's first family.
    counts = E.confusion_counts(rows, ["run_id", "family"]).groupBy("run_id").agg(
        F.min("family").alias("family"), *[F.sum(c).alias(c) for c in E.COUNT_COLS]
    )
    return E.with_metrics(counts)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Label against prediction per scoring run, all four cells, zero cells included."""
    counts = E.confusion_counts(E.counted_predictions(read_table(spark, root, LOG)), ["run_id"])
    return E.confusion_cells(counts, ["run_id"])


def metric_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of counted rows whose prediction equals the label, per run."""
    return _run_report(spark, root).select("run_id", "accuracy")


def metric_weighted_f1(spark: SparkSession, root: str) -> DataFrame:
    """Class-size-weighted F1 per run (not the F1 of class 1 alone)."""
    return _run_report(spark, root).select("run_id", "weighted_f1")


def metric_weighted_precision(spark: SparkSession, root: str) -> DataFrame:
    """Class-size-weighted precision per run; a never-predicted class counts 0."""
    return _run_report(spark, root).select("run_id", "weighted_precision")


def metric_weighted_recall(spark: SparkSession, root: str) -> DataFrame:
    """Class-size-weighted recall per run, which equals its accuracy."""
    return _run_report(spark, root).select("run_id", "weighted_recall")


def metric_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of the hard 0/1 predictions per run (balanced accuracy); null for one class."""
    return _run_report(spark, root).select("run_id", "roc_auc")


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The four-number summary per run with its family and counted rows."""
    return _run_report(spark, root).select(
        "run_id", "family", "rows", "accuracy", "weighted_f1", "weighted_precision", "weighted_recall"
    )


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """All runs ranked by accuracy, then weighted F1, family and run id, with the
    majority-class share as the floor each run should beat."""
    report = _run_report(spark, root)
    ranked = dense_row_numbers(
        report,
        [],
        [
            F.col("accuracy").desc(),
            F.col("weighted_f1").desc(),
            F.col("family").asc(),
            F.col("run_id").asc(),
        ],
        output="_pos",
    )
    return ranked.select(
        (F.col("_pos") + 1).cast("int").alias("rank"),
        "run_id",
        "family",
        "accuracy",
        "weighted_f1",
        "weighted_precision",
        "weighted_recall",
        "majority_share",
    )


def metrics_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and hard-prediction AUC per run and market (country in lower case)."""
    rows = E.counted_predictions(read_table(spark, root, LOG)).withColumn(
        "market", F.lower("country")
    )
    report = E.with_metrics(E.confusion_counts(rows, ["run_id", "market"]))
    return report.select(
        "run_id",
        "market",
        "rows",
        (F.col("fn") + F.col("tp")).alias("positives"),
        "accuracy",
        "roc_auc",
    )


def metrics_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and hard-prediction AUC per run and coarse genre (``genre_new``) of
    the scored track-market, taken from its current training row; a row with no
    training row or no genre falls in the null genre.

    The log is shuffled once, on (uri, country), for the join; de-duplicating the
    joined rows reuses that partitioning, and the current training rows come from
    an aggregation already partitioned on the same key.
    """
    from tabclass.plans.training_table import CURRENT_ROW_PREFERENCE, KEY, TABLE

    training = read_table(spark, root, TABLE, spread=True)
    preference = [F.col(c) for c in CURRENT_ROW_PREFERENCE] + [F.col("genre_new")]
    current = latest_per_key(
        training.select(*KEY, *CURRENT_ROW_PREFERENCE, "genre_new"), KEY, preference
    ).select(*KEY, F.col("genre_new").alias("genre"))
    log = read_table(spark, root, LOG)
    valid = log.where(F.col("label").isin(0, 1) & F.col("prediction").isin(0, 1))
    rows = distinct_rows(valid.join(current, list(KEY), "left"))
    report = E.with_metrics(E.confusion_counts(rows, ["run_id", "genre"]))
    return report.select(
        "run_id",
        "genre",
        "rows",
        (F.col("fn") + F.col("tp")).alias("positives"),
        "accuracy",
        "roc_auc",
    )


def score_shift_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per family, each logged run's rows, mean score and predicted-positive share,
    with their change from the family's previous run (by run id), to catch a
    deployed model whose outputs drift.

    Rows count once when re-logged; a row counts when its prediction is 0 or 1, and
    a missing score is left out of the mean.  The window sees one row per run.
    """
    rows = distinct_rows(read_table(spark, root, LOG)).where(F.col("prediction").isin(0, 1))
    per_run = rows.groupBy("family", "run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("score").alias("mean_score"),
        (F.count_if(F.col("prediction") == 1) / F.count(F.lit(1))).alias("positive_rate"),
    )
    previous = Window.partitionBy("family").orderBy("run_id")
    return per_run.select(
        "family",
        "run_id",
        F.lag("run_id").over(previous).alias("previous_run_id"),
        "rows",
        "mean_score",
        "positive_rate",
        (F.col("mean_score") - F.lag("mean_score").over(previous)).alias("mean_score_change"),
        (F.col("positive_rate") - F.lag("positive_rate").over(previous)).alias("positive_rate_change"),
    )


def metrics_by_continent(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per model family and continent of the logged market.

    Rows are first reduced to counts per family and market, so the join to the
    market list touches one row per family and market, not one per prediction.
    """
    rows = E.counted_predictions(read_table(spark, root, LOG))
    per_market = rows.groupBy("family", F.lower("country").alias("market")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
    )
    markets = broadcast_if_small(read_table(spark, root, "markets").select("market", "continent"))
    joined = per_market.join(markets, "market", "left")
    out = joined.groupBy("family", "continent").agg(
        F.sum("rows").alias("rows"), F.sum("correct").alias("correct")
    )
    return out.select(
        "family", "continent", "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy")
    )


def calibration_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Observed positive share against mean predicted probability in ten score bands,
    for runs whose score is a probability (logistic and perceptron)."""
    log = distinct_rows(read_table(spark, root, LOG))
    rows = log.where(
        F.col("family").isin("logistic", "mlp")
        & F.col("label").isin(0, 1)
        & F.col("score").between(0.0, 1.0)
    )
    band = F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int")
    return (
        rows.groupBy("run_id", band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("score").alias("mean_score"),
            (F.count_if(F.col("label") == 1) / F.count(F.lit(1))).alias("positive_share"),
        )
    )


def prediction_log_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per run: logged and distinct rows, repeats, missing labels, values other than
    0/1, rows logged more than a day after scoring, and the scoring time span."""
    log = read_table(spark, root, LOG)
    copies = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_copies"))
    y, p = F.col("label"), F.col("prediction")
    bad = (y.isNotNull() & ~y.isin(0, 1)) | (p.isNotNull() & ~p.isin(0, 1))
    out = copies.groupBy("run_id").agg(
        F.sum("_copies").alias("logged_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(y.isNull()).alias("null_labels"),
        F.count_if(bad).alias("bad_values"),
        F.count_if(F.col("logged_at") > F.col("scored_at") + F.expr("INTERVAL 1 DAY")).alias("late"),
        F.min("scored_at").alias("first_scored"),
        F.max("scored_at").alias("last_scored"),
    )
    return out.select(
        "run_id",
        "logged_rows",
        "distinct_rows",
        (F.col("logged_rows") - F.col("distinct_rows")).alias("repeated"),
        "null_labels",
        "bad_values",
        "late",
        "first_scored",
        "last_scored",
    )


def _scored_rows(spark: SparkSession, root: str) -> DataFrame:
    log = distinct_rows(read_table(spark, root, LOG))
    return log.where(
        F.col("label").isin(0, 1) & F.col("score").isNotNull() & ~F.isnan("score")
    )


def raw_score_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of each run's raw scores (Mann-Whitney, ties one half)."""
    return E.mann_whitney_auc(_scored_rows(spark, root), ["run_id"])


def roc_curve_points(spark: SparkSession, root: str) -> DataFrame:
    """True and false positive rates of each run at every distinct score threshold."""
    return E.roc_points(_scored_rows(spark, root), ["run_id"])


# Scores above which a family predicts 1: a probability of one half, a margin of zero.
DEFAULT_THRESHOLDS = {"logistic": 0.5, "mlp": 0.5, "svm": 0.0}


def best_threshold_by_run(spark: SparkSession, root: str) -> DataFrame:
    """For each run, the score threshold with the highest mean recall of both classes, and
    how much better it is than the family's default threshold."""
    rows = _scored_rows(spark, root)
    default = F.lit(None).cast("double")
    for family, threshold in DEFAULT_THRESHOLDS.items():
        default = F.when(F.col("family") == family, threshold).otherwise(default)
    best = E.best_thresholds(rows, ["run_id", "family"], default)
    return best.select("run_id", "family", "threshold", "auc", *E.COUNT_COLS, "default_auc")


def calibrated_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per logged run and distinct score, the probability that matches what was observed, so that
    scores of all families, margins included, can be compared and added up."""
    log = distinct_rows(read_table(spark, root, "prediction_log", spread=True))
    usable = log.where(F.col("label").isin(0, 1) & F.col("score").isNotNull() & ~F.isnan("score"))
    score = F.when(F.col("score") == 0, 0.0).otherwise(F.col("score")).alias("score")
    counts = usable.groupBy("run_id", "family", score).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positives")
    )
    return isotonic_fit(counts, ["run_id", "family"])


def paired_family_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Compare each two model families on the track-markets that both have scored.

    A family's latest prediction of a track-market counts.  The statistic is McNemar's: above
    3.84, the difference between the families is unlikely to be chance."""
    log = read_table(spark, root, LOG).where(F.col("label").isin(0, 1) & F.col("prediction").isin(0, 1))
    right = F.col("label") == F.col("prediction")
    latest = log.groupBy("uri", "country", "family").agg(F.max(F.struct("scored_at", "run_id", right.alias("right")))["right"].alias("right"))
    # A track-market has one entry a family, so these lists and their pairs are short.
    scored = latest.groupBy("uri", "country").agg(F.array_sort(F.collect_list(F.struct("family", "right"))).alias("by_family"))
    pairs = (
        scored.where(F.size("by_family") > 1)
        .select("by_family", F.explode("by_family").alias("a"))
        .select("a", F.explode("by_family").alias("b"))
        .where("a.family < b.family")
    )
    a, b = F.col("a.right"), F.col("b.right")
    only_a, only_b = F.col("only_a_right"), F.col("only_b_right")
    counts = pairs.groupBy(F.col("a.family").alias("family_a"), F.col("b.family").alias("family_b")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(a & b).alias("both_right"),
        F.count_if(a & ~b).alias("only_a_right"),
        F.count_if(~a & b).alias("only_b_right"),
        F.count_if(~a & ~b).alias("both_wrong"),
    )
    difference = (only_a - only_b).cast("double")
    return counts.withColumn("statistic", F.try_divide(difference * difference, (only_a + only_b).cast("double")))


def approx_raw_score_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of raw scores from quantile sketches, without ordering all scores."""
    return E.binned_auc(_scored_rows(spark, root), ["run_id"]).select(
        "run_id", F.col("roc_auc").alias("approx_auc")
    )


SAMPLE_BUCKETS = 1_000_000


def approx_metrics_sampled(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Accuracy and weighted F1 per run from a ``fraction`` sample of its counted rows.

    Each distinct row is kept when a seeded hash of its content falls in the first
    ``fraction`` of the hash range: independent across rows, and the same rows are
    kept if a task is re-run after a lost executor (a per-partition random sample
    after a shuffle would not be).
    """
    rows = E.counted_predictions(read_table(spark, root, LOG))
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns]), F.lit(SAMPLE_BUCKETS))
    sampled = rows.where(bucket < F.lit(int(fraction * SAMPLE_BUCKETS)))
    report = E.with_metrics(E.confusion_counts(sampled, ["run_id"]))
    return report.select(
        "run_id", F.col("rows").alias("sampled_rows"), "accuracy", "weighted_f1"
    )


def approx_score_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each run's scores (relative rank error 1/accuracy)."""
    log = distinct_rows(read_table(spark, root, LOG))
    rows = log.where(F.col("score").isNotNull() & ~F.isnan("score"))
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("run_id").agg(q.alias("_q")).select(
        "run_id", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


# Reference SQL (DuckDB dialect) stating what the exact reports return; the tests
# compare each job with its statement over the same tables.
COUNTED_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM prediction_log)
SELECT * FROM d WHERE label IN (0, 1) AND prediction IN (0, 1)
"""

RUN_COUNTS_SQL = f"""
WITH c AS ({COUNTED_ROWS_SQL}),
k AS (
  SELECT run_id, min(family) AS family,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM c GROUP BY run_id)
SELECT *, tn + fp + fn + tp AS rows,
       (tn + tp) / (tn + fp + fn + tp) AS accuracy,
       ((tn + fp) * coalesce(2.0 * tn / nullif(2 * tn + fp + fn, 0), 0)
        + (fn + tp) * coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0)) / (tn + fp + fn + tp) AS weighted_f1,
       ((tn + fp) * coalesce(tn / nullif(tn + fn, 0), 0)
        + (fn + tp) * coalesce(tp / nullif(tp + fp, 0), 0)) / (tn + fp + fn + tp) AS weighted_precision,
       ((tn + fp) * coalesce(tn / nullif(tn + fp, 0), 0)
        + (fn + tp) * coalesce(tp / nullif(fn + tp, 0), 0)) / (tn + fp + fn + tp) AS weighted_recall,
       CASE WHEN tn + fp > 0 AND fn + tp > 0 THEN (tn / (tn + fp) + tp / (fn + tp)) / 2 END AS roc_auc,
       greatest(tn + fp, fn + tp) / (tn + fp + fn + tp) AS majority_share
FROM k
"""

CONFUSION_MATRIX_SQL = f"""
WITH k AS ({RUN_COUNTS_SQL})
SELECT run_id, 0.0 AS label, 0.0 AS prediction, tn AS n FROM k
UNION ALL SELECT run_id, 0.0, 1.0, fp FROM k
UNION ALL SELECT run_id, 1.0, 0.0, fn FROM k
UNION ALL SELECT run_id, 1.0, 1.0, tp FROM k
"""

METRIC_ACCURACY_SQL = f"SELECT run_id, accuracy FROM ({RUN_COUNTS_SQL})"
METRIC_WEIGHTED_F1_SQL = f"SELECT run_id, weighted_f1 FROM ({RUN_COUNTS_SQL})"
METRIC_WEIGHTED_PRECISION_SQL = f"SELECT run_id, weighted_precision FROM ({RUN_COUNTS_SQL})"
METRIC_WEIGHTED_RECALL_SQL = f"SELECT run_id, weighted_recall FROM ({RUN_COUNTS_SQL})"
METRIC_ROC_AUC_SQL = f"SELECT run_id, roc_auc FROM ({RUN_COUNTS_SQL})"
CLASSIFICATION_METRICS_SQL = f"""
SELECT run_id, family, rows, accuracy, weighted_f1, weighted_precision, weighted_recall
FROM ({RUN_COUNTS_SQL})
"""

MODEL_COMPARISON_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY accuracy DESC, weighted_f1 DESC, family, run_id) AS INTEGER) AS rank,
       run_id, family, accuracy, weighted_f1, weighted_precision, weighted_recall, majority_share
FROM ({RUN_COUNTS_SQL})
"""

METRICS_BY_MARKET_SQL = f"""
WITH c AS ({COUNTED_ROWS_SQL}),
k AS (
  SELECT run_id, lower(country) AS market,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM c GROUP BY ALL)
SELECT run_id, market, tn + fp + fn + tp AS rows, fn + tp AS positives,
       (tn + tp) / (tn + fp + fn + tp) AS accuracy,
       CASE WHEN tn + fp > 0 AND fn + tp > 0 THEN (tn / (tn + fp) + tp / (fn + tp)) / 2 END AS roc_auc
FROM k
"""

METRICS_BY_GENRE_SQL = f"""
WITH c AS ({COUNTED_ROWS_SQL}),
t AS (
  SELECT uri, country, genre_new AS genre
  FROM (SELECT *, row_number() OVER (PARTITION BY uri, country
                                     ORDER BY exported_at DESC NULLS LAST, streams DESC NULLS LAST,
                                              popularity DESC NULLS LAST, top50_dummy DESC NULLS LAST,
                                              genre_new DESC NULLS LAST) AS rn
        FROM track_markets)
  WHERE rn = 1),
k AS (
  SELECT run_id, t.genre,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM c LEFT JOIN t USING (uri, country) GROUP BY ALL)
SELECT run_id, genre, tn + fp + fn + tp AS rows, fn + tp AS positives,
       (tn + tp) / (tn + fp + fn + tp) AS accuracy,
       CASE WHEN tn + fp > 0 AND fn + tp > 0 THEN (tn / (tn + fp) + tp / (fn + tp)) / 2 END AS roc_auc
FROM k
"""

SCORE_SHIFT_BY_RUN_SQL = """
WITH r AS (
  SELECT family, run_id, count(*) AS rows, avg(score) AS mean_score,
         count(*) FILTER (WHERE prediction = 1) / count(*) AS positive_rate
  FROM (SELECT DISTINCT * FROM prediction_log) WHERE prediction IN (0, 1)
  GROUP BY ALL)
SELECT family, run_id,
       lag(run_id) OVER w AS previous_run_id, rows, mean_score, positive_rate,
       mean_score - lag(mean_score) OVER w AS mean_score_change,
       positive_rate - lag(positive_rate) OVER w AS positive_rate_change
FROM r WINDOW w AS (PARTITION BY family ORDER BY run_id)
"""

METRICS_BY_CONTINENT_SQL = f"""
WITH c AS ({COUNTED_ROWS_SQL})
SELECT family, m.continent, count(*) AS rows,
       count(*) FILTER (WHERE label = prediction) AS correct,
       count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy
FROM c LEFT JOIN markets m ON m.market = lower(c.country)
GROUP BY ALL
"""

CALIBRATION_BY_RUN_SQL = """
WITH d AS (SELECT DISTINCT * FROM prediction_log)
SELECT run_id, CAST(least(floor(score * 10), 9) AS INTEGER) AS band, count(*) AS rows,
       avg(score) AS mean_score, count(*) FILTER (WHERE label = 1) / count(*) AS positive_share
FROM d
WHERE family IN ('logistic', 'mlp') AND label IN (0, 1) AND score BETWEEN 0 AND 1
GROUP BY ALL
"""

PREDICTION_LOG_QUALITY_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM prediction_log GROUP BY ALL)
SELECT run_id, sum(copies) AS logged_rows, count(*) AS distinct_rows,
       sum(copies) - count(*) AS repeated,
       count(*) FILTER (WHERE label IS NULL) AS null_labels,
       count(*) FILTER (WHERE (label IS NOT NULL AND label NOT IN (0, 1))
                           OR (prediction IS NOT NULL AND prediction NOT IN (0, 1))) AS bad_values,
       count(*) FILTER (WHERE logged_at > scored_at + INTERVAL 1 DAY) AS late,
       min(scored_at) AS first_scored, max(scored_at) AS last_scored
FROM d GROUP BY run_id
"""

SCORED_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM prediction_log)
SELECT * FROM d WHERE label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score)
"""

RAW_SCORE_AUC_SQL = f"""
WITH s AS ({SCORED_ROWS_SQL}),
r AS (SELECT run_id, label, rank() OVER (PARTITION BY run_id ORDER BY score) AS lo,
             count(*) OVER (PARTITION BY run_id, score) AS ties FROM s),
k AS (SELECT run_id, count(*) FILTER (WHERE label = 1) AS positives,
             count(*) FILTER (WHERE label = 0) AS negatives,
             sum(CASE WHEN label = 1 THEN lo + (ties - 1) / 2.0 END) AS rank_sum FROM r GROUP BY run_id)
SELECT run_id, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) END AS roc_auc
FROM k
"""

ROC_CURVE_POINTS_SQL = f"""
WITH s AS ({SCORED_ROWS_SQL}),
t AS (SELECT run_id, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
      FROM s GROUP BY run_id HAVING p > 0 AND n > 0),
v AS (SELECT DISTINCT run_id, score AS threshold FROM s)
SELECT v.run_id, v.threshold,
       count(*) FILTER (WHERE s.label = 1) AS tp, count(*) FILTER (WHERE s.label = 0) AS fp,
       count(*) FILTER (WHERE s.label = 1) / any_value(t.p) AS tpr,
       count(*) FILTER (WHERE s.label = 0) / any_value(t.n) AS fpr
FROM v JOIN t USING (run_id) JOIN s ON s.run_id = v.run_id AND s.score >= v.threshold
GROUP BY v.run_id, v.threshold
"""

BEST_THRESHOLD_BY_RUN_SQL = """
WITH s AS (SELECT DISTINCT * FROM prediction_log
           WHERE label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score)),
t AS (SELECT run_id, family, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n,
             count(*) FILTER (WHERE label = 1 AND score > CASE family WHEN 'svm' THEN 0 ELSE 0.5 END) AS dtp,
             count(*) FILTER (WHERE label = 0 AND score > CASE family WHEN 'svm' THEN 0 ELSE 0.5 END) AS dfp
      FROM s GROUP BY ALL HAVING p > 0 AND n > 0),
c AS (SELECT run_id, family, score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY ALL),
v AS (SELECT run_id, family, threshold, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp
      FROM c WINDOW w AS (PARTITION BY run_id, family ORDER BY threshold DESC)),
b AS (SELECT DISTINCT ON (run_id, family) * FROM v JOIN t USING (run_id, family)
      ORDER BY run_id, family, tp * n + (n - fp) * p DESC, threshold DESC)
SELECT run_id, family, threshold, (tp / p + (n - fp) / n) / 2 AS auc,
       CAST(n - fp AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(p - tp AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp,
       CASE WHEN family IN ('logistic', 'mlp', 'svm') THEN (dtp / p + (n - dfp) / n) / 2 END AS default_auc
FROM b
"""

PAIRED_FAMILY_COMPARISON_SQL = """
WITH l AS (SELECT DISTINCT ON (uri, country, family) uri, country, family, label = prediction AS ok
           FROM prediction_log WHERE label IN (0, 1) AND prediction IN (0, 1)
           ORDER BY uri, country, family, scored_at DESC, run_id DESC, ok DESC),
c AS (SELECT a.family AS family_a, b.family AS family_b, count(*) AS "rows",
             count(*) FILTER (WHERE a.ok AND b.ok) AS both_right, count(*) FILTER (WHERE a.ok AND NOT b.ok) AS only_a_right,
             count(*) FILTER (WHERE NOT a.ok AND b.ok) AS only_b_right, count(*) FILTER (WHERE NOT a.ok AND NOT b.ok) AS both_wrong
      FROM l a JOIN l b ON a.uri = b.uri AND a.country = b.country AND a.family < b.family GROUP BY ALL)
SELECT *, CASE WHEN only_a_right + only_b_right > 0
          THEN (only_a_right - only_b_right) ** 2 / (only_a_right + only_b_right) END AS statistic
FROM c
"""
