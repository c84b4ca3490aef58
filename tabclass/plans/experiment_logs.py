"""Reports over the experiment logs: cross-validation fold scores (``cv_log``) and
fitted linear weights (``model_weights``).

Selection follows the grid-search rule used throughout: the highest mean fold AUC
wins and the earliest grid candidate wins a tie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators import evaluation as E
from tabclass.operators.dedup import distinct_rows
from tabclass.operators.ranking import rank_coefficients
from tabclass.sources.tables import read_table

# Spark ML parameter names of the tuned grid columns, as printed for a winner.
PARAMS_BY_FAMILY = {
    "logistic": (("regParam", "reg_param"), ("elasticNetParam", "elastic_net_param")),
    "svm": (("regParam", "reg_param"),),
}


def cv_log_mean_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean fold AUC per run and candidate, with folds scored and folds failed.

    Two aggregations: per fold (does it hold a non-null AUC, their sum and count),
    then per candidate.  Both combine partially before their shuffle.
    """
    log = distinct_rows(read_table(spark, root, "cv_log"))
    per_fold = log.groupBy("run_id", "candidate", "fold").agg(
        F.min("family").alias("family"),
        F.min("reg_param").alias("reg_param"),
        F.min("elastic_net_param").alias("elastic_net_param"),
        F.sum("auc").alias("auc_sum"),
        F.count("auc").alias("auc_n"),
    )
    out = per_fold.groupBy("run_id", "candidate").agg(
        F.min("family").alias("family"),
        F.min("reg_param").alias("reg_param"),
        F.min("elastic_net_param").alias("elastic_net_param"),
        F.count_if(F.col("auc_n") > 0).alias("folds"),
        F.count_if(F.col("auc_n") == 0).alias("failed"),
        (F.sum("auc_sum") / F.sum("auc_n")).alias("mean_auc"),
    )
    return out.select(
        "run_id", "candidate", "family", "reg_param", "elastic_net_param", "folds", "failed",
        F.when(F.col("folds") > 0, F.col("mean_auc")).alias("mean_auc"),
    )


def best_candidates(scores: DataFrame) -> DataFrame:
    """Winner per run among candidates with a mean: highest mean_auc, lowest candidate on ties."""
    scored = scores.where(F.col("mean_auc").isNotNull())
    pick = F.max_by(
        F.struct("candidate", "family", "reg_param", "elastic_net_param", "mean_auc"),
        F.struct(F.col("mean_auc"), -F.col("candidate")),
    )
    return scored.groupBy("run_id").agg(pick.alias("_w")).select("run_id", "_w.*")


def unpivot_params(winners: DataFrame) -> DataFrame:
    """One row per tuned parameter of each winner; families without one give none."""
    entries = []
    for family, params in PARAMS_BY_FAMILY.items():
        for name, column in params:
            entries.append(
                F.when(
                    F.col("family") == family,
                    F.array(F.struct(F.lit(name).alias("param"), F.col(column).cast("double").alias("value"))),
                )
            )
    params = F.flatten(F.array(*[F.coalesce(e, F.array().cast("array<struct<param:string,value:double>>")) for e in entries]))
    return winners.select("*", F.explode(params).alias("_p")).select(
        "*", "_p.param", "_p.value"
    ).drop("_p")


def cv_log_best_params(spark: SparkSession, root: str) -> DataFrame:
    """Winning grid parameters of every logged run as name-value rows."""
    winners = best_candidates(cv_log_mean_scores(spark, root))
    return unpivot_params(winners).select(
        "run_id", "family", "candidate", "param", "value", "mean_auc"
    )


def fold_score_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per logged run and candidate: how far its fold AUCs spread (smallest, largest,
    their difference and sample standard deviation), to flag unstable selections."""
    log = distinct_rows(read_table(spark, root, "cv_log")).where(F.col("auc").isNotNull())
    out = log.groupBy("run_id", "candidate").agg(
        F.min("family").alias("family"),
        F.count(F.lit(1)).alias("scores"),
        F.min("auc").alias("min_auc"),
        F.max("auc").alias("max_auc"),
        F.stddev_samp("auc").alias("std_auc"),
    )
    return out.select(
        "run_id", "candidate", "family", "scores", "min_auc", "max_auc",
        (F.col("max_auc") - F.col("min_auc")).alias("spread"), "std_auc",
    )


def fit_time_by_family(spark: SparkSession, root: str) -> DataFrame:
    """Runs, fits and fit seconds per model family; failed folds count, their time was spent."""
    log = distinct_rows(read_table(spark, root, "cv_log"))
    return log.groupBy("family").agg(
        F.countDistinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("fits"),
        F.sum("fit_seconds").alias("total_seconds"),
        F.avg("fit_seconds").alias("mean_seconds"),
    )


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per logged run: selection result and fit cost from the cross-validation
    log, in-sample metrics from the prediction log."""
    scores = cv_log_mean_scores(spark, root)
    winners = best_candidates(scores).select(
        "run_id", F.col("candidate").alias("winner"), F.col("mean_auc").alias("cv_mean_auc")
    )
    cv = distinct_rows(read_table(spark, root, "cv_log"))
    cv_runs = (
        cv.groupBy("run_id")
        .agg(F.min("family").alias("cv_family"), F.sum("fit_seconds").alias("fit_seconds"))
        .join(winners, "run_id", "left")
    )
    log = distinct_rows(read_table(spark, root, "prediction_log"))
    valid = F.col("label").isin(0, 1) & F.col("prediction").isin(0, 1)
    y, p = F.col("label"), F.col("prediction")
    per_family = log.groupBy("run_id", "family").agg(
        F.count_if(valid & (y == 0) & (p == 0)).alias("tn"),
        F.count_if(valid & (y == 0) & (p == 1)).alias("fp"),
        F.count_if(valid & (y == 1) & (p == 0)).alias("fn"),
        F.count_if(valid & (y == 1) & (p == 1)).alias("tp"),
    )
    counts = per_family.groupBy("run_id").agg(
        F.min("family").alias("log_family"), *[F.sum(c).alias(c) for c in ("tn", "fp", "fn", "tp")]
    )
    metrics = E.with_metrics(counts)
    log_runs = metrics.select(
        "run_id",
        "log_family",
        F.when(F.col("rows") > 0, F.col("rows")).alias("rows"),
        F.when(F.col("rows") > 0, F.col("accuracy")).alias("accuracy"),
        F.when(F.col("rows") > 0, F.col("weighted_f1")).alias("weighted_f1"),
    )
    joined = cv_runs.join(log_runs, "run_id", "full")
    return joined.select(
        "run_id",
        F.coalesce("cv_family", "log_family").alias("family"),
        "winner",
        "cv_mean_auc",
        "fit_seconds",
        "rows",
        "accuracy",
        "weighted_f1",
    )


def _ranked_weights(spark: SparkSession, root: str) -> DataFrame:
    weights = read_table(spark, root, "model_weights").dropDuplicates(["run_id", "position"])
    return rank_coefficients(weights, ["run_id"])


def coefficient_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Each logged linear model's features ranked by absolute weight, signs kept."""
    return _ranked_weights(spark, root).select(
        "run_id", "family", "rank", "feature", F.col("weight").alias("coefficient")
    )


def feature_rank_summary(spark: SparkSession, root: str) -> DataFrame:
    """How consistently each feature ranks across the logged linear models of a family."""
    ranked = _ranked_weights(spark, root)
    return ranked.groupBy("family", "feature").agg(
        F.countDistinct("run_id").alias("runs"),
        F.avg("rank").alias("mean_rank"),
        F.min("rank").alias("best_rank"),
        F.count_if(F.col("rank") == 1).alias("firsts"),
        F.count_if(F.col("weight") == 0).alias("zero_runs"),
        F.count_if(F.col("weight") > 0).alias("positive_runs"),
    )


CV_LOG_MEAN_SCORES_SQL = """
WITH d AS (SELECT DISTINCT * FROM cv_log),
f AS (SELECT run_id, candidate, fold, min(family) AS family, min(reg_param) AS reg_param,
             min(elastic_net_param) AS elastic_net_param, sum(auc) AS s, count(auc) AS n
      FROM d GROUP BY run_id, candidate, fold)
SELECT run_id, candidate, min(family) AS family, min(reg_param) AS reg_param,
       min(elastic_net_param) AS elastic_net_param,
       count(*) FILTER (WHERE n > 0) AS folds, count(*) FILTER (WHERE n = 0) AS failed,
       sum(s) / nullif(sum(n), 0) AS mean_auc
FROM f GROUP BY run_id, candidate
"""

CV_LOG_BEST_PARAMS_SQL = f"""
WITH m AS ({CV_LOG_MEAN_SCORES_SQL}),
w AS (SELECT * FROM m WHERE mean_auc IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY mean_auc DESC, candidate) = 1)
SELECT run_id, family, candidate, 'regParam' AS param, reg_param AS value, mean_auc FROM w
WHERE family IN ('logistic', 'svm')
UNION ALL
SELECT run_id, family, candidate, 'elasticNetParam', elastic_net_param, mean_auc FROM w
WHERE family = 'logistic'
"""

FIT_TIME_BY_FAMILY_SQL = """
WITH d AS (SELECT DISTINCT * FROM cv_log)
SELECT family, count(DISTINCT run_id) AS runs, count(*) AS fits,
       sum(fit_seconds) AS total_seconds, avg(fit_seconds) AS mean_seconds
FROM d GROUP BY family
"""

RUN_REPORT_SQL = f"""
WITH m AS ({CV_LOG_MEAN_SCORES_SQL}),
w AS (SELECT run_id, candidate AS winner, mean_auc AS cv_mean_auc FROM m WHERE mean_auc IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY mean_auc DESC, candidate) = 1),
cv AS (SELECT run_id, min(family) AS family, sum(fit_seconds) AS fit_seconds
       FROM (SELECT DISTINCT * FROM cv_log) GROUP BY run_id),
d AS (SELECT DISTINCT * FROM prediction_log),
k AS (SELECT run_id, min(family) AS family,
             count(*) FILTER (WHERE label IN (0, 1) AND prediction IN (0, 1)) AS n,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
      FROM d GROUP BY run_id),
pl AS (SELECT run_id, family, CASE WHEN n > 0 THEN n END AS rows,
              CASE WHEN n > 0 THEN (tn + tp) / n END AS accuracy,
              CASE WHEN n > 0 THEN ((tn + fp) * coalesce(2.0 * tn / nullif(2 * tn + fp + fn, 0), 0)
                   + (fn + tp) * coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0)) / n END AS weighted_f1
       FROM k)
SELECT coalesce(cv.run_id, pl.run_id) AS run_id, coalesce(cv.family, pl.family) AS family,
       w.winner, w.cv_mean_auc, cv.fit_seconds, pl.rows, pl.accuracy, pl.weighted_f1
FROM cv LEFT JOIN w USING (run_id) FULL JOIN pl ON pl.run_id = cv.run_id
"""

COEFFICIENT_RANKING_SQL = """
SELECT run_id, family,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY abs(weight) DESC, position) AS INTEGER) AS rank,
       feature, weight AS coefficient
FROM model_weights
"""

FEATURE_RANK_SUMMARY_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY abs(weight) DESC, position) AS rank
           FROM model_weights)
SELECT family, feature, count(DISTINCT run_id) AS runs, avg(rank) AS mean_rank,
       CAST(min(rank) AS INTEGER) AS best_rank, count(*) FILTER (WHERE rank = 1) AS firsts,
       count(*) FILTER (WHERE weight = 0) AS zero_runs, count(*) FILTER (WHERE weight > 0) AS positive_runs
FROM r GROUP BY family, feature
"""

FOLD_SCORE_SPREAD_SQL = """
SELECT run_id, candidate, min(family) AS family, count(*) AS scores, min(auc) AS min_auc,
       max(auc) AS max_auc, max(auc) - min(auc) AS spread, stddev_samp(auc) AS std_auc
FROM (SELECT DISTINCT * FROM cv_log) WHERE auc IS NOT NULL
GROUP BY run_id, candidate
"""
