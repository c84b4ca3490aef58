"""K-fold grid search with keyed folds.

Folds come from a key column computed once (see ``tabclass.functions.folds``).
For each fold, every candidate is fitted on the other folds, at most ``FITS_AT_ONCE``
at the same time.  All candidates are then scored on the held-out fold in a single
pass: each fitted model appends its own prediction column and one aggregation counts
every candidate's confusion cells at once.  Only those counts (a handful of numbers per candidate) reach the
driver.  Selection takes the highest mean score, the earliest candidate on ties.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FITS_AT_ONCE = 2


@dataclass
class Candidate:
    """One row of a family's parameter grid, in grid order."""

    family: str
    candidate: int
    reg_param: float | None = None
    elastic_net_param: float | None = None
    hidden_layers: list[int] = field(default_factory=list)
    max_iter: int = 100
    folds: int = 3
    fold_seed: int = 123


def read_grid(spark: SparkSession, root: str, family: str, table: str = "param_grid") -> list[Candidate]:
    """The candidates of ``family`` from the parameter grid table (one row each)."""
    from tabclass.sources.tables import read_table

    rows = (
        read_table(spark, root, table)
        .where(F.col("family") == family)
        .dropDuplicates(["family", "candidate"])
        .orderBy("candidate")
        .collect()
    )
    return [
        Candidate(
            family=r["family"],
            candidate=int(r["candidate"]),
            reg_param=r["reg_param"],
            elastic_net_param=r["elastic_net_param"],
            hidden_layers=list(r["hidden_layers"] or []),
            max_iter=int(r["max_iter"]),
            folds=int(r["folds"]),
            fold_seed=int(r["fold_seed"]),
        )
        for r in rows
    ]


def fit_all(estimators: Sequence, rows: DataFrame, parallelism: int = 1) -> list:
    """Fit each estimator on ``rows``; with ``parallelism`` > 1 the fits run as
    concurrent Spark jobs from a small thread pool."""
    if parallelism <= 1 or len(estimators) <= 1:
        return [e.fit(rows) for e in estimators]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(estimators))) as pool:
        return list(pool.map(lambda e: e.fit(rows), estimators))


def _quiet(model, prediction_col: str):
    m = model.copy()
    m.setPredictionCol(prediction_col)
    if m.hasParam("rawPredictionCol"):
        m.setRawPredictionCol("")
    if m.hasParam("probabilityCol"):
        m.setProbabilityCol("")
    return m


def hard_auc(tn: int, fp: int, fn: int, tp: int) -> float | None:
    """ROC AUC of hard predictions: the mean recall of both classes, None if one is absent."""
    negatives, positives = tn + fp, fn + tp
    return (tn / negatives + tp / positives) / 2 if negatives and positives else None


def hard_scores(models: Sequence, rows: DataFrame) -> list[dict]:
    """Confusion counts and hard-prediction AUC of each model on ``rows`` in one pass."""
    scored = rows.select("features", "label")
    for i, m in enumerate(models):
        scored = _quiet(m, f"_p{i}").transform(scored)
    y = F.col("label")
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(models)):
        p = F.col(f"_p{i}")
        aggs += [
            F.count_if((y == 0) & (p == 0)).alias(f"tn{i}"),
            F.count_if((y == 0) & (p == 1)).alias(f"fp{i}"),
            F.count_if((y == 1) & (p == 0)).alias(f"fn{i}"),
            F.count_if((y == 1) & (p == 1)).alias(f"tp{i}"),
        ]
    row = scored.agg(*aggs).first()
    out = []
    for i in range(len(models)):
        tn, fp, fn, tp = (int(row[f"{c}{i}"]) for c in ("tn", "fp", "fn", "tp"))
        out.append({"tn": tn, "fp": fp, "fn": fn, "tp": tp, "auc": hard_auc(tn, fp, fn, tp), "rows": int(row["n"])})
    return out


def keep_for_training(data: DataFrame) -> DataFrame:
    """Keep the rows in memory (spilling to disk) for the many passes a search makes.

    They keep the partitions they come in, which follow the size of the table.
    """
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    data.count()
    return data


def grid_search(
    data: DataFrame,
    estimators: Sequence,
    folds: int = 3,
    parallelism: int = 1,
) -> list[dict]:
    """Fold scores of every estimator: rows (candidate index, fold, auc, test_rows, counts).

    ``data`` has ``features``, ``label`` and ``fold`` columns and should be persisted.
    Fits filter those rows and run concurrently when ``parallelism`` > 1; no fold is
    kept a second time, and results do not depend on the order in which fits finish.
    """
    jobs = [(f, i) for f in range(folds) for i in range(len(estimators))]

    def fit(job):
        fold, i = job
        return estimators[i].fit(data.where(F.col("fold") != fold))

    if parallelism <= 1:
        fitted = [fit(j) for j in jobs]
    else:
        with ThreadPoolExecutor(max_workers=min(parallelism, len(jobs))) as pool:
            fitted = list(pool.map(fit, jobs))
    models = {job: m for job, m in zip(jobs, fitted)}
    results = []
    for f in range(folds):
        test_rows = data.where(F.col("fold") == f)
        fold_models = [models[(f, i)] for i in range(len(estimators))]
        for i, s in enumerate(hard_scores(fold_models, test_rows)):
            results.append({"index": i, "fold": f, **s})
    return results


def fits_at_once(spark: SparkSession) -> int:
    """Concurrent fits of a search: ``spark.tabclass.fitParallelism``, or ``FITS_AT_ONCE``.

    A fit keeps a copy of its rows in memory, so this bounds what a search holds."""
    return int(spark.conf.get("spark.tabclass.fitParallelism", str(FITS_AT_ONCE)))


def mean_scores(fold_rows: Sequence[dict], count: int) -> list[float | None]:
    """Mean of the non-null fold scores per candidate index."""
    means = []
    for i in range(count):
        vals = [r["auc"] for r in fold_rows if r["index"] == i and r["auc"] is not None]
        means.append(sum(vals) / len(vals) if vals else None)
    return means


def pick_winner(means: Sequence[float | None]) -> int:
    """Index of the highest mean, the earliest on ties."""
    best = None
    for i, m in enumerate(means):
        if m is not None and (best is None or m > means[best]):
            best = i
    if best is None:
        raise ValueError("no candidate has a score")
    return best
