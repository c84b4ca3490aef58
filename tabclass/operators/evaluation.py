"""Evaluation of binary predictions as aggregations.

Every metric of a scoring run derives from its four confusion counts, so one
partial-plus-final hash aggregation serves the confusion matrix, accuracy,
weighted F1, precision, recall and the hard-prediction AUC together.  Score-based
measures (ROC curve, Mann-Whitney AUC) first reduce rows to one row per distinct
score, then take distributed running totals over the scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.functions import metrics as M
from tabclass.operators.dedup import distinct_rows
from tabclass.operators.joins import broadcast_if_small
from tabclass.operators.sequence import running_totals

COUNT_COLS = ("tn", "fp", "fn", "tp")


def counted_predictions(
    log: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Rows identical in all columns once, keeping rows whose label and prediction are 0 or 1."""
    return distinct_rows(log).where(
        F.col(label).isin(0, 1) & F.col(prediction).isin(0, 1)
    )


def confusion_counts(
    rows: DataFrame,
    group_cols: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """One row per group with counts tn, fp, fn, tp (label 0/1 against prediction 0/1)."""
    y, p = F.col(label), F.col(prediction)
    return rows.groupBy(*group_cols).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add rows, accuracy, weighted_f1, weighted_precision, weighted_recall,
    roc_auc (hard predictions) and majority_share to a table of confusion counts."""
    c = [F.col(x) for x in COUNT_COLS]
    return counts.select(
        "*",
        sum(c[1:], c[0]).alias("rows"),
        M.accuracy(*c).alias("accuracy"),
        M.weighted_f1(*c).alias("weighted_f1"),
        M.weighted_precision(*c).alias("weighted_precision"),
        M.weighted_recall(*c).alias("weighted_recall"),
        M.hard_roc_auc(*c).alias("roc_auc"),
        M.majority_share(*c).alias("majority_share"),
    )


def confusion_cells(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot counts into four rows per group: label, prediction (doubles) and n."""
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(float(lab)).alias("label"), F.lit(float(pred)).alias("prediction"), F.col(name).alias("n"))
                for name, lab, pred in (("tn", 0, 0), ("fp", 0, 1), ("fn", 1, 0), ("tp", 1, 1))
            ]
        )
    )
    return counts.select(*group_cols, cells.alias("_cell")).select(
        *group_cols, "_cell.label", "_cell.prediction", "_cell.n"
    )


def classification_report(
    scored: DataFrame,
    group_cols: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Confusion counts and every count-based metric per group in one aggregation."""
    return with_metrics(confusion_counts(scored, group_cols, label, prediction))


def score_label_counts(
    rows: DataFrame, group_cols: Sequence[str], label: str, score: str
) -> DataFrame:
    """Reduce scored rows to one row per group and distinct score: pos and neg counts."""
    y = F.col(label)
    return rows.groupBy(*group_cols, score).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )


def mann_whitney_auc(
    rows: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "score"
) -> DataFrame:
    """Exact ROC AUC of raw scores per group.

    The probability that a random label-1 row outscores a random label-0 row, ties
    counting one half.  Rows are reduced to distinct scores first; running totals of
    negatives in ascending score order then give, for each score, the negatives
    below it.  Columns: group, positives, negatives, roc_auc (null for one class).
    """
    per_score = score_label_counts(rows, group_cols, label, score)
    return mann_whitney_auc_from_counts(per_score, group_cols, score)


def _with_totals(rows: DataFrame, group_cols: Sequence[str], label: str, score: str) -> DataFrame:
    """Distinct scores of every group with both labels: pos and neg at the score, cum_pos and
    cum_neg at it or above, and the group's _positives and _negatives."""
    per_score = score_label_counts(rows, group_cols, label, score)
    cum = running_totals(per_score, group_cols, [F.col(score).desc()], ["pos", "neg"])
    totals = cum.groupBy(*group_cols).agg(
        F.max("cum_pos").alias("_positives"), F.max("cum_neg").alias("_negatives")
    ).where("_positives > 0 AND _negatives > 0")
    return cum.join(broadcast_if_small(totals), list(group_cols))


def best_thresholds(
    rows: DataFrame, group_cols: Sequence[str], default: Column, label: str = "label", score: str = "score"
) -> DataFrame:
    """Per group with both labels, the score t for which predicting 1 at scores >= t gives the
    highest mean recall of the two classes, the highest such t on ties: threshold, auc, tn, fp,
    fn, tp, and default_auc, the same mean when predicting 1 at scores > ``default`` (null
    where that is null)."""
    scores = _with_totals(rows, group_cols, label, score)
    p, n = F.col("_positives"), F.col("_negatives")
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    # The mean recall times 2 p n, so that ties are exact.
    value = tp.cast("decimal(38,0)") * n.cast("decimal(19,0)") + (n - fp).cast("decimal(38,0)") * p.cast("decimal(19,0)")
    above = F.col(score) > default
    best = scores.groupBy(*group_cols, p, n).agg(
        F.max_by(F.struct(F.col(score).alias("threshold"), tp.alias("tp"), fp.alias("fp")), F.struct(value, F.col(score))).alias("_best"),
        F.sum(F.when(above, F.col("pos")).otherwise(0)).alias("_tp"),
        F.sum(F.when(above, F.col("neg")).otherwise(0)).alias("_fp"),
        F.max(default).alias("_default"),
    )
    tn, fp, fn, tp = n - F.col("_best.fp"), F.col("_best.fp"), p - F.col("_best.tp"), F.col("_best.tp")
    usual = M.hard_roc_auc(n - F.col("_fp"), F.col("_fp"), p - F.col("_tp"), F.col("_tp"))
    return best.select(
        *group_cols, "_best.threshold", M.hard_roc_auc(tn, fp, fn, tp).alias("auc"),
        tn.alias("tn"), fp.alias("fp"), fn.alias("fn"), tp.alias("tp"),
        F.when(F.col("_default").isNotNull(), usual).alias("default_auc"),
    )


def roc_points(
    rows: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "score"
) -> DataFrame:
    """ROC curve per group: for every distinct score t, tp and fp of rows scoring >= t,
    with tpr and fpr.  Groups lacking one class give no rows."""
    return _with_totals(rows, group_cols, label, score).select(
        *group_cols,
        F.col(score).alias("threshold"),
        F.col("cum_pos").alias("tp"),
        F.col("cum_neg").alias("fp"),
        (F.col("cum_pos") / F.col("_positives")).alias("tpr"),
        (F.col("cum_neg") / F.col("_negatives")).alias("fpr"),
    )


def binned_auc(
    rows: DataFrame,
    group_cols: Sequence[str],
    label: str = "label",
    score: str = "score",
    bins: int = 4096,
    max_error: float = 0.005,
) -> DataFrame:
    """ROC AUC of raw scores within ``max_error`` of the exact value, from a fixed
    number of score bins per group instead of an ordering of all scores.

    Scores are cut into ``bins`` equal-width bins between the group's smallest and
    largest score.  Pairs in different bins are ordered exactly; pairs sharing a bin
    count one half, which is exact when the bin holds a single score value.  The
    worst-case error is therefore half the share of positive-negative pairs in bins
    holding more than one value; it is computed per group, and the few groups
    whose bound exceeds ``max_error`` are recomputed exactly.
    """
    group_cols = list(group_cols)
    y = F.col(label)
    ranges = rows.groupBy(*group_cols).agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    bin_of = F.when(
        width > 0, F.least(F.floor((F.col(score) - F.col("_lo")) / width * bins), F.lit(bins - 1))
    ).otherwise(F.lit(0)).cast("long")
    per_bin = (
        rows.join(broadcast_if_small(ranges), group_cols)
        .groupBy(*group_cols, bin_of.alias("_bin"))
        .agg(
            F.count_if(y == 1).alias("pos"),
            F.count_if(y == 0).alias("neg"),
            (F.min(score) < F.max(score)).alias("_mixed"),
        )
    )
    shared = per_bin.groupBy(*group_cols).agg(
        F.sum(F.when(F.col("_mixed"), F.col("pos") * F.col("neg")).otherwise(0)).alias("_mixed_pairs")
    )
    approx = mann_whitney_auc_from_counts(per_bin.drop("_mixed"), group_cols, "_bin").join(shared, group_cols)
    bound = F.col("_mixed_pairs") / (2.0 * F.col("positives") * F.col("negatives"))
    loose = F.col("roc_auc").isNotNull() & (bound > max_error)
    approx = approx.persist()
    try:
        loose_groups = approx.where(loose).select(*group_cols)
        has_loose = loose_groups.limit(1).count() > 0
        kept = approx.where(~loose | F.col("roc_auc").isNull()).select(*group_cols, "positives", "negatives", "roc_auc")
        if not has_loose:
            return kept.checkpoint(eager=True)
        exact = mann_whitney_auc(rows.join(loose_groups, group_cols, "left_semi"), group_cols, label, score)
        return kept.unionByName(exact).checkpoint(eager=True)
    finally:
        approx.unpersist()


def mann_whitney_auc_from_counts(
    per_score: DataFrame, group_cols: Sequence[str], score: str
) -> DataFrame:
    """Mann-Whitney AUC from a table of (group, score, pos, neg) counts."""
    cum = running_totals(per_score, group_cols, [F.col(score).asc()], ["neg"])
    wins = F.col("pos") * (F.col("cum_neg") - F.col("neg") * 0.5)
    agg = cum.groupBy(*group_cols).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(wins).alias("_wins"),
    )
    return agg.select(
        *group_cols,
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("roc_auc"),
    )
