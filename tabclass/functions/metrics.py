"""Classification metrics as column expressions over confusion counts.

With counts tn, fp, fn, tp for classes {0, 1}: n_c rows have label c, p_c rows are
predicted c, and tp_c are both (tp_0 = tn, tp_1 = tp).  The weighted metrics
weight each class's precision, recall or F1 by n_c, and an empty ratio (a class
never predicted, or absent) counts 0.  The hard-prediction ROC AUC is the area
under a curve with one inner point, which is the balanced accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _parts(tn: Column, fp: Column, fn: Column, tp: Column):
    n0, n1 = tn + fp, fn + tp
    p0, p1 = tn + fn, fp + tp
    return n0, n1, p0, p1, (n0 + n1).cast("double")


def accuracy(tn, fp, fn, tp) -> Column:
    *_, n = _parts(tn, fp, fn, tp)
    return (tn + tp) / n


def weighted_f1(tn, fp, fn, tp) -> Column:
    n0, n1, p0, p1, n = _parts(tn, fp, fn, tp)
    return (n0 * ratio(2 * tn, n0 + p0) + n1 * ratio(2 * tp, n1 + p1)) / n


def weighted_precision(tn, fp, fn, tp) -> Column:
    n0, n1, p0, p1, n = _parts(tn, fp, fn, tp)
    return (n0 * ratio(tn, p0) + n1 * ratio(tp, p1)) / n


def weighted_recall(tn, fp, fn, tp) -> Column:
    n0, n1, _, _, n = _parts(tn, fp, fn, tp)
    return (n0 * ratio(tn, n0) + n1 * ratio(tp, n1)) / n


def hard_roc_auc(tn, fp, fn, tp) -> Column:
    """(recall of class 0 + recall of class 1) / 2; null when a class is absent."""
    n0, n1, *_ = _parts(tn, fp, fn, tp)
    return F.when((n0 > 0) & (n1 > 0), (tn / n0 + tp / n1) / 2)


def majority_share(tn, fp, fn, tp) -> Column:
    """Share of rows whose label is the more frequent class."""
    n0, n1, *_, n = _parts(tn, fp, fn, tp)
    return F.greatest(n0, n1) / n


def log_loss(label: Column, margin: Column) -> Column:
    """-ln of the probability a logistic model gives to the true label, exact for any margin."""
    against = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
