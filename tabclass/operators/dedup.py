"""Row hygiene: identical repeats, current rows per key, label quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows identical in every column once (re-logged or re-delivered lines).

    A hash aggregation on all columns: partial de-duplication happens before the
    shuffle, and no key is hot because the whole row is the key.
    """
    return df.dropDuplicates()


def latest_per_key(
    df: DataFrame, keys: Sequence[str], preference: Sequence[Column], copies: str | None = None
) -> DataFrame:
    """One row per key: the first row in ``preference`` order (most preferred first).

    Implemented as an aggregation with ``max_by`` over a struct of the preference
    columns, so partial aggregation runs before the shuffle and a hot key costs no
    more than any other; ``copies`` optionally counts the input rows of each key.
    """
    others = [c for c in df.columns if c not in keys]
    rank = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(preference)])
    aggs = [F.max_by(F.struct(*[F.col(c) for c in others]), rank).alias("_kept")]
    if copies:
        aggs.append(F.count(F.lit(1)).alias(copies))
    kept = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_kept.{c}").alias(c) for c in others]
    if copies:
        cols.append(F.col(copies))
    return kept.select(*cols)


def label_quarantine(df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (training rows, quarantined rows with a ``reason``).

    A training row has label 0 or 1.  A null label is quarantined as
    ``null_label``; any other value as ``bad_label``.
    """
    y = F.col(label)
    kept = df.where(y.isin(0, 1))
    rejected = df.where(y.isNull() | ~y.isin(0, 1)).withColumn(
        "reason", F.when(y.isNull(), F.lit("null_label")).otherwise(F.lit("bad_label"))
    )
    return kept, rejected
