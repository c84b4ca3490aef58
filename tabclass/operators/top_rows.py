"""The first rows of every group, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int, spread_by: Sequence[str], slices: int = 64
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with their ``rank`` from 1.

    A group's rows are first dealt over ``slices`` by a hash of ``spread_by``, and each slice
    keeps its own first ``n``; so the task that ranks a group reads at most n * slices rows,
    however large the group is.
    """
    slice_of = F.pmod(F.xxhash64(*spread_by), F.lit(slices))
    sliced = df.withColumn("_slice", slice_of)
    within = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
    kept = sliced.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= n).drop("rank", "_slice")
    overall = Window.partitionBy(*group_cols).orderBy(*order)
    return kept.withColumn("rank", F.row_number().over(overall)).where(F.col("rank") <= n)
