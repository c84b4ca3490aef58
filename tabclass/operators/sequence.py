"""Running totals and dense row numbers within groups, without one task per group.

A window partitioned by a group puts the whole group into one task.  That breaks
when one group holds a large share of the rows (one vocabulary column with a
value per row, one scoring run with most of the log).  Here rows are
range-partitioned on (group, order) so a large group is cut into contiguous
slices; each slice is summed on its own, and one small table of per-slice totals
(at most slices + groups rows) supplies the offset every slice starts from.  The
sliced rows are checkpointed, which also cuts the lineage for later stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.session import shared_dir


def _slices(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    sums: Sequence[str],
    prefix: str = "cum_",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``<prefix><c>``: the sum of non-negative column ``c`` over the rows of
    the same group that come before or at this row in ``order``.

    ``order`` should rank the rows of a group uniquely; tied rows get totals in an
    arbitrary order among themselves.
    """
    group_cols = list(group_cols)
    keys = [F.col(c) for c in group_cols] + list(order)
    sliced = df.repartitionByRange(_slices(df, partitions), *keys).withColumn(
        "_slice", F.spark_partition_id()
    )
    within = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = sliced.select(
        "*", *[F.sum(F.col(c)).over(within).alias(f"_local_{c}") for c in sums]
    )
    # Slice numbers come from one range shuffle; both branches below must see the
    # same slices, so the sliced rows are written once to the shared folder.
    shared_dir(df.sparkSession)
    local = local.checkpoint(eager=True)
    slice_totals = local.groupBy(*group_cols, "_slice").agg(
        *[F.max(f"_local_{c}").alias(f"_total_{c}") for c in sums]
    )
    before = Window.partitionBy(*group_cols).orderBy("_slice")
    offsets = slice_totals.select(
        *group_cols,
        "_slice",
        *[
            (F.sum(f"_total_{c}").over(before) - F.col(f"_total_{c}")).alias(f"_offset_{c}")
            for c in sums
        ],
    )
    joined = local.join(offsets, [*group_cols, "_slice"])
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_local_{c}") + F.col(f"_offset_{c}")).alias(f"{prefix}{c}") for c in sums],
    )


def dense_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    output: str = "code",
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... in ``order`` (which should be unique)."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    numbered = running_totals(ones, group_cols, order, ["_one"], prefix="_n", partitions=partitions)
    return numbered.select(
        *[F.col(c) for c in df.columns], (F.col("_n_one") - 1).alias(output)
    )
