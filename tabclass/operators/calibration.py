"""Isotonic calibration: the never-falling function of a score that is closest to the labels.

With scores in ascending order, let x be the rows and y the positives up to a score.  The
fitted value at a score is the slope there of the lower convex hull of all points (x, y),
starting at (0, 0).  A hull can be taken in parts: each part of at most ``PART_ROWS`` rows is
reduced to its own hull, whose few corners are merged, ``MERGED_PARTS`` parts at a time, until
one hull is left per group.  So no task holds the scores of a whole group, however large it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tabclass.operators.sequence import running_totals

PART_ROWS = 1 << 18
MERGED_PARTS = 64


def lower_hull(points: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Corners of the lower convex hull of points with ascending, distinct x.  Exact: Python
    integers don't overflow."""
    hull: list[tuple[int, int]] = []
    for x, y in points:
        while len(hull) > 1:
            (x0, y0), (x1, y1) = hull[-2:]
            if (y1 - y0) * (x - x0) < (y - y0) * (x1 - x0):
                break
            hull.pop()
        hull.append((x, y))
    return hull


def _corners(part: pd.DataFrame, start: list[tuple[int, int]]) -> pd.DataFrame:
    part = part.sort_values("cum_rows")
    hull = lower_hull([*start, *zip(part["cum_rows"].tolist(), part["cum_positives"].tolist())])[len(start) :]
    return part[part["cum_rows"].isin([x for x, _ in hull])]


def _slopes(part: pd.DataFrame) -> pd.DataFrame:
    corners = _corners(part, [(0, 0)])
    rise = corners["cum_positives"].diff().fillna(corners["cum_positives"])
    return corners.assign(calibrated=rise / corners["cum_rows"].diff().fillna(corners["cum_rows"]))


def isotonic_fit(counts: DataFrame, group_cols: Sequence[str], score: str = "score", part_rows: int = PART_ROWS) -> DataFrame:
    """Add ``calibrated`` to a table of groups and distinct scores with counts ``rows`` (above 0)
    and ``positives``: of all functions that never fall as the score rises, the one with the
    smallest squared distance to the rows' labels.  An empty table stays empty."""
    groups = list(group_cols)
    part = F.floor((F.col("cum_rows") - 1) / part_rows).cast("long")
    scores = running_totals(counts, groups, [F.col(score).asc()], ["rows", "positives"]).withColumn("_part", part)
    corners = scores.select(*groups, "_part", "cum_rows", "cum_positives")
    last = scores.agg(F.max("_part")).first()[0] or 0
    while last:
        corners = corners.groupBy(*groups, "_part").applyInPandas(lambda p: _corners(p, []), corners.schema)
        corners = corners.withColumn("_part", F.floor(F.col("_part") / MERGED_PARTS).cast("long"))
        last //= MERGED_PARTS
    schema = StructType([*corners.schema, StructField("calibrated", DoubleType())])
    slopes = corners.groupBy(*groups).applyInPandas(_slopes, schema).select(*groups, "cum_rows", F.col("calibrated").alias("_slope"))

    # A score takes the slope of the next corner at or after it, in its own part or a later one.
    marked = scores.join(slopes, [*groups, "cum_rows"], "left")
    firsts = marked.groupBy(*groups, "_part").agg(F.min_by("_slope", F.when(F.col("_slope").isNotNull(), F.col("cum_rows"))).alias("_first"))
    later = Window.partitionBy(*groups).orderBy("_part").rowsBetween(1, Window.unboundedFollowing)
    following = firsts.select(*groups, "_part", F.first("_first", ignorenulls=True).over(later).alias("_later"))
    onward = Window.partitionBy(*groups, "_part").orderBy("cum_rows").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    found = marked.withColumn("_here", F.first("_slope", ignorenulls=True).over(onward)).join(following, [*groups, "_part"])
    return found.select(*counts.columns, F.coalesce("_here", "_later").alias("calibrated"))
