"""Hard negatives for contrastive training: rows that score just below an anchor's positives.

A row's score is its integer inner product with the anchor.  For each of an anchor's best rows
of the same label (its positives), the best rows of other labels are wanted whose score lies
within a share of the positive's score.

Every row is compared with every anchor: anchors are sent out in groups of bounded size, and
each task multiplies the rows it reads with a group.  A task passes on only rows that could
still be chosen, at most a few for each anchor and window, and nothing below a floor that a
fixed share of the rows has already guaranteed, so what leaves the tasks grows with the number
of anchors, not with that of pairs.  These pairs are packed into (anchor, descending score, id)
keys, positives before others of equal score, and sorted in the shuffle.  One pass over the sorted pairs then opens a window at each
positive and emits the negatives that fall into it, without holding an anchor's pairs.

Defined results: rows with a null id, label or vector, or with a null or non-finite component,
take no part.  An anchor is never paired with rows of its own id.  Equal scores are ordered by
smaller id.  Repeated rows count once.  Vectors of different lengths are compared as if the
shorter one ended in zeros.  Scaled components must stay below about 10,000,000 divided by the
root of their number, as scores beyond 2^48 are refused with an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.llm.text import saved, shuffle_partitions
from tabclass.llm.whitening import is_complete

#: Anchors compared in one pass over the rows: 13 MB for 64 dimensions.
GROUP = 1 << 15
#: One row in so many sets the floors for the others.
FLOOR_SHARE = 16
#: Scores held at once by a task, and rows multiplied at once.
SCORES, ROWS = 1 << 20, 2048
LARGEST_SCORE = 1 << 48


@dataclass
class Anchors:
    """A group of anchors and, for each, the score windows (low, high) still open."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


def scaled_vectors(column: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * component) of every vector, one a row, shorter ones padded with zeros."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(sizes), int(sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    width = min(anchors.shape[1], rows.shape[1])
    a, r = anchors[:, :width], rows[:, :width]
    # No partial sum exceeds the product of the lengths, so the sums below are exact.
    bound = np.sqrt((a * a).sum(axis=1).max(initial=0) * (r * r).sum(axis=1).max(initial=0))
    if bound >= LARGEST_SCORE:
        raise ValueError("vectors are too long for exact integer scores; choose a smaller scale")
    kind = np.float32 if bound < 1 << 23 else np.float64
    return a.astype(kind) @ r.astype(kind).T


class _Best:
    """The ``most`` best rows per anchor and window that a task has met."""

    def __init__(self, group: Anchors, same_label: bool, most: int):
        self.group, self.same, self.most = group, same_label, most
        self.low = group.low.copy()
        self.found = np.zeros((4, 0), dtype=np.int64)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        group, windows, parts = self.group, self.low.shape[1], [self.found]
        step = max(1, SCORES // max(len(ids), 1))
        for first in range(0, len(group.ids), step):
            part = slice(first, first + step)
            scores = _scores(group.vectors[part], vectors)
            allowed = ((group.labels[part, None] == labels) == self.same) & (group.ids[part, None] != ids)
            for window in range(windows):
                inside = allowed & (scores >= self.low[part, window, None]) & (scores <= group.high[part, window, None])
                anchor, row = np.nonzero(inside)
                if len(anchor):
                    parts.append(np.stack([(anchor + first) * windows + window, -scores[anchor, row].astype(np.int64), ids[row], np.ones_like(row)]))
        if len(parts) > 1:
            self._keep_best(np.concatenate(parts, axis=1))

    def _keep_best(self, found: np.ndarray) -> None:
        found = found[:, np.lexsort(found[2::-1])]
        new = np.append(True, (np.diff(found[:3], axis=1) != 0).any(axis=0))
        found = found[:, new]
        starts = np.flatnonzero(np.append(True, np.diff(found[0]) != 0))
        rank = np.arange(found.shape[1]) - np.repeat(starts, np.diff(np.append(starts, found.shape[1])))
        self.found = found[:, rank < self.most]
        full = found[:, rank == self.most - 1]
        self.low.ravel()[full[0]] = -full[1]

    def batch(self) -> pa.RecordBatch:
        place, score, ids, _ = self.found
        windows = self.low.shape[1]
        return pa.RecordBatch.from_arrays(
            [pa.array(place // windows), pa.array(place % windows), pa.array(-score), pa.array(ids)], names=["anchor", "window", "score", "id"]
        )


def _best_rows(rows: DataFrame, group: Anchors, same_label: bool, most: int, scale: int) -> DataFrame:
    """(anchor, window, score, id): each task's best rows for every anchor and window."""
    shared = rows.sparkSession.sparkContext.broadcast(group)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, step = _Best(shared.value, same_label, most), 64
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
            vectors, at = scaled_vectors(batch.column("vector"), scale), 0
            while at < len(ids):
                best.add(ids[at : at + step], labels[at : at + step], vectors[at : at + step])
                at, step = at + step, min(2 * step, ROWS)
        yield best.batch()

    return rows.mapInArrow(run, "anchor long, window long, score long, id long")


def _with_floors(rows: DataFrame, group: Anchors, same_label: bool, most: int, scale: int) -> Anchors:
    """Raise each window's low end to a score that ``most`` of a share of the rows already reach."""
    some = rows.filter(F.pmod(F.xxhash64("id"), F.lit(FLOOR_SHARE)) == 0)
    reached = (
        _best_rows(some, group, same_label, most, scale).distinct().groupBy("anchor", "window")
        .agg(F.get(F.array_sort(F.collect_list(-F.col("score"))), F.lit(most - 1)).alias("below"))
        .filter("below is not null").toPandas()
    )
    low, place = group.low.copy(), (reached["anchor"], reached["window"])
    low[place] = np.maximum(low[place], -reached["below"])
    return replace(group, low=low)


def _candidates(rows: DataFrame, group: Anchors, first: int, positives: int, negatives: int, percent: tuple[int, int], scale: int) -> DataFrame:
    """(anchor, anchor_id, score, other, id) of all pairs that could be chosen for a group of anchors."""
    spark = rows.sparkSession
    same = saved(_best_rows(rows, _with_floors(rows, group, True, positives, scale), True, positives, scale))
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    best = same.distinct().withColumn("place", F.row_number().over(order) - 1).filter(F.col("place") < positives).toPandas()
    # A window that no positive opens holds no score.
    low, high = np.ones((len(group.ids), positives), dtype=np.int64), np.zeros((len(group.ids), positives), dtype=np.int64)
    low[best["anchor"], best["place"]] = -(-percent[0] * best["score"] // 100)
    high[best["anchor"], best["place"]] = percent[1] * best["score"] // 100
    windows = replace(group, low=low, high=high)
    other = saved(_best_rows(rows, _with_floors(rows, windows, False, negatives, scale), False, negatives, scale))
    ids = spark.createDataFrame(pd.DataFrame({"anchor": np.arange(len(group.ids)), "anchor_id": group.ids}))
    pairs = same.withColumn("other", F.lit(0)).unionByName(other.withColumn("other", F.lit(1)))
    return pairs.join(F.broadcast(ids), "anchor").select((F.col("anchor") + first).alias("anchor"), "anchor_id", "score", "other", "id")


def _open_windows(pairs: Iterator, positives: int, negatives: int, percent: tuple[int, int]) -> Iterator[tuple]:
    """Read sorted pairs; hold no more than the windows of the current anchor."""
    anchor = last = None
    windows: list[list[int]] = []
    for key, anchor_id in pairs:
        if key == last:
            continue
        last = key
        if key[0] != anchor:
            anchor, windows = key[0], []
        score, other, row = -key[1], key[2], key[3]
        if not other:
            if len(windows) < positives:
                windows.append([row, score, 0])
            continue
        for window in windows:
            if window[2] < negatives and percent[0] * window[1] <= 100 * score <= percent[1] * window[1]:
                window[2] += 1
                yield anchor_id, window[0], window[2], row, window[1], score


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """For every anchor and positive, the first ``negatives`` rows of other labels that score
    within ``percent`` (low, high; at most 100) of the positive's score.

    ``rows`` has id and label (whole numbers) and vector; ``is_anchor`` picks the anchors.
    """
    spark = rows.sparkSession
    usable = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & is_complete(F.col("vector")))
    usable = usable.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector")
    anchors = saved(rows.filter(is_anchor).select("id", "label", "vector").distinct())
    anchors = anchors.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & is_complete(F.col("vector")))
    groups, first, parts = anchors.count() // GROUP + 1, 0, []
    for number in range(groups):
        table = anchors.filter(F.pmod(F.xxhash64("id", "vector"), F.lit(groups)) == number).toArrow().combine_chunks()
        count = table.num_rows
        if count:
            ids, labels = (table.column(c).to_numpy().astype(np.int64) for c in ("id", "label"))
            open_to_all = np.full((count, 1), LARGEST_SCORE)
            group = Anchors(ids, labels, scaled_vectors(table.column("vector").combine_chunks(), scale), -open_to_all, open_to_all)
            parts.append(_candidates(usable, group, first, positives, negatives, percent, scale))
            first += count
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not parts:
        return spark.createDataFrame([], schema)
    keyed = reduce(DataFrame.unionByName, parts).rdd.map(lambda r: ((r["anchor"], -r["score"], r["other"], r["id"]), r["anchor_id"]))
    dealt = keyed.repartitionAndSortWithinPartitions(shuffle_partitions(spark), lambda key: key[0])
    return spark.createDataFrame(dealt.mapPartitions(lambda pairs: _open_windows(pairs, positives, negatives, percent)), schema, verifySchema=False)
