"""Add up, per document, values that a corpus-wide table gives to its items.

The table (item key, values) can be larger than any machine's memory, and a
document has too many items to join them all.  Both follow from how text is
distributed: few items make up nearly all occurrences.  So the most frequent items,
at most ``HEAD_ITEMS`` of them, are sent to every executor and summed in place;
what is left of each document is joined with the whole table.  Every item is
counted, and no key of that join is frequent.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bound of the table sent to executors: 24 bytes an item at two values.
HEAD_ITEMS = 1 << 20


class ItemCounts:
    """Counts of 64-bit keys within one task, merged before they leave it."""

    def __init__(self, columns: int, limit: int = 3 << 20):
        self.columns, self.limit, self.parts, self.size = columns, limit, [], 0

    def add(self, keys: np.ndarray, *weights: np.ndarray | None) -> pa.RecordBatch | None:
        """Count ``keys`` (weights: one array or None, for 1, per column)."""
        order = None
        if any(w is not None for w in weights):
            order = np.argsort(keys)
            keys = keys[order]
        else:
            keys = np.sort(keys)
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
        ones = np.diff(np.append(first, len(keys)))
        sums = [ones if w is None else np.add.reduceat(w[order], first) if len(first) else ones for w in weights]
        self.parts.append((keys[first], *sums))
        self.size += len(first)
        return self.take() if self.size > self.limit else None

    def take(self) -> pa.RecordBatch | None:
        if not self.parts:
            return None
        columns = [np.concatenate(c) for c in zip(*self.parts)]
        self.parts, self.size = [], 0
        order = np.argsort(columns[0])
        keys = columns[0][order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
        sums = [np.add.reduceat(c[order], first) if len(first) else c for c in columns[1:]]
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[first].view(np.int64)), *[pa.array(s.astype(np.int64)) for s in sums]],
            names=["item", *[f"n{i}" for i in range(self.columns)]],
        )


class Head:
    """The values of the most frequent items, as every executor holds them."""

    def __init__(self, items: np.ndarray, values: np.ndarray):
        self.items, self.values = items, values
        self._index: pd.Index | None = None

    def __reduce__(self):
        return Head, (self.items, self.values)

    def positions(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key in ``values``, or -1."""
        if self._index is None:
            self._index = pd.Index(self.items)
        return self._index.get_indexer(keys.view(np.int64))


def frequent_items(table: DataFrame, values: Sequence[str], limit: int = HEAD_ITEMS) -> Broadcast:
    """Broadcast the items of ``table`` (item, frequency, values...) with the highest frequencies.

    Takes all items whose frequency reaches a power of two, the lowest for which
    they number at most ``limit``.
    """
    size = F.floor(F.log2(F.greatest(F.col("frequency"), F.lit(1)))).cast("int")
    sizes = sorted(table.groupBy(size.alias("size")).count().collect(), reverse=True)
    total, least = 0, 64
    for row in sizes:
        total += row["count"]
        if total > limit:
            break
        least = row["size"]
    rows = table.filter(size >= least).select("item", *[F.col(v).cast("double") for v in values]).toArrow()
    items = rows.column(0).to_numpy()
    matrix = np.stack([rows.column(i + 1).to_numpy() for i in range(len(values))], axis=1) if len(values) else np.zeros((len(items), 0))
    return table.sparkSession.sparkContext.broadcast(Head(items, matrix))


def rare_sums(partial: DataFrame, table: DataFrame, values: Sequence[str]) -> DataFrame:
    """Per row_key, the sums over ``rare`` items (an array, one entry per occurrence)."""
    rare = partial.filter(F.size("rare") > 0).select("row_key", F.explode("rare").alias("item"))
    return (
        rare.join(table.select("item", *values), "item")
        .groupBy("row_key")
        .agg(*[F.sum(v).alias(v) for v in values])
    )
