"""Vectorised access to the texts of an Arrow batch, and helpers the operators share.

Words are runs of bytes other than space and ``\\x09``-``\\x0D``.  A word's key is a
64-bit hash of its bytes; two different words share a key with probability 2^-63,
so counts by key are counts by word for any corpus that fits on a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.session import run_dir

#: Texts are handled in blocks of about this many bytes, so the arrays of a task
#: stay small whatever the batch size.  One longer text is a block of its own.
BLOCK_BYTES = 3 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20170101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        table = np.full(size + size // 8, base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 2 * BLOCK_BYTES:
            _powers[int(base)] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Consecutive texts of a batch: rows ``first`` to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def word_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end (exclusive) byte of every word, in order."""
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = ~SPACE[self.data]
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        filled = self.offsets[:-1][np.diff(self.offsets) > 0]
        starts[filled] = inside[1:-1][filled]
        last = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        ends[last] = inside[1:-1][last]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.word_bounds[0], self.offsets)

    @cached_property
    def word_keys(self) -> np.ndarray:
        """64-bit key of every word."""
        starts, ends = self.word_bounds
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power_table(_BASE, len(self.data))[: len(self.data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(self.data) + 1)[starts])


def blocks(texts: pa.Array, lower: bool = False, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts of about ``size`` bytes; nulls count as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        part = data[offsets[row] : offsets[stop]]
        yield Block(row, LOWER[part] if lower else part, offsets[row : stop + 1] - offsets[row])
        row = stop


def sums_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values[offsets[i]:offsets[i + 1]]`` for every i; 0 for empty ranges."""
    totals = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return totals[offsets[1:]] - totals[offsets[:-1]]


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column of ``values`` cut at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


#: Tables that ``saved`` has written and ``release`` has not removed yet.
_saved_tables: list[str] = []


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared folder and go on from there.

    Like a checkpoint, this survives lost executors and cuts the plan, the
    constraints the optimizer collects over many joins included.
    """
    path = run_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    _saved_tables.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release(spark: SparkSession) -> None:
    """Remove all tables that ``saved`` has written in this process.

    For jobs of several steps: once a step's result is written elsewhere, no later step needs
    the tables it was made from."""
    jvm = spark.sparkContext._jvm
    while _saved_tables:
        path = jvm.org.apache.hadoop.fs.Path(_saved_tables.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def held_out(doc_id: Column, modulus: int, remainder: int = 2) -> Column:
    """Whether the CRC-32 of the id's decimal text leaves ``remainder``; false for null ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus == remainder, F.lit(False))
