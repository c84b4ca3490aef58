"""Sums of arrays over all rows of a table: once in each task, then over tasks as a tree.

Fits read their rows many times, so the rows are first put into matrices of some thousand rows
each.  Handing those to Python takes far less time than handing over single rows.

Each task reports to the driver in every pass, with the metrics of all steps that made its rows.  So
a pass has few tasks for each core, however many partitions the rows come in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Features (rows x features), labels and folds of some rows.
Matrices = tuple[np.ndarray, np.ndarray, np.ndarray]
TASKS_A_CORE = 3
# Partitions that are put together at most, since Spark cannot keep one of over 2 GB.
MOST_TOGETHER = 8


def matrices_of(rows: DataFrame) -> RDD:
    """``rows`` (features array<double>, label, fold) as ``Matrices``, in the partitions they come in or fewer.

    Persist the result if it is read more than once."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = batch.column("features").flatten(), batch.column("label"), batch.column("fold")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c.to_numpy(zero_copy_only=False).tobytes()], pa.binary()) for c in columns], names=["features", "label", "fold"]
                )

    def unpacked(row) -> Matrices:
        label = np.frombuffer(row["label"], np.float64)
        return np.frombuffer(row["features"], np.float64).reshape(len(label), -1), label, np.frombuffer(row["fold"], np.int32)

    typed = rows.select("features", F.col("label").cast("double").alias("label"), F.col("fold").cast("int").alias("fold"))
    found = typed.mapInArrow(packed, "features binary, label binary, fold binary").rdd
    tasks = found.getNumPartitions()
    few = max(TASKS_A_CORE * found.context.defaultParallelism, -(-tasks // MOST_TOGETHER))
    return (found.coalesce(few) if few < tasks else found).map(unpacked)


def summed(rows: RDD, part: Callable[[Matrices], np.ndarray]) -> np.ndarray | None:
    """Sum of ``part(matrices)`` over all matrices of ``rows``; None without rows.

    All parts have one shape, so a task holds a few arrays of that size whatever the number
    of rows."""

    def of_task(some: Iterator[Matrices]) -> np.ndarray | None:
        total = None
        for matrices in some:
            more = part(matrices)
            total = more if total is None else total + more
        return total

    return summed_tasks(rows, of_task)


def summed_tasks(rows: RDD, of_task: Callable[[Iterator[Matrices]], np.ndarray | None]) -> np.ndarray | None:
    """As ``summed``, with ``of_task`` turning all matrices of a task into one array.

    The arrays of all tasks are added up in tasks, so the driver gets a single one."""
    groups = isqrt(rows.getNumPartitions())

    def run(task: int, some: Iterator[Matrices]) -> Iterator[tuple[int, np.ndarray]]:
        total = of_task(some)
        if total is not None:
            yield task % groups, total

    parts = rows.mapPartitionsWithIndex(run)
    if groups > 4:
        parts = parts.reduceByKey(add, groups)
    found = parts.map(lambda p: (0, p[1])).reduceByKey(add, 1).values().collect()
    return found[0] if found else None
