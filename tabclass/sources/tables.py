"""Batch and streaming access to the tables of a data folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """Read one table; Parquet gives column pruning and predicate pushdown for free.

    With ``spread``, a table that arrives in fewer partitions than there are cores
    (a small file written as one row group cannot be split) is redistributed so
    every core shares the per-row work.  Large tables already have many splits and
    are left alone, so no extra shuffle happens at scale.  Filters and column
    pruning still reach the scan below the redistribution.
    """
    df = spark.read.parquet(table_path(root, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def stream_path(root: str, name: str) -> str:
    """A path a file stream can watch for table ``name``.

    A table stored as a folder is watched as it is.  A table stored as one file is
    watched through a glob that matches exactly that file, since a file stream
    source needs a folder or a pattern.
    """
    path = table_path(root, name)
    local = path[5:] if path.startswith("file:") else path
    if os.path.isdir(local):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a stream of files, with its declared schema."""
    if schema is None:
        schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(root, name))
