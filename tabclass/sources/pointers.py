"""A log of pointers: which of several complete folders readers should use.

Writers first complete a new folder and then append one row, in one file, that names it.
Readers follow the row with the highest number, so they see either the old folder or the
new one, on object stores without atomic renames too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def point_to(spark: SparkSession, log: str, number: int, folder: str) -> None:
    entry = spark.createDataFrame([(int(number), folder)], "number bigint, folder string")
    entry.coalesce(1).write.mode("append").parquet(log)


def newest(spark: SparkSession, log: str) -> tuple[int, str] | None:
    """(number, folder) of the entry that counts, None before the first one."""
    entries = read_if_exists(spark, log)
    last = entries.orderBy(F.desc("number"), F.desc("folder")).first() if entries is not None else None
    return (last["number"], last["folder"]) if last else None
