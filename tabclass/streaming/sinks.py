"""Sinks for streaming jobs that survive stops, restarts and replayed batches.

Append-only results use Spark's file sink, whose commit log makes each batch's
files visible exactly once.  Keyed results that change over time (running counts,
current rows) use ``VersionedTable``: every micro-batch writes the rows it changed
into its own ``batch=<id>`` folder, overwriting that folder if the batch is
replayed after a failure, and the current table is the best version of each key.

``VersionedTable.compact`` replaces the batches so far by one row per key.  It writes a
new folder and then one row in a log, which makes that folder and its last batch id
known; until then, and if the compaction fails, readers see the batches as before.
Readers scan the newest compacted folder and later batches only.  Nothing is deleted:
``superseded`` names the folders that no reader needs any more, for a storage
lifecycle rule or an administrator to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tabclass.sources.pointers import newest, point_to, read_if_exists


class VersionedTable:
    """A keyed table kept as versions.  The best version of a key is the one with the largest
    ``order`` columns (nulls lowest), by default the one of the latest batch."""

    def __init__(self, path: str, keys: Sequence[str], order: Sequence[str] = ("batch",)):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def _best(self, versions: DataFrame) -> DataFrame:
        """One row per key (an aggregation on the key, so a hot key costs no more than any other)."""
        others = [c for c in versions.columns if c not in self.keys]
        rank = F.struct(*[F.col(c) for c in self.order])
        best = versions.groupBy(*self.keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]), rank).alias("_row"))
        return best.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in others])

    def _last_compaction(self, spark: SparkSession) -> tuple[int, str] | None:
        """Last batch in the newest compacted folder, and that folder's name."""
        return newest(spark, f"{self.path}/_compactions")

    def stored(self, spark: SparkSession) -> DataFrame | None:
        """All versions that readers scan, with their ``batch``; None before the first batch."""
        batches = read_if_exists(spark, self.path)
        last = self._last_compaction(spark)
        if last is None:
            return batches
        compacted = spark.read.parquet(f"{self.path}/_compacted/{last[1]}").withColumn("batch", F.lit(last[0]))
        return compacted if batches is None else compacted.unionByName(batches.where(F.col("batch") > last[0]))

    def current(self, spark: SparkSession, schema: str) -> DataFrame:
        """The best version of every key."""
        versions = self.stored(spark)
        return spark.createDataFrame([], schema) if versions is None else self._best(versions).drop("batch")

    def compact(self, spark: SparkSession, running: bool = True) -> bool:
        """Replace the batches so far by the best version of every key.

        While the stream is running its newest batch may still be incomplete and is left for
        the next time; pass ``running=False`` once it has stopped.  The stream needs no notice
        of either.  Returns whether there was anything to compact.
        """
        versions = self.stored(spark)
        if versions is None:
            return False
        last = self._last_compaction(spark)
        done = last[0] if last else -1
        latest = versions.agg(F.max("batch")).first()[0]
        upto = done if latest is None else latest - 1 if running else latest
        if upto <= done:
            return False
        folder = uuid.uuid4().hex
        self._best(versions.where(F.col("batch") <= upto)).drop("batch").write.parquet(f"{self.path}/_compacted/{folder}")
        point_to(spark, f"{self.path}/_compactions", upto, folder)
        return True

    def superseded(self, spark: SparkSession) -> list[str]:
        """Folders that no reader needs since the last compaction."""
        last = self._last_compaction(spark)
        if last is None:
            return []
        batches = read_if_exists(spark, self.path)
        files = batches.where(F.col("batch") <= last[0]).select("batch").distinct().collect() if batches is not None else []
        older = spark.read.parquet(f"{self.path}/_compactions").where(F.col("folder") != last[1]).collect()
        return sorted(f"{self.path}/batch={r['batch']}" for r in files) + sorted(f"{self.path}/_compacted/{r['folder']}" for r in older)


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process everything available now, then stop; a later run with the same
    checkpoint resumes after the last committed batch."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
