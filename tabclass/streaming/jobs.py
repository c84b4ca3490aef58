"""Streaming jobs over the feed and the logs.

Each job reads a table folder as a file stream, drops re-delivered or re-logged
rows with a de-duplication state kept in the checkpoint, and writes to a sink
that tolerates replayed batches (see ``tabclass.streaming.sinks``).  Running a job
again with the same checkpoint and output folders resumes where it stopped and
counts nothing twice.  De-duplication keeps every key seen in its state, so a row
counts once however late it is delivered again.

Every job returns the result as of its last batch, read back from its output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators.encoding import CategoryFeaturizer
from tabclass.operators.evaluation import confusion_cells
from tabclass.operators.learners import linear_margin, logged_linear_models
from tabclass.operators.vocabulary import long_values, number_values, string_columns
from tabclass.session import run_dir
from tabclass.sources.tables import read_table, stream_table
from tabclass.streaming.sinks import VersionedTable, run_available

# Declared schema of the new release feed.
NEW_RELEASES_SCHEMA = (
    "event_id bigint, received_at timestamp, chart_date date, uri string, title string, "
    "artist string, album string, country string, genre string, genre_new string, "
    "album_single string, cluster string, lda_topic string, explicit string, celebrate string, "
    "mode string, key string, time_signature string, artist_followers string, track_number string, "
    "tracks_in_album string, days_since_release string, duration_ms string, danceability string, "
    "energy string, loudness string, speechiness string, acoustics string, instrumentalness string, "
    "liveliness string, valence string, tempo string, release_date string, popularity int"
)
TRAINING = "track_markets"
LABEL = "top50_dummy"


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output table."""

    checkpoint: str
    output: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "StreamPaths":
        base = run_dir(spark, job)
        return cls(f"{base}/checkpoint", f"{base}/output")


def _paths(spark: SparkSession, job: str, paths: StreamPaths | None) -> StreamPaths:
    return paths or StreamPaths.fresh(spark, job)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the checkpoint)
    unless the session already chose a state store: de-duplication state grows with
    the distinct keys seen and should not live on the executors' heaps."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def row_key(df: DataFrame) -> list:
    """Two 64-bit hashes of every column, with a null flag per column so that nulls in
    different positions give different keys: a 128-bit key standing for the whole row."""
    parts = [F.struct(F.col(c).isNull(), F.col(c)) for c in df.columns]
    return [F.xxhash64(F.lit(1), *parts).alias("_row_key_1"), F.xxhash64(F.lit(2), *parts).alias("_row_key_2")]


def _dedup(stream: DataFrame, keys) -> DataFrame:
    """Drop repeated rows: repeats of ``keys``, or of whole rows when ``keys`` is empty.

    Whole rows are keyed by their 128-bit hash, so the state holds 16 bytes per
    distinct row instead of the row itself.
    """
    _use_disk_backed_state(stream.sparkSession)
    if not keys:
        stream = stream.select("*", *row_key(stream))
        keys = ["_row_key_1", "_row_key_2"]
        hashed = True
    else:
        hashed = False
    out = stream.dropDuplicates(keys)
    return out.drop("_row_key_1", "_row_key_2") if hashed else out


def _feed(spark: SparkSession, root: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, root, "new_releases", schema=NEW_RELEASES_SCHEMA, max_files_per_trigger=max_files)


def stream_ingest_new_releases(
    spark: SparkSession, root: str, paths: StreamPaths | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Ingest the feed exactly once per event into a table partitioned by chart_date."""
    p = _paths(spark, "stream_ingest_new_releases", paths)
    events = _dedup(_feed(spark, root, max_files), ["event_id"])
    writer = events.writeStream.format("parquet").partitionBy("chart_date").outputMode("append")
    run_available(writer, p.checkpoint, p.output)
    return spark.read.parquet(p.output).select(
        "event_id", "received_at", "chart_date", "uri", "title", "artist", "country", "genre", "popularity"
    )


def stream_score_new_releases(
    spark: SparkSession, root: str, paths: StreamPaths | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Score the feed with the deployed logged logistic model (smallest logistic
    run_id), coding events with the training table's vocabulary; appended once per event."""
    p = _paths(spark, "stream_score_new_releases", paths)
    training = read_table(spark, root, TRAINING, spread=True)
    featurizer = CategoryFeaturizer(label=LABEL).fit(training)
    (model,) = logged_linear_models(read_table(spark, root, "model_weights"), ["logistic"])
    events = _dedup(_feed(spark, root, max_files), ["event_id"])
    coded = featurizer.with_codes(events.select("event_id", *featurizer.features), prefix="_f_")
    margin = linear_margin(model, featurizer.features, "_f_")
    scored = coded.select(
        F.lit(model.run_id).cast("long").alias("run_id"),
        "event_id",
        margin.alias("margin"),
        (1.0 / (1.0 + F.exp(-margin))).alias("probability"),
        F.when(margin > 0, 1.0).otherwise(0.0).alias("prediction"),
    )
    run_available(scored.writeStream.format("parquet").outputMode("append"), p.checkpoint, p.output)
    return spark.read.parquet(p.output)


def _log(spark: SparkSession, root: str, name: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, root, name, max_files_per_trigger=max_files)


def stream_confusion_by_run(
    spark: SparkSession, root: str, paths: StreamPaths | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Confusion counts per scoring run, updated after every batch of logged predictions."""
    p = _paths(spark, "stream_confusion_by_run", paths)
    log = _log(spark, root, "prediction_log", max_files)
    valid = log.where(F.col("label").isin(0, 1) & F.col("prediction").isin(0, 1))
    rows = _dedup(valid, [])
    counts = rows.groupBy("run_id", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    table = VersionedTable(p.output, ["run_id", "label", "prediction"])
    run_available(counts.writeStream.outputMode("update").foreachBatch(table.write_batch), p.checkpoint)
    cells = table.current(spark, "run_id bigint, label double, prediction double, n bigint")
    y, pr, n = F.col("label"), F.col("prediction"), F.col("n")
    per_run = cells.groupBy("run_id").agg(
        *[
            F.sum(F.when((y == a) & (pr == b), n).otherwise(0)).alias(name)
            for name, a, b in (("tn", 0, 0), ("fp", 0, 1), ("fn", 1, 0), ("tp", 1, 1))
        ]
    )
    return confusion_cells(per_run, ["run_id"])


def _utc_day(ts: str):
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def stream_daily_accuracy(
    spark: SparkSession, root: str, paths: StreamPaths | None = None,
    max_files: int | None = None, max_delay_days: int = 14,
) -> DataFrame:
    """Accuracy and positive rate per family and UTC scoring day; rows logged more
    than ``max_delay_days`` after scoring are left out, all others count whenever they arrive."""
    p = _paths(spark, "stream_daily_accuracy", paths)
    log = _log(spark, root, "prediction_log", max_files)
    on_time = F.col("logged_at") <= F.col("scored_at") + F.expr(f"INTERVAL {int(max_delay_days)} DAYS")
    valid = log.where(F.col("label").isin(0, 1) & F.col("prediction").isin(0, 1) & on_time)
    rows = _dedup(valid, [])
    daily = rows.groupBy("family", _utc_day("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
        F.count_if(F.col("prediction") == 1).alias("predicted_positive"),
    )
    table = VersionedTable(p.output, ["family", "day"])
    run_available(daily.writeStream.outputMode("update").foreachBatch(table.write_batch), p.checkpoint)
    cur = table.current(spark, "family string, day date, rows bigint, correct bigint, predicted_positive bigint")
    return cur.select(
        "family", "day", "rows", "correct",
        (F.col("correct") / F.col("rows")).alias("accuracy"),
        (F.col("predicted_positive") / F.col("rows")).alias("positive_rate"),
    )


def _shared_columns(spark: SparkSession, root: str) -> list[str]:
    training = read_table(spark, root, TRAINING, spread=True)
    feed_cols = set(c.split()[0] for c in NEW_RELEASES_SCHEMA.split(", "))
    return [c for c in string_columns(training, exclude=[LABEL]) if c in feed_cols]


def stream_vocabulary_counts(
    spark: SparkSession, root: str, paths: StreamPaths | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Value counts of every feature column over the distinct events of the feed,
    with frequency codes over the counts so far."""
    p = _paths(spark, "stream_vocabulary_counts", paths)
    cols = _shared_columns(spark, root)
    events = _dedup(_feed(spark, root, max_files), ["event_id"])
    values = long_values(events, cols).where(F.col("value").isNotNull())
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    table = VersionedTable(p.output, ["feature", "value"])
    run_available(counts.writeStream.outputMode("update").foreachBatch(table.write_batch), p.checkpoint)
    cur = table.current(spark, "feature string, value string, n bigint")
    return number_values(cur).select("feature", "value", "n", "code")


def stream_unseen_value_rate(
    spark: SparkSession, root: str, paths: StreamPaths | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Per chart day and feature: distinct events and those whose value is null or
    absent from the training values; a late event updates its chart day's row."""
    p = _paths(spark, "stream_unseen_value_rate", paths)
    cols = _shared_columns(spark, root)
    training = read_table(spark, root, TRAINING, spread=True)
    # The training values are fitted and checkpointed once, so micro-batches join a
    # stored table instead of re-reading the training table each time.
    vocabulary = CategoryFeaturizer(input_cols=cols).fit(training).vocabulary
    seen = vocabulary.select("feature", "value").withColumn("_seen", F.lit(True))
    events = _dedup(_feed(spark, root, max_files), ["event_id"])
    values = long_values(events, cols, ["chart_date"])
    joined = values.join(seen, ["feature", "value"], "left")
    counts = joined.groupBy("chart_date", "feature").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("_seen").isNull()).alias("unseen")
    )
    table = VersionedTable(p.output, ["chart_date", "feature"])
    run_available(counts.writeStream.outputMode("update").foreachBatch(table.write_batch), p.checkpoint)
    cur = table.current(spark, "chart_date date, feature string, events bigint, unseen bigint")
    return cur.select("chart_date", "feature", "events", "unseen", (F.col("unseen") / F.col("events")).alias("rate"))


def stream_cv_leaderboard(
    spark: SparkSession, root: str, paths: StreamPaths | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Each run's best grid candidate (highest mean fold AUC, earliest on ties) as
    fold scores stream in, with the run's counted fits."""
    p = _paths(spark, "stream_cv_leaderboard", paths)
    log = _dedup(_log(spark, root, "cv_log", max_files), [])
    per_candidate = log.groupBy("run_id", "candidate").agg(
        F.min("family").alias("family"),
        F.min("reg_param").alias("reg_param"),
        F.min("elastic_net_param").alias("elastic_net_param"),
        F.sum("auc").alias("auc_sum"),
        F.count("auc").alias("auc_n"),
        F.count(F.lit(1)).alias("fits"),
    )
    table = VersionedTable(p.output, ["run_id", "candidate"])
    run_available(per_candidate.writeStream.outputMode("update").foreachBatch(table.write_batch), p.checkpoint)
    cur = table.current(
        spark,
        "run_id bigint, candidate int, family string, reg_param double, elastic_net_param double, "
        "auc_sum double, auc_n bigint, fits bigint",
    )
    scored = cur.withColumn("mean_auc", F.when(F.col("auc_n") > 0, F.col("auc_sum") / F.col("auc_n")))
    best = F.max_by(
        F.struct("candidate", "family", "reg_param", "elastic_net_param", "mean_auc"),
        F.when(F.col("mean_auc").isNotNull(), F.struct(F.col("mean_auc"), -F.col("candidate"))),
    )
    per_run = scored.groupBy("run_id").agg(best.alias("_b"), F.sum("fits").alias("fits"))
    return per_run.where(F.col("_b").isNotNull()).select(
        "run_id", "_b.family", "_b.candidate", "_b.reg_param", "_b.elastic_net_param", "_b.mean_auc", "fits"
    )


CURRENT_TRACK_SCHEMA = (
    "uri string, country string, exported_at timestamp, streams bigint, popularity int, top50_dummy int"
)
# A key's current row is the one with the largest of these, in this order, nulls lowest.
CURRENT_TRACK_ORDER = ("exported_at", "streams", "popularity", LABEL)


def _merge_track_markets(spark: SparkSession, root: str, p: StreamPaths, max_files: int | None) -> VersionedTable:
    """Stream export rows into the keyed table of current rows.

    Each batch stores its own best row per key and readers choose among batches, so the
    stream keeps no state and a row may arrive however late."""
    table = VersionedTable(p.output, ["uri", "country"], CURRENT_TRACK_ORDER)
    rows = _log(spark, root, TRAINING, max_files).select("uri", "country", *CURRENT_TRACK_ORDER)

    def merge(batch: DataFrame, batch_id: int) -> None:
        best = batch.groupBy("uri", "country").agg(F.max(F.struct(*CURRENT_TRACK_ORDER)).alias("_r"))
        table.write_batch(best.select("uri", "country", "_r.*"), batch_id)

    run_available(rows.writeStream.foreachBatch(merge), p.checkpoint)
    return table


def stream_track_markets_upsert(
    spark: SparkSession, root: str, paths: StreamPaths | None = None, max_files: int | None = None,
) -> DataFrame:
    """Upsert streamed export rows into a table keyed by (uri, country), keeping the
    latest export, then most streams, popularity and label (missing lowest)."""
    p = _paths(spark, "stream_track_markets_upsert", paths)
    return _merge_track_markets(spark, root, p, max_files).current(spark, CURRENT_TRACK_SCHEMA)


def compact_current_tracks(
    spark: SparkSession, root: str, paths: StreamPaths | None = None, max_files: int | None = None,
) -> DataFrame:
    """Merge what has arrived into the current table, then compact it to one row per key.

    One row per country: keys, their current streams, and the rows that readers had to scan
    before the compaction and have to scan after it."""
    p = _paths(spark, "compact_current_tracks", paths)
    table = _merge_track_markets(spark, root, p, max_files)
    before = table.stored(spark)
    if before is None:
        return spark.createDataFrame([], "country string, keys bigint, streams bigint, rows_before bigint, rows_after bigint")
    scanned = before.groupBy("country").agg(F.count(F.lit(1)).alias("rows_before"))
    table.compact(spark, running=False)
    left = table.stored(spark).groupBy("country").agg(F.count(F.lit(1)).alias("rows_after"))
    current = table.current(spark, CURRENT_TRACK_SCHEMA).groupBy("country").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("streams").alias("streams")
    )
    return current.join(scanned, "country").join(left, "country").select("country", "keys", "streams", "rows_before", "rows_after")
