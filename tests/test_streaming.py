"""Streaming jobs must end where the batch jobs end, whatever the batching, and a
stop and restart must neither lose nor double-count rows."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tabclass.plans import experiment_logs as X
from tabclass.plans import prediction_reports as P
from tabclass.plans import training_table as T
from tabclass.streaming import jobs as S
from tests.compare import rows_of


def split_root(src_root, tables, streamed, parts=4):
    """A data folder where ``streamed`` is a folder of ``parts`` files (whose rows are
    shuffled between files) and the other tables are copied as they are."""
    root = tempfile.mkdtemp(prefix="tabclass-stream-")
    for t in tables:
        shutil.copy(os.path.join(src_root, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    table = pq.read_table(os.path.join(src_root, f"{streamed}.parquet"))
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    pending = []
    for p in range(parts):
        idx = order[p::parts]
        pending.append(table.take(idx))
    folder = os.path.join(root, f"{streamed}.parquet")
    os.makedirs(folder)
    return root, folder, pending


def release(folder, pending, upto):
    for p in range(upto):
        path = os.path.join(folder, f"part-{p:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(pending[p], path)


def run_twice(spark, job, streamed, tables, src, **kw):
    root, folder, pending = split_root(src, tables, streamed)
    paths = S.StreamPaths(checkpoint=tempfile.mkdtemp() + "/ck", output=tempfile.mkdtemp() + "/out")
    release(folder, pending, 2)
    job(spark, root, paths=paths, max_files=1, **kw).count()
    release(folder, pending, len(pending))
    final = job(spark, root, paths=paths, max_files=1, **kw)
    return root, final


def same(a, b, cols):
    assert rows_of(a.toPandas(), cols) == rows_of(b.toPandas(), cols)


def test_confusion_stream_equals_batch(spark, odd):
    root, final = run_twice(spark, S.stream_confusion_by_run, "prediction_log", [], odd)
    same(final, P.confusion_matrix(spark, root), ["run_id", "label", "prediction", "n"])


def test_upsert_stream_equals_batch_merge(spark, odd):
    root, final = run_twice(spark, S.stream_track_markets_upsert, "track_markets", [], odd)
    cols = ["uri", "country", "exported_at", "streams", "popularity", "top50_dummy"]
    same(final, T.latest_track_markets(spark, root).select(*cols), cols)


def test_leaderboard_stream_equals_batch_selection(spark, odd):
    root, final = run_twice(spark, S.stream_cv_leaderboard, "cv_log", [], odd)
    scores = X.cv_log_mean_scores(spark, root)
    best = X.best_candidates(scores)
    got = final.select("run_id", "candidate", "mean_auc")
    same(got, best.select("run_id", "candidate", "mean_auc"), ["run_id", "candidate", "mean_auc"])


def test_daily_accuracy_stream(spark, odd):
    root, final = run_twice(spark, S.stream_daily_accuracy, "prediction_log", [], odd)
    log = spark.read.parquet(os.path.join(root, "prediction_log.parquet")).dropDuplicates()
    ok = log.where(
        F.col("label").isin(0, 1) & F.col("prediction").isin(0, 1)
        & (F.col("logged_at") <= F.col("scored_at") + F.expr("INTERVAL 14 DAYS"))
    )
    want = ok.groupBy("family", F.to_date(F.col("scored_at")).alias("day")).agg(
        F.count("*").alias("rows"), F.count_if(F.col("label") == F.col("prediction")).alias("correct")
    )
    same(final.select("family", "day", "rows", "correct"), want, ["family", "day", "rows", "correct"])


def test_ingest_stream_writes_each_event_once(spark, odd):
    root, final = run_twice(spark, S.stream_ingest_new_releases, "new_releases", ["track_markets"], odd)
    events = spark.read.parquet(os.path.join(root, "new_releases.parquet")).select("event_id").distinct().count()
    assert final.count() == events
    assert final.select("event_id").distinct().count() == events


def test_vocabulary_counts_stream(spark, odd):
    root, final = run_twice(spark, S.stream_vocabulary_counts, "new_releases", ["track_markets"], odd)
    from tabclass.operators.vocabulary import fit_vocabulary

    events = spark.read.parquet(os.path.join(root, "new_releases.parquet")).dropDuplicates(["event_id"])
    cols = S._shared_columns(spark, root)
    same(final, fit_vocabulary(events, cols), ["feature", "value", "n", "code"])


def test_unseen_rate_stream_totals_match_batch(spark, odd):
    root, final = run_twice(spark, S.stream_unseen_value_rate, "new_releases", ["track_markets"], odd)
    from tabclass.plans.new_releases import unseen_value_rate

    totals = final.groupBy("feature").agg(F.sum("events").alias("events"), F.sum("unseen").alias("u"))
    batch = unseen_value_rate(spark, root).select(
        "feature", "events", (F.col("nulls") + F.col("unseen")).alias("u")
    )
    same(totals, batch, ["feature", "events", "u"])


def test_score_stream_matches_batch_scoring(spark, odd):
    root, final = run_twice(
        spark, S.stream_score_new_releases, "new_releases", ["track_markets", "model_weights"], odd
    )
    events = spark.read.parquet(os.path.join(root, "new_releases.parquet")).select("event_id").distinct().count()
    assert final.count() == events
    assert final.where(~F.col("prediction").eqNullSafe(F.when(F.col("margin") > 0, 1.0).otherwise(0.0))).count() == 0


def test_compaction_keeps_the_table_and_lets_the_stream_go_on(spark, odd):
    root, folder, pending = split_root(odd, [], "track_markets")
    paths = S.StreamPaths(checkpoint=tempfile.mkdtemp() + "/ck", output=tempfile.mkdtemp() + "/out")
    table = S.VersionedTable(paths.output, ["uri", "country"], S.CURRENT_TRACK_ORDER)
    columns = ["uri", "country", "exported_at", "streams", "popularity", "top50_dummy"]
    read = lambda: rows_of(table.current(spark, S.CURRENT_TRACK_SCHEMA).toPandas(), columns)
    assert table.compact(spark) is False and read() == []

    release(folder, pending, 3)
    S.stream_track_markets_upsert(spark, root, paths=paths, max_files=1).count()
    before = read()
    stored = table.stored(spark).count()
    # While the stream is taken to be running, its newest batch stays as it is.
    assert table.compact(spark) is True
    assert read() == before
    assert len(before) < table.stored(spark).count() < stored
    assert table.compact(spark) is False
    assert len(table.superseded(spark)) == 2

    release(folder, pending, len(pending))
    report = S.compact_current_tracks(spark, root, paths=paths, max_files=1).toPandas()
    assert table.stored(spark).count() == len(read()) == report["keys"].sum()
    assert table.compact(spark, running=False) is False
    same(table.current(spark, S.CURRENT_TRACK_SCHEMA), T.latest_track_markets(spark, root).select(*columns), columns)
    assert (report["rows_after"] == report["keys"]).all()
    assert (report["rows_before"] > report["keys"]).any() and (report["rows_before"] >= report["keys"]).all()
    want = T.latest_track_markets(spark, root).groupBy("country").agg(F.sum("streams").alias("streams"))
    assert rows_of(report, ["country", "streams"]) == rows_of(want.toPandas(), ["country", "streams"])


def test_failed_compaction_changes_nothing(spark, odd):
    root, folder, pending = split_root(odd, [], "track_markets", parts=2)
    paths = S.StreamPaths(checkpoint=tempfile.mkdtemp() + "/ck", output=tempfile.mkdtemp() + "/out")
    release(folder, pending, 2)
    S.stream_track_markets_upsert(spark, root, paths=paths, max_files=1).count()
    table = S.VersionedTable(paths.output, ["uri", "country"], S.CURRENT_TRACK_ORDER)
    before = table.stored(spark).count()
    # A compacted folder that the log does not name is what a lost driver leaves behind.
    spark.createDataFrame([("x", "y")], "uri string, country string").write.parquet(f"{paths.output}/_compacted/unfinished")
    assert table.stored(spark).count() == before
    assert table.compact(spark, running=False) is True
    assert table.stored(spark).where("uri = 'x'").count() == 0
