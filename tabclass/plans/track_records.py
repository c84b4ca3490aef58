"""What was known of an artist when a track first charted.

A track counts as known from the day after it was last seen in a chart, so a row's own label
and everything that ended on or after its first day stay out of its counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass.session import run_dir
from tabclass.sources.tables import read_table

LABEL = "top50_dummy"


def earlier_tracks(rows: DataFrame, owner: Sequence[str], tracks: str, top50: str, market: str | None = None) -> DataFrame:
    """Per distinct ``owner``, uri and first_seen: how many other uris of the owner have a row last
    seen before that day (``tracks``), and how many one with label 1 (``top50``).

    With a column ``market``, per distinct market too, and ``market_<tracks>`` and
    ``market_<top50>`` count the rows of the same market only.

    Counts are added up by day before they are accumulated, so an owner has at most one row per
    market and day to order, however many tracks it has.  Both kinds of counts share their
    shuffles."""
    top_seen = F.min(F.when(F.col(LABEL) == 1, F.col("last_seen")))
    rows = rows.select(*owner, "uri", "first_seen", "last_seen", LABEL, (F.col(market) if market else F.lit(0)).alias("_market"))
    # All that follows up to the changes needs the rows of a track together, so they are dealt out once.
    for key in [*owner, "uri"]:
        rows = rows.where(F.col(key).isNotNull())
    asked = rows.repartition(*owner, "uri").groupBy(*owner, "uri", "_market", "first_seen").agg(
        F.min("last_seen").alias("_last"), top_seen.alias("_top_last")
    )
    levels = {"all": [*owner, "uri"]} | ({"market": [*owner, "uri", "_market"]} if market else {})
    for level, keys in levels.items():
        track = Window.partitionBy(*keys)
        asked = asked.select(
            "*", F.min("_last").over(track).alias(f"_known_{level}"), F.min("_top_last").over(track).alias(f"_top_{level}"),
            (F.row_number().over(track.orderBy(*[c for c in ("_market", "first_seen") if c not in keys])) == 1).alias(f"_first_{level}"),
        )
    asked = asked.drop("_last", "_top_last")

    def change(level: str, day: str, n: int, top: int, where: F.Column) -> F.Column:
        part = F.when(F.lit(level == "market"), F.col("_market"))
        return F.when(where, F.struct(
            F.lit(level == "all").alias("_whole"), part.alias("_market"), F.col(day).alias("first_seen"), F.lit(n).alias("_n"), F.lit(top).alias("_top")
        ))

    changes = [
        c for level in levels for c in (
            change(level, "first_seen", 0, 0, F.lit(True)),
            change(level, f"_known_{level}", 1, 0, F.col(f"_first_{level}")),
            change(level, f"_top_{level}", 0, 1, F.col(f"_first_{level}") & F.col(f"_top_{level}").isNotNull()),
        )
    ]
    days = (
        asked.select(*owner, F.explode(F.array_compact(F.array(*changes))).alias("_c")).select(*owner, "_c.*")
        .groupBy(*owner, "_whole", "_market", "first_seen").agg(F.sum("_n").alias("_n"), F.sum("_top").alias("_top"))
    )
    before = Window.partitionBy(*owner, "_whole", "_market").orderBy("first_seen").rowsBetween(Window.unboundedPreceding, -1)
    sums = F.struct(*[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_n", "_top")])
    totals = days.repartition(*owner).select(*owner, "_whole", "_market", "first_seen", sums.alias("_sums"))
    totals = totals.groupBy(*owner, "first_seen").agg(
        F.max(F.when(F.col("_whole"), F.col("_sums"))).alias("_all"),
        F.map_from_entries(F.collect_list(F.when(~F.col("_whole") & F.col("_market").isNotNull(), F.struct("_market", "_sums")))).alias("_markets"),
    )

    def others(level: str, total: str, own: str) -> F.Column:
        sums = F.col("_all") if level == "all" else F.col("_markets")[F.col("_market")]
        return sums[total] - F.when(F.col(f"{own}_{level}") < F.col("first_seen"), 1).otherwise(0)

    counts = [
        others(level, total, own).alias(name if level == "all" else f"market_{name}")
        for level in levels for total, own, name in (("_n", "_known", tracks), ("_top", "_top", top50))
    ]
    return asked.join(totals, [*owner, "first_seen"]).select(*owner, *([F.col("_market").alias(market)] if market else []), "uri", "first_seen", *counts)


def artist_track_record(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Add to every training row how many other tracks of its artist had charted before it and how
    many of them had reached the Top 50, overall and in its market; written as a table."""
    rows = read_table(spark, root, "track_markets", spread=True).withColumn("_market", F.lower("country"))
    counts = earlier_tracks(rows, ["artist"], "tracks_before", "top50_before", "_market")
    added = ["tracks_before", "top50_before", "market_tracks_before", "market_top50_before"]
    out = output or run_dir(spark, "artist_track_record")
    # The rows of a track have most texts in common; written side by side they take less room.
    asked = F.struct("_market", "first_seen")
    tracks = counts.dropna().groupBy("artist", "uri").agg(F.map_from_entries(F.collect_list(F.struct(asked, F.struct(*added)))).alias("_counts"))
    found = rows.join(tracks, ["artist", "uri"]).withColumn("_found", F.col("_counts")[asked]).where(F.col("_found").isNotNull())
    found.select(*[c for c in rows.columns if c != "_market"], *[f"_found.{c}" for c in added]).write.parquet(out)
    return spark.read.parquet(out).select("uri", "country", "artist", "first_seen", *added)


ARTIST_TRACK_RECORD_SQL = """
WITH t AS (SELECT row_number() OVER () AS rid, lower(country) AS market, * FROM track_markets),
e AS (SELECT DISTINCT artist, market, uri, last_seen, top50_dummy FROM t)
SELECT t.uri, t.country, t.artist, t.first_seen,
       count(DISTINCT e.uri) AS tracks_before,
       count(DISTINCT e.uri) FILTER (WHERE e.top50_dummy = 1) AS top50_before,
       count(DISTINCT e.uri) FILTER (WHERE e.market = t.market) AS market_tracks_before,
       count(DISTINCT e.uri) FILTER (WHERE e.market = t.market AND e.top50_dummy = 1) AS market_top50_before
FROM t LEFT JOIN e ON e.artist = t.artist AND e.uri <> t.uri AND e.last_seen < t.first_seen
GROUP BY t.rid, t.uri, t.country, t.artist, t.first_seen
"""
