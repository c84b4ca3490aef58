"""Jobs that code the new release feed with the training table's vocabulary and
score rows with logged linear models.

The feed may deliver an event twice; deliveries of one event_id are identical, so
one row per event_id is kept.  Values are matched by column name and compared
exactly; a null or unseen value receives the column's unseen code K.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators.encoding import CategoryFeaturizer
from tabclass.operators.learners import logged_linear_models, score_with_linear_models
from tabclass.operators.top_rows import top_rows
from tabclass.operators.vocabulary import long_values, number_values, string_columns
from tabclass.session import run_dir
from tabclass.sources.tables import read_table

TRAINING = "track_markets"
FEED = "new_releases"
LABEL = "top50_dummy"


def distinct_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED, spread=True).dropDuplicates(["event_id"])


def training_featurizer(spark: SparkSession, root: str):
    return CategoryFeaturizer(label=LABEL).fit(read_table(spark, root, TRAINING, spread=True))


def category_encode(spark: SparkSession, root: str) -> DataFrame:
    """One row per event and feature: the raw value and its training code."""
    model = training_featurizer(spark, root)
    return model.long_codes(distinct_events(spark, root), ["event_id"])


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Each event's codes packed into one array in training column order."""
    model = training_featurizer(spark, root)
    return model.feature_array(distinct_events(spark, root), ["event_id"])


def _coverage(spark: SparkSession, root: str, group_cols, event_cols) -> DataFrame:
    """Event values joined to the distinct non-null training values (``_seen``)."""
    training = read_table(spark, root, TRAINING, spread=True)
    cols = string_columns(training, exclude=[LABEL])
    seen = (
        long_values(training, cols)
        .where(F.col("value").isNotNull())
        .select("feature", "value")
        .distinct()
        .withColumn("_seen", F.lit(True))
    )
    events = distinct_events(spark, root).select("event_id", *event_cols, *cols)
    values = long_values(events, cols, ["event_id", *group_cols])
    return values.join(seen, ["feature", "value"], "left")


def unseen_value_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per feature: events, null values, values unseen in training, and the share
    of events that receive the unseen code."""
    joined = _coverage(spark, root, [], [])
    out = joined.groupBy("feature").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value").isNotNull() & F.col("_seen").isNull()).alias("unseen"),
    )
    return out.select(
        "feature", "events", "nulls", "unseen",
        ((F.col("nulls") + F.col("unseen")) / F.col("events")).alias("rate"),
    )


def new_release_drift_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Per chart week (starting Monday) and feature: distinct events and those whose
    value is null or unseen in training, with their share; a rising share says the
    vocabulary needs refitting."""
    week = F.date_trunc("week", F.col("chart_date")).cast("date").alias("week")
    joined = _coverage(spark, root, ["week"], [week])
    out = joined.groupBy("week", "feature").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("_seen").isNull()).alias("unseen")
    )
    return out.select("week", "feature", "events", "unseen", (F.col("unseen") / F.col("events")).alias("rate"))


def vocabulary_refit_union(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary refitted over training rows plus distinct feed events; new_n is the
    part of each count that comes from the feed."""
    training = read_table(spark, root, TRAINING, spread=True)
    events = distinct_events(spark, root)
    shared = [c for c in string_columns(training, exclude=[LABEL]) if c in set(events.columns)]
    both = long_values(training.withColumn("_new", F.lit(0)), shared, ["_new"]).unionByName(
        long_values(events.withColumn("_new", F.lit(1)), shared, ["_new"])
    )
    counts = both.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_new").cast("long").alias("new_n")
    )
    return number_values(counts).select("feature", "value", "n", "new_n", "code")


def score_rows(spark: SparkSession, root: str) -> DataFrame:
    """Score every training row with the deployed logged models: for each family
    (logistic, svm), the run with the smallest run_id in the weight log."""
    training = read_table(spark, root, TRAINING, spread=True)
    model = CategoryFeaturizer(label=LABEL).fit(training)
    models = logged_linear_models(read_table(spark, root, "model_weights"), ["logistic", "svm"])
    coded = model.with_codes(training.select("uri", "country", "exported_at", *model.features), prefix="_f_")
    return score_with_linear_models(coded, model.features, models, ["uri", "country", "exported_at"], "_f_")


def new_release_score_by_week(spark: SparkSession, root: str) -> DataFrame:
    """What the feed is expected to chart: per chart week (starting Monday) and coarse
    genre, distinct events, their mean probability and the share predicted to reach the
    Top 50 by the deployed logistic model (the run with the smallest run_id)."""
    model = CategoryFeaturizer(label=LABEL).fit(read_table(spark, root, TRAINING, spread=True))
    models = logged_linear_models(read_table(spark, root, "model_weights"), ["logistic"])
    week = F.date_trunc("week", F.col("chart_date")).cast("date")
    events = distinct_events(spark, root).select(week.alias("week_start"), *model.features)
    coded = model.with_codes(events, prefix="_f_")
    scored = score_with_linear_models(coded, model.features, models, ["week_start", "genre_new"], "_f_")
    return scored.groupBy("week_start", "genre_new").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("probability").alias("mean_probability"),
        F.avg("prediction").alias("top50_share"),
    )


def new_release_watchlist(spark: SparkSession, root: str, size: int = 50, run_id: int | None = None) -> DataFrame:
    """The tracks of the feed most likely to reach each market's Top 50, according to a logged
    logistic model (by default the one with the smallest run_id); written as a table.

    A track enters a market with its best event there."""
    weights = read_table(spark, root, "model_weights")
    models = logged_linear_models(weights if run_id is None else weights.where(F.col("run_id") == run_id), ["logistic"])
    model = CategoryFeaturizer(label=LABEL).fit(read_table(spark, root, TRAINING, spread=True))
    events = distinct_events(spark, root).select("event_id", *model.features)
    coded = model.with_codes(events, prefix="_f_")
    shown = ["event_id", "uri", "title", "artist", "country"]
    scored = score_with_linear_models(coded, model.features, models, shown, "_f_").withColumn("market", F.lower("country"))
    entry = F.struct("event_id", "title", "artist", "margin", "probability")
    tracks = scored.groupBy("market", "uri").agg(F.max_by(entry, F.struct(F.col("margin"), -F.col("event_id"))).alias("_e"))
    ranked = top_rows(tracks.select("market", "uri", "_e.*"), ["market"], [F.desc("margin"), F.asc("uri")], size, ["uri"])
    out = run_dir(spark, "new_release_watchlist")
    ranked.select("market", "rank", "event_id", "uri", "title", "artist", "margin", "probability").write.parquet(out)
    return spark.read.parquet(out)


def new_release_score_reasons(spark: SparkSession, root: str, top: int = 3, run_id: int | None = None) -> DataFrame:
    """Why a logged logistic model (by default the one with the smallest run_id) rates an event
    above or below the others: the ``top`` features that move its score most.

    A feature's contribution is its weight times the distance of the event's code from the mean
    code of all events, so an event's contributions add up to its distance from the mean margin."""
    weights = read_table(spark, root, "model_weights")
    logged = logged_linear_models(weights if run_id is None else weights.where(F.col("run_id") == run_id), ["logistic"])[0]
    model = CategoryFeaturizer(label=LABEL).fit(read_table(spark, root, TRAINING, spread=True))
    coded = model.with_codes(distinct_events(spark, root).select("event_id", *model.features), prefix="_f_")
    # Read twice: for the means and for the contributions.
    path = run_dir(spark, "coded_events")
    coded.write.parquet(path)
    coded = spark.read.parquet(path)
    means = coded.agg(*[F.avg(f"_f_{i}") for i in range(len(model.features))]).first()
    parts = []
    for i, feature in enumerate(model.features):
        moved = F.lit(logged.weights.get(feature, 0.0)) * (F.col(f"_f_{i}") - F.lit(means[i]))
        parts.append(F.struct(
            (-F.abs(moved)).alias("size"), F.lit(i).alias("position"), F.lit(feature).alias("feature"),
            F.col(feature).alias("value"), moved.alias("contribution"),
        ))
    reasons = coded.select("event_id", F.posexplode(F.slice(F.array_sort(F.array(*parts)), 1, top)).alias("_at", "_r"))
    return reasons.select("event_id", (F.col("_at") + 1).alias("rank"), "_r.feature", "_r.value", "_r.contribution")


# The string columns shared by the training table and the feed, in table order.
SHARED_COLUMNS_SQL_LIST = (
    "uri, title, artist, album, country, genre, genre_new, album_single, cluster, lda_topic, "
    "explicit, celebrate, mode, \"key\", time_signature, artist_followers, track_number, "
    "tracks_in_album, days_since_release, duration_ms, danceability, energy, loudness, "
    "speechiness, acoustics, instrumentalness, liveliness, valence, tempo, release_date"
)

UNSEEN_VALUE_RATE_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) * FROM new_releases),
seen AS (SELECT DISTINCT feature, value
         FROM (UNPIVOT (SELECT {SHARED_COLUMNS_SQL_LIST} FROM track_markets)
               ON {SHARED_COLUMNS_SQL_LIST} INTO NAME feature VALUE value)),
w AS (SELECT event_id, {SHARED_COLUMNS_SQL_LIST} FROM e),
l AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (value FOR feature IN ({SHARED_COLUMNS_SQL_LIST})))
SELECT l.feature, count(*) AS events, count(*) FILTER (WHERE l.value IS NULL) AS nulls,
       count(*) FILTER (WHERE l.value IS NOT NULL AND s.value IS NULL) AS unseen,
       count(*) FILTER (WHERE s.value IS NULL) / count(*) AS rate
FROM l LEFT JOIN seen s ON s.feature = l.feature AND s.value = l.value
GROUP BY l.feature
"""

VOCABULARY_REFIT_UNION_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) * FROM new_releases),
l AS (SELECT feature, value, 0 AS is_new
      FROM (UNPIVOT (SELECT {SHARED_COLUMNS_SQL_LIST} FROM track_markets)
            ON {SHARED_COLUMNS_SQL_LIST} INTO NAME feature VALUE value)
      UNION ALL
      SELECT feature, value, 1
      FROM (UNPIVOT (SELECT {SHARED_COLUMNS_SQL_LIST} FROM e)
            ON {SHARED_COLUMNS_SQL_LIST} INTO NAME feature VALUE value)),
n AS (SELECT feature, value, count(*) AS n, sum(is_new) AS new_n FROM l GROUP BY ALL)
SELECT feature, value, n, new_n, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS code
FROM n
"""

SCORE_ROWS_SQL = f"""
WITH tm AS (SELECT row_number() OVER () AS rid, * FROM track_markets),
n AS (SELECT feature, value, count(*) AS n
      FROM (UNPIVOT (SELECT {SHARED_COLUMNS_SQL_LIST} FROM track_markets)
            ON {SHARED_COLUMNS_SQL_LIST} INTO NAME feature VALUE value)
      GROUP BY ALL),
v AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS code FROM n),
k AS (SELECT feature, count(*) AS k FROM v GROUP BY feature),
w AS (SELECT rid, {SHARED_COLUMNS_SQL_LIST} FROM tm),
l AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (value FOR feature IN ({SHARED_COLUMNS_SQL_LIST}))),
c AS (SELECT l.rid, l.feature, coalesce(v.code, k.k) AS code
      FROM l LEFT JOIN v ON v.feature = l.feature AND v.value = l.value JOIN k ON k.feature = l.feature),
m AS (SELECT DISTINCT ON (run_id, position) * FROM model_weights
      WHERE run_id IN (SELECT min(run_id) FROM model_weights WHERE family IN ('logistic', 'svm') GROUP BY family)),
s AS (SELECT m.run_id, any_value(m.family) AS family, c.rid,
             any_value(m.intercept) + sum(m.weight * c.code) AS margin
      FROM c JOIN m ON m.feature = c.feature GROUP BY m.run_id, c.rid)
SELECT s.run_id, tm.uri, tm.country, tm.exported_at, s.margin,
       CASE WHEN s.family = 'logistic' THEN 1 / (1 + exp(-s.margin)) END AS probability,
       CASE WHEN s.margin > 0 THEN 1.0 ELSE 0.0 END AS prediction
FROM s JOIN tm ON tm.rid = s.rid
"""

NEW_RELEASE_DRIFT_BY_WEEK_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) * FROM new_releases),
seen AS (SELECT DISTINCT feature, value
         FROM (UNPIVOT (SELECT {SHARED_COLUMNS_SQL_LIST} FROM track_markets)
               ON {SHARED_COLUMNS_SQL_LIST} INTO NAME feature VALUE value)),
w AS (SELECT CAST(date_trunc('week', chart_date) AS DATE) AS week, {SHARED_COLUMNS_SQL_LIST} FROM e),
l AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (value FOR feature IN ({SHARED_COLUMNS_SQL_LIST})))
SELECT l.week, l.feature, count(*) AS events, count(*) FILTER (WHERE s.value IS NULL) AS unseen,
       count(*) FILTER (WHERE s.value IS NULL) / count(*) AS rate
FROM l LEFT JOIN seen s ON s.feature = l.feature AND s.value = l.value
GROUP BY l.week, l.feature
"""

NEW_RELEASE_SCORE_BY_WEEK_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) * FROM new_releases),
n AS (SELECT feature, value, count(*) AS n
      FROM (UNPIVOT (SELECT {SHARED_COLUMNS_SQL_LIST} FROM track_markets)
            ON {SHARED_COLUMNS_SQL_LIST} INTO NAME feature VALUE value)
      GROUP BY ALL),
v AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS code FROM n),
k AS (SELECT feature, count(*) AS k FROM v GROUP BY feature),
w AS (SELECT event_id, {SHARED_COLUMNS_SQL_LIST} FROM e),
l AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (value FOR feature IN ({SHARED_COLUMNS_SQL_LIST}))),
m AS (SELECT DISTINCT ON (position) * FROM model_weights
      WHERE run_id = (SELECT min(run_id) FROM model_weights WHERE family = 'logistic')),
s AS (SELECT l.event_id, any_value(m.intercept) + sum(m.weight * coalesce(v.code, k.k)) AS margin
      FROM l LEFT JOIN v ON v.feature = l.feature AND v.value = l.value
      JOIN k ON k.feature = l.feature JOIN m ON m.feature = l.feature
      GROUP BY l.event_id)
SELECT CAST(date_trunc('week', e.chart_date) AS DATE) AS week_start, e.genre_new, count(*) AS events,
       avg(1 / (1 + exp(-s.margin))) AS mean_probability,
       avg(CASE WHEN s.margin > 0 THEN 1.0 ELSE 0.0 END) AS top50_share
FROM e JOIN s ON s.event_id = e.event_id
GROUP BY ALL
"""

NEW_RELEASE_WATCHLIST_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) * FROM new_releases),
n AS (SELECT feature, value, count(*) AS n
      FROM (UNPIVOT (SELECT {SHARED_COLUMNS_SQL_LIST} FROM track_markets)
            ON {SHARED_COLUMNS_SQL_LIST} INTO NAME feature VALUE value)
      GROUP BY ALL),
v AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS code FROM n),
k AS (SELECT feature, count(*) AS k FROM v GROUP BY feature),
w AS (SELECT event_id, {SHARED_COLUMNS_SQL_LIST} FROM e),
l AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (value FOR feature IN ({SHARED_COLUMNS_SQL_LIST}))),
m AS (SELECT DISTINCT ON (position) * FROM model_weights
      WHERE run_id = (SELECT min(run_id) FROM model_weights WHERE family = 'logistic')),
s AS (SELECT l.event_id, any_value(m.intercept) + sum(m.weight * coalesce(v.code, k.k)) AS margin
      FROM l LEFT JOIN v ON v.feature = l.feature AND v.value = l.value
      JOIN k ON k.feature = l.feature JOIN m ON m.feature = l.feature
      GROUP BY l.event_id),
t AS (SELECT DISTINCT ON (lower(country), uri) lower(country) AS market, event_id, uri, title, artist, margin
      FROM e JOIN s USING (event_id) ORDER BY lower(country), uri, margin DESC, event_id)
SELECT market, CAST(row_number() OVER (PARTITION BY market ORDER BY margin DESC, uri) AS INTEGER) AS rank,
       event_id, uri, title, artist, margin, 1 / (1 + exp(-margin)) AS probability
FROM t QUALIFY rank <= 50
"""

NEW_RELEASE_SCORE_REASONS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) * FROM new_releases),
n AS (SELECT feature, value, count(*) AS n
      FROM (UNPIVOT (SELECT {SHARED_COLUMNS_SQL_LIST} FROM track_markets)
            ON {SHARED_COLUMNS_SQL_LIST} INTO NAME feature VALUE value)
      GROUP BY ALL),
v AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS code FROM n),
k AS (SELECT feature, count(*) AS k FROM v GROUP BY feature),
w AS (SELECT event_id, {SHARED_COLUMNS_SQL_LIST} FROM e),
l AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (value FOR feature IN ({SHARED_COLUMNS_SQL_LIST}))),
m AS (SELECT DISTINCT ON (position) * FROM model_weights
      WHERE run_id = (SELECT min(run_id) FROM model_weights WHERE family = 'logistic')),
c AS (SELECT l.event_id, l.feature, l.value, m.position, m.weight, coalesce(v.code, k.k) AS code
      FROM l LEFT JOIN v ON v.feature = l.feature AND v.value = l.value
      JOIN k ON k.feature = l.feature JOIN m ON m.feature = l.feature),
d AS (SELECT *, weight * (code - avg(code) OVER (PARTITION BY feature)) AS contribution FROM c)
SELECT event_id, CAST(row_number() OVER (PARTITION BY event_id ORDER BY abs(contribution) DESC, position) AS INTEGER) AS rank,
       feature, value, contribution
FROM d QUALIFY rank <= 3
"""
