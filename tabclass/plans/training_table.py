"""Jobs over the training table (``track_markets``): profiles, vocabularies,
folds, label hygiene and current rows per track and market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass.functions import metrics as M
from tabclass.functions import typed_text as X
from tabclass.functions.folds import fold_of
from tabclass.operators.dedup import label_quarantine, latest_per_key
from tabclass.operators.encoding import CategoryFeaturizer
from tabclass.operators.vocabulary import (
    column_table,
    fit_vocabulary,
    long_values,
    string_columns,
    value_counts,
)
from tabclass.session import run_dir
from tabclass.sources.tables import read_table

TABLE = "track_markets"
LABEL = "top50_dummy"
KEY = ("uri", "country")
FOLD_SEED = 123
FOLDS = 3


def training_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE, spread=True)


def select_string_columns(spark: SparkSession, root: str) -> DataFrame:
    """The columns a classifier encodes: string columns in schema order (schema only)."""
    df = training_table(spark, root)
    return column_table(df, string_columns(df)).select(
        "position", F.col("feature").alias("column_name")
    )


def string_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, distinct values, blank values and longest value of every string column,
    from one count per (column, value)."""
    df = training_table(spark, root)
    cols = string_columns(df)
    counts = value_counts(df, cols, keep_nulls=True)
    v = F.col("value")
    profile = counts.groupBy("feature").agg(
        F.sum(F.when(v.isNotNull(), F.col("n")).otherwise(0)).alias("non_null"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count(v).alias("distinct_values"),
        F.sum(F.when(v.rlike(r"^\s*$"), F.col("n")).otherwise(0)).alias("blank"),
        F.max(F.length(v)).alias("max_chars"),
    )
    names = F.broadcast(column_table(df, cols))
    return names.join(profile, "feature", "left").select(
        "position",
        F.col("feature").alias("column_name"),
        F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        F.coalesce("blank", F.lit(0)).cast("long").alias("blank"),
        F.col("max_chars").cast("int").alias("max_chars"),
    )


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The frequency-ranked vocabulary of every string column over all rows."""
    df = training_table(spark, root)
    return fit_vocabulary(df, string_columns(df)).select("feature", "value", "n", "code")


def vocabulary_sizes_report(spark: SparkSession, root: str) -> DataFrame:
    """Size K, most frequent value, singletons and unseen code of each vocabulary."""
    df = training_table(spark, root)
    cols = string_columns(df)
    vocab = fit_vocabulary(df, cols)
    stats = vocab.groupBy("feature").agg(
        F.count(F.lit(1)).alias("k"),
        F.max_by("value", F.when(F.col("code") == 0, F.lit(1)).otherwise(F.lit(0))).alias("_top"),
        F.max(F.when(F.col("code") == 0, F.col("n"))).alias("top_n"),
        F.count_if(F.col("n") == 1).alias("singletons"),
    )
    names = F.broadcast(column_table(df, cols))
    return names.join(stats, "feature", "left").select(
        "feature",
        F.coalesce("k", F.lit(0)).cast("long").alias("k"),
        F.when(F.col("k") > 0, F.col("_top")).alias("top_value"),
        F.col("top_n").cast("long").alias("top_n"),
        F.coalesce("singletons", F.lit(0)).cast("long").alias("singletons"),
        F.coalesce("k", F.lit(0)).cast("long").alias("unseen_code"),
    )


def vocabulary_top_values(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` most frequent values of each string column with code, count and share."""
    df = training_table(spark, root)
    vocab = fit_vocabulary(df, string_columns(df))
    totals = vocab.groupBy("feature").agg(F.sum("n").alias("_non_null"))
    return vocab.where(F.col("code") < top).join(totals, "feature").select(
        "feature", "code", "value", "n", (F.col("n") / F.col("_non_null")).alias("share")
    )


def approx_vocabulary_sizes(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per string column from HyperLogLog sketches
    (2^lg_k buckets: about 0.8% standard error at 14), one compact sketch per column
    merged across tasks in a single global aggregation."""
    df = training_table(spark, root)
    cols = string_columns(df)
    est = df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).alias(f"_{i}") for i, c in enumerate(cols)]
    )
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_{i}").alias("approx_k")) for i, c in enumerate(cols)])
    )
    return est.select(pairs.alias("_p")).select("_p.feature", F.col("_p.approx_k").cast("long").alias("approx_k"))


def approx_top_values(spark: SparkSession, root: str, top: int = 10, tracked: int = 20000) -> DataFrame:
    """Estimated ten most frequent values per string column with estimated counts,
    from bounded-size frequent-item sketches merged across tasks.  The sketches count
    nulls as well, so one more item is asked for than is returned."""
    df = training_table(spark, root)
    cols = string_columns(df)
    est = df.agg(
        *[F.expr(f"slice(filter(approx_top_k(`{c}`, {top + 1}, {tracked}), x -> x.item is not null), 1, {top})").alias(f"_{i}") for i, c in enumerate(cols)]
    )
    per_col = F.explode(
        F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_{i}").alias("items")) for i, c in enumerate(cols)])
    )
    items = est.select(per_col.alias("_p")).select("_p.feature", F.explode("_p.items").alias("_i"))
    return items.select("feature", F.col("_i.item").alias("value"), F.col("_i.count").cast("long").alias("est_n"))


def feature_label_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positives and positive share of every (string column, value) over the
    training rows: which categories carry the label signal before any fitting."""
    kept, _ = label_quarantine(training_table(spark, root), LABEL)
    cols = string_columns(kept)
    values = long_values(kept, cols, [LABEL]).where(F.col("value").isNotNull())
    return values.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("positives")
    ).withColumn("positive_share", F.col("positives") / F.col("rows"))


def market_label_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per market and month of ``first_seen``: labeled rows, positives, positive share
    and its change from the month before (null if the market has no rows in it), to see
    whether Top 50 rates shift over the charting period.  Markets are lower-cased.

    One hash aggregation (combined map-side, so a market holding a large share of
    rows costs one partial row per task); the window runs over the aggregated
    (market, month) rows only.
    """
    kept, _ = label_quarantine(training_table(spark, root), LABEL)
    monthly = kept.groupBy(
        F.lower("country").alias("market"), F.trunc("first_seen", "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("positives"))
    share = F.col("positives") / F.col("rows")
    month = F.col("month")
    previous = Window.partitionBy("market").orderBy(month.asc_nulls_last())
    adjacent = F.lag(month).over(previous) == F.add_months(month, -1)
    change = F.when(adjacent, share - F.lag(share).over(previous))
    return monthly.select(
        "market", "month", "rows", "positives", share.alias("positive_share"),
        change.alias("share_change"),
    )


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share of every label value, missing label included.

    One pass: the total is summed over the aggregated rows (one per label value),
    not counted from the table a second time.
    """
    df = training_table(spark, root)
    counts = df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(LABEL, "rows", (F.col("rows") / total).alias("share"))


def training_label_validation(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Quarantine rows with a missing label or one other than 0/1, written apart from
    the training rows; returns the quarantined rows."""
    df = training_table(spark, root)
    kept, rejected = label_quarantine(df, LABEL)
    out = output or run_dir(spark, "training_label_validation")
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    kept.write.mode("overwrite").parquet(f"{out}/training_rows")
    return spark.read.parquet(f"{out}/quarantine").select(
        "uri", "country", "exported_at", LABEL, "reason"
    )


def kfold_assign(spark: SparkSession, root: str) -> DataFrame:
    """Fold of every distinct (uri, country) key: md5 of the key with seed 123, mod 3."""
    keys = training_table(spark, root).select(*KEY).distinct()
    return keys.select(*KEY, fold_of(KEY, FOLD_SEED, FOLDS).alias("fold"))


def kfold_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positives and positive share per fold of the training rows."""
    kept, _ = label_quarantine(training_table(spark, root), LABEL)
    return (
        kept.groupBy(fold_of(KEY, FOLD_SEED, FOLDS).alias("fold"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("positives"))
        .select("fold", "rows", "positives", (F.col("positives") / F.col("rows")).alias("positive_share"))
    )


# Which re-exported row of a key is current: latest export, then most streams,
# then highest popularity and label (a missing value ranks lowest).
CURRENT_ROW_PREFERENCE = ("exported_at", "streams", "popularity", LABEL)


def latest_track_markets(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One current row per (uri, country): latest export, then most streams, then
    highest popularity and label (missing lowest); written as a table."""
    df = training_table(spark, root).select(
        *KEY, "exported_at", "streams", "popularity", LABEL
    )
    merged = latest_per_key(df, KEY, [F.col(c) for c in CURRENT_ROW_PREFERENCE], copies="copies")
    out = output or run_dir(spark, "latest_track_markets")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# How each text column of the typed table is read; release_year comes from release_date.
TYPED_COLUMNS = {
    "explicit": X.flag,
    "release_year": X.year_of,
    **dict.fromkeys(["artist_followers", "track_number", "tracks_in_album", "days_since_release", "duration_ms"], X.whole_number),
    **dict.fromkeys(
        ["danceability", "energy", "loudness", "speechiness", "acoustics", "instrumentalness", "liveliness", "valence", "tempo"],
        X.decimal_number,
    ),
}


def typed_track_markets(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The training table with its numbers, flags and dates, delivered as text, in typed columns.

    Writes ``typed``, every row with all other columns as read, and ``unreadable``, one row
    for each text that is neither missing nor readable."""
    df = training_table(spark, root)
    out = output or run_dir(spark, "typed_track_markets")
    source = {name: "release_date" if name == "release_year" else name for name in TYPED_COLUMNS}
    typed = {name: read(F.col(source[name])) for name, read in TYPED_COLUMNS.items()}
    df.withColumns(typed).write.parquet(f"{out}/typed")
    texts = F.array(*[
        F.when(~X.is_missing(F.col(source[name])) & value.isNull(), F.struct(F.lit(source[name]).alias("column_name"), F.col(source[name]).alias("text")))
        for name, value in typed.items()
    ])
    bad = df.select("uri", "country", F.explode(F.filter(texts, lambda t: t.isNotNull())).alias("_t"))
    bad.select("uri", "country", "_t.*").write.parquet(f"{out}/unreadable")
    return spark.read.parquet(f"{out}/typed").select("uri", "country", "exported_at", LABEL, *TYPED_COLUMNS)


def majority_baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The four metrics of always predicting the majority class of the training rows."""
    kept, _ = label_quarantine(training_table(spark, root), LABEL)
    counts = kept.agg(
        F.count_if(F.col(LABEL) == 0).alias("n0"), F.count_if(F.col(LABEL) == 1).alias("n1")
    )
    m = F.when(F.col("n1") > F.col("n0"), F.lit(1)).otherwise(F.lit(0))
    n0, n1 = F.col("n0"), F.col("n1")
    zero = F.lit(0).cast("long")
    tn = F.when(m == 0, n0).otherwise(zero)
    fp = F.when(m == 1, n0).otherwise(zero)
    fn = F.when(m == 0, n1).otherwise(zero)
    tp = F.when(m == 1, n1).otherwise(zero)
    return counts.select(
        m.cast("int").alias("majority_label"),
        (n0 + n1).alias("rows"),
        M.accuracy(tn, fp, fn, tp).alias("accuracy"),
        M.weighted_f1(tn, fp, fn, tp).alias("weighted_f1"),
        M.weighted_precision(tn, fp, fn, tp).alias("weighted_precision"),
        M.weighted_recall(tn, fp, fn, tp).alias("weighted_recall"),
    )


def auto_featurize(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Pick string columns, fit their vocabularies, encode and assemble in one call,
    keeping every input row; the fitted featurizer is saved for later scoring."""
    df = training_table(spark, root)
    model = CategoryFeaturizer(label=LABEL).fit(df)
    model.save(output or run_dir(spark, "auto_featurize"))
    return model.feature_array(df, ["uri", "country", "exported_at", LABEL])


def featurize_with_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Category codes followed by popularity, streams, days_in_chart and top10_dummy."""
    df = training_table(spark, root)
    model = CategoryFeaturizer(
        label=LABEL, numeric_cols=["popularity", "streams", "days_in_chart", "top10_dummy"]
    ).fit(df)
    return model.feature_array(df, ["uri", "country", LABEL])


def featurize_excluding_columns(spark: SparkSession, root: str, exclude=("uri", "title")) -> DataFrame:
    """Category codes of the string columns other than the excluded identifiers."""
    df = training_table(spark, root)
    model = CategoryFeaturizer(label=LABEL, exclude=exclude).fit(df)
    return model.feature_array(df, ["uri", "country", LABEL])


# The string columns of the training table, in table order.
STRING_COLUMNS_SQL_LIST = (
    "uri, title, artist, album, country, genre, genre_new, album_single, cluster, lda_topic, "
    "explicit, celebrate, mode, \"key\", time_signature, artist_followers, track_number, "
    "tracks_in_album, days_since_release, duration_ms, danceability, energy, loudness, "
    "speechiness, acoustics, instrumentalness, liveliness, valence, tempo, release_date"
)

VALUE_COUNTS_SQL = f"""
SELECT feature, value, count(*) AS n
FROM (UNPIVOT (SELECT {STRING_COLUMNS_SQL_LIST} FROM track_markets)
      ON {STRING_COLUMNS_SQL_LIST} INTO NAME feature VALUE value)
GROUP BY ALL
"""

CATEGORY_VOCABULARY_SQL = f"""
SELECT feature, value, n, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS code
FROM ({VALUE_COUNTS_SQL})
"""

VOCABULARY_SIZES_SQL = f"""
WITH v AS ({CATEGORY_VOCABULARY_SQL})
SELECT feature, count(*) AS k, max(value) FILTER (WHERE code = 0) AS top_value,
       max(n) FILTER (WHERE code = 0) AS top_n, count(*) FILTER (WHERE n = 1) AS singletons,
       count(*) AS unseen_code
FROM v GROUP BY feature
"""

VOCABULARY_TOP_VALUES_SQL = f"""
WITH v AS ({CATEGORY_VOCABULARY_SQL})
SELECT feature, code, value, n, n / sum(n) OVER (PARTITION BY feature) AS share
FROM v QUALIFY code < 10
"""

LABEL_BALANCE_SQL = """
SELECT top50_dummy, count(*) AS rows, count(*) / (SELECT count(*) FROM track_markets) AS share
FROM track_markets GROUP BY ALL
"""

KFOLD_ASSIGN_SQL = """
SELECT uri, country,
       CAST(CAST(('0x' || substr(md5('123:' || uri || '|' || country), 1, 8)) AS UBIGINT) % 3 AS INTEGER) AS fold
FROM (SELECT DISTINCT uri, country FROM track_markets)
"""

KFOLD_SIZES_SQL = """
SELECT CAST(CAST(('0x' || substr(md5('123:' || uri || '|' || country), 1, 8)) AS UBIGINT) % 3 AS INTEGER) AS fold,
       count(*) AS rows, count(*) FILTER (WHERE top50_dummy = 1) AS positives,
       count(*) FILTER (WHERE top50_dummy = 1) / count(*) AS positive_share
FROM track_markets WHERE top50_dummy IN (0, 1) GROUP BY ALL
"""

TRAINING_LABEL_VALIDATION_SQL = """
SELECT uri, country, exported_at, top50_dummy,
       CASE WHEN top50_dummy IS NULL THEN 'null_label' ELSE 'bad_label' END AS reason
FROM track_markets WHERE top50_dummy IS NULL OR top50_dummy NOT IN (0, 1)
"""

LATEST_TRACK_MARKETS_SQL = """
SELECT uri, country, exported_at, streams, popularity, top50_dummy, copies
FROM (SELECT *, count(*) OVER (PARTITION BY uri, country) AS copies,
             row_number() OVER (PARTITION BY uri, country
                                ORDER BY exported_at DESC, streams DESC NULLS LAST,
                                         popularity DESC NULLS LAST, top50_dummy DESC NULLS LAST) AS rn
      FROM track_markets)
WHERE rn = 1
"""

MAJORITY_BASELINE_METRICS_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE top50_dummy = 0) AS n0, count(*) FILTER (WHERE top50_dummy = 1) AS n1
           FROM track_markets),
p AS (SELECT CASE WHEN n1 > n0 THEN 1 ELSE 0 END AS m, n0 + n1 AS rows, greatest(n0, n1) / (n0 + n1) AS p FROM c)
SELECT CAST(m AS INTEGER) AS majority_label, rows, p AS accuracy, 2 * p * p / (1 + p) AS weighted_f1,
       p * p AS weighted_precision, p AS weighted_recall
FROM p
"""

FEATURE_LABEL_RATES_SQL = f"""
SELECT feature, value, count(*) AS rows, count(*) FILTER (WHERE top50_dummy = 1) AS positives,
       count(*) FILTER (WHERE top50_dummy = 1) / count(*) AS positive_share
FROM (UNPIVOT (SELECT top50_dummy, {STRING_COLUMNS_SQL_LIST} FROM track_markets WHERE top50_dummy IN (0, 1))
      ON {STRING_COLUMNS_SQL_LIST} INTO NAME feature VALUE value)
GROUP BY feature, value
"""

MARKET_LABEL_DRIFT_SQL = """
WITH monthly AS (
    SELECT lower(country) AS market, CAST(date_trunc('month', first_seen) AS DATE) AS month,
           count(*) AS rows, count(*) FILTER (WHERE top50_dummy = 1) AS positives,
           count(*) FILTER (WHERE top50_dummy = 1) / count(*) AS positive_share
    FROM track_markets WHERE top50_dummy IN (0, 1)
    GROUP BY ALL
)
SELECT m.market, m.month, m.rows, m.positives, m.positive_share,
       m.positive_share - p.positive_share AS share_change
FROM monthly m LEFT JOIN monthly p
  ON p.market IS NOT DISTINCT FROM m.market AND p.month = m.month - INTERVAL 1 MONTH
"""
