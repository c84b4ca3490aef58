import pytest
from pyspark.sql import functions as F

from tabclass.plans import new_releases as N
from tabclass.plans import training_table as T
from tests.compare import assert_same, duck

EXACT = [
    (T.category_vocabulary, T.CATEGORY_VOCABULARY_SQL),
    (T.vocabulary_sizes_report, T.VOCABULARY_SIZES_SQL),
    (T.vocabulary_top_values, T.VOCABULARY_TOP_VALUES_SQL),
    (T.label_balance, T.LABEL_BALANCE_SQL),
    (T.kfold_assign, T.KFOLD_ASSIGN_SQL),
    (T.kfold_sizes, T.KFOLD_SIZES_SQL),
    (T.training_label_validation, T.TRAINING_LABEL_VALIDATION_SQL),
    (T.latest_track_markets, T.LATEST_TRACK_MARKETS_SQL),
    (T.majority_baseline_metrics, T.MAJORITY_BASELINE_METRICS_SQL),
    (T.feature_label_rates, T.FEATURE_LABEL_RATES_SQL),
    (T.market_label_drift, T.MARKET_LABEL_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, where, job, sql):
    root = request.getfixturevalue(where)
    assert_same(job(spark, root), root, sql)


def test_select_string_columns(spark, sf0001):
    rows = T.select_string_columns(spark, sf0001).orderBy("position").collect()
    assert len(rows) == 30
    assert rows[0]["column_name"] == "uri" and rows[-1]["column_name"] == "release_date"


def test_string_column_profile_laws(spark, odd):
    prof = T.string_column_profile(spark, odd).toPandas()
    n = spark.read.parquet(f"{odd}/track_markets.parquet").count()
    assert ((prof["non_null"] + prof["nulls"]) == n).all()
    vocab = T.category_vocabulary(spark, odd).groupBy("feature").count().toPandas()
    sizes = dict(zip(vocab["feature"], vocab["count"]))
    for _, r in prof.iterrows():
        assert r["distinct_values"] == sizes.get(r["column_name"], 0)


def test_approx_vocabulary_sizes_within_five_percent(spark, sf001):
    est = {r["feature"]: r["approx_k"] for r in T.approx_vocabulary_sizes(spark, sf001).collect()}
    exact = {r["feature"]: r["k"] for r in T.vocabulary_sizes_report(spark, sf001).collect()}
    assert set(est) == set(exact)
    for f, k in exact.items():
        assert abs(est[f] - k) <= 0.05 * k


def test_approx_top_values_error_bound(spark, sf001):
    est = T.approx_top_values(spark, sf001).toPandas()
    vocab = T.category_vocabulary(spark, sf001).toPandas()
    for feature, grp in vocab.groupby("feature"):
        total = grp["n"].sum()
        got = est[est["feature"] == feature]
        assert len(got) <= 10
        truth = dict(zip(grp["value"], grp["n"]))
        for _, r in got.iterrows():
            assert abs(r["est_n"] - truth[r["value"]]) <= total / 1000
        tenth = sorted(grp["n"], reverse=True)[min(9, len(grp) - 1)]
        must = set(grp[grp["n"] > tenth + total / 500]["value"])
        assert must <= set(got["value"])


def test_category_encode_matches_vocabulary(spark, odd):
    enc = N.category_encode(spark, odd)
    vocab = T.category_vocabulary(spark, odd).withColumnRenamed("code", "vocab_code")
    sizes = vocab.groupBy("feature").agg(F.count("*").alias("k"))
    joined = enc.join(vocab, ["feature", "value"], "left").join(sizes, "feature")
    expected = F.coalesce(F.col("vocab_code").cast("double"), F.col("k").cast("double"))
    assert joined.where(F.col("code") != expected).count() == 0
    events = spark.read.parquet(f"{odd}/new_releases.parquet").select("event_id").distinct().count()
    assert enc.count() == events * 30


def test_assemble_features_agrees_with_long_codes(spark, odd):
    arr = N.assemble_features(spark, odd)
    long = N.category_encode(spark, odd)
    cols = T.select_string_columns(spark, odd)
    exploded = arr.select("event_id", F.posexplode("features").alias("position", "code"))
    named = exploded.join(cols, "position").select("event_id", F.col("column_name").alias("feature"), "code")
    diff = named.join(long.select("event_id", "feature", F.col("code").alias("c2")), ["event_id", "feature"], "full")
    assert diff.where(~F.col("code").eqNullSafe(F.col("c2"))).count() == 0


def test_auto_featurize_keeps_rows(spark, odd):
    out = T.auto_featurize(spark, odd)
    assert out.count() == spark.read.parquet(f"{odd}/track_markets.parquet").count()
    assert out.where(F.size("features") != 30).count() == 0


def test_featurize_options(spark, odd):
    tm = spark.read.parquet(f"{odd}/track_markets.parquet")
    num = T.featurize_with_numeric(spark, odd)
    expect = tm.dropna(subset=["popularity", "streams", "days_in_chart", "top10_dummy"]).count()
    assert num.count() == expect
    assert num.where(F.size("features") != 34).count() == 0
    ex = T.featurize_excluding_columns(spark, odd)
    assert ex.count() == tm.count() and ex.where(F.size("features") != 28).count() == 0


def test_unseen_value_rate(spark, odd):
    got = N.unseen_value_rate(spark, odd).toPandas()
    want = duck(odd, N.UNSEEN_VALUE_RATE_SQL)
    m = got.merge(want, on="feature", suffixes=("", "_w"))
    assert len(m) == 30
    for c in ("events", "nulls", "unseen"):
        assert (m[c] == m[c + "_w"]).all()


def test_vocabulary_refit_union(spark, odd):
    assert_same(N.vocabulary_refit_union(spark, odd), odd, N.VOCABULARY_REFIT_UNION_SQL)


def test_score_rows(spark, odd):
    assert_same(N.score_rows(spark, odd), odd, N.SCORE_ROWS_SQL, tol=1e-9)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_new_release_drift_by_week(spark, request, where):
    root = request.getfixturevalue(where)
    assert_same(N.new_release_drift_by_week(spark, root), root, N.NEW_RELEASE_DRIFT_BY_WEEK_SQL)


@pytest.mark.parametrize("where", ["sf0001", "odd"])
def test_new_release_score_by_week(spark, request, where):
    root = request.getfixturevalue(where)
    assert_same(N.new_release_score_by_week(spark, root), root, N.NEW_RELEASE_SCORE_BY_WEEK_SQL)


def test_top_values_are_complete_beside_nulls(spark, tmp_path):
    rows = [(f"v{i}",) for i in range(10)] + [(None,)] * 5
    spark.createDataFrame(rows, "country string").write.parquet(str(tmp_path / "track_markets.parquet"))
    found = T.approx_top_values(spark, str(tmp_path)).where("feature = 'country'").collect()
    assert {r["value"] for r in found} == {f"v{i}" for i in range(10)}


@pytest.mark.parametrize("where", ["sf0001", "odd"])
def test_new_release_watchlist(spark, request, where):
    root = request.getfixturevalue(where)
    assert_same(N.new_release_watchlist(spark, root), root, N.NEW_RELEASE_WATCHLIST_SQL)


def test_typed_track_markets(spark, sf0001, tmp_path):
    # Made-up texts, each with what it must be read as; a third entry says it must be reported.
    whole = [("12", 12), (" -7 ", -7), ("1,234,567", 1234567), ("1234,567", None, 1), ("12,34", None, 1), ("1.0", None, 1),
             ("9223372036854775808", None, 1), ("", None), ("  ", None), ("n-a", None), (None, None), ("5\n", None, 1), ("\u0665", None, 1)]
    decimal = [("0,52", 0.52), ("-8.25", -8.25), ("3", 3.0), (".5", None, 1), ("1,2,3", None, 1), ("1e3", None, 1), ("NaN", None, 1), ("n-a", None),
               (" 7,5 ", 7.5), (None, None), ("-", None, 1), ("0.0", 0.0), ("1.", None, 1)]
    flags = [("True", True), ("false", False), ("TRUE ", True), ("yes", None, 1), ("", None)] + [(None, None)] * 8
    years = [("2019", 2019), ("2019-05", 2019), ("2019-05-31", 2019), ("19", None, 1), ("2019-5", None, 1), ("31-05-2019", None, 1)] + [(" 2020 ", 2020)] * 7
    read = {"artist_followers": whole, "tempo": decimal, "explicit": flags, "release_date": years}
    schema = spark.read.parquet(f"{sf0001}/track_markets.parquet").schema
    rows = [tuple(read[c][i][0] if c in read else f"u{i}" if c == "uri" else None for c in schema.names) for i in range(13)]
    spark.createDataFrame([*rows, rows[0]], schema).write.parquet(str(tmp_path / "track_markets.parquet"))
    got = T.typed_track_markets(spark, str(tmp_path), output=str(tmp_path / "out")).toPandas().sort_values("uri", key=lambda u: u.str[1:].astype(int))
    assert len(got) == 14
    got = got.drop_duplicates("uri")
    for column, texts in read.items():
        values = got["release_year" if column == "release_date" else column]
        assert [None if v != v or v is None else v for v in values] == [t[1] for t in texts], column
    bad = spark.read.parquet(str(tmp_path / "out" / "unreadable")).collect()
    assert sorted((r["column_name"], r["text"]) for r in bad) == sorted((c, t[0]) for c, texts in read.items() for t in texts if len(t) > 2)
    written = spark.read.parquet(str(tmp_path / "out" / "typed"))
    assert set(schema.names) | {"release_year"} == set(written.columns)
    assert dict(written.dtypes)["release_date"] == "string" and dict(written.dtypes)["tempo"] == "double"
