"""Golden and property tests of the building blocks on small rows built here."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabclass.functions.folds import fold_of
from tabclass.operators.dedup import latest_per_key
from tabclass.operators.encoding import CategoryFeaturizer
from tabclass.operators.evaluation import binned_auc, confusion_cells, mann_whitney_auc, with_metrics
from tabclass.operators.sequence import dense_row_numbers, running_totals
from tabclass.operators.vocabulary import fit_vocabulary


def test_vocabulary_golden(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "b", "a", "a", "Z", "10", "9", None]], "c string")
    vocab = {r["value"]: r["code"] for r in fit_vocabulary(df, ["c"]).collect()}
    assert vocab == {"a": 0, "b": 1, "10": 2, "9": 3, "Z": 4}
    model = CategoryFeaturizer(input_cols=["c"]).fit(df)
    probe = spark.createDataFrame([("a",), ("Z",), (None,), ("unseen",)], "c string")
    codes = [r["features"][0] for r in model.feature_array(probe, ["c"]).orderBy(F.col("c").asc_nulls_last()).collect()]
    assert sorted(codes) == [0.0, 4.0, 5.0, 5.0]


def test_all_null_column_encodes_to_zero(spark):
    df = spark.createDataFrame([(None, "x"), (None, "y")], "c string, d string")
    model = CategoryFeaturizer(input_cols=["c", "d"]).fit(df)
    assert model.sizes["c"] == 0
    rows = model.feature_array(df, ["d"]).collect()
    assert all(r["features"][0] == 0.0 for r in rows)


def test_metrics_golden(spark):
    counts = spark.createDataFrame([(5, 1, 2, 2), (6, 0, 4, 0)], "tn long, fp long, fn long, tp long")
    rows = with_metrics(counts).orderBy("fp", ascending=False).collect()
    t, z = rows
    assert t["accuracy"] == pytest.approx(0.7)
    assert t["weighted_f1"] == pytest.approx(0.690110, abs=1e-6)
    assert t["weighted_precision"] == pytest.approx(0.695238, abs=1e-6)
    assert t["roc_auc"] == pytest.approx(0.666667, abs=1e-6)
    assert (z["accuracy"], z["weighted_f1"], z["weighted_precision"], z["roc_auc"]) == pytest.approx((0.6, 0.45, 0.36, 0.5))


def test_single_class_predictor_matches_published_summary(spark):
    counts = spark.createDataFrame([(120335, 0, 50298, 0)], "tn long, fp long, fn long, tp long")
    r = with_metrics(counts).first()
    assert r["accuracy"] == pytest.approx(0.7052270076714352, abs=1e-12)
    assert r["weighted_f1"] == pytest.approx(0.5833183853079524, abs=1e-12)
    assert r["weighted_precision"] == pytest.approx(0.4973451323492065, abs=1e-12)
    assert r["weighted_recall"] == pytest.approx(r["accuracy"], abs=1e-15)


def test_confusion_cells_include_zeros(spark):
    counts = spark.createDataFrame([(1, 3, 0, 0, 2)], "run long, tn long, fp long, fn long, tp long")
    cells = {(r["label"], r["prediction"]): r["n"] for r in confusion_cells(counts, ["run"]).collect()}
    assert cells == {(0.0, 0.0): 3, (0.0, 1.0): 0, (1.0, 0.0): 0, (1.0, 1.0): 2}


def test_running_totals_split_a_hot_group(spark):
    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randint(0, 20)}", i, rng.randint(0, 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = running_totals(df, ["g"], [F.col("o").asc()], ["v"], partitions=7)
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("expect", F.sum("v").over(w))
    diff = got.join(want, ["g", "o"]).where(F.col("cum_v") != F.col("expect"))
    assert got.count() == 3000 and diff.count() == 0
    numbered = dense_row_numbers(df, ["g"], [F.col("o").desc()], partitions=5)
    check = numbered.groupBy("g").agg(F.min("code").alias("lo"), F.max("code").alias("hi"), F.count("*").alias("n"))
    assert check.where((F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1)).count() == 0


def test_mann_whitney_with_ties(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1), (0, 0.5), (1, 0.2)]
    df = spark.createDataFrame([("r", float(y), s) for y, s in rows], "run string, label double, score double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert mann_whitney_auc(df, ["run"]).first()["roc_auc"] == pytest.approx(brute)
    assert binned_auc(df, ["run"]).first()["roc_auc"] == pytest.approx(brute, abs=0.005)


def test_latest_per_key_prefers_latest_then_largest(spark):
    df = spark.createDataFrame(
        [("u", "us", 1, 5, None), ("u", "us", 2, 1, None), ("u", "us", 2, 3, None), ("u", "US", 1, 9, 4), ("u", "US", 1, 9, None)],
        "uri string, country string, t int, streams int, pop int",
    )
    cur = latest_per_key(df, ["uri", "country"], [F.col("t"), F.col("streams"), F.col("pop")], copies="copies")
    got = {(r["country"]): (r["t"], r["streams"], r["pop"], r["copies"]) for r in cur.collect()}
    assert got == {"us": (2, 3, None, 3), "US": (1, 9, 4, 2)}


def test_folds_ignore_partitioning(spark, sf0001):
    tm = spark.read.parquet(f"{sf0001}/track_markets.parquet").select("uri", "country")
    a = tm.select("uri", "country", fold_of(["uri", "country"]).alias("f"))
    b = tm.repartition(7).select("uri", "country", fold_of(["uri", "country"]).alias("f2"))
    joined = a.distinct().join(b.distinct(), ["uri", "country"])
    assert joined.where("f != f2").count() == 0
    assert set(r["f"] for r in a.select("f").distinct().collect()) == {0, 1, 2}


def test_featurizer_runs_in_a_pipeline(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression

    # Made-up rows: one category predicts the label perfectly.
    rows = [("x", "p", 1.0), ("x", "q", 1.0), ("y", "p", 0.0), ("y", None, 0.0)] * 10
    df = spark.createDataFrame(rows, "c string, d string, label double")
    pipe = Pipeline(stages=[CategoryFeaturizer(label="label"), LogisticRegression(regParam=0.01)])
    model = pipe.fit(df)
    out = model.transform(df)
    assert out.count() == len(rows)
    assert out.where(F.col("prediction") != F.col("label")).count() == 0


def test_top_rows_of_a_hot_group(spark):
    from tabclass.operators.top_rows import top_rows

    rows = [("hot", i, (i * 37) % 501) for i in range(2000)] + [("small", i, i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, id int, score int").repartition(6)
    got = top_rows(df, ["g"], [F.desc("score"), F.asc("id")], 7, ["id"], slices=5).collect()
    want = []
    for group in ("hot", "small"):
        ordered = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[2], r[1]))[:7]
        want += [(*r, i + 1) for i, r in enumerate(ordered)]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_large_vocabularies_are_coded_like_small_ones(spark, odd):
    df = spark.read.parquet(f"{odd}/track_markets.parquet").select("uri", "country", "title", "genre", "mode", "streams").limit(2000)
    model = CategoryFeaturizer().fit(df)
    as_sets = lambda: (
        sorted(map(str, model.feature_array(df, ["uri", "streams"]).collect())),
        sorted(map(str, model.long_codes(df, ["streams"]).collect())),
    )
    at_once = as_sets()
    for limit in (100, 0):
        model.broadcast_limit = limit
        assert as_sets() == at_once


def test_long_vocabularies_are_broadcast_apart_from_the_short_ones(spark, monkeypatch):
    df = spark.createDataFrame([(f"u{i % 40}", "ab"[i % 2], None if i % 3 else "x") for i in range(60)], "long string, short string, rare string")
    model = CategoryFeaturizer().fit(df)
    together = sorted(map(str, model.feature_array(df, df.columns).collect()))
    monkeypatch.setattr("tabclass.operators.encoding.SHARED_VALUES", 10)
    apart = model.feature_array(df, df.columns)
    assert sorted(map(str, apart.collect())) == together
    plan = apart._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("strategy=broadcast") == 1 and "= long)" in plan


def test_short_vocabularies_are_coded_without_joins(spark):
    rows = spark.createDataFrame([("a", "x"), ("b", None), ("a", "y"), (None, "y")], "first string, second string")
    model = CategoryFeaturizer().fit(rows)
    unseen = rows.unionByName(spark.createDataFrame([("c", "x")], rows.schema))
    coded = model.with_codes(unseen, keep=[])
    assert "Join" not in coded._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, coded.collect())) == [(0, 0), (0, 1), (1, 2), (2, 0), (2, 1)]


def test_short_vocabularies_hold_any_characters(spark):
    # Made-up values; the first two change places when sorted by UTF-16 units instead of code points.
    values = ["\U0001f3b5", "\uff5e", "a", "", "\U0001f3b5", "é", 'q"\\', None]
    rows = spark.createDataFrame([(v, "same") for v in values], "text string, other string")
    model = CategoryFeaturizer().fit(rows)
    want = {r["value"]: r["code"] for r in model.vocabulary.where("feature = 'text'").collect()} | {None: 6}
    got = {r["text"]: r["_code_0"] for r in model.with_codes(rows).collect()}
    assert got == want
