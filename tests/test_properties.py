"""Property tests on generated tables, odd rows included (nulls, repeats, case and
space variants, one dominant value)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabclass.operators.encoding import CategoryFeaturizer
from tabclass.operators.evaluation import confusion_counts, with_metrics
from tabclass.operators.vocabulary import fit_vocabulary

values = st.one_of(st.none(), st.sampled_from(["a", "A", "a ", "b", "", "é", "z" * 3, "hot"]))
rows = st.lists(st.tuples(values, values), min_size=1, max_size=60)
slow = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@slow
@given(rows)
def test_codes_are_dense_and_encoding_keeps_rows(spark, data):
    df = spark.createDataFrame(data, "c string, d string")
    vocab = fit_vocabulary(df, ["c", "d"]).toPandas()
    for feature, grp in vocab.groupby("feature"):
        assert sorted(grp["code"]) == list(range(len(grp)))
        expected = sum(1 for r in data if r[0 if feature == "c" else 1] is not None)
        assert grp["n"].sum() == expected
        ordered = grp.sort_values("code")
        keys = list(zip(-ordered["n"], ordered["value"]))
        assert keys == sorted(keys)
    model = CategoryFeaturizer(input_cols=["c", "d"]).fit(df)
    out = model.feature_array(df, ["c", "d"])
    assert out.count() == len(data)
    bad = out.where(F.col("c").isNull() & (F.col("features")[0] != float(model.sizes["c"])))
    assert bad.count() == 0


labels = st.lists(st.tuples(st.sampled_from(["r1", "r2"]), st.integers(0, 1), st.integers(0, 1)), min_size=1, max_size=80)


@slow
@given(labels)
def test_cells_sum_to_rows_and_recall_equals_accuracy(spark, data):
    df = spark.createDataFrame([(r, float(y), float(p)) for r, y, p in data], "run string, label double, prediction double")
    for r in with_metrics(confusion_counts(df, ["run"])).collect():
        n = sum(1 for run, _, _ in data if run == r["run"])
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == r["rows"] == n
        assert abs(r["weighted_recall"] - r["accuracy"]) < 1e-12
        assert 0.0 <= r["weighted_precision"] <= 1.0 and 0.0 <= r["weighted_f1"] <= 1.0
