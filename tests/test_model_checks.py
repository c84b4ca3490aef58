"""Jobs on unseen rows, compared with the same models fitted directly in NumPy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tabclass.functions.folds import fold_of
from tabclass.operators import learners as L
from tabclass.operators.model_store import ModelStore
from tabclass.operators.related_models import ModelPlan, fit_models, mean_losses
from tabclass.operators.vocabulary import string_columns
from tabclass.plans import model_checks as C

KEY = ["uri", "country"]


def direct_fit(x, y, penalty=0.1):
    """Intercept and weights by damped Newton steps on standardized features."""
    s = x.std(axis=0, ddof=1)
    live = s > 0
    z = np.column_stack([(x[:, live] - x[:, live].mean(axis=0)) / s[live], np.ones(len(x))])
    ridge = np.append(np.full(live.sum(), penalty), 0)
    w = np.zeros(z.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-z @ w))
        gradient = z.T @ (p - y) / len(y) + ridge * w
        w -= 0.7 * np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z / len(y) + np.diag(ridge), gradient)
    weights = np.zeros(x.shape[1])
    weights[live] = w[:-1] / s[live]
    return w[-1] - (weights[live] * x[:, live].mean(axis=0)).sum(), weights


def codes(train, rows, columns):
    """Frequency ranks of ``train`` applied to ``rows``."""
    out = []
    for c in columns:
        counts = train[c].dropna().value_counts()
        order = sorted(counts.index, key=lambda v: (-counts[v], v))
        rank = {v: i for i, v in enumerate(order)}
        out.append([rank.get(v, len(order)) if isinstance(v, str) else len(order) for v in rows[c]])
    return np.array(out, dtype=float).T


def losses(x, y, model):
    return np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ model[1] + model[0]))


@pytest.fixture(scope="module")
def table(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/track_markets.parquet").where("top50_dummy in (0, 1)")
    pdf = df.withColumn("fold", fold_of(KEY)).toPandas()
    return pdf, string_columns(df)


def test_models_fitted_together_equal_models_fitted_alone(spark):
    draw = np.random.default_rng(5)
    x = np.column_stack([draw.normal(50, 20, 500), draw.integers(0, 3, 500), np.full(500, 7.0), draw.normal(0, 1e-3, 500)])
    y = (x[:, 0] + 20 * x[:, 1] + draw.normal(0, 25, 500) > 75).astype(float)
    fold = draw.integers(0, 3, 500)
    x[fold == 0, 1] = 1.0  # no spread where only this fold is learnt from
    rows = spark.createDataFrame([(a.tolist(), float(b), int(c)) for a, b, c in zip(x, y, fold)], "features array<double>, label double, fold int").repartition(3)
    plans = [ModelPlan((0, 1, 2, 3), (0, 1, 2)), ModelPlan((0, 1, 2, 3), (0, 2)), ModelPlan((1, 3), (1,)), ModelPlan((0, 1), (0,))]
    models = fit_models(rows, plans)
    for m, plan in enumerate(plans):
        used = np.isin(fold, plan.folds)
        columns = list(plan.features)
        b, w = direct_fit(x[used][:, columns], y[used])
        assert models.intercepts[m] == pytest.approx(b, rel=1e-6, abs=1e-8)
        assert np.allclose(models.weights[m, columns], w, rtol=1e-6, atol=1e-9)
        assert np.all(np.delete(models.weights[m], columns) == 0)
    assert models.weights[3, 1] == 0
    spark_model = L.logistic(0.1, 0.0).fit(rows.withColumn("features", array_to_vector("features")))
    assert np.allclose(models.weights[0], spark_model.coefficients.toArray(), rtol=1e-4, atol=1e-7)
    whole = [losses(x, y, (models.intercepts[m], models.weights[m])).mean() for m in range(len(plans))]
    assert np.allclose(mean_losses(rows, models), whole)
    margins = rows.select(models.margin("features", F.col("fold")).alias("m"), "features", "fold").toPandas()
    by_fold = [models.intercepts[r.fold] + np.dot(models.weights[r.fold], r.features) for r in margins.itertuples()]
    assert np.allclose(margins["m"], by_fold)


def test_models_of_empty_tables_and_of_one_label(spark):
    schema = "features array<double>, label double, fold int"
    empty = fit_models(spark.createDataFrame([], schema), [ModelPlan((0, 1), (0,))])
    assert empty.weights.tolist() == [[0.0, 0.0]] and empty.intercepts.tolist() == [0.0]
    rows = spark.createDataFrame([([float(i)], 1.0, 0) for i in range(9)], schema)
    models = fit_models(rows, [ModelPlan((0,), (0,)), ModelPlan((0,), (1,))])
    assert models.intercepts[0] > 5 and models.weights.ravel().tolist() == pytest.approx([0, 0], abs=1e-6)
    assert models.intercepts[1] == 0


def test_yearly_backtest(spark, sf0001, table):
    pdf, columns = table
    got = C.top50_yearly_backtest(spark, sf0001).toPandas().set_index("year")
    first, last = pd.to_datetime(pdf["first_seen"]).dt.year, pd.to_datetime(pdf["last_seen"]).dt.year
    years = [y for y in sorted(first.unique()) if pdf[(first < y) & (last < y)]["top50_dummy"].nunique() == 2]
    assert sorted(got.index) == years and len(years) >= 3
    for year in years:
        train, test = pdf[(first < year) & (last < year)], pdf[first == year]
        y = test["top50_dummy"].to_numpy()
        model = direct_fit(codes(train, train, columns), train["top50_dummy"].to_numpy())
        x = codes(train, test, columns)
        row = got.loc[year]
        assert (row["train_rows"], row["test_rows"], row["positives"]) == (len(train), len(test), y.sum())
        assert row["log_loss"] == pytest.approx(losses(x, y, model).mean(), abs=1e-7)
        probability = 1 / (1 + np.exp(-(x @ model[1] + model[0])))
        unsure = (np.abs(probability - 0.5) < 0.001).sum()
        assert abs(row["tp"] - ((probability > 0.5) & (y == 1)).sum()) <= unsure
        assert row["tn"] + row["fp"] + row["fn"] + row["tp"] == len(test)
        assert row["accuracy"] == pytest.approx((row["tn"] + row["tp"]) / len(test))


def test_feature_removal_loss(spark, sf0001, table):
    pdf, columns = table
    got = C.feature_removal_loss(spark, sf0001).toPandas().sort_values("position")
    assert got["feature"].tolist() == columns and got["log_loss_all"].nunique() == 1
    x, y = codes(pdf, pdf, columns), pdf["top50_dummy"].to_numpy()
    learnt, held = (pdf["fold"] != 2).to_numpy(), (pdf["fold"] == 2).to_numpy()
    assert got["log_loss_all"].iloc[0] == pytest.approx(losses(x[held], y[held], direct_fit(x[learnt], y[learnt])).mean(), abs=1e-7)
    for i in (0, 7, 20, 29):
        rest = np.delete(x, i, axis=1)
        want = losses(rest[held], y[held], direct_fit(rest[learnt], y[learnt])).mean()
        assert got["log_loss_without"].iloc[i] == pytest.approx(want, abs=1e-7)
        assert got["increase"].iloc[i] == pytest.approx(want - got["log_loss_all"].iloc[0], abs=1e-7)


@pytest.mark.parametrize("folds,seed", [(3, 123), (4, 9)])
def test_out_of_fold_predictions(spark, sf0001, table, tmp_path, folds, seed):
    pdf, columns = table
    (tmp_path / "track_markets.parquet").symlink_to(f"{sf0001}/track_markets.parquet")
    grid = spark.read.parquet(f"{sf0001}/param_grid.parquet")
    grid.withColumn("folds", F.lit(folds)).withColumn("fold_seed", F.lit(seed).cast("long")).write.parquet(str(tmp_path / "param_grid.parquet"))
    got = C.out_of_fold_predictions(spark, str(tmp_path)).toPandas()
    assert list(got.columns) == ["uri", "country", "exported_at", "top50_dummy", "fold", "probability"]
    assert len(got) == len(pdf) and got["fold"].nunique() == folds
    x, y = codes(pdf, pdf, columns), pdf["top50_dummy"].to_numpy()
    cut = spark.createDataFrame(pdf[KEY]).select(*KEY, fold_of(KEY, seed, folds).alias("f")).distinct().toPandas().set_index(KEY)["f"]
    fold = cut.loc[list(pdf[KEY].itertuples(index=False, name=None))].to_numpy()
    want = np.zeros(len(pdf))
    for f in range(folds):
        b, w = direct_fit(x[fold != f], y[fold != f])
        want[fold == f] = 1 / (1 + np.exp(-(x[fold == f] @ w + b)))
    order = [*KEY, "exported_at", "probability"]
    left = got.sort_values(order)
    right = pdf.assign(probability=want, fold=fold).sort_values(order)
    assert (left[[*KEY, "fold"]].to_numpy() == right[[*KEY, "fold"]].to_numpy()).all()
    assert np.allclose(left["probability"], right["probability"], atol=1e-7)


def test_retrain_and_promote(spark, sf0001, table, tmp_path):
    pdf, columns = table
    store = ModelStore(str(tmp_path / "models"))
    assert store.current(spark) is None
    got = C.retrain_and_promote(spark, sf0001, store).toPandas().set_index("model")
    everything = spark.read.parquet(f"{sf0001}/track_markets.parquet").toPandas()
    x, y = codes(everything, pdf, columns), pdf["top50_dummy"].to_numpy()
    held = (pdf["fold"] == 2).to_numpy()
    logged = spark.read.parquet(f"{sf0001}/model_weights.parquet").where("family = 'logistic'").toPandas()
    logged = logged[logged["run_id"] == logged["run_id"].min()].drop_duplicates("position").set_index("feature")
    models = {"candidate": direct_fit(x[~held], y[~held]), "deployed": (logged["intercept"].iloc[0], logged["weight"].loc[columns].to_numpy())}
    auc = {}
    for name, (b, w) in models.items():
        margin = x[held] @ w + b
        unsure = (np.abs(margin) < 0.004).sum()
        row = got.loc[name]
        assert row["test_rows"] == held.sum() == row["tn"] + row["fp"] + row["fn"] + row["tp"]
        assert abs(row["tp"] - ((margin > 0) & (y[held] == 1)).sum()) <= unsure
        assert abs(row["fp"] - ((margin > 0) & (y[held] == 0)).sum()) <= unsure
        auc[name] = row["roc_auc"]
        assert auc[name] == pytest.approx((row["tn"] / (row["tn"] + row["fp"]) + row["tp"] / (row["tp"] + row["fn"])) / 2)
    assert got["promoted"].sum() == 1 and got.loc["candidate", "promoted"] == (auc["candidate"] > auc["deployed"])
    assert pd.isna(got.loc["candidate", "run_id"]) and got.loc["deployed", "run_id"] == logged["run_id"].iloc[0]
    promoted = {r["feature"]: r["weight"] for r in store.current(spark).collect()}
    b, w = models["candidate" if got.loc["candidate", "promoted"] else "deployed"]
    assert promoted.pop("intercept") == pytest.approx(b, rel=1e-6)
    assert [promoted[c] for c in columns] == pytest.approx(list(w), rel=1e-5, abs=1e-9)


def test_model_store_keeps_earlier_versions(spark, tmp_path):
    store = ModelStore(str(tmp_path))
    versions = [store.save(spark.createDataFrame([(i,)], "weight int")) for i in range(3)]
    for i in (2, 0, 1, 0):
        store.promote(spark, versions[i])
        assert store.current(spark).first()["weight"] == i
