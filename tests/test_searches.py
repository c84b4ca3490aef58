"""Searches, refits and reports of all model families on a small table whose label follows
from two of its columns, so that every family has something to learn."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabclass.operators.related_models import LogisticModels

ITERATIONS = {"logistic": 100, "svm": 10, "mlp": 25}


@pytest.fixture(scope="module")
def root(spark, sf0001, tmp_path_factory):
    """Made-up training rows: mostly a Top 50 track where ``explicit`` is True or the market is ``us``."""
    path = tmp_path_factory.mktemp("charts")
    draw = np.random.default_rng(3)
    schema = spark.read.parquet(f"{sf0001}/track_markets.parquet").schema
    rows = []
    for i in range(360):
        explicit, country = str(draw.choice(["False", "True"], p=[0.6, 0.4])), str(draw.choice(["de", "us"], p=[0.7, 0.3]))
        label = int((explicit == "True" or country == "us") != (draw.random() < 0.1))
        values = {"uri": f"u{i}", "country": country, "explicit": explicit, "mode": str(draw.integers(2)), "top50_dummy": label if i else None}
        rows.append(tuple(values.get(c) for c in schema.names))
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(path / "track_markets.parquet"))
    grid = spark.read.parquet(f"{sf0001}/param_grid.parquet")
    steps = F.create_map(*[F.lit(x) for pair in ITERATIONS.items() for x in pair])
    grid.withColumn("max_iter", steps[F.col("family")]).write.parquet(str(path / "param_grid.parquet"))
    (path / "new_releases.parquet").symlink_to(f"{sf0001}/new_releases.parquet")
    return str(path)


def weights_of(table):
    rows = table.sort_values("position")
    return rows[rows["position"].notna()]["weight"].to_numpy(), rows[rows["position"].isna()]["weight"]


def hinge(x, y, w, b, r):
    return np.maximum(0, 1 - (2 * y - 1) * (x @ w + b)).mean() + r / 2 * np.sum((w * x.std(axis=0, ddof=1)) ** 2)


def laws(row, y, gain):
    assert row["tn"] + row["fp"] + row["fn"] + row["tp"] == len(y)
    assert row["tp"] + row["fn"] == y.sum()
    assert row["accuracy"] == pytest.approx((row["tn"] + row["tp"]) / len(y)) == row["weighted_recall"]
    assert row["accuracy"] > max(y.mean(), 1 - y.mean()) + gain


def test_margins_of_a_group_are_those_of_its_models(spark):
    draw = np.random.default_rng(4)
    models = LogisticModels(draw.normal(size=6), draw.normal(size=(6, 3)))
    rows = spark.createDataFrame([(draw.normal(size=3).tolist(), i % 3) for i in range(30)], "features array<double>, fold int")
    one_by_one = F.array(*[models.margin("features", F.col("fold") * 2 + i) for i in range(2)])
    found = rows.select(models.margins("features", F.col("fold"), 2).alias("all"), one_by_one.alias("each")).collect()
    assert len(found) == 30 and all(r["all"] == r["each"] for r in found)
