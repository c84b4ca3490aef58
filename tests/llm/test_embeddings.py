import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabclass.llm import whitening
from tabclass.llm.hard_negatives import hard_negatives

SCHEMA = "id long, label int, vector array<float>, score string, anchor double"


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: ties, copies, gaps, a hot label and columns with clashing names."""
    draw = np.random.default_rng(4)
    rows = [(i, int(draw.choice([0, 0, 0, 1, 2])), [float(x) for x in np.round(draw.normal(size=6), 1)]) for i in range(400)]
    rows += [(400 + i, 1, rows[0][2]) for i in range(30)] + [(500, 2, [0.0] * 6)]
    rows += [(600, None, rows[1][2]), (601, 1, None), (602, 1, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (None, 0, rows[2][2])]
    rows += [(603, 0, [math.nan] * 6), (604, 0, [math.inf] * 6), rows[3], rows[0]]
    return rows, spark.createDataFrame([(*r, "x", 0.5) for r in rows], SCHEMA).repartition(5)


def usable(rows):
    whole = {(i, l, tuple(v)) for i, l, v in rows if None not in (i, l, v) and None not in v and all(map(math.isfinite, v))}
    return sorted(whole)


def test_hard_negatives_equal_a_direct_search(vectors):
    rows, df = vectors
    kept = [(i, l, [math.floor(256 * float(np.float32(x))) for x in v]) for i, l, v in usable(rows)]
    want = []
    for anchor, label, a in kept:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, l) for i, l, v in kept if i != anchor)
        for s, positive, _ in [r for r in scored if r[2] == label][:5]:
            window = [r for r in scored if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s][:3]
            want += [(anchor, positive, k + 1, i, -s, -n) for k, (n, i, _) in enumerate(window)]
    got = hard_negatives(df, F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert len(want) > 200


def test_hard_negatives_of_several_groups_of_anchors(vectors, monkeypatch):
    _, df = vectors
    at_once = sorted(map(tuple, hard_negatives(df, F.col("id") % 10 == 0, 2, 4, (20, 100)).collect()))
    monkeypatch.setattr("tabclass.llm.hard_negatives.GROUP", 9)
    assert sorted(map(tuple, hard_negatives(df, F.col("id") % 10 == 0, 2, 4, (20, 100)).collect())) == at_once


def test_hard_negatives_without_rows_and_with_endless_scores(spark, vectors):
    _, df = vectors
    assert hard_negatives(df.limit(0), F.lit(True)).collect() == []
    huge = spark.createDataFrame([(0, 0, [1e30]), (1, 0, [1e30])], "id long, label int, vector array<double>")
    with pytest.raises(Exception, match="smaller scale"):
        hard_negatives(huge, F.lit(True)).collect()


def test_whitening_matches_an_eigenvalue_solver(vectors):
    rows, df = vectors
    kept = np.array([v for _, _, v in rows if v and None not in v and np.isfinite(v).all()], dtype=np.float32).astype(float)
    whole = whitening.complete_vectors(df, "vector").select("id", "score", F.transform("vector", lambda x: x.cast("double") + 1e6).alias("vector"))
    model = whitening.fit(whole.select("vector"))
    values, axes = np.linalg.eigh(np.cov(kept.T, bias=True))
    assert np.allclose(model.eigenvalues, values[::-1], rtol=1e-6)
    assert np.allclose(np.abs((model.components * axes.T[::-1]).sum(axis=1)), 1, atol=1e-6)
    assert np.isclose(model.explained.sum(), 1)
    whitened = whitening.whiten(whole, model, "vector", "out")
    assert whitened.columns == ["id", "score", "vector", "out"]
    assert whitened.count() == len(kept) == model.moments.n
    assert whitening.deviation_from_identity(whitened.select("out")) < 1e-9
    assert whitening.whiten(whole, model, "vector", "out", 2).selectExpr("max(size(out))").first()[0] == 2


def test_whitening_without_variance(spark, vectors):
    _, df = vectors
    flat = spark.createDataFrame([([1.0, 2.0, 1.0],), ([1.0, 4.0, 3.0],), ([1.0, 6.0, 5.0],)], "vector array<double>")
    model = whitening.fit(flat)
    assert model.components.shape == (1, 3)
    assert np.allclose(np.abs(model.components), [[0, 0.5**0.5, 0.5**0.5]])
    for few in (flat.limit(1), df.limit(0)):
        whole = whitening.complete_vectors(few, "vector").select("vector")
        nothing = whitening.fit(whole)
        assert len(nothing.components) == 0
        assert {len(r["out"]) for r in whitening.whiten(whole, nothing, "vector", "out").collect()} <= {0}


def test_factor_and_rotation():
    base = np.random.default_rng(1).normal(size=(9, 5))
    matrix = base @ base.T
    factor = whitening.pivoted_cholesky(matrix)
    assert factor.shape == (9, 5)
    assert np.allclose(factor @ factor.T, matrix)
    rotated = whitening.orthogonal_columns(factor)
    products = rotated.T @ rotated
    assert np.allclose(products, np.diag(np.diag(products)), atol=1e-10)
    assert np.allclose(rotated @ rotated.T, matrix)
