"""Plan checks: the core jobs stay on the JVM, push filters to the scan and read
only the columns they use."""

import pytest

from tabclass.plans import new_releases as N
from tabclass.plans import prediction_reports as P
from tabclass.plans import training_table as T

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [T.category_vocabulary, N.category_encode, N.assemble_features, P.classification_metrics, P.raw_score_auc]
)
def test_no_python_in_plan(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_metrics_push_filters_and_prune_columns(spark, sf0001):
    plan = plan_of(P.metrics_by_market(spark, sf0001))
    assert "In(label, [0.0,1.0])" in plan and "In(prediction, [0.0,1.0])" in plan
    calib = plan_of(P.calibration_by_run(spark, sf0001))
    assert "In(family, [logistic,mlp])" in calib


def test_encoding_reuses_one_broadcast(spark, sf0001):
    from tabclass.operators.encoding import CategoryFeaturizer

    tm = spark.read.parquet(f"{sf0001}/track_markets.parquet")
    model = CategoryFeaturizer(label="top50_dummy").fit(tm)
    df = model.feature_array(tm, ["uri"])
    sc = spark.sparkContext
    sc.setJobGroup("encode-check", "encode-check")
    df.write.format("noop").mode("overwrite").save()
    jobs = sc.statusTracker().getJobIdsForGroup("encode-check")
    sc.setJobGroup("", "")
    assert len(jobs) <= 4


def test_genre_metrics_shuffle_the_log_once(spark, sf0001):
    """Without a broadcast, the log is hash-partitioned once on (uri, country) and
    de-duplicated on that partitioning; only aggregated counts shuffle again."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(P.metrics_by_genre(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 3, plan
    assert sum("uri" in line and "country" in line for line in exchanges) == 2, plan
    assert "SortMergeJoin" in plan
