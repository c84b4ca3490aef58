import pytest

from tabclass.plans import experiment_logs as X
from tabclass.plans import prediction_reports as P
from tests.compare import assert_same

EXACT = [
    (P.confusion_matrix, P.CONFUSION_MATRIX_SQL),
    (P.metric_accuracy, P.METRIC_ACCURACY_SQL),
    (P.metric_weighted_f1, P.METRIC_WEIGHTED_F1_SQL),
    (P.metric_weighted_precision, P.METRIC_WEIGHTED_PRECISION_SQL),
    (P.metric_weighted_recall, P.METRIC_WEIGHTED_RECALL_SQL),
    (P.metric_roc_auc, P.METRIC_ROC_AUC_SQL),
    (P.classification_metrics, P.CLASSIFICATION_METRICS_SQL),
    (P.model_comparison, P.MODEL_COMPARISON_SQL),
    (P.metrics_by_market, P.METRICS_BY_MARKET_SQL),
    (P.metrics_by_genre, P.METRICS_BY_GENRE_SQL),
    (P.score_shift_by_run, P.SCORE_SHIFT_BY_RUN_SQL),
    (P.metrics_by_continent, P.METRICS_BY_CONTINENT_SQL),
    (P.calibration_by_run, P.CALIBRATION_BY_RUN_SQL),
    (P.prediction_log_quality, P.PREDICTION_LOG_QUALITY_SQL),
    (P.raw_score_auc, P.RAW_SCORE_AUC_SQL),
    (P.roc_curve_points, P.ROC_CURVE_POINTS_SQL),
    (P.best_threshold_by_run, P.BEST_THRESHOLD_BY_RUN_SQL),
    (P.paired_family_comparison, P.PAIRED_FAMILY_COMPARISON_SQL),
    (X.cv_log_mean_scores, X.CV_LOG_MEAN_SCORES_SQL),
    (X.cv_log_best_params, X.CV_LOG_BEST_PARAMS_SQL),
    (X.fit_time_by_family, X.FIT_TIME_BY_FAMILY_SQL),
    (X.run_report, X.RUN_REPORT_SQL),
    (X.coefficient_ranking, X.COEFFICIENT_RANKING_SQL),
    (X.feature_rank_summary, X.FEATURE_RANK_SUMMARY_SQL),
    (X.fold_score_spread, X.FOLD_SCORE_SPREAD_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, where, job, sql):
    root = request.getfixturevalue(where)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_approx_auc_within_bound(spark, request, where):
    root = request.getfixturevalue(where)
    exact = {r["run_id"]: r["roc_auc"] for r in P.raw_score_auc(spark, root).collect()}
    approx = {r["run_id"]: r["approx_auc"] for r in P.approx_raw_score_auc(spark, root).collect()}
    assert set(exact) == set(approx)
    for run, value in exact.items():
        if value is None:
            assert approx[run] is None
        else:
            assert abs(approx[run] - value) <= 0.005


def test_approx_quantiles_rank_error(spark, sf001):
    import duckdb

    got = {r["run_id"]: r for r in P.approx_score_quantiles(spark, sf001).collect()}
    con = duckdb.connect()
    scores = con.execute(
        f"SELECT run_id, score FROM (SELECT DISTINCT * FROM '{sf001}/prediction_log.parquet') "
        "WHERE score IS NOT NULL AND NOT isnan(score)"
    ).fetchall()
    by_run = {}
    for run, s in scores:
        by_run.setdefault(run, []).append(s)
    for run, vals in by_run.items():
        vals.sort()
        n = len(vals)
        r = got[run]
        assert r["q25"] <= r["q50"] <= r["q75"]
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            lo = sum(1 for v in vals if v < r[name])
            hi = sum(1 for v in vals if v <= r[name])
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_sampled_metrics_close_for_large_runs(spark, sf001):
    full = {r["run_id"]: r for r in P.classification_metrics(spark, sf001).collect()}
    sampled = P.approx_metrics_sampled(spark, sf001).collect()
    assert sampled
    for r in sampled:
        assert 0 < r["sampled_rows"] <= full[r["run_id"]]["rows"]
        if full[r["run_id"]]["rows"] >= 10000:
            assert abs(r["accuracy"] - full[r["run_id"]]["accuracy"]) <= 0.02


def test_score_shift_by_run_on_built_rows(spark, tmp_path):
    # Made-up log rows: a re-logged identical row, a null score, an invalid
    # prediction and a gap in run ids.
    rows = [
        (1, "logistic", "a", "us", 1.0, 1.0, 0.8),
        (1, "logistic", "a", "us", 1.0, 1.0, 0.8),
        (1, "logistic", "b", "us", 0.0, 0.0, 0.2),
        (1, "logistic", "c", "us", None, 1.0, None),
        (2, "logistic", "a", "us", 1.0, 0.0, 0.4),
        (2, "logistic", "b", "us", 0.0, 2.0, 0.9),
        (5, "logistic", "a", "us", 1.0, 1.0, 0.6),
        (3, "svm", "a", "us", 1.0, 1.0, 1.5),
    ]
    schema = "run_id bigint, family string, uri string, country string, label double, prediction double, score double"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "prediction_log.parquet"))
    got = {r["run_id"]: r for r in P.score_shift_by_run(spark, str(tmp_path)).collect()}
    assert sorted(got) == [1, 2, 3, 5]
    assert (got[1]["rows"], got[1]["previous_run_id"], got[1]["mean_score_change"]) == (3, None, None)
    assert got[1]["mean_score"] == pytest.approx(0.5) and got[1]["positive_rate"] == pytest.approx(2 / 3)
    assert (got[2]["rows"], got[2]["previous_run_id"]) == (1, 1)
    assert got[2]["mean_score_change"] == pytest.approx(-0.1)
    assert got[2]["positive_rate_change"] == pytest.approx(-2 / 3)
    assert got[5]["previous_run_id"] == 2 and got[5]["positive_rate_change"] == pytest.approx(1.0)
    assert got[3]["previous_run_id"] is None and got[3]["mean_score"] == pytest.approx(1.5)


LOG_SCHEMA = (
    "run_id bigint, family string, uri string, country string, label double, prediction double, score double, "
    "scored_at timestamp_ntz"
)


def test_best_threshold_on_built_rows(spark, tmp_path):
    # Made-up log rows: a tie between two thresholds, equal zeros, a repeated row, one run without
    # a default threshold and one with a single label.
    scores = [(1, "svm", 1.0, 0.9), (1, "svm", 0.0, 0.5), (1, "svm", 1.0, 0.4), (1, "svm", 0.0, -0.0), (1, "svm", 0.0, 0.0), (1, "svm", None, 2.0)]
    scores += [(2, "other", 1.0, -3.0), (2, "other", 0.0, -4.0), (3, "mlp", 1.0, 0.5), (1, "svm", 1.0, float("nan"))]
    rows = [(run, family, f"u{i}", "us", label, 0.0, score, None) for i, (run, family, label, score) in enumerate(scores)]
    spark.createDataFrame([*rows, rows[0]], LOG_SCHEMA).write.parquet(str(tmp_path / "prediction_log.parquet"))
    got = {r["run_id"]: r for r in P.best_threshold_by_run(spark, str(tmp_path)).collect()}
    assert sorted(got) == [1, 2]
    first = got[1]
    assert (first["threshold"], first["tn"], first["fp"], first["fn"], first["tp"]) == (0.4, 2, 1, 0, 2)
    assert first["auc"] == pytest.approx(5 / 6) and first["default_auc"] == pytest.approx(5 / 6)
    assert (got[2]["threshold"], got[2]["auc"], got[2]["default_auc"]) == (-3.0, 1.0, None)


def test_paired_comparison_counts_the_latest_prediction(spark, tmp_path):
    import datetime

    day = lambda d: datetime.datetime(2021, 1, d)
    # Made-up log rows.
    rows = [
        (1, "a", "x", "us", 1.0, 0.0, 0.1, day(1)), (2, "a", "x", "us", 1.0, 1.0, 0.1, day(2)),  # right since the later run
        (1, "b", "x", "us", 1.0, 0.0, 0.1, day(1)), (1, "b", "x", "US", 1.0, 1.0, 0.1, day(3)),  # another market
        (1, "a", "y", "us", 0.0, 1.0, 0.1, day(1)), (1, "a", "y", "us", 0.0, 0.0, 0.1, day(1)),  # right before wrong
        (1, "b", "y", "us", 0.0, 0.0, 0.1, day(1)), (9, "b", "y", "us", None, 0.0, 0.1, day(9)),
        (1, "c", "z", "us", 0.0, 0.0, 0.1, day(1)),
    ]
    spark.createDataFrame([*rows, *rows], LOG_SCHEMA).write.parquet(str(tmp_path / "prediction_log.parquet"))
    got = [tuple(r) for r in P.paired_family_comparison(spark, str(tmp_path)).collect()]
    assert got == [("a", "b", 2, 1, 1, 0, 0, 1.0)]
