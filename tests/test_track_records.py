"""Artists' records, score reasons and calibration."""

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tabclass.operators.calibration import isotonic_fit
from tabclass.plans import new_releases as N
from tabclass.plans import prediction_reports as P
from tabclass.plans import track_records as R
from tests.compare import assert_same


@pytest.mark.parametrize("where", ["sf0001", "odd"])
def test_track_records_match_reference_sql(spark, request, where):
    root = request.getfixturevalue(where)
    assert_same(R.artist_track_record(spark, root), root, R.ARTIST_TRACK_RECORD_SQL)


def test_a_track_counts_from_the_day_after_it_was_last_seen(spark):
    rows = [
        ("a", "x", date(2020, 1, 1), date(2020, 1, 5), 1),
        ("a", "x", date(2020, 1, 1), date(2020, 1, 5), 1),
        ("b", "x", date(2020, 1, 5), date(2020, 1, 9), None),
        ("c", "x", date(2020, 1, 6), date(2020, 1, 6), 0),
        ("a", "x", date(2020, 3, 1), date(2020, 3, 2), 0),
        ("d", "y", date(2020, 3, 1), date(2020, 3, 2), 1),
    ]
    table = spark.createDataFrame(rows, "uri string, artist string, first_seen date, last_seen date, top50_dummy int")
    found = R.earlier_tracks(table, ["artist"], "tracks", "top50").collect()
    assert {(r["uri"], r["first_seen"].isoformat()): (r["tracks"], r["top50"]) for r in found} == {
        ("a", "2020-01-01"): (0, 0), ("b", "2020-01-05"): (0, 0), ("c", "2020-01-06"): (1, 1),
        ("a", "2020-03-01"): (2, 0), ("d", "2020-03-01"): (0, 0),
    }


def test_counts_of_a_market_share_the_shuffles_of_all_markets(spark):
    rows = [
        ("a", "x", "de", date(2020, 1, 1), date(2020, 1, 5), 1),
        ("a", "x", "fr", date(2020, 2, 1), date(2020, 2, 5), 0),
        ("b", "x", "de", date(2020, 1, 9), date(2020, 1, 9), 0),
        ("b", "x", "de", date(2020, 1, 9), date(2020, 1, 9), 0),
        ("c", "x", "fr", date(2020, 3, 1), date(2020, 3, 2), None),
    ]
    table = spark.createDataFrame(rows, "uri string, artist string, market string, first_seen date, last_seen date, top50_dummy int")
    found = R.earlier_tracks(table, ["artist"], "tracks", "top50", "market")
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Twice by track (for the changes and for the answers), three times to add up and look up days, once for the answers' days.
    assert plan.count("Exchange hashpartitioning") <= 6, plan
    assert {(r["uri"], r["market"]): (r["tracks"], r["top50"], r["market_tracks"], r["market_top50"]) for r in found.collect()} == {
        ("a", "de"): (0, 0, 0, 0), ("a", "fr"): (1, 0, 0, 0), ("b", "de"): (1, 1, 1, 1), ("c", "fr"): (2, 1, 1, 0),
    }


@pytest.mark.parametrize("where", ["sf0001", "odd"])
def test_score_reasons_match_reference_sql(spark, request, where):
    root = request.getfixturevalue(where)
    assert_same(N.new_release_score_reasons(spark, root), root, N.NEW_RELEASE_SCORE_REASONS_SQL, tol=1e-7)


def isotonic(scores):
    """The fitted values by their definition: the largest over starts at or before a score of the
    smallest mean over ends at or after it."""
    def mean(a, b):
        return sum(p for _, p in scores[a : b + 1]) / sum(n for n, _ in scores[a : b + 1])

    return [max(min(mean(a, b) for b in range(i, len(scores))) for a in range(i + 1)) for i in range(len(scores))]


@pytest.mark.parametrize("part_rows", [3, 1000])
def test_calibration_matches_its_definition(spark, part_rows):
    draw = random.Random(5)
    groups = {g: [(n := draw.randint(1, 6), draw.randint(0, n)) for _ in range(size)] for g, size in ((1, 60), (2, 1), (3, 25))}
    rows = [(g, float(i) - 10, n, p) for g, scores in groups.items() for i, (n, p) in enumerate(scores)]
    table = spark.createDataFrame(rows, "run long, score double, rows long, positives long")
    found = {(r["run"], r["score"]): r["calibrated"] for r in isotonic_fit(table, ["run"], part_rows=part_rows).collect()}
    want = {(g, float(i) - 10): v for g, scores in groups.items() for i, v in enumerate(isotonic(scores))}
    assert found.keys() == want.keys()
    assert all(math.isclose(found[k], v, abs_tol=1e-12) for k, v in want.items())
    assert isotonic_fit(table.limit(0), ["run"]).count() == 0


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_calibrated_scores_add_up_to_the_positives(spark, request, where):
    fitted = P.calibrated_scores(spark, request.getfixturevalue(where)).cache()
    sums = fitted.groupBy("run_id", "family").agg(
        F.sum(F.col("rows") * F.col("calibrated")).alias("expected"), F.sum("positives").alias("positives"),
        F.min("calibrated").alias("low"), F.max("calibrated").alias("high"),
        F.sort_array(F.collect_list(F.struct("score", "calibrated"))).alias("curve"),
    ).collect()
    assert sums
    for r in sums:
        assert math.isclose(r["expected"], r["positives"], rel_tol=1e-9, abs_tol=1e-9) and 0 <= r["low"] <= r["high"] <= 1
        values = [c["calibrated"] for c in r["curve"]]
        assert values == sorted(values)
    fitted.unpersist()
