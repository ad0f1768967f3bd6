"""Analytical jobs: exact ones against SQL, sketches against their error bounds."""

import collections

import pytest
from pyspark.sql import functions as F

from tallystream.plans import analytics as A
from tallystream.plans import analytics_sql as Q
from tests.support import assert_same_rows, data_dir, duck

CASES = [
    (A.guest_sessions, Q.GUEST_SESSIONS),
    (A.running_hotel_totals, Q.RUNNING_HOTEL_TOTALS),
    (A.watermarked_event_counts, Q.WATERMARKED_EVENT_COUNTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert assert_same_rows(job(spark, d), duck(d), sql) > 0


def test_sessions_chain_across_many_cells(spark):
    from tallystream.operators.sessions import sessions_by_gap

    # Made-up events: guid a has one session spanning many gap-wide cells, then
    # a gap; guid b has two sessions; ties are kept. Shifted in time, the same
    # events fall into other cells, which must not matter.
    rows = [("a", t, "h1") for t in range(0, 100, 7)] + [("a", 200, "h2"), ("a", 200, "h3"), ("a", 215, "h1")]
    rows += [("b", 5, "x"), ("b", 6, "y"), ("b", 40, "x")]
    df = spark.createDataFrame(rows, "guid string, t bigint, hotel string")
    for shift in (-50, 0, 7, 19):
        moved = df.withColumn("t", F.col("t") + shift)
        got = sorted((g, a - shift, b - shift, n, h) for g, a, b, n, h in sessions_by_gap(moved, "guid", "t", 20, attr="hotel").collect())
        assert got == [("a", 0, 118, 15, 1), ("a", 200, 235, 3, 3), ("b", 5, 26, 2, 2), ("b", 40, 60, 1, 1)], shift


def test_heavy_hitters_on_skewed_made_up_keys(spark):
    from tallystream.operators.sketches import heavy_hitters

    # Made-up keys: one key with a third of the rows, two near the 1% line, a long tail.
    keys = ["hot"] * 3400 + ["edge"] * 101 + ["below"] * 85 + [f"k{i}" for i in range(6414)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    got = {r["k"]: r["cnt_est"] for r in heavy_hitters(df, "k", 0.01, 0.001).collect()}
    assert "hot" in got and "edge" in got and "below" not in got
    assert 3400 - 10 <= got["hot"] <= 3400


def test_anomalies_flag_spike_and_drop_against_hour_of_day(spark):
    from tallystream.operators.anomalies import DAY_MS, HOUR_MS, hourly_anomalies

    # Made-up hourly counts: a daily cycle (low at night, high by day) for ten
    # days, then one spike at night and one drop by day on the last day.
    rows = []
    for d in range(10):
        for h in range(24):
            cnt = 5 if h < 8 else 60
            if d == 9 and h == 3:
                cnt = 40
            if d == 9 and h == 14:
                cnt = 10
            rows.append(("x", d * DAY_MS + h * HOUR_MS, cnt))
    df = spark.createDataFrame(rows, "hotel string, hour_start_ms long, cnt long")
    got = {(r["hour_start_ms"], r["kind"]) for r in hourly_anomalies(df).collect()}
    assert got == {(9 * DAY_MS + 3 * HOUR_MS, "spike"), (9 * DAY_MS + 14 * HOUR_MS, "drop")}


def test_anomalies_flag_hours_that_fall_silent(spark):
    from tallystream.operators.anomalies import DAY_MS, HOUR_MS, hourly_anomalies

    # Made-up hourly counts: hotel x falls from 100 to nothing for one hour on day 8 and
    # for the last three hours of the data; quiet hotel y has gaps all the time.
    silent = {8 * DAY_MS + 5 * HOUR_MS, *(9 * DAY_MS + h * HOUR_MS for h in (21, 22, 23))}
    hours = [d * DAY_MS + h * HOUR_MS for d in range(10) for h in range(24)]
    rows = [("x", t, 100) for t in hours if t not in silent] + [("y", t, 1) for t in hours if t % (5 * HOUR_MS) == 0] + [("z", hours[-1], 1)]
    df = spark.createDataFrame(rows, "hotel string, hour_start_ms long, cnt long")
    got = {(r["hotel"], r["hour_start_ms"], r["cnt"], r["kind"]) for r in hourly_anomalies(df).collect()}
    assert got == {("x", t, 0, "drop") for t in silent}
