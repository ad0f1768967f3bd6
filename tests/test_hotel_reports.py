"""Reports per hotel against reference SQL, or a plain count of the decoded rows."""

import collections
import math
import statistics

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallystream.functions.thrift_json import decoded_columns
from tallystream.operators import related
from tallystream.operators.forecast import DAY_MS, next_day_by_hour
from tallystream.plans import hotels as H
from tallystream.plans import hotels_sql as Q
from tallystream.plans.common import good_signals
from tallystream.plans.thrift import SIGNAL_FIELDS, classified
from tests.support import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("job,sql", [(H.trending_hotels, Q.TRENDING_HOTELS), (H.hotel_booking_funnel, Q.HOTEL_BOOKING_FUNNEL), (H.related_hotels, Q.RELATED_HOTELS), (H.unbooked_rate_clicks, Q.UNBOOKED_RATE_CLICKS)], ids=["trending", "funnel", "related", "unbooked"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert assert_same_rows(job(spark, d), duck(d), sql) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_across_feeds(spark, folder):
    d = data_dir(folder)
    day = (F.floor(F.unix_millis("kafka_ts") / 86_400_000) * 86_400_000).alias("day")
    json_rows = good_signals(spark, d).select(day, "hotel").collect()
    thrift_rows = classified(spark, d).where("reason is null").select(day, *decoded_columns(SIGNAL_FIELDS)[1:3]).collect()
    ids = collections.defaultdict(set)
    for r in thrift_rows:
        if r["hotel_id"] is not None and r["hotel_name"] is not None:
            ids[r["hotel_name"]].add(r["hotel_id"])
    by_json = collections.Counter((r["day"], min(ids[r["hotel"]]) if r["hotel"] in ids else None) for r in json_rows)
    by_thrift = collections.Counter((r["day"], r["hotel_id"]) for r in thrift_rows)
    expected = {(*k, by_json[k], by_thrift[k]) for k in by_json | by_thrift}
    rows = [tuple(r) for r in H.hotel_counts_across_feeds(spark, d).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_related_keys_of_a_member_with_very_many(spark, monkeypatch):
    """Made up: one member has every key; 40 others have two keys each."""
    monkeypatch.setattr(related, "TILE_KEYS", 50)
    rows = [(f"k{i:03d}", "all") for i in range(300)] + [(f"k{i + j * 7:03d}", f"m{i}") for i in range(40) for j in (0, 1)]
    rows += [("k001", "all"), (None, "all"), ("k001", None)]
    found = {}
    for r in related.most_shared(spark.createDataFrame(rows, "key string, member string"), "key", "member", 3, 1).collect():
        found.setdefault(r["key"], []).append((r["rank"], r["related"], r["n"]))
    members = collections.defaultdict(set)
    for key, member in rows:
        if key and member:
            members[key].add(member)
    for key in members:
        best = sorted((-len(members[key] & members[o]), o) for o in members if o != key)[:3]
        assert sorted(found[key]) == [(i + 1, o, -n) for i, (n, o) in enumerate(best)]
    empty = spark.createDataFrame([], "key string, member string")
    assert related.most_shared(empty, "key", "member", 3, 1).collect() == []


def test_pairs_of_many_members_are_added_at_once():
    """Members with few and with many keys, in a slice of a batch."""
    r = np.random.default_rng(3)
    sides = [[sorted(r.choice(60, r.choice([1, 3, 40]), replace=False).tolist()) for _ in range(50)] for _ in range(2)]
    counts, expected = np.zeros((60, 60), dtype=np.int32), np.zeros((60, 60), dtype=np.int32)
    related._add_pairs(counts, *(pa.array(side, pa.list_(pa.int32())).slice(5, 40) for side in sides))
    for rows, columns in list(zip(*sides, strict=True))[5:45]:
        expected[np.ix_(rows, columns)] += 1
    assert (counts == expected).all() and counts.any()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rate_calendar(spark, folder):
    d = data_dir(folder)
    columns = decoded_columns(SIGNAL_FIELDS)
    rows = classified(spark, d).where("reason is null").select("topic", "kafka_partition", "kafka_offset", "kafka_ts", columns[1], columns[6], columns[9]).collect()
    shown = collections.defaultdict(list)
    for r in {tuple(r[:3]): r for r in rows}.values():
        if r.hotel_id is not None and r.nightly_rate is not None and math.isfinite(r.nightly_rate) and r.stay and r.stay.check_in is not None:
            shown[r.hotel_id, r.stay.check_in].append((r.kafka_ts, r.nightly_rate))
    got = {(r.hotel_id, r.check_in): tuple(r)[2:] for r in H.hotel_rate_calendar(spark, d).collect()}
    assert got.keys() == shown.keys() and shown
    for key, pairs in shown.items():
        rates = [rate for _, rate in pairs]
        assert got[key] == pytest.approx((len(rates), min(rates), statistics.median(rates), max(pairs)[1])), key


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_day_before(spark, folder):
    d = data_dir(folder)
    rows = H.hotel_hour_forecast(spark, d).collect()
    before = {(r.hotel_key, r.ms + DAY_MS): r.cnt for r in spark.read.parquet(f"{d}/hotel_hours.parquet").select("hotel_key", F.unix_millis("hour_start").alias("ms"), "cnt").collect()}
    assert len({(r.hotel_key, r.hour_start_ms) for r in rows}) == len(rows) == 24 * len({r.hotel_key for r in rows})
    error = sum(abs(r.forecast - r.cnt) for r in rows)
    assert all(r.forecast >= 0 for r in rows) and error <= 0.9 * sum(abs(before.get((r.hotel_key, r.hour_start_ms), 0) - r.cnt) for r in rows)


def test_forecast_of_short_and_silent_histories(spark):
    """Made up: key 1 has one count of 12 on the day before, key 2 was last seen 40 days ago, key 3 only on the day itself."""
    day = 20_000 * DAY_MS
    rows = [(1, day - DAY_MS + 5 * 3_600_000, 12), (2, day - 40 * DAY_MS, 7), (3, day, 9), (1, day, 1000)]
    got = {(r.k, (r.hour_start_ms - day) // 3_600_000): r.forecast for r in next_day_by_hour(spark.createDataFrame(rows, "k long, hour_start_ms long, cnt long"), "k", day).collect()}
    assert len(got) == 48 and {k: v for k, v in got.items() if v} == {(1, 5): pytest.approx(12.0)}
