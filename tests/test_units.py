"""Payload decoding edge cases, renderings, topic lists and plan shape."""

import json
import unicodedata

import pytest
from pyspark.sql import functions as F

from tallystream.functions import render
from tallystream.operators.decode import classify_signals, decode_signals, extract_key
from tallystream.sources.topics import parse_topic_list

RAW = "topic string, kafka_partition int, kafka_offset bigint, msg_value binary"


def _frame(spark, payloads):
    rows = [("t", 0, i, None if p is None else bytearray(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RAW)


def test_keys_stay_exact(spark):
    keys = ["a", "A", "a ", "", "a,b", "B&B", unicodedata.normalize("NFC", "é"), unicodedata.normalize("NFD", "é"), "酒店"]
    payloads = [json.dumps({"data": ["view", k, "g", "1"]}).encode() for k in keys]
    payloads.append('{"data":["view","\\u00e9"]}'.encode())  # an escaped é
    got = [r["hotel"] for r in decode_signals(_frame(spark, payloads), on_error="drop").orderBy("kafka_offset").collect()]
    assert got == keys + ["é"]
    assert len(set(got[:-1])) == len(keys)


def test_every_bad_reason(spark):
    cases = [
        (None, "null_value"),
        (b"\xc3\x28", "invalid_utf8"),
        (b"", "not_json"),
        (b"heartbeat", "not_json"),
        (b'{"data":["a","b"', "not_json"),
        (b'{"data":["a","b"]} trailing', "not_json"),
        (b"null", "no_data_array"),
        (b"[]", "no_data_array"),
        (b"{}", "no_data_array"),
        (b'{"data":"view,Hotel"}', "no_data_array"),
        (b'{"data":["view"]}', "too_short"),
        (b'{"data":[]}', "too_short"),
        (b'{"data":["view",null]}', "not_a_string"),
        (b'{"data":["view",7]}', "not_a_string"),
        (b'{"data":["view",{"x":1}]}', "not_a_string"),
        (b'{"data":["view",""]}', None),
        (b' {"src":"m","data":["view","H",1,"x","extra"],"ctx":"..."} ', None),
    ]
    out = classify_signals(_frame(spark, [c[0] for c in cases])).orderBy("kafka_offset").collect()
    assert [r["reason"] for r in out] == [c[1] for c in cases]
    assert out[-1]["hotel"] == "H" and out[-1]["guid"] is None and out[-1]["time_ms"] == "x"


def test_error_policy(spark):
    df = _frame(spark, [b'{"data":["v","H"]}', b"not json"])
    with pytest.raises(Exception, match="bad payload"):
        decode_signals(df).collect()
    assert [r["hotel"] for r in decode_signals(df, on_error="drop").collect()] == ["H"]


def test_extract_other_positions(spark):
    df = _frame(spark, [b'{"data":["v","H","g"]}', b'{"data":["v","H"]}', b'{"data":[1,"H"]}'])
    assert sorted(r["key"] for r in extract_key(df, 2).collect()) == ["g"]
    assert sorted(r["key"] for r in extract_key(df, 0).collect()) == ["v", "v"]


def test_renderings(spark):
    row = spark.range(1).select(
        render.key_count_text(F.lit("Hotel1"), F.lit(2)).alias("data"),
        render.metric_text_line(F.lit("job"), F.lit("messageCount"), F.lit("Hotel1,2")).alias("text"),
        render.metric_csv_line(F.lit("job"), F.lit("messageCount"), F.lit("Hotel1,2")).alias("csv"),
        render.metric_json(F.lit("messageCount"), F.lit("Hotel1,2"), F.lit("job"), F.lit(1704067200000)).alias("json"),
        render.default_csv(F.lit(1704067200000)).alias("dcsv"),
        render.default_text(F.lit(1704067200000)).alias("dtext"),
        render.console_frame(F.lit("job, messageCount, Hotel1,2")).alias("frame"),
        render.metric_json(F.lit("m"), F.lit('é"\\<&>'), F.lit(None).cast("string"), F.lit(1)).alias("esc"),
    ).first()
    assert row["data"] == "Hotel1,2"
    assert row["text"] == "JobName=job, Metric=messageCount, Count=Hotel1,2"
    assert row["csv"] == "job, messageCount, Hotel1,2"
    assert row["json"] == '{"metric":"messageCount","data":"Hotel1,2","jobName":"job","epochMs":1704067200000}'
    assert (row["dcsv"], row["dtext"]) == ("1704067200000", "epochMs=1704067200000")
    assert row["frame"] == "result=27\njob, messageCount, Hotel1,2"
    assert row["esc"] == '{"metric":"m","data":"é\\"\\\\<&>","epochMs":1}'


def test_topic_lists():
    assert parse_topic_list("lodging.signals , lodging.signals.replay") == ["lodging.signals", "lodging.signals.replay"]
    assert parse_topic_list("a,,b, ,a,") == ["a", "b"]
    with pytest.raises(ValueError):
        parse_topic_list(" , ")


def test_sliding_windows_of_one_file(spark):
    import datetime as dt

    from tallystream.operators.counts import sliding_counts

    rows = [("a", dt.datetime(2024, 1, 1, 0, 0, 5)), ("a", dt.datetime(2024, 1, 1, 0, 0, 15))]
    df = spark.createDataFrame(rows, "hotel string, kafka_ts timestamp")
    got = sorted((r["window_start_ms"], r["cnt"]) for r in sliding_counts(df, 60, 10).collect())
    base = 1704067200000
    assert got == [(base + s * 1000, c) for s, c in [(-50, 1), (-40, 2), (-30, 2), (-20, 2), (-10, 2), (0, 2), (10, 1)]]


def test_sliding_windows_are_not_held_after_they_are_made(spark):
    """Rows are aggregated before they are spread over windows, never after."""
    from tallystream.operators.counts import sliding_counts

    rows = spark.sql("SELECT 'a' AS hotel, timestamp_seconds(id * 7) AS kafka_ts FROM range(9) UNION ALL SELECT 'a', NULL")
    windows = sliding_counts(rows, 60, 10)
    plan = windows._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Generate") < plan.index("Aggregate")
    assert {r["window_start_ms"]: r["cnt"] for r in windows.collect()}[None] == 6 and windows.groupBy().sum("cnt").first()[0] == 60


@pytest.mark.parametrize(
    "send,save,route,params",
    [
        (False, False, False, None),
        (True, False, True, "batch=true&rollup=Hour&persist=false&stream=true"),
        (False, True, True, "batch=true&rollup=Hour&persist=true&stream=false"),
        (True, True, True, "batch=true&rollup=Hour&persist=true&stream=true"),
    ],
)
def test_routing_flags(send, save, route, params):
    from tallystream.sources.profiles import JobProfile

    p = JobProfile(profile="p", job_name="j", send_to_kafka=send, save_to_store=save,
                   collector_endpoint="https://sink.invalid/", queue_name="q")
    assert p.routes_to_collector is route
    if route:
        assert p.request_params() == params and p.collector_url() == "https://sink.invalid/q"
