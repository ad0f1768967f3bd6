"""Nothing is lost or let through by mistake: lagging partitions, half-valid JSON, time zones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallystream.functions.payload import classify_payloads
from tallystream.functions.thrift_json import STRING, ThriftField, classify_thrift
from tallystream.functions.time import utc_digits
from tallystream.operators.offsets import dedup_records
from tallystream.sources.kafka import kafka_source_options


def test_kafka_reader_reports_lost_records():
    assert "failOnDataLoss" not in kafka_source_options("a", "host:1")


def test_stream_keeps_records_of_a_lagging_partition(spark, tmp_path):
    schema = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp"
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    new, old = dt.datetime(2026, 3, 5), dt.datetime(2026, 3, 2)
    # Made-up records: the third file holds a late first delivery and a repeated one.
    for rows in ([("t", 0, 1, new)], [("t", 0, 2, new)], [("t", 1, 1, old), ("t", 0, 1, new)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
    query = dedup_records(stream, redelivery_horizon="1 hour").writeStream.format("parquet").option("path", out)
    query.option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start().awaitTermination()
    got = sorted((r.kafka_partition, r.kafka_offset) for r in spark.read.parquet(out).collect())
    assert got == [(0, 1), (0, 2), (1, 1)]


# Deliberately broken payloads, made up for the test.
PAYLOADS = {
    '{"data":["v","H"]}': None,
    ' {"data":["v","H"]} ': None,
    '{"a":1,"a":2,"data":["v","H"]}': None,
    '{"data":["v","H"]} junk}': "not_json",
    '{"data":["v","H"]}{"data":["v","H"]}': "not_json",
    '{"data":["v","H"]},{"data":["v","H"]}': "not_json",
    '"abc" junk': "not_json",
    "": "not_json",
    '"abc"': "no_data_array",
    "[]": "no_data_array",
}


@pytest.mark.parametrize("text", PAYLOADS)
def test_signal_payload_is_json_as_a_whole(spark, text):
    rows = spark.createDataFrame([(bytearray(text.encode()),)], "msg_value binary")
    assert classify_payloads(rows).first()["reason"] == PAYLOADS[text]


def test_thrift_payload_is_json_as_a_whole(spark):
    good = '{"1":{"str":"v"}}'
    rows = spark.createDataFrame([(bytearray(t.encode()),) for t in (good, good + good, good + " x}", "[] x")], "payload binary")
    assert [r["reason"] for r in classify_thrift(rows, (ThriftField(1, "event_type", STRING),)).collect()] == [None, "not_json", "not_json", "not_json"]


def test_buckets_are_utc_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    seconds = [int(dt.datetime(*t, tzinfo=dt.timezone.utc).timestamp()) for t in ((2026, 11, 1, 6, 30), (2026, 3, 8, 2, 30), (1969, 12, 31, 23, 59))]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = spark.createDataFrame([(s,) for s in seconds], "s bigint").select(utc_digits(F.timestamp_seconds("s"), 12).alias("b"))
        assert [r.b for r in rows.collect()] == ["202611010630", "202603080230", "196912312359"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
