"""Streaming forms: per-batch counts, restart, state, watermark, dedup, tap."""

import json
import os

import pytest

RAW_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key binary, msg_value binary"


def _write_batches(spark, folder, batches):
    """One Parquet file per batch, with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1)
        tmp = os.path.join(folder, f"_tmp{i}")
        df.write.parquet(tmp)
        part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
        dst = os.path.join(folder, f"batch-{i:03d}.parquet")
        os.rename(os.path.join(tmp, part), dst)
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))


def _signal(hotel, i, ts="2026-03-02 00:00:01"):
    import datetime as dt

    payload = json.dumps({"data": ["hotel_view", hotel, "g", "1772409601000"]}).encode()
    return ("t", 0, i, dt.datetime.fromisoformat(ts), None, bytearray(payload))


def _stream(spark, folder):
    return (
        spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", 1)
        .option("pathGlobFilter", "*.parquet").parquet(folder)
    )


def test_stream_dedup_keeps_one_copy(spark, tmp_path):
    from tallystream.operators.offsets import dedup_records

    rows = [_signal("A", 1), _signal("A", 1), _signal("B", 2)]
    src = str(tmp_path / "in")
    _write_batches(spark, src, [rows, [_signal("A", 1), _signal("C", 3)]])
    d = dedup_records(_stream(spark, src), redelivery_horizon="1 hour")
    q = (
        d.writeStream.format("memory").queryName("dd").option("checkpointLocation", str(tmp_path / "ckpt"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination(120)
    assert sorted(r["kafka_offset"] for r in spark.sql("SELECT * FROM dd").collect()) == [1, 2, 3]


def test_quarantine_written_beside_good_rows(spark, tmp_path):
    from tallystream.operators.decode import write_decoded_and_quarantined

    rows = [_signal("A", 1), ("t", 0, 2, _signal("A", 1)[3], None, bytearray(b"{}")), ("t", 0, 3, _signal("A", 1)[3], None, None)]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    write_decoded_and_quarantined(df, str(tmp_path / "good"), str(tmp_path / "bad"))
    assert [r["hotel"] for r in spark.read.parquet(str(tmp_path / "good")).collect()] == ["A"]
    assert sorted((r["kafka_offset"], r["reason"]) for r in spark.read.parquet(str(tmp_path / "bad")).collect()) == [
        (2, "no_data_array"), (3, "null_value")]
