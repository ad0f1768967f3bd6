"""Record-identity and consumer-position jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tallystream.functions import render
from tallystream.functions.time import floor_ms
from tallystream.operators import counts, offsets
from tallystream.operators.decode import decode_signals
from tallystream.plans.common import profile, records
from tallystream.sources.tables import read_table
from tallystream.sources.topics import read_signal_topics


def dedup_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.dedup_records(read_table(spark, tables_dir, "signal_messages"))


def deduped_batch_counts(spark: SparkSession, tables_dir: str, batch_seconds: int = 60) -> DataFrame:
    """Per-batch hotel counts where a redelivered record counts once.

    Payloads are decoded before the de-duplication, so only the record id,
    time and hotel are shuffled, not the payload bytes.
    """
    good = decode_signals(records(spark, tables_dir), on_error="drop", keep=("topic", "kafka_partition", "kafka_offset", "kafka_ts"))
    once = good.select(*offsets.RECORD_ID, "kafka_ts", "hotel").dropDuplicates(list(offsets.RECORD_ID))
    return counts.per_batch_counts(once, batch_seconds)


def retried_payload_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.producer_retries(read_table(spark, tables_dir, "signal_messages"))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.offset_gap_report(read_table(spark, tables_dir, "signal_messages"))


def latest_committed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.latest_commits(read_table(spark, tables_dir, "offset_commits"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.consumer_lag(
        read_table(spark, tables_dir, "offset_commits"), read_table(spark, tables_dir, "signal_messages")
    )


def hotel_signal_counts_resume(
    spark: SparkSession, tables_dir: str, group_id: str = "lodging-signal-counter-test", profile_name: str = "test"
) -> DataFrame:
    """Restart from a group's latest commits and count only what it had not read."""
    p = profile(spark, tables_dir, profile_name)
    raw = read_signal_topics(read_table(spark, tables_dir, "signal_messages"), p.input_topics)
    positions = offsets.resume_positions(read_table(spark, tables_dir, "offset_commits"), group_id)
    unread = offsets.unread_records(raw, positions)
    good = decode_signals(unread, on_error="drop", keep=("kafka_ts",))
    c = counts.per_batch_counts(good, p.batch_seconds)
    return c.select(
        "batch_start_ms", "hotel", "cnt",
        render.metric_text_line(F.lit(p.job_name), F.lit(render.DEFAULT_METRIC), render.key_count_text("hotel", "cnt")).alias("line"),
    )


def partition_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition and arrival hour: rows, and the partition's share of
    its topic's rows in that hour, to size reader parallelism and find hot
    partitions.  The share window holds one row per partition of a topic."""
    raw = read_table(spark, tables_dir, "signal_messages")
    per = raw.groupBy("topic", "kafka_partition", floor_ms("kafka_ts", 3600).alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    total = F.sum("n_rows").over(Window.partitionBy("topic", "hour_start_ms"))
    return per.select("topic", "kafka_partition", "hour_start_ms", "n_rows", (F.col("n_rows") / total).alias("share"))
