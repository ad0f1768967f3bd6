"""Inputs shared by the jobs: topic records, good signals and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystream.operators.decode import decode_signals
from tallystream.sources.profiles import JobProfile, load_profile
from tallystream.sources.tables import read_table
from tallystream.sources.topics import read_signal_topics, rebalance


#: Session setting: partitions over which records are spread before they are decoded. Unset, they stay as the files deal them.
INPUT_PARTITIONS = "spark.tallystream.inputPartitions"


def spread(rows: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Rows dealt out evenly to ``num_partitions``, else to as many as the session setting says, else as they are."""
    n = num_partitions or int(rows.sparkSession.conf.get(INPUT_PARTITIONS, "0"))
    return rebalance(rows, n) if n else rows


def records(spark: SparkSession, tables_dir: str, topics: str | None = None, *, num_partitions: int | None = None) -> DataFrame:
    """Raw signal records, optionally of some topics only, spread as :func:`spread` says."""
    raw = read_table(spark, tables_dir, "signal_messages")
    if topics is not None:
        raw = read_signal_topics(raw, topics)
    return spread(raw, num_partitions)


def good_signals(spark: SparkSession, tables_dir: str, topics: str | None = None) -> DataFrame:
    """Decoded good signals; bad payloads are dropped (they are reported by the
    quarantine jobs)."""
    return decode_signals(records(spark, tables_dir, topics), on_error="drop")


def profile(spark: SparkSession, tables_dir: str, name: str) -> JobProfile:
    return load_profile(read_table(spark, tables_dir, "job_profiles"), name)
