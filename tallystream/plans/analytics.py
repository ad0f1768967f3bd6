"""Analytical jobs over good signals: sketches, heavy hitters, name variants,
anomalies, sessions and event-time state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tallystream.functions.time import event_millis, floor_ms
from tallystream.operators import counts
from tallystream.operators.anomalies import hourly_anomalies
from tallystream.operators.names import name_variants
from tallystream.operators.sessions import sessions_by_gap
from tallystream.operators.sketches import count_min_estimates, heavy_hitters
from tallystream.operators.watermark import watermarked_window_counts
from tallystream.plans.common import good_signals


def approx_hotel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-hotel counts read from a fixed-size count-min sketch."""
    return count_min_estimates(good_signals(spark, tables_dir).select("hotel"), "hotel")


def heavy_hitter_hotels(spark: SparkSession, tables_dir: str, phi: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Hotels with at least phi of all good signals, from one bounded pass."""
    return heavy_hitters(good_signals(spark, tables_dir).select("hotel"), "hotel", phi, epsilon)


def hotel_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel names that the exact-match counters split but that are the same
    name up to case, edge white space or Unicode normal form."""
    per_hotel = counts.count_by_key(good_signals(spark, tables_dir).select("hotel"))
    return name_variants(per_hotel)


def hotel_count_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel-hours whose count departs from the hotel's trailing hourly baseline."""
    good = good_signals(spark, tables_dir).select("kafka_ts", "hotel")
    hourly = counts.per_batch_counts(good, 3600, out="hour_start_ms")
    return hourly_anomalies(hourly)


def guest_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per guest: events split where a gap of at least ``gap_seconds`` occurs."""
    good = good_signals(spark, tables_dir)
    ev = good.select("guid", event_millis("time_ms").alias("t"), "hotel").filter(
        F.col("guid").isNotNull() & F.col("t").isNotNull()
    )
    return sessions_by_gap(ev, "guid", "t", gap_seconds * 1000, attr="hotel")


def running_hotel_totals(spark: SparkSession, tables_dir: str, batch_seconds: int = 60) -> DataFrame:
    """Each hotel's count in each batch and its running total up to that batch.

    The window runs over per-batch counts, one row per (batch, hotel), so a
    hotel's partition holds at most one row per batch interval.
    """
    good = good_signals(spark, tables_dir).select("kafka_ts", "hotel")
    c = counts.per_batch_counts(good, batch_seconds)
    w = Window.partitionBy("hotel").orderBy("batch_start_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return c.select("batch_start_ms", "hotel", F.col("cnt").alias("batch_cnt"), F.sum("cnt").over(w).alias("total"))


def watermarked_event_counts(
    spark: SparkSession, tables_dir: str, window_seconds: int = 3600, delay_seconds: int = 600, batch_seconds: int = 60
) -> DataFrame:
    """Event-time window counts with the stream's watermark rule applied per batch."""
    good = good_signals(spark, tables_dir)
    ev = good.select(
        floor_ms("kafka_ts", batch_seconds).alias("batch_start_ms"),
        event_millis("time_ms").alias("event_ms"),
        "hotel",
    ).filter(F.col("event_ms").isNotNull())
    return watermarked_window_counts(ev, window_seconds * 1000, delay_seconds * 1000)
