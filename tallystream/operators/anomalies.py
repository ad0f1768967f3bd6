"""Hourly count anomalies against a per-key, per-hour-of-day baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tallystream.session import ensure_checkpoint_dir

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def _silent_hours(counted: DataFrame, key: str, history_days: int, least: float) -> DataFrame:
    """Zero rows for the hours after a counted one, at the same hour of day, that had none.

    Only made where the counts before them add up to ``least``, without which
    no drop is flagged, and only while a counted day is in the baseline.
    """
    by_day = Window.partitionBy(key, "_hod").orderBy("hour_start_ms")
    recent = F.sum("cnt").over(by_day.rangeBetween(-(history_days - 1) * DAY_MS, 0))
    last = counted.agg(F.max("hour_start_ms")).first()[0]
    until = F.coalesce(F.lead("hour_start_ms").over(by_day) - DAY_MS, F.lit(last).cast("long"))
    gaps = counted.select(key, "_hod", "hour_start_ms", recent.alias("_recent"), until.alias("_until")).where(F.col("_recent") >= least)
    days = F.explode(F.sequence(F.lit(1), F.lit(history_days))).alias("_day")
    silent = gaps.select(key, "_hod", "_until", "hour_start_ms", days).withColumn("hour_start_ms", F.col("hour_start_ms") + F.col("_day") * DAY_MS)
    return silent.where("hour_start_ms <= _until").select(key, "hour_start_ms", F.lit(0).cast("long").alias("cnt"), "_hod")


def hourly_anomalies(
    hourly: DataFrame,
    key: str = "hotel",
    *,
    history_days: int = 7,
    min_history_days: int = 3,
    threshold: float = 4.0,
    min_expected: float = 2.0,
) -> DataFrame:
    """Flag (key, hour) counts far from the same hour of day on earlier days.

    ``hourly`` holds ``key, hour_start_ms, cnt`` for hours with rows.  Signals
    follow the time of day, so the baseline of an hour is the mean and
    variance of the key's counts at the same hour on the previous
    ``history_days`` days; a day without rows at that hour counts as zero (the
    sums are divided by the number of days, so no zero rows are made).  The
    score is (cnt - mean) / sqrt(max(variance, mean, 1)), a Poisson-aware
    z-score, and |score| >= threshold is a spike or a drop.  A key needs
    ``min_history_days`` of history, and a drop needs an expected count of
    at least ``min_expected``.  An hour without rows, between the key's first
    hour and the last hour of the data, counts as zero and can be a drop.

    Windows are partitioned by (key, hour of day) and hold one row per day.
    ``hourly`` is checkpointed, so its input is read once.
    """
    ensure_checkpoint_dir(hourly.sparkSession)
    hod = F.pmod(F.floor(F.col("hour_start_ms") / HOUR_MS), F.lit(24))
    counted = hourly.select(key, "hour_start_ms", "cnt", hod.alias("_hod")).checkpoint(eager=True)
    least = min_history_days * max(min_expected, threshold * max(threshold, 1.0))
    rows = counted.unionByName(_silent_hours(counted, key, history_days, least))
    w = (
        Window.partitionBy(key, "_hod")
        .orderBy("hour_start_ms")
        .rangeBetween(-history_days * DAY_MS, -DAY_MS)
    )
    first_seen = F.min("hour_start_ms").over(Window.partitionBy(key))
    with_base = rows.select(
        key, "hour_start_ms", "cnt",
        F.coalesce(F.sum("cnt").over(w), F.lit(0)).alias("_s"),
        F.coalesce(F.sum(F.col("cnt") * F.col("cnt")).over(w), F.lit(0)).alias("_s2"),
        first_seen.alias("_first"),
    )
    days = F.least(F.lit(history_days), F.floor((F.col("hour_start_ms") - F.col("_first")) / DAY_MS))
    mean = F.col("_s") / F.col("_days")
    var = F.greatest(F.col("_s2") / F.col("_days") - mean * mean, F.lit(0.0))
    scored = with_base.withColumn("_days", days).filter(F.col("_days") >= min_history_days).select(
        key, "hour_start_ms", "cnt",
        mean.alias("baseline_mean"),
        F.sqrt(var).alias("baseline_std"),
        ((F.col("cnt") - mean) / F.sqrt(F.greatest(var, mean, F.lit(1.0)))).alias("score"),
    )
    flagged = scored.filter(
        (F.col("score") >= threshold) | ((F.col("score") <= -threshold) & (F.col("baseline_mean") >= min_expected))
    )
    return flagged.withColumn("kind", F.when(F.col("score") > 0, "spike").otherwise("drop"))
