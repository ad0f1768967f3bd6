"""Forecast of the next day's counts per key and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

DAY_MS = 86_400_000
#: A day counts this much less than the day after it.
FADE = 0.8
#: Weight of working days for a weekend day and the other way round; it matters only where no day of the same kind is known.
OTHER_KIND = 1e-3


def _weekend(day: Column) -> Column:
    return F.pmod(day + 3, F.lit(7)) >= 5  # day 0, 1970-01-01, was a Thursday


def next_day_by_hour(hourly: DataFrame, key: str, day_start_ms: int, history_days: int = 28) -> DataFrame:
    """Expected count of every key in each hour of the UTC day that starts at ``day_start_ms``.

    ``hourly`` has ``key, hour_start_ms, cnt`` for hours with rows; others count as
    zero, from the key's first day on. Rows of that day or later are not used. A
    day's total is expected to be the mean of the key's days of the same kind (working
    day or weekend), recent ones first; each hour's share of it is the one it had
    in all of ``history_days``. Returns ``key, hour_start_ms, forecast``, 24 rows
    for each key seen before that day; keys silent for longer than the history get zeros.
    """
    target = day_start_ms // DAY_MS
    weight = lambda day: F.pow(F.lit(FADE), target - 1 - day) * F.when(_weekend(day) == _weekend(F.lit(target)), 1.0).otherwise(OTHER_KIND)
    day = F.floor(F.col("hour_start_ms") / DAY_MS)
    hour = F.pmod(F.floor(F.col("hour_start_ms") / 3_600_000), F.lit(24))
    used = F.when(day >= target - history_days, F.col("cnt")).otherwise(0)
    past = hourly.where(F.col("hour_start_ms") < day_start_ms)
    keys = past.groupBy(key).agg(
        F.greatest(F.min(day), F.lit(target - history_days)).alias("since"), F.sum(used).alias("all"), F.sum(used * weight(day)).alias("weighted"),
        *[F.sum(F.when(hour == h, used).otherwise(0)).alias(f"h{h}") for h in range(24)],
    )
    weights = F.aggregate(F.sequence("since", F.lit(target - 1)), F.lit(0.0), lambda total, d: total + weight(d))
    hours = F.posexplode(F.array(*[f"h{h}" for h in range(24)])).alias("hour", "n")
    expected = F.when(F.col("all") > 0, F.col("level") * F.col("n") / F.col("all")).otherwise(0.0)
    return keys.select(key, "all", (F.col("weighted") / weights).alias("level"), hours).select(key, (F.lit(day_start_ms) + F.col("hour") * 3_600_000).alias("hour_start_ms"), expected.alias("forecast"))
