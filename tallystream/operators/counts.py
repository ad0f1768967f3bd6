"""Count operators: by key, per arrival batch, per window, per day.

All of them are one hash aggregation.  Spark adds a partial aggregation in
front of the shuffle, so each task sends at most one row per group it saw and
a key holding a large share of the rows costs no more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tallystream.functions.time import event_millis, floor_ms, floor_ms_of_ms


def count_by_key(df: DataFrame, key: str = "hotel", by: tuple[str, ...] = (), cnt: str = "cnt") -> DataFrame:
    """One row per distinct (by..., key) with the number of its rows."""
    return df.groupBy(*by, key).agg(F.count(F.lit(1)).alias(cnt))


def with_batch_start(df: DataFrame, batch_seconds: int, ts: str = "kafka_ts", out: str = "batch_start_ms") -> DataFrame:
    """Add the arrival batch: ``ts`` floored to a multiple of the batch length."""
    return df.withColumn(out, floor_ms(ts, batch_seconds))


def per_batch_counts(
    df: DataFrame, batch_seconds: int, key: str = "hotel", ts: str = "kafka_ts", out: str = "batch_start_ms"
) -> DataFrame:
    """Tumbling count per key for each arrival interval alone, no carried state."""
    return count_by_key(with_batch_start(df, batch_seconds, ts, out), key=key, by=(out,))


def sliding_counts(
    df: DataFrame,
    window_seconds: int,
    slide_seconds: int,
    key: str = "hotel",
    ts: str = "kafka_ts",
) -> DataFrame:
    """Count per key in windows ``[start, start + W)`` for every start that is a
    multiple of the slide.  Each row falls in W/S windows.

    Rows are first counted per slide-long bucket. The buckets of a key then come
    in order, and each meets the few that share a window with it: no task has to
    hold all its windows, and each window is made once, at the first of its buckets.
    """
    if window_seconds <= 0 or slide_seconds <= 0:
        raise ValueError("window and slide must be positive")
    if window_seconds % slide_seconds:
        w = F.window(ts, f"{window_seconds} seconds", f"{slide_seconds} seconds")
        return (
            df.groupBy(w.alias("w"), key)
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.unix_millis("w.start").alias("window_start_ms"), key, "cnt")
        )
    per_bucket = count_by_key(
        df.select(floor_ms(ts, slide_seconds).alias("bucket_ms"), key), key=key, by=("bucket_ms",)
    )
    n, step = window_seconds // slide_seconds, slide_seconds * 1000
    in_order = Window.partitionBy(key).orderBy("bucket_ms")
    buckets = per_bucket.select(
        "bucket_ms", key, "cnt",
        F.collect_list(F.struct("bucket_ms", "cnt")).over(in_order.rangeBetween(0, (n - 1) * step)).alias("ahead"),
        F.lag("bucket_ms").over(in_order).alias("before"),
    )
    # Windows that begin at or before the last bucket have been made there.
    fresh = F.least(F.lit(n), F.coalesce((F.col("bucket_ms") - F.col("before")) / step, F.lit(n))).cast("int")
    # Rows without a time count under a null window, as often as others do in all their windows.
    timeless = F.col("bucket_ms").isNull()
    fresh = F.when(timeless, 1).otherwise(fresh)
    windows = buckets.select("*", F.explode(F.sequence(F.lit(0), fresh - 1)).alias("k")).withColumn("window_start_ms", F.col("bucket_ms") - F.col("k") * F.lit(step))
    inside = F.filter("ahead", lambda b: b["bucket_ms"] <= F.col("window_start_ms") + F.lit((n - 1) * step))
    total = F.aggregate(inside, F.lit(0).cast("bigint"), lambda total, b: total + b["cnt"])
    return windows.select("window_start_ms", key, F.when(timeless, n * F.col("cnt")).otherwise(total).alias("cnt"))


def event_time_counts(df: DataFrame, window_seconds: int, key: str = "hotel", time_text: str = "time_ms") -> DataFrame:
    """Tumbling count per key by the event time in the payload, late rows included."""
    ms = event_millis(time_text)
    return (
        df.select(ms.alias("_event_ms"), key)
        .filter(F.col("_event_ms").isNotNull())
        .select(floor_ms_of_ms(F.col("_event_ms"), window_seconds).alias("window_start_ms"), key)
        .groupBy("window_start_ms", key)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
