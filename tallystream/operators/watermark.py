"""The stream's watermark rule replayed over a table of batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F



def batch_watermarks(events: DataFrame, delay_ms: int, batch: str = "batch_start_ms", t: str = "event_ms") -> DataFrame:
    """Watermark of each batch: the largest event time of all earlier batches
    minus the delay; null for the first batch.  It never decreases.

    One row per batch interval, so the ordered window without a partition
    holds one row per interval of the time span, not per event.
    """
    per_batch = events.groupBy(batch).agg(F.max(t).alias("_max_t"))
    w = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(batch, (F.max("_max_t").over(w) - F.lit(delay_ms)).alias("watermark_ms"))


def watermarked_window_counts(
    events: DataFrame, window_ms: int, delay_ms: int, key: str = "hotel", batch: str = "batch_start_ms", t: str = "event_ms"
) -> DataFrame:
    """Tumbling event-time counts where a row is dropped when its window ended
    at or before its batch's watermark.  Output ``window_start_ms, key, cnt,
    n_dropped`` for windows with at least one kept row."""
    start = F.col(t) - F.pmod(F.col(t), F.lit(window_ms))
    # Rows reduced to (batch, window, key) counts with the batch's largest event
    # time; both the watermarks and the final counts are read from this frame,
    # so it is checkpointed instead of decoding the input twice.
    per_batch = (
        events.groupBy(batch, start.alias("window_start_ms"), key)
        .agg(F.count(F.lit(1)).alias("_n"), F.max(t).alias(t))
        .checkpoint(eager=True)
    )
    marks = batch_watermarks(per_batch, delay_ms, batch, t)
    rows = per_batch.join(marks, batch).select(
        "window_start_ms", key, "_n",
        (F.col("watermark_ms").isNotNull() & (F.col("window_start_ms") + F.lit(window_ms) <= F.col("watermark_ms"))).alias("_dropped"),
    )
    agg = rows.groupBy("window_start_ms", key).agg(
        F.sum(F.when(~F.col("_dropped"), F.col("_n")).otherwise(0)).alias("cnt"),
        F.sum(F.when(F.col("_dropped"), F.col("_n")).otherwise(0)).alias("n_dropped"),
    )
    return agg.filter(F.col("cnt") >= 1)
