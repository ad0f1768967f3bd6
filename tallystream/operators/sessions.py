"""Gap-based sessions per key, without a sort of single events.

Two events in a time cell as wide as the gap always share a session. So events
are first counted per key, cell and attribute, which pre-aggregates before the
shuffle; only cells (first and last event of each) are then put in order and
linked. A busy key has at most one cell per gap-long stretch of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tallystream.session import ensure_checkpoint_dir


def sessions_by_gap(events: DataFrame, key: str, t: str, gap_ms: int, *, attr: str | None = None) -> DataFrame:
    """Sessions of ``events`` (``key``, time ``t`` in ms, optional ``attr``).

    Output ``key, session_start_ms, session_end_ms, n_events`` and, with
    ``attr``, ``n_<attr>s``: distinct values of ``attr`` in the session.  The
    end is the last event plus the gap.  The cells are checkpointed (eagerly)
    into the session's checkpoint folder, so the events are read once.
    """
    if gap_ms <= 0:
        raise ValueError("gap must be positive")
    ensure_checkpoint_dir(events.sparkSession)
    attrs = [attr] if attr else []
    cell = F.floor(F.col(t) / F.lit(gap_ms)).cast("bigint").alias("_cell")
    cells = events.groupBy(key, cell, *attrs).agg(F.min(t).alias("_first"), F.max(t).alias("_last"), F.count(F.lit(1)).alias("_n"))
    cells = cells.checkpoint(eager=True)

    in_order = Window.partitionBy(key).orderBy("_cell")
    linked = cells.groupBy(key, "_cell").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    linked = linked.withColumn("_before", F.lag("_last").over(in_order))
    starts = F.when(F.col("_before").isNull() | (F.col("_first") - F.col("_before") >= gap_ms), F.col("_first"))
    linked = linked.select(key, "_cell", F.max(starts).over(in_order).alias("session_start_ms"))

    mapped = cells.join(linked, [key, "_cell"])
    if attr:
        mapped = mapped.groupBy(key, "session_start_ms", attr).agg(F.max("_last").alias("_last"), F.sum("_n").alias("_n"))
    return mapped.groupBy(key, "session_start_ms").agg(
        (F.max("_last") + F.lit(gap_ms)).alias("session_end_ms"),
        F.sum("_n").cast("bigint").alias("n_events"),
        *([F.count(attr).alias(f"n_{attr}s")] if attr else []),
    )
