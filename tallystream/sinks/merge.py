"""Keyed metric tables kept current by merging batches into them.

A merge reads the partitions that the incoming batches touch, computes their new
content and puts it in their place in one step (:mod:`tallystream.sinks.versions`).
A reader sees the table before or after a merge, never in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallystream.functions.time import floor_ms_of_ms
from tallystream.sinks.versions import read_current, replace_parts

UPSERT_SCHEMA = "batch_start_ms bigint, hotel string, cnt bigint, updates int, part_hour_ms bigint"
TOTALS_SCHEMA = (
    "kind string, hotel string, cnt bigint, last_batch_ms bigint, batch_start_ms bigint, day_start_ms bigint"
)


def read_upsert_table(spark: SparkSession, path: str) -> DataFrame:
    return read_current(spark, path, UPSERT_SCHEMA).drop("part_hour_ms")


def upsert_batches(spark: SparkSession, path: str, batch_counts: DataFrame) -> None:
    """Merge per-batch counts (batch_start_ms, hotel, cnt) into the table.

    Every row of an incoming batch_start_ms replaces all stored rows of that
    batch; ``updates`` counts how many times a key's row has been written.
    """
    incoming = batch_counts.select(
        "batch_start_ms", "hotel", "cnt", floor_ms_of_ms(F.col("batch_start_ms"), 3600).alias("part_hour_ms")
    )
    hours = [r[0] for r in incoming.select("part_hour_ms").distinct().collect()]
    batches = incoming.select("batch_start_ms").distinct()
    touched = read_current(spark, path, UPSERT_SCHEMA, hours)
    kept = touched.join(batches, "batch_start_ms", "left_anti")
    previous = touched.select("batch_start_ms", "hotel", F.col("updates").alias("old_updates"))
    written = incoming.join(previous, ["batch_start_ms", "hotel"], "left").select(
        "batch_start_ms", "hotel", "cnt",
        (F.coalesce(F.col("old_updates"), F.lit(0)) + 1).cast("int").alias("updates"),
        "part_hour_ms",
    )
    replace_parts(kept.select(*written.columns).unionByName(written), path, "part_hour_ms")


def read_daily_totals(spark: SparkSession, path: str) -> DataFrame:
    t = read_current(spark, path, TOTALS_SCHEMA)
    return t.filter(F.col("kind") == "total").select("day_start_ms", "hotel", "cnt", "last_batch_ms")


def merge_daily_totals(spark: SparkSession, path: str, batch_counts: DataFrame) -> None:
    """Add per-batch counts (batch_start_ms, hotel, cnt) to per-day totals.

    A batch already merged is ignored.  Each day partition stores its totals
    and the ids of the batches merged into it, written in the same job.
    """
    day = floor_ms_of_ms(F.col("batch_start_ms"), 86_400)
    incoming = batch_counts.select("batch_start_ms", "hotel", "cnt", day.alias("day_start_ms"))
    touched = read_current(spark, path, TOTALS_SCHEMA, [r[0] for r in incoming.select("day_start_ms").distinct().collect()])
    markers = touched.filter(F.col("kind") == "batch").select("day_start_ms", "batch_start_ms")
    fresh = incoming.join(markers, ["day_start_ms", "batch_start_ms"], "left_anti")
    fresh_totals = fresh.groupBy("day_start_ms", "hotel").agg(
        F.sum("cnt").alias("add"), F.max("batch_start_ms").alias("add_last")
    )
    old_totals = touched.filter(F.col("kind") == "total").select("day_start_ms", "hotel", "cnt", "last_batch_ms")
    totals = old_totals.join(fresh_totals, ["day_start_ms", "hotel"], "full_outer").select(
        F.lit("total").alias("kind"),
        "hotel",
        (F.coalesce(F.col("cnt"), F.lit(0)) + F.coalesce(F.col("add"), F.lit(0))).cast("bigint").alias("cnt"),
        F.greatest(F.col("last_batch_ms"), F.col("add_last")).alias("last_batch_ms"),
        F.lit(None).cast("bigint").alias("batch_start_ms"),
        "day_start_ms",
    )
    new_markers = markers.unionByName(fresh.select("day_start_ms", "batch_start_ms")).distinct().select(
        F.lit("batch").alias("kind"),
        F.lit(None).cast("string").alias("hotel"),
        F.lit(None).cast("bigint").alias("cnt"),
        F.lit(None).cast("bigint").alias("last_batch_ms"),
        "batch_start_ms",
        "day_start_ms",
    )
    replace_parts(totals.unionByName(new_markers), path, "day_start_ms")
