"""Jobs over the Thrift-JSON signal topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallystream.functions import render
from tallystream.functions.thrift_json import (
    BINARY,
    BOOL,
    BYTE,
    DOUBLE,
    I16,
    I32,
    I64,
    STRING,
    ThriftField,
    classify_thrift,
    decoded_columns,
    json_body,
    list_of,
    map_of,
    record,
    set_of,
)
from tallystream.operators import counts
from tallystream.plans.common import spread
from tallystream.session import work_dir
from tallystream.sources.tables import read_table

# Field ids, names and types of a Thrift signal record.
SIGNAL_FIELDS = (
    ThriftField(1, "event_type", STRING),
    ThriftField(2, "hotel_id", I64),
    ThriftField(3, "hotel_name", STRING),
    ThriftField(4, "guid", STRING),
    ThriftField(5, "event_ms", I64),
    ThriftField(6, "mobile", BOOL),
    ThriftField(7, "nightly_rate", DOUBLE),
    ThriftField(8, "amenities", list_of(STRING)),
    ThriftField(9, "attrs", map_of(STRING, STRING)),
    ThriftField(
        10,
        "stay",
        record(ThriftField(1, "check_in", STRING), ThriftField(2, "nights", I16), ThriftField(3, "guests", BYTE)),
    ),
    ThriftField(11, "rank", I32),
    ThriftField(12, "room_ids", set_of(I64)),
    ThriftField(13, "token", BINARY),
)

ID_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "kafka_ts")


def classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "thrift_messages").select(*ID_COLUMNS, "payload")
    return classify_thrift(spread(raw), SIGNAL_FIELDS)


def decode_thrift_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good Thrift payloads as typed columns, one per field id."""
    good = classified(spark, tables_dir).filter(F.col("reason").isNull())
    return good.select("kafka_partition", "kafka_offset", *decoded_columns(SIGNAL_FIELDS))


def thrift_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads that do not decode, with the reason and the offending field id."""
    bad = classified(spark, tables_dir).filter(F.col("reason").isNotNull())
    return bad.select("topic", "kafka_partition", "kafka_offset", "reason", "field_id")


def transcode(classified_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(plain JSON records of good payloads, quarantined bad payloads)."""
    good = classified_df.filter(F.col("reason").isNull()).select(
        "topic", "kafka_partition", "kafka_offset", json_body(SIGNAL_FIELDS).alias("body")
    )
    bad = classified_df.filter(F.col("reason").isNotNull()).select(
        "topic", "kafka_partition", "kafka_offset", "reason", "field_id"
    )
    return good, bad


def thrift_transcode_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write plain JSON records and a quarantine of bad payloads; return the records.

    The classification is checkpointed once, so both outputs come from one
    decode pass, and a bad payload never stops the job.
    """
    out = out_dir or work_dir(spark, "thrift-transcode")
    cl = classified(spark, tables_dir).checkpoint(eager=True)
    good, bad = transcode(cl)
    good.write.mode("overwrite").parquet(f"{out}/records")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/records")


def thrift_hotel_counts(spark: SparkSession, tables_dir: str, batch_seconds: int = 60) -> DataFrame:
    """Per-batch counts per 64-bit hotel id over good payloads that carry one."""
    good = classified(spark, tables_dir).filter(F.col("reason").isNull())
    ids = good.select("kafka_ts", decoded_columns(SIGNAL_FIELDS)[1]).filter(F.col("hotel_id").isNotNull())
    c = counts.per_batch_counts(ids, batch_seconds, key="hotel_id")
    return c.select("batch_start_ms", "hotel_id", "cnt", render.key_count_text("hotel_id", "cnt").alias("data"))


def thrift_amenity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows listing each amenity, and its total list entries.

    Each row's list is reduced to its distinct amenities with their repeat
    counts before the explode, so no row id is needed and a row adds 1 to
    ``n_rows`` however often it repeats an amenity.
    """
    good = classified(spark, tables_dir).filter(F.col("reason").isNull())
    lists = good.select(decoded_columns(SIGNAL_FIELDS)[7])
    tallies = F.transform(
        F.array_distinct("amenities"),
        lambda a: F.struct(a.alias("amenity"), F.size(F.filter("amenities", lambda x: x == a)).alias("m")),
    )
    items = lists.select(F.inline(tallies))
    return items.groupBy("amenity").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("m").cast("bigint").alias("n_mentions"))
