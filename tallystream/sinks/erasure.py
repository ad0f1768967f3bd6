"""A stored log of topic records from which guests can be erased."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallystream.functions.time import floor_ms
from tallystream.operators.decode import classify_signals
from tallystream.operators.offsets import RECORD_ID
from tallystream.session import work_dir
from tallystream.sinks.versions import read_current, remove_folder, replace_parts

LOG_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key binary, msg_value binary"
GUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def guids_in(*columns: str) -> Column:
    """The guids that stand anywhere in the bytes of binary columns, in lower case, each once.

    Bytes are read one by one, so broken text hides none; a guid may begin within another.
    """
    found = [F.regexp_extract_all(F.decode(c, "ISO-8859-1"), F.lit(f"(?i)(?=({GUID}))"), F.lit(1)) for c in columns]
    every = F.concat(*[F.coalesce(f, F.array().cast("array<string>")) for f in found])
    return F.array_distinct(F.transform(every, lambda guid: F.lower(guid)))


class SignalLog:
    """Topic records in a new folder under the session's work folder; a change of them appears as a whole.

    What a change replaces is removed from the disk as soon as the change is visible. A reader that
    began before sees the old records or fails; it never sees a mixture.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.path, self._written = spark, work_dir(spark, "signal-log"), None

    def read(self) -> DataFrame:
        return read_current(self.spark, self.path, LOG_SCHEMA)

    def replace(self, records: DataFrame) -> None:
        """Make ``records`` the content of the log."""
        rows = records.select(*[f.split()[0] for f in LOG_SCHEMA.split(", ")], floor_ms("kafka_ts", 86_400).alias("day_start_ms"))
        before, self._written = self._written, replace_parts(rows, self.path, "day_start_ms", whole=True)
        if before:
            remove_folder(self.spark, before)

    def erase(self, requests: DataFrame) -> DataFrame:
        """Delete every record whose key or value names a guest of ``requests`` (guid), and report on each guest.

        Returns ``guid, n_rows, n_bad, n_left``: rows that named the guest, those of them whose payload
        gives no hotel, and rows that name the guest in the log as it is read back. A row that names two
        guests counts for both. The row with a null guid counts what names no guest of ``requests``.
        Null requests are ignored, and repeated ones count once.
        """
        guests = requests.select(F.lower("guid").alias("guid")).where("guid is not null").distinct().checkpoint()
        rows = classify_signals(_guids_of(self.read(), "msg_value"))
        named, before = _named(rows.select(*RECORD_ID, "guids", F.col("reason").isNotNull().cast("int").alias("bad")), guests)
        self.replace(self.read().join(named, list(RECORD_ID), "left_anti"))
        # Only rows are counted in the new log, so its payloads need no decoding.
        _, after = _named(_guids_of(self.read(), F.lit(0).alias("bad")), guests)
        zero = F.lit(0).cast("bigint")
        facts = before.select("guid", "n_rows", "n_bad", zero.alias("n_left")).union(after.select("guid", zero, zero, "n_rows"))
        facts = facts.union(guests.select("guid", zero, zero, zero))
        return facts.groupBy("guid").agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_bad", "n_left")])


def _guids_of(log: DataFrame, *more: Column | str) -> DataFrame:
    return log.select(*RECORD_ID, guids_in("msg_key", "msg_value").alias("guids"), *more)


def _named(rows: DataFrame, guests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ids of the records that name one of ``guests``, and rows and bad rows per guest; under null, those that name none.

    ``rows`` has a record's id, its guids and whether it is bad (1 or 0). Only what names a guest is shuffled, and never payloads.
    """
    rows = rows.checkpoint()
    hits = rows.select("*", F.explode("guids").alias("guid")).join(guests, "guid", "left_semi").checkpoint()
    copies = hits.groupBy(*RECORD_ID, "guids", "bad", "guid").agg(F.count("*").alias("n"))
    named = copies.select(*RECORD_ID, "n", "bad").distinct()
    count = [F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum(F.col("n") * F.col("bad")), F.lit(0)).alias("n_bad")]
    one = F.lit(1).cast("bigint").alias("n")
    others = rows.select(one, "bad").union(named.select(-F.col("n"), "bad")).agg(*count)
    per_guest = hits.select("guid", one, "bad").groupBy("guid").agg(*count)
    return named.select(*RECORD_ID), per_guest.union(others.select(F.lit(None).cast("string"), "n_rows", "n_bad"))
