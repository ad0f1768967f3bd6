"""Record identity and consumer positions: redeliveries, retries, gaps, lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallystream.operators.ordered import with_previous

RECORD_ID = ("topic", "kafka_partition", "kafka_offset")
PARTITION_ID = ("topic", "kafka_partition")


def dedup_records(records: DataFrame, *, redelivery_horizon: str | None = None) -> DataFrame:
    """Keep each record (topic, partition, offset) once.

    Copies of a record are identical, so any one may be kept.  On a stream,
    ``redelivery_horizon`` (for example ``"1 hour"``) bounds how long a record
    id is remembered after it was read. The clock is the time of reading, not
    the broker's, so records of a partition that lags behind are never late.
    """
    if records.isStreaming:
        if not redelivery_horizon:
            raise ValueError("a streaming de-duplication needs redelivery_horizon")
        arrived = records.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", redelivery_horizon)
        return arrived.dropDuplicatesWithinWatermark(list(RECORD_ID)).drop("_arrived")
    return records.dropDuplicates(list(RECORD_ID))


def producer_retries(records: DataFrame, *, bucket_width: int = 1 << 20) -> DataFrame:
    """Records whose key and value repeat the previous record of their partition.

    Works on distinct records.  The previous record is the one with the next
    lower offset present; keys compare null-safe, values by length and 256-bit
    hash, so that no payload has to be sorted, and a null value is never a retry.  Output ``topic, kafka_partition,
    kafka_offset, prev_offset``; a chain of retries gives one row per link.
    """
    # Copies of a record share an offset and are identical, so the ordered
    # window drops them itself: no separate de-duplication shuffle.
    content = F.when(F.col("msg_value").isNotNull(), F.struct(F.octet_length("msg_value"), F.unhex(F.sha2("msg_value", 256)))).alias("content")
    prev = with_previous(
        records.select(*RECORD_ID, "msg_key", content), PARTITION_ID, "kafka_offset", ("msg_key", "content"),
        bucket_width=bucket_width, drop_repeats=True,
    )
    is_retry = (
        F.col("prev_kafka_offset").isNotNull()
        & (F.col("content") == F.col("prev_content"))
        & F.col("msg_key").eqNullSafe(F.col("prev_msg_key"))
    )
    return prev.filter(is_retry).select(*RECORD_ID, F.col("prev_kafka_offset").alias("prev_offset"))


def offset_gap_report(records: DataFrame) -> DataFrame:
    """Per topic partition: rows, records, offset range, missing and repeated offsets.

    Rows are first reduced to one per offset (hash-spread by offset, so a busy
    partition does not land in one task), then summarised per partition.
    """
    per_offset = records.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("c"), F.min("kafka_ts").alias("t0"), F.max("kafka_ts").alias("t1")
    )
    agg = per_offset.groupBy(*PARTITION_ID).agg(
        F.sum("c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.min("t0").alias("first_ts"),
        F.max("t1").alias("last_ts"),
    )
    return agg.select(
        *PARTITION_ID, "n_rows", "n_records", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")).alias("n_missing"),
        (F.col("n_rows") - F.col("n_records")).alias("n_redelivered"),
        "first_ts", "last_ts",
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each (group, topic, partition)'s latest commit: greatest commit time,
    then greatest offset.  Exact repeats of a commit row count once.

    Output ``group_id, topic, kafka_partition, committed_offset, committed_at,
    n_commits, is_reset``; ``is_reset`` marks a latest offset below an earlier
    commit's offset (a rewind, such as a reset to the earliest offset).
    """
    distinct = commits.dropDuplicates()
    agg = distinct.groupBy("group_id", *PARTITION_ID).agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("latest"),
        F.count(F.lit(1)).alias("n_commits"),
        F.max("committed_offset").alias("max_offset"),
    )
    return agg.select(
        "group_id", *PARTITION_ID,
        F.col("latest.committed_offset").alias("committed_offset"),
        F.col("latest.committed_at").alias("committed_at"),
        "n_commits",
        (F.col("max_offset") > F.col("latest.committed_offset")).alias("is_reset"),
    )


def resume_positions(commits: DataFrame, group_id: str) -> DataFrame:
    """Where ``group_id`` resumes in each partition it committed: ``position``."""
    latest = latest_commits(commits.filter(F.col("group_id") == group_id))
    return latest.select(*PARTITION_ID, F.col("committed_offset").alias("position"))


def unread_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after the resume position of their partition; partitions
    without a position are read in full."""
    joined = records.join(positions, list(PARTITION_ID), "left")
    return joined.filter(F.col("position").isNull() | (F.col("kafka_offset") >= F.col("position"))).drop("position")


def consumer_lag(commits: DataFrame, records: DataFrame, *, range_width: int = 1 << 16) -> DataFrame:
    """Per group and partition: latest commit, end of log, lag and unread records.

    Records are counted once per range of ``range_width`` offsets. A group adds up the ranges after its
    commit, and only the range that holds the commit is looked at record by record.
    """
    latest = latest_commits(commits).select("group_id", *PARTITION_ID, "committed_offset")
    in_range = lambda offset: F.floor(F.col(offset) / range_width).alias("range")
    offsets = records.select(*RECORD_ID).distinct().select("*", in_range("kafka_offset"))
    ranges = offsets.groupBy(*PARTITION_ID, "range").agg(F.count(F.lit(1)).alias("n"))
    later = ranges.join(latest, list(PARTITION_ID)).filter(F.col("range") > F.floor(F.col("committed_offset") / range_width))
    split = offsets.join(latest.select("*", in_range("committed_offset")), [*PARTITION_ID, "range"]).filter(F.col("kafka_offset") >= F.col("committed_offset"))
    log_end = records.groupBy(*PARTITION_ID).agg((F.max("kafka_offset") + 1).alias("log_end_offset"))
    pending = (
        later.select("group_id", *PARTITION_ID, "n")
        .union(split.select("group_id", *PARTITION_ID, F.lit(1).cast("bigint")))
        .groupBy("group_id", *PARTITION_ID)
        .agg(F.sum("n").alias("pending"))
    )
    out = latest.join(log_end, list(PARTITION_ID), "left").join(pending, ["group_id", *PARTITION_ID], "left")
    return out.select(
        "group_id", *PARTITION_ID, "committed_offset", "log_end_offset",
        (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"),
        F.coalesce(F.col("pending"), F.lit(0)).cast("bigint").alias("pending"),
    )
