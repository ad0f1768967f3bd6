"""Progress of a consumer group: commits that follow a batch's output, and where a restart begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tallystream.operators.counts import with_batch_start
from tallystream.operators.offsets import PARTITION_ID
from tallystream.sinks.files import read_or_empty, write_partitions
from tallystream.streaming.runner import BatchAction

COMMITS = (
    "group_id string, topic string, kafka_partition int, committed_offset bigint, committed_at timestamp, commit_metadata string, "
    "batch_start_ms bigint, n_read bigint, batch_id bigint"
)


def read_commits(spark: SparkSession, commits: str) -> DataFrame:
    """All commits written so far; none before the first batch."""
    return read_or_empty(spark, commits, COMMITS)


def committing(action: BatchAction, commits: str, group_id: str, batch_seconds: int) -> BatchAction:
    """Run ``action`` on each micro-batch, then commit how far the group has read.

    A batch whose action fails commits nothing. There is one commit for each
    arrival interval and partition: the next offset to read after that interval,
    never below an earlier one. All rows count as read, bad ones too.
    A retried batch replaces its commits.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        action(batch, batch_id)
        read = with_batch_start(batch, batch_seconds).groupBy(*PARTITION_ID, "batch_start_ms").agg(F.count("*").alias("n_read"), F.max("kafka_offset").alias("last"))
        earlier = read_commits(batch.sparkSession, commits).where((F.col("batch_id") < batch_id) & (F.col("group_id") == group_id))
        reached = earlier.groupBy(*PARTITION_ID).agg(F.max("committed_offset").alias("reached"))
        so_far = Window.partitionBy(*PARTITION_ID).orderBy("batch_start_ms")
        rows = read.join(reached, list(PARTITION_ID), "left").select(
            F.lit(group_id).alias("group_id"),
            *PARTITION_ID,
            F.greatest(F.max("last").over(so_far) + 1, "reached").alias("committed_offset"),
            F.current_timestamp().alias("committed_at"),
            F.lit(None).cast("string").alias("commit_metadata"),
            "batch_start_ms",
            "n_read",
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        write_partitions(rows, commits, ["batch_id"])

    return run
