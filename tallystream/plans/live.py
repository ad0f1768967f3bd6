"""Live jobs run over the signal log: each run reads all that has arrived since the one before, then stops.

The log is a table of files, read as a stream. A deployment passes a topic
stream to the same functions of :mod:`tallystream.streaming` instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window, functions as F

from tallystream.functions import render
from tallystream.operators import counts, offsets
from tallystream.operators.decode import classify_signals, decode_signals
from tallystream.plans.common import profile
from tallystream.session import work_dir
from tallystream.sinks.action import RowAction, act_on_rows
from tallystream.sinks.topic import FolderTopicSink
from tallystream.sources.profiles import JobProfile, load_profiles
from tallystream.sources.tables import read_table, stream_table
from tallystream.streaming.jobs import folder_writer, per_batch_count_action, read_batch_log, start_live_job
from tallystream.streaming.progress import committing, read_commits
from tallystream.streaming.runner import tap


def run_profiles(profiles: list[JobProfile], source: DataFrame, root: str) -> DataFrame:
    """Run every profile's live job side by side over what ``source`` has; return their batch logs.

    Checkpoints, topics and logs lie below ``root``, so a second call reads on
    where the first stopped. Returns (profile, job_name, batch_start_ms, n_rows, n_dropped, n_lines, epochMs, batch_id).
    """
    logs = {p.profile: f"{root}/log/{p.profile}" for p in profiles}
    running = [start_live_job(p, source, root, sink=FolderTopicSink(f"{root}/topics/{p.profile}"), batch_log=logs[p.profile], available_now=True) for p in profiles]
    for query in running:
        query.awaitTermination()
    rows = None
    for p in profiles:
        log = read_batch_log(source.sparkSession, logs[p.profile]).select(F.lit(p.profile).alias("profile"), F.lit(p.job_name).alias("job_name"), "*")
        rows = log if rows is None else rows.unionByName(log)
    return rows


def profile_live_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile and arrival interval, what its live job read, dropped and sent, and when."""
    profiles = load_profiles(read_table(spark, tables_dir, "job_profiles"))
    return run_profiles(profiles, stream_table(spark, tables_dir, "signal_messages"), work_dir(spark, "live")).drop("batch_id")


def _no_action(row: Row) -> None:
    """Do nothing but let the ledger note the row."""


def guest_burst_alerts(
    spark: SparkSession, tables_dir: str, batch_seconds: int = 3600, threshold: int = 3, job_name: str = "guest-burst-alerts", action: RowAction = _no_action
) -> DataFrame:
    """Hand every guest with ``threshold`` signals or more in an arrival interval to ``action``; return what it received.

    A user's own job on the live runner: its mapper reads the guest's guid
    instead of the hotel, and its action runs on the executors.
    """
    root = work_dir(spark, "bursts")
    ledger = f"{root}/alerts"

    def guests(records: DataFrame) -> DataFrame:
        return decode_signals(records, on_error="drop", field_names=("event_type", "hotel", "guid"), key_position=2, keep=("kafka_ts",))

    def alert(batch: DataFrame, batch_id: int) -> None:
        bursts = counts.per_batch_counts(batch, batch_seconds, key="guid").where(F.col("cnt") >= threshold)
        line = render.metric_text_line(F.lit(job_name), F.lit("guestBurst"), render.key_count_text("guid", "cnt"))
        act_on_rows(bursts.select("batch_start_ms", "guid", "cnt", line.alias("line")), action, ledger, batch_id)

    p = JobProfile(profile=job_name, job_name=job_name, batch_seconds=batch_seconds)
    start_live_job(p, stream_table(spark, tables_dir, "signal_messages"), root, mapper=guests, action=alert, available_now=True).awaitTermination()
    return spark.read.schema("batch_start_ms bigint, guid string, cnt bigint, line string").parquet(ledger).drop("batch_id")


def event_type_counts(spark: SparkSession, tables_dir: str, batch_seconds: int = 60, job_name: str = "event-type-counter") -> DataFrame:
    """Signals per event type and arrival interval: a user's own job, whose mapper reads position 0 of the payload."""
    root = work_dir(spark, "event-types")
    write = folder_writer(f"{root}/counts")

    def event_types(records: DataFrame) -> DataFrame:
        return decode_signals(records, on_error="drop", field_names=("event_type",), key_position=0, keep=("kafka_ts",))

    def count(batch: DataFrame, batch_id: int) -> None:
        write(counts.per_batch_counts(batch, batch_seconds, key="event_type"), batch_id)

    p = JobProfile(profile=job_name, job_name=job_name, batch_seconds=batch_seconds)
    start_live_job(p, stream_table(spark, tables_dir, "signal_messages"), root, mapper=event_types, action=count, available_now=True).awaitTermination()
    line = render.metric_text_line(F.lit(job_name), F.lit("eventTypeCount"), render.key_count_text("event_type", "cnt"))
    return spark.read.schema("batch_start_ms bigint, event_type string, cnt bigint").parquet(f"{root}/counts").select("batch_start_ms", "event_type", "cnt", line.alias("line"))


def tap_intervals(seen: DataFrame, observation: Observation) -> DataFrame:
    """Observe every arrival interval of per-hotel counts, in which bad rows count under a null hotel.

    The observed value ``intervals`` lists (batch_start_ms, n_rows, n_good, n_keys), one
    entry for each interval in the batch, however many rows it has. The counts pass unchanged.
    """
    interval = Window.partitionBy("batch_start_ms")
    n_good = F.sum(F.when(F.col("hotel").isNotNull(), F.col("cnt")).otherwise(0)).over(interval)
    facts = F.struct("batch_start_ms", F.sum("cnt").over(interval).alias("n_rows"), n_good.alias("n_good"), F.count("hotel").over(interval).alias("n_keys"))
    once = F.row_number().over(interval.orderBy("hotel")) == 1
    marked = seen.withColumn("facts", F.when(once, facts))
    return tap(marked, observation, intervals=F.collect_list("facts")).select(seen.columns)


def batch_tap_counts(spark: SparkSession, tables_dir: str, batch_seconds: int = 60, write: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Rows, good rows and distinct hotels per arrival interval, observed while a live job counts.

    The counts themselves go to ``write`` (by default to a table in the work folder).
    """
    root, published = work_dir(spark, "tap"), []
    write = write or folder_writer(f"{root}/counts")

    def count(batch: DataFrame, batch_id: int) -> None:
        observed = Observation()
        seen = counts.count_by_key(counts.with_batch_start(classify_signals(batch.select("kafka_ts", "msg_value")), batch_seconds), by=("batch_start_ms",))
        write(tap_intervals(seen, observed).where("hotel is not null"), batch_id)
        published.extend(observed.get["intervals"])

    p = JobProfile(profile="tap", job_name="tap", batch_seconds=batch_seconds)
    start_live_job(p, stream_table(spark, tables_dir, "signal_messages"), root, action=count, available_now=True).awaitTermination()
    return spark.createDataFrame(published, "batch_start_ms bigint, n_rows bigint, n_good bigint, n_keys bigint")


def resume_group(source: DataFrame, commits: DataFrame, p: JobProfile, group_id: str, root: str) -> DataFrame:
    """Count what a consumer group has not read yet, and commit its progress after each batch; return all its new commits.

    ``commits`` holds the group's earlier positions. The counts lie in
    ``root``/counts, the new commits in ``root``/commits.
    """
    spark = source.sparkSession
    known = commits.select("group_id", *offsets.PARTITION_ID, "committed_offset", "committed_at")
    positions = offsets.resume_positions(known.unionByName(read_commits(spark, f"{root}/commits").select(known.columns)), group_id)
    count = per_batch_count_action(p, folder_writer(f"{root}/counts"), on_error="drop")
    action = committing(count, f"{root}/commits", group_id, p.batch_seconds)
    start_live_job(p, source, root, mapper=lambda records: offsets.unread_records(records, positions), action=action, available_now=True).awaitTermination()
    return read_commits(spark, f"{root}/commits")


def group_progress_commits(spark: SparkSession, tables_dir: str, group_id: str = "lodging-signal-counter-test", profile_name: str = "test") -> DataFrame:
    """How far a consumer group has read after each arrival interval of a resumed run."""
    p, source = profile(spark, tables_dir, profile_name), stream_table(spark, tables_dir, "signal_messages")
    commits = resume_group(source, read_table(spark, tables_dir, "offset_commits"), p, group_id, work_dir(spark, "progress"))
    return commits.select("group_id", "batch_start_ms", *offsets.PARTITION_ID, "committed_offset", "n_read")
