"""Delivery jobs: routing, collector requests, console frames, topics, archives,
per-partition actions and merged metric tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallystream.functions import render
from tallystream.functions.time import floor_ms, utc_digits
from tallystream.operators import counts
from tallystream.operators.decode import decode_signals
from tallystream.plans.common import good_signals, profile, records
from tallystream.plans.signals import _profile_batch_counts, hotel_signal_counts
from tallystream.session import ensure_checkpoint_dir, settings, work_dir
from tallystream.sinks import merge
from tallystream.sinks.action import RowAction, act_on_rows
from tallystream.sinks.files import read_partitions, write_partitions
from tallystream.sinks.routing import json_request_bodies
from tallystream.sinks.versions import current_folders, read_current, replace_parts
from tallystream.sinks.topic import FolderTopicSink, topic_messages
from tallystream.sources.profiles import DEFAULT_BATCH_JSON, DEFAULT_ROLLUP, JobProfile
from tallystream.sources.tables import read_table

REQUESTS_SCHEMA = "batch_start_ms bigint, chunk int, url string, params string, body string"


ARCHIVE_SCHEMA = (
    "day_start_ms bigint, batch_start_ms bigint, bucket string, topic string, kafka_partition int, kafka_offset bigint, "
    "event_type string, hotel string, guid string, time_ms string"
)
#: Size of the archive's files after they are merged.
FILE_BYTES = 128 << 20


def sink_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each profile's results go, computed over the profiles table."""
    p = read_table(spark, tables_dir, "job_profiles")
    to_http = F.coalesce(F.col("send_to_kafka"), F.lit(False)) | F.coalesce(F.col("save_to_store"), F.lit(False))

    def flag(c: str, default: bool) -> F.Column:
        return F.lower(F.coalesce(F.col(c), F.lit(default)).cast("string"))

    params = F.concat(
        F.lit("batch="), flag("batch_json", DEFAULT_BATCH_JSON),
        F.lit("&rollup="), F.coalesce(F.col("rollup"), F.lit(DEFAULT_ROLLUP)),
        F.lit("&persist="), flag("save_to_store", False),
        F.lit("&stream="), flag("send_to_kafka", True),
    )
    return p.select(
        "profile",
        F.when(to_http, "http").otherwise("console").alias("route"),
        F.when(to_http, F.concat(F.coalesce("collector_endpoint", F.lit("")), F.coalesce("queue_name", F.lit("")))).alias("url"),
        F.when(to_http, params).alias("params"),
    )


def json_bodies(counts_df: DataFrame, p: JobProfile) -> DataFrame:
    """Request bodies of the JSON route: ``batch_start_ms, chunk, n_records, body``."""
    return json_request_bodies(counts_df, p)


def collector_json_job(spark: SparkSession, tables_dir: str, profile_name: str = "sandbox") -> DataFrame:
    """The JSON requests a profile posts to its collector, one row per request.
    Send them with :func:`tallystream.sinks.http.post_requests`."""
    p = profile(spark, tables_dir, profile_name)
    if not p.routes_to_collector:
        return spark.createDataFrame([], REQUESTS_SCHEMA)
    bodies = json_bodies(_profile_batch_counts(spark, tables_dir, p), p)
    return bodies.select("batch_start_ms", "chunk", F.lit(p.collector_url()).alias("url"), F.lit(p.request_params()).alias("params"), "body")


def collector_csv_job(spark: SparkSession, tables_dir: str, profile_name: str = "test") -> DataFrame:
    """The CSV route: one unbatched request per count."""
    p = profile(spark, tables_dir, profile_name)
    if not p.routes_to_collector:
        return spark.createDataFrame([], "batch_start_ms bigint, hotel string, url string, params string, body string")
    c = _profile_batch_counts(spark, tables_dir, p)
    return c.select(
        "batch_start_ms", "hotel", F.lit(p.collector_url()).alias("url"), F.lit(p.request_params()).alias("params"),
        render.metric_csv_line(F.lit(p.job_name), F.lit(render.DEFAULT_METRIC), render.key_count_text("hotel", "cnt")).alias("body"),
    )


def console_report_job(spark: SparkSession, tables_dir: str, profile_name: str = "console") -> DataFrame:
    """Console frames of the JSON bodies, for profiles that send nowhere.
    Print them with :func:`tallystream.sinks.console.print_frames`."""
    p = profile(spark, tables_dir, profile_name)
    if p.routes_to_collector:
        return spark.createDataFrame([], "batch_start_ms bigint, chunk int, frame string")
    bodies = json_bodies(_profile_batch_counts(spark, tables_dir, p), p)
    return bodies.select("batch_start_ms", "chunk", render.console_frame("body").alias("frame"))


def publish_to_output_topic(spark: SparkSession, tables_dir: str, profile_name: str = "prod", sink: FolderTopicSink | None = None) -> DataFrame:
    """Publish the live job's lines to the profile's output topic and read them back."""
    p = profile(spark, tables_dir, profile_name)
    if not p.output_topic:
        raise ValueError(f"profile {p.profile!r} has no output topic")
    sink = sink or FolderTopicSink(work_dir(spark, "topics"))
    lines = hotel_signal_counts(spark, tables_dir, profile_name)
    sink.write(topic_messages(lines, p.output_topic))
    return sink.read(spark, p.output_topic)


def delivery_reports(
    spark: SparkSession,
    tables_dir: str,
    profile_name: str = "prod",
    sink: FolderTopicSink | None = None,
    callback: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Write the lines, then report per batch: good rows in, messages written
    by this run, and the write error (null on success)."""
    p = profile(spark, tables_dir, profile_name)
    sink = sink or FolderTopicSink(work_dir(spark, "delivery"))
    good = good_signals(spark, tables_dir, p.input_topics).select("kafka_ts", "hotel")
    c = counts.per_batch_counts(good, p.batch_seconds).checkpoint(eager=True)
    lines = c.select(
        "batch_start_ms",
        render.metric_text_line(F.lit(p.job_name), F.lit(render.DEFAULT_METRIC), render.key_count_text("hotel", "cnt")).alias("line"),
    )
    error, run = None, FolderTopicSink(f"{sink.path}/run={uuid.uuid4().hex}")
    try:
        run.write(topic_messages(lines, p.output_topic, extra=("batch_start_ms",)))
    except Exception as err:
        error = f"{type(err).__name__}: {err}"
    inputs = c.groupBy("batch_start_ms").agg(F.sum("cnt").alias("n_input"))
    if error is None:
        sent = (
            spark.read.schema("topic string, key binary, value binary, batch_start_ms bigint").parquet(run.path)
            .groupBy("batch_start_ms").agg(F.count(F.lit(1)).alias("n_sent"))
        )
        report = inputs.join(sent, "batch_start_ms", "left").select(
            "batch_start_ms", "n_input", F.coalesce("n_sent", F.lit(0)).cast("bigint").alias("n_sent"), F.lit(None).cast("string").alias("error")
        )
    else:
        report = inputs.select("batch_start_ms", "n_input", F.lit(0).cast("bigint").alias("n_sent"), F.lit(error).alias("error"))
    if callback is not None:
        callback(report)
    return report


def partition_action_lines(spark: SparkSession, tables_dir: str, profile_name: str = "prod", action: RowAction = lambda line: None) -> DataFrame:
    """Call the caller's action for every line, on the executors; return the lines that it received."""
    ledger = work_dir(spark, "action")
    act_on_rows(hotel_signal_counts(spark, tables_dir, profile_name).select("batch_start_ms", "line"), action, ledger)
    return spark.read.schema("batch_start_ms bigint, line string").parquet(ledger).drop("batch_id")


#: Digits of yyyyMMddHHmm in a bucket's name.
ROLLUP_DIGITS = {"Minute": 12, "Hour": 10}


def rollup_archive_job(spark: SparkSession, tables_dir: str, profile_name: str = "prod", batch_id: int = 0) -> DataFrame:
    """Archive metric records by batch id and rollup bucket, then read them back.

    The first bucket is written once more, as after a retry: it replaces its partition.
    """
    p = profile(spark, tables_dir, profile_name)
    schema = "hotel string, metric string, data string, jobName string, epochMs bigint, batch_start_ms bigint, batch_id bigint, bucket string"
    if not p.save_to_store:
        return spark.createDataFrame([], schema).select("bucket", "batch_start_ms", "hotel", "metric", "data", "jobName", "epochMs")
    digits = ROLLUP_DIGITS.get(p.rollup or "Hour", ROLLUP_DIGITS["Hour"])
    c = _profile_batch_counts(spark, tables_dir, p)
    recs = c.select(
        "hotel",
        F.lit(render.DEFAULT_METRIC).alias("metric"),
        render.key_count_text("hotel", "cnt").alias("data"),
        F.lit(p.job_name).alias("jobName"),
        F.col("batch_start_ms").alias("epochMs"),
        "batch_start_ms",
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        utc_digits(F.timestamp_millis("batch_start_ms"), digits).alias("bucket"),
    ).checkpoint(eager=True)
    path = work_dir(spark, "rollup-archive")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_partitions(recs, path, ["batch_id", "bucket"], num_partitions=tasks)
    first = recs.agg(F.min("bucket")).first()[0]
    write_partitions(recs.where(F.col("bucket") == F.lit(first)), path, ["batch_id", "bucket"])
    back = read_partitions(spark, path, schema)
    return back.select("bucket", "batch_start_ms", "hotel", "metric", "data", "jobName", "epochMs")


def raw_signal_archive(spark: SparkSession, tables_dir: str, batch_id: int = 0) -> DataFrame:
    """Archive decoded signals by batch id and arrival hour, replay the first hour, read back."""
    raw = records(spark, tables_dir)

    def archived(some: DataFrame) -> DataFrame:
        return decode_signals(some, on_error="drop").select(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            utc_digits("kafka_ts", 10).alias("bucket"),
            "topic", "kafka_partition", "kafka_offset", "event_type", "hotel", "guid", "time_ms",
        )

    path = work_dir(spark, "raw-archive")
    write_partitions(archived(raw), path, ["batch_id", "bucket"])
    first = raw.agg(F.floor(F.unix_seconds(F.min("kafka_ts")) / 3600)).first()[0]
    if first is not None:
        hour = (F.col("kafka_ts") >= F.timestamp_seconds(F.lit(first * 3600))) & (F.col("kafka_ts") < F.timestamp_seconds(F.lit((first + 1) * 3600)))
        write_partitions(archived(raw.where(hour)), path, ["batch_id", "bucket"])
    schema = "topic string, kafka_partition int, kafka_offset bigint, event_type string, hotel string, guid string, time_ms string, batch_id bigint, bucket string"
    back = read_partitions(spark, path, schema)
    return back.select("bucket", "topic", "kafka_partition", "kafka_offset", "event_type", "hotel", "guid", "time_ms")


def archive_batches(rows: DataFrame, path: str) -> None:
    """Archive signals of whole arrival batches; a batch that is archived again replaces its own rows.

    A day of the archive keeps the rows of its other batches. A new archive has none to keep, so ``rows`` are computed once.
    """
    spark = rows.sparkSession
    if current_folders(spark, path):
        ensure_checkpoint_dir(spark)
        incoming = rows.select("batch_start_ms", "day_start_ms").distinct().checkpoint()
        days = [r[0] for r in incoming.select("day_start_ms").distinct().collect()]
        kept = read_current(spark, path, ARCHIVE_SCHEMA, days).join(incoming, ["day_start_ms", "batch_start_ms"], "left_anti")
        rows = kept.unionByName(rows)
    tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    replace_parts(rows.repartition(tasks, "day_start_ms", "batch_start_ms"), path, "day_start_ms", dealt=True)


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Data files and their bytes per day of an archive, from the files' names and sizes alone."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    files = listing.load([*current_folders(spark, path).values()]).select(F.regexp_extract("path", "/part=(-?[0-9]+)/", 1).cast("bigint").alias("day_start_ms"), "length")
    return files.groupBy("day_start_ms").agg(F.count("*").alias("n_files"), F.sum("length").alias("n_bytes"))


def compact_archive(spark: SparkSession, path: str) -> None:
    """Merge the files of each day into as few as keep about ``FILE_BYTES`` each; readers see the old files or the new ones.

    A task reads whole files of one day, up to that size, and writes them as one; no row is shuffled.
    """
    days = [spark.read.schema(ARCHIVE_SCHEMA).option("recursiveFileLookup", True).parquet(folder) for folder in current_folders(spark, path).values()]
    if days:
        full = {"maxPartitionBytes": str(FILE_BYTES), "openCostInBytes": "0", "minPartitionNum": "1"}
        with settings(spark, {f"spark.sql.files.{name}": value for name, value in full.items()}):
            replace_parts(reduce(DataFrame.unionByName, days), path, "day_start_ms", dealt=True)


def archive_compaction(spark: SparkSession, tables_dir: str, batch_seconds: int = 3600, replay_batch_ms: int | None = None) -> DataFrame:
    """Archive all signals by arrival batch, merge each day's files, archive one batch again; describe each day."""
    path = work_dir(spark, "signal-archive")
    raw = records(spark, tables_dir)

    def archived(some: DataFrame) -> DataFrame:
        signals = decode_signals(some, on_error="drop")
        return signals.select(
            floor_ms("kafka_ts", 86_400).alias("day_start_ms"), floor_ms("kafka_ts", batch_seconds).alias("batch_start_ms"), utc_digits("kafka_ts", 10).alias("bucket"),
            "topic", "kafka_partition", "kafka_offset", "event_type", "hotel", "guid", "time_ms",
        )

    archive_batches(archived(raw), path)
    before = archive_files(spark, path).select("day_start_ms", F.col("n_files").alias("n_files_before")).checkpoint()
    compact_archive(spark, path)
    after = archive_files(spark, path).checkpoint()
    replay = replay_batch_ms if replay_batch_ms is not None else _middle_batch(read_current(spark, path, ARCHIVE_SCHEMA))
    # A filter doesn't pass the decoder, so the batch is picked by arrival time before it.
    arrived = (F.col("kafka_ts") >= F.timestamp_millis(F.lit(replay))) & (F.col("kafka_ts") < F.timestamp_millis(F.lit(replay + 1000 * batch_seconds)))
    archive_batches(archived(raw.where(arrived)).where(F.col("batch_start_ms") == F.lit(replay)), path)
    final = read_current(spark, path, ARCHIVE_SCHEMA)
    by_record = final.groupBy("day_start_ms", "topic", "kafka_partition", "kafka_offset").agg(F.count("*").alias("n"))
    n_records = by_record.groupBy("day_start_ms").agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_records"))
    n_hotels = final.select("day_start_ms", "hotel").distinct().groupBy("day_start_ms").agg(F.count("*").alias("n_hotels"))
    facts = n_records.join(n_hotels, "day_start_ms").join(before, "day_start_ms").join(after, "day_start_ms")
    return facts.select("day_start_ms", "n_rows", "n_records", "n_hotels", "n_files_before", "n_files", "n_bytes")


def upsert_batch_counts(spark: SparkSession, tables_dir: str, batch_seconds: int = 60, replay_batch_ms: int | None = None) -> DataFrame:
    """Merge all batches into the keyed table, replay one, return the table."""
    good = good_signals(spark, tables_dir).select("kafka_ts", "hotel")
    c = counts.per_batch_counts(good, batch_seconds).checkpoint(eager=True)
    path = work_dir(spark, "upsert")
    merge.upsert_batches(spark, path, c)
    replay = replay_batch_ms if replay_batch_ms is not None else _middle_batch(c)
    merge.upsert_batches(spark, path, c.filter(F.col("batch_start_ms") == F.lit(replay)))
    return merge.read_upsert_table(spark, path)


def incremental_daily_totals(spark: SparkSession, tables_dir: str, batch_seconds: int = 60, replay_batch_ms: int | None = None) -> DataFrame:
    """Merge all batches into daily totals, merge one batch again, return totals."""
    good = good_signals(spark, tables_dir).select("kafka_ts", "hotel")
    c = counts.per_batch_counts(good, batch_seconds).checkpoint(eager=True)
    path = work_dir(spark, "daily-totals")
    merge.merge_daily_totals(spark, path, c)
    replay = replay_batch_ms if replay_batch_ms is not None else _middle_batch(c)
    merge.merge_daily_totals(spark, path, c.filter(F.col("batch_start_ms") == F.lit(replay)))
    return merge.read_daily_totals(spark, path)


def _middle_batch(batch_counts: DataFrame) -> int:
    """The middle batch: the lower median of the distinct batch starts.  There
    is one value per batch interval, so the buffer is bounded by the time span,
    not by the data."""
    batches = batch_counts.select("batch_start_ms").distinct()
    row = batches.select(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_start_ms)").alias("m")).first()
    return int(row["m"])


def audit_published_counts(published: DataFrame, counted: DataFrame, job_name: str) -> DataFrame:
    """List every hotel and batch whose published line was lost, repeated or wrong.

    ``published`` has ``batch_start_ms, line`` as read from the output topic,
    ``counted`` a recount ``batch_start_ms, hotel, cnt``. A hotel may hold
    commas and line feeds, so the count is what follows a line's last comma.
    Lines of other jobs or metrics are left out.
    """
    before = render.metric_text_line(F.lit(job_name), F.lit(render.DEFAULT_METRIC), F.lit(""))
    data = F.substring("line", F.length(before) + 1, F.length("line"))
    lines = published.where(F.col("line").startswith(before)).select("batch_start_ms", data.alias("data"))
    n = F.substring_index("data", ",", -1)
    lines = lines.select("batch_start_ms", F.expr("left(data, length(data) - length(substring_index(data, ',', -1)) - 1)").alias("hotel"), n.cast("bigint").alias("n"))
    found = lines.groupBy("batch_start_ms", "hotel").agg(F.count("*").alias("n_lines"), F.sum("n").alias("published_cnt"))
    both = counted.select("batch_start_ms", "hotel", "cnt").join(found, ["batch_start_ms", "hotel"], "full").fillna(0, ["cnt", "n_lines", "published_cnt"])
    finding = F.when(F.col("n_lines") == 0, "lost").when(F.col("cnt") == 0, "extra").when(F.col("n_lines") > 1, "repeated").when(F.col("cnt") != F.col("published_cnt"), "wrong")
    return both.select("batch_start_ms", "hotel", "cnt", "n_lines", "published_cnt", finding.alias("finding")).where("finding is not null")
