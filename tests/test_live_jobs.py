"""Jobs on the live runner: every profile, a user's own job, progress and taps."""

import os

import pytest
from pyspark.sql import functions as F
from tallystream.operators.offsets import resume_positions, unread_records
from tallystream.plans import live, live_sql
from tallystream.sinks.action import act_on_rows
from tallystream.sources.kafka import starting_offsets_from_positions
from tallystream.sources.profiles import load_profiles
from tallystream.sources.tables import read_table, stream_table
from tallystream.streaming.progress import committing, read_commits
from tests.support import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_profile_reports_what_it_handled(spark, tmp_path, folder):
    d = data_dir(folder)
    profiles = load_profiles(read_table(spark, d, "job_profiles"))
    source = stream_table(spark, d, "signal_messages")
    first = live.run_profiles(profiles, source, str(tmp_path)).drop("epochMs", "batch_id")
    assert assert_same_rows(first, duck(d), live_sql.PROFILE_LIVE_RUN) > 0
    # A second run finds nothing new, except for profiles that keep no progress: they handle all again, as batch 0.
    again = live.run_profiles(profiles, source, str(tmp_path))
    assert again.groupBy("profile", "batch_start_ms").count().where("count > 1").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["guest_burst_alerts", "group_progress_commits"])
def test_job_matches_reference_sql(spark, folder, name):
    d = data_dir(folder)
    assert_same_rows(getattr(live, name)(spark, d), duck(d), getattr(live_sql, name.upper()))


def test_ledger_holds_each_row_once_after_a_retry(spark, tmp_path):
    calls, ledger = str(tmp_path / "calls"), str(tmp_path / "ledger")
    os.makedirs(calls)

    def action(row):
        with open(os.path.join(calls, str(row["id"])), "a") as file:
            file.write("x")
        if row["id"] == 7 and os.path.getsize(os.path.join(calls, "7")) == 1:
            raise RuntimeError("made up for the test: the action fails at its first call")

    rows = spark.range(20).select("id", F.current_timestamp().alias("at"))
    with pytest.raises(Exception, match="made up for the test"):
        act_on_rows(rows, action, ledger)  # a local session gives a task one attempt
    for _ in range(2):  # the batch is tried again, twice
        act_on_rows(rows, action, ledger)
    act_on_rows(rows.where("id < 3"), action, ledger, batch_id=1)
    assert sorted((r["batch_id"], r["id"]) for r in spark.read.parquet(ledger).collect()) == [*((0, i) for i in range(20)), (1, 0), (1, 1), (1, 2)]
    assert os.path.getsize(os.path.join(calls, "7")) == 3


def test_failed_batch_commits_nothing_and_restart_reads_on(spark, tmp_path):
    d, commits = data_dir("sf0.01"), str(tmp_path / "commits")
    log = read_table(spark, d, "signal_messages")

    def fails(batch, batch_id):
        raise RuntimeError("made up for the test: the output can't be written")

    with pytest.raises(RuntimeError):
        committing(fails, commits, "g", 60)(log, 0)
    assert read_commits(spark, commits).count() == 0
    seen = []
    commit = committing(lambda batch, batch_id: seen.append(batch.count()), commits, "g", 60)
    half = log.agg(F.percentile_approx("kafka_ts", 0.5)).first()[0]
    commit(log.where(F.col("kafka_ts") < half), 0)
    unread = unread_records(log, resume_positions(read_commits(spark, commits), "g"))
    commit(unread, 1)
    commit(unread_records(log, resume_positions(read_commits(spark, commits).where("batch_id = 0"), "g")), 1)  # tried again
    assert unread_records(log, resume_positions(read_commits(spark, commits), "g")).count() == 0
    repeats = log.count() - log.dropDuplicates(["topic", "kafka_partition", "kafka_offset"]).count()
    assert 0 <= log.count() - seen[0] - seen[1] <= repeats  # redeliveries of read records are not read again
    last = read_commits(spark, commits).groupBy("topic", "kafka_partition").agg(F.max("committed_offset").alias("position"))
    offsets = starting_offsets_from_positions(last, {"lodging.signals": 99})["lodging.signals"]
    assert len(offsets) == 99 and offsets["98"] == -2 and offsets["0"] > 0
