"""Delivery jobs against their reference SQL, plus sink behaviour."""

import json
import os

import pytest

from tallystream.plans import delivery as D
from tallystream.plans import delivery_sql as Q
from tests.support import assert_same_rows, data_dir, duck

CASES = [
    (D.sink_routing, Q.SINK_ROUTING),
    (D.collector_json_job, Q.COLLECTOR_JSON_JOB),
    (D.collector_csv_job, Q.COLLECTOR_CSV_JOB),
    (D.console_report_job, Q.CONSOLE_REPORT_JOB),
    (D.publish_to_output_topic, Q.PUBLISH_TO_OUTPUT_TOPIC),
    (D.delivery_reports, Q.DELIVERY_REPORTS),
    (D.partition_action_lines, Q.PARTITION_ACTION_LINES),
    (D.raw_signal_archive, Q.RAW_SIGNAL_ARCHIVE),
    (D.upsert_batch_counts, Q.UPSERT_BATCH_COUNTS),
    (D.incremental_daily_totals, Q.INCREMENTAL_DAILY_TOTALS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert assert_same_rows(job(spark, d), duck(d), sql) > 0


def test_rollup_archive_matches_reference_sql(spark):
    d = data_dir("sf0.01")
    assert assert_same_rows(D.rollup_archive_job(spark, d), duck(d), Q.ROLLUP_ARCHIVE_JOB) > 0


def test_delivery_report_leaves_out_earlier_runs(spark, tmp_path):
    sink = D.FolderTopicSink(str(tmp_path / "topics"))
    first, second = (D.delivery_reports(spark, data_dir("odd"), sink=sink).orderBy("batch_start_ms").collect() for _ in range(2))
    assert first == second and len(first) > 0


def test_audit_of_published_counts(spark):
    """Made up: hotels with a comma, a line feed and no name; one line of another job."""
    head = "JobName=j, Metric=messageCount, Count="
    lines = [(0, head + "a,b,2"), (0, head + "c\nd,5"), (0, head + ",1"), (0, head + "twice,3"), (0, head + "twice,3"), (60, head + "a,b,9"), (0, "JobName=k, Metric=messageCount, Count=z,1")]
    counted = [(0, "a,b", 2), (0, "c\nd", 4), (0, "", 1), (0, "twice", 3), (0, "gone", 8)]
    found = D.audit_published_counts(spark.createDataFrame(lines, "batch_start_ms long, line string"), spark.createDataFrame(counted, "batch_start_ms long, hotel string, cnt long"), "j")
    expected = [(0, "c\nd", 4, 1, 5, "wrong"), (0, "gone", 8, 0, 0, "lost"), (0, "twice", 3, 2, 6, "repeated"), (60, "a,b", 0, 1, 9, "extra")]
    assert sorted(map(tuple, found.collect())) == expected
