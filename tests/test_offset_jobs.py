"""Record-identity and consumer-position jobs against their reference SQL."""

import pytest

from tallystream.operators.offsets import consumer_lag
from tallystream.plans import offsets as O
from tallystream.plans import offsets_sql as Q
from tallystream.sources.tables import read_table
from tests.support import assert_same_rows, data_dir, duck

CASES = [
    (O.dedup_redelivered_messages, Q.DEDUP_REDELIVERED_MESSAGES),
    (O.deduped_batch_counts, Q.DEDUPED_BATCH_COUNTS),
    (O.retried_payload_duplicates, Q.RETRIED_PAYLOAD_DUPLICATES),
    (O.offset_gap_report, Q.OFFSET_GAP_REPORT),
    (O.latest_committed_offsets, Q.LATEST_COMMITTED_OFFSETS),
    (O.consumer_lag, Q.CONSUMER_LAG),
    (O.hotel_signal_counts_resume, Q.HOTEL_SIGNAL_COUNTS_RESUME),
    (O.partition_skew_report, Q.PARTITION_SKEW_REPORT),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert assert_same_rows(job(spark, d), duck(d), sql) > 0


def test_retries_across_bucket_edges(spark):
    """Tiny buckets force every previous-record lookup across a bucket edge."""
    from tallystream.operators.offsets import producer_retries

    # Made-up records: offsets with gaps; 11 repeats 10 and 30 repeats 11 across a gap.
    rows = [
        ("t", 0, 10, None, b"a"), ("t", 0, 11, None, b"a"), ("t", 0, 30, None, b"a"),
        ("t", 0, 31, b"k", b"a"), ("t", 0, 32, b"k", b"a"), ("t", 0, 33, b"k", None),
        ("t", 0, 34, b"k", None), ("t", 1, 1, b"k", b"a"), ("t", 0, 11, None, b"a"),
    ]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, msg_key binary, msg_value binary")
    got = sorted(tuple(r) for r in producer_retries(df, bucket_width=4).collect())
    assert got == [("t", 0, 11, 10), ("t", 0, 30, 11), ("t", 0, 32, 31)]


def test_lag_is_the_same_for_ranges_of_any_width(spark):
    d = data_dir("odd")
    commits, records = (read_table(spark, d, t) for t in ("offset_commits", "signal_messages"))
    narrow, wide = (sorted(map(tuple, consumer_lag(commits, records, range_width=w).collect()), key=str) for w in (3, 1 << 40))
    assert narrow == wide and any(row[-1] for row in narrow)
