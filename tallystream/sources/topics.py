"""Topic records: selection by topic list, union, rebalance and value projection.

A raw record has the columns of a message-bus record:
``topic, kafka_partition, kafka_offset, kafka_ts, msg_key, msg_value``.
A table of such records stands in for the bus in backfills; the live source is
in :mod:`tallystream.sources.kafka` and yields the same columns.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, functions as F

RAW_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "msg_value")
RECORD_ID = ("topic", "kafka_partition", "kafka_offset")


def parse_topic_list(topics: str | Sequence[str]) -> list[str]:
    """Split a comma-separated topic list, trim each item and drop empty ones.

    Names keep their case.  Duplicates are removed, so one subscription never
    reads a topic twice.  An empty result is an error.
    """
    items = topics.split(",") if isinstance(topics, str) else list(topics)
    out: list[str] = []
    for item in items:
        name = item.strip(" \t")
        if name and name not in out:
            out.append(name)
    if not out:
        raise ValueError(f"no topic named in {topics!r}")
    return out


def read_signal_topics(records: DataFrame, topics: str | Sequence[str]) -> DataFrame:
    """Every record of the listed topics, repeats kept, all columns unchanged.

    One filter over one input, so it is a single subscription: the ``IN`` list
    is pushed into the Parquet scan as a data filter.
    """
    names = parse_topic_list(topics)
    return records.filter(F.col("topic").isin(names))


def union_all(*inputs: DataFrame) -> DataFrame:
    """UNION ALL of two or more record inputs, columns matched by name."""
    if len(inputs) < 2:
        raise ValueError("union_all needs at least two inputs")
    return functools.reduce(lambda a, b: a.unionByName(b), inputs)


def rebalance(records: DataFrame, num_partitions: int) -> DataFrame:
    """Spread rows evenly over ``num_partitions`` partitions, changing no row.

    Hashing on the record id (topic, partition, offset) is deterministic on a
    retry and sends every redelivery of a record to the same partition, so a
    later de-duplication on the record id needs no second shuffle.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be positive")
    return records.repartition(num_partitions, *RECORD_ID)


#: By how much the largest partition may exceed the mean when a table's files are dealt out whole.
UNEVEN = 0.1


def spread_evenly(records: DataFrame, num_partitions: int) -> DataFrame:
    """Spread the rows of a table evenly over ``num_partitions`` partitions, changing no row.

    If the table's files can be dealt out evenly as they lie, each task reads its
    share from them, compressed and once. Otherwise the rows are shuffled by
    :func:`rebalance`. Only row counts are read to find out.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be positive")
    dealt = records.coalesce(num_partitions)
    sizes = [row["count"] for row in dealt.groupBy(F.spark_partition_id()).count().collect()]
    even = len(sizes) == num_partitions and max(sizes) * num_partitions <= (1 + UNEVEN) * sum(sizes)
    return dealt if even else rebalance(records, num_partitions)


def message_values(records: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Drop the record key: keep the payload as ``value`` plus chosen columns."""
    keep = list(keep)
    unknown = [c for c in keep if c not in RAW_COLUMNS or c in ("msg_key", "msg_value")]
    if unknown:
        raise ValueError(f"cannot keep {unknown}")
    return records.select(*keep, F.col("msg_value").alias("value"))
