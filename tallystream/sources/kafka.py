"""Live topic source and sink options for the Kafka connector.

The connector jar is not part of every runtime; :func:`kafka_available` tells
whether it is, and the reader raises a plain error when it is not.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallystream.sources.topics import parse_topic_list


class ConnectorUnavailable(RuntimeError):
    """The runtime lacks the connector a source or sink needs."""


def kafka_available(spark: SparkSession) -> bool:
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def kafka_source_options(
    topics: str | Sequence[str],
    bootstrap_servers: str,
    *,
    group_prefix: str | None = None,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
    starting_offsets: str | Mapping | None = None,
) -> dict[str, str]:
    """Reader options for one subscription to all listed topics."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(parse_topic_list(topics)),
    }
    if group_prefix:
        opts["groupIdPrefix"] = group_prefix
    if min_partitions:
        opts["minPartitions"] = str(int(min_partitions))
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if starting_offsets is not None:
        opts["startingOffsets"] = (
            starting_offsets if isinstance(starting_offsets, str) else json.dumps(starting_offsets)
        )
    return opts


def read_kafka(spark: SparkSession, options: Mapping[str, str], *, stream: bool = True) -> DataFrame:
    """Raw records from the bus with this package's column names."""
    if not kafka_available(spark):
        raise ConnectorUnavailable(
            "the Kafka connector (spark-sql-kafka) is not on the classpath of this runtime"
        )
    reader = spark.readStream if stream else spark.read
    df = reader.format("kafka").options(**options).load()
    return df.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


#: The connector's mark for the earliest offset of a partition.
EARLIEST = -2


def starting_offsets_from_positions(positions: DataFrame, partitions: Mapping[str, int]) -> dict:
    """Turn resume positions (topic, kafka_partition, position) into the reader's starting offsets.

    ``partitions`` gives the number of partitions of each subscribed topic. The
    connector wants an offset for every one of them: a partition without a
    position starts at its earliest offset, and positions of other topics are left out.
    """
    out = {topic: {str(i): EARLIEST for i in range(n)} for topic, n in partitions.items()}
    for row in positions.select("topic", "kafka_partition", "position").collect():  # one row per partition
        if str(row["kafka_partition"]) in out.get(row["topic"], {}):
            out[row["topic"]][str(row["kafka_partition"])] = int(row["position"])
    return out
