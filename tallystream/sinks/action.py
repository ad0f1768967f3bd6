"""A caller's own action on every result row, run on the executors.

The rows that an action has received are kept in a ledger: a table with a
partition for each batch. Spark commits a task's part of it only if the task
succeeds, and a retried batch replaces its partition. So the ledger holds each
row once, even if a lost executor made the action see some of them again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, functions as F

from tallystream.sinks.files import write_partitions

RowAction = Callable[[Row], None]


def with_action(rows: DataFrame, action: RowAction) -> DataFrame:
    """The same rows; as they are computed, ``action(row)`` is called for each, partition by partition."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in batch.to_pylist():
                action(Row(**values))
            yield batch

    return rows.mapInArrow(run, rows.schema)


def act_on_rows(rows: DataFrame, action: RowAction, ledger: str, batch_id: int = 0) -> None:
    """Call ``action(row)`` for every row on the executors, and note the rows in ``ledger`` under the batch's id."""
    write_partitions(with_action(rows, action).withColumn("batch_id", F.lit(batch_id).cast("bigint")), ledger, ["batch_id"])
