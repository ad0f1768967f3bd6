"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallystream.session import work_dir


def written(rows: DataFrame, name: str, together: int | None = None) -> DataFrame:
    """Write rows as a compressed table below the checkpoint folder and read them back, with a short lineage.

    A Parquet writer holds at least 100 rows before it looks at their size, and a reader
    takes thousands at once. For rows of many megabytes, ``together`` says how many a task may hold.
    """
    path = work_dir(rows.sparkSession, name)
    writer = rows.write if together is None else rows.write.option("parquet.block.row.count.limit", together)
    writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
