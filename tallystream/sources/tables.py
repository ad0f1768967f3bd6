"""Plain table access: one Parquet dataset per table name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Parquet keeps column pruning and filter push-down, so callers select and
    filter after this and Catalyst moves both into the scan.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The same table as a stream: a run reads the files that were not there in the run before.

    A file stream takes a folder or a pattern; only a pattern also fits a table that is a single file.
    """
    table = read_table(spark, tables_dir, name)
    return spark.readStream.schema(table.schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")
