"""Tables that change as a whole.

A change writes the partitions it touches into a new folder. Then it adds one
small file, which names the folder of every partition. Readers follow the latest
of these files, so they see a change completely or not at all, also if it breaks
off halfway. Folders that no longer count stay until someone removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F


def _open(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _open(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []


def current_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of every partition now; none for a table that does not exist yet."""
    versions = [name for name in _names(spark, f"{path}/versions") if name.endswith(".json")]
    return json.loads(spark.read.text(f"{path}/versions/{versions[-1]}", wholetext=True).first()[0]) if versions else {}


def read_current(spark: SparkSession, path: str, schema: str, parts: Iterable | None = None) -> DataFrame:
    """The table as of now, or only the partitions with the given values."""
    folders = current_folders(spark, path)
    wanted = folders.values() if parts is None else [folders[str(p)] for p in parts if str(p) in folders]
    if not wanted:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*wanted)


def _commit(spark: SparkSession, path: str, number: int, folders: dict[str, str]) -> None:
    """Make ``folders`` the given version of the table, unless another writer has made one."""
    draft, fs = _open(spark, f"{path}/versions/{uuid.uuid4().hex}.draft")
    out = fs.create(draft)
    out.write(bytearray(json.dumps(folders).encode()))
    out.close()
    final = _open(spark, f"{path}/versions/{number:012d}.json")[0]
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"{path} was changed by another writer")


def replace_parts(rows: DataFrame, path: str, by: str, dealt: bool = False, whole: bool = False) -> str:
    """Put ``rows`` in place of the partitions (values of the column ``by``) that they fall in, in one step.

    With ``whole``, partitions without new rows go. Returns the folder written.
    Rows are dealt out by ``by``, large partitions in pieces, unless the caller has ``dealt`` them out already.
    If another change came first, this one fails and nothing changes.
    """
    spark = rows.sparkSession
    before = _names(spark, f"{path}/versions")
    folders, data = {} if whole else current_folders(spark, path), f"{path}/data-{uuid.uuid4().hex[:12]}"
    rows = rows.withColumn("part", F.col(by).cast("string"))
    (rows if dealt else rows.hint("rebalance", "part")).write.partitionBy("part").parquet(data)
    folders |= {name.removeprefix("part="): f"{data}/{name}" for name in _names(spark, data) if name.startswith("part=")}
    _commit(spark, path, sum(name.endswith(".json") for name in before), folders)
    return data


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has written and that no version names any more."""
    p, fs = _open(spark, folder)
    fs.delete(p, True)
