"""Helpers for tests: table folders, DuckDB views and multiset comparison."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row, functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

TABLES = ("signal_messages", "thrift_messages", "key_lines", "offset_commits", "job_profiles")


def data_dir(name: str) -> str:
    """A table folder below TEST_DATA_DIR, such as 'sf0.01' or 'odd'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """The frame and the SQL give the same columns and the same multiset of rows."""
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    a, b = collections.Counter(got), collections.Counter(expected)
    missing = list((b - a).elements())[:5]
    extra = list((a - b).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra}"
    return len(got)
