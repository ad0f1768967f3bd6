"""Renderings of counts and metric records as the texts that sinks deliver.

All are column expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

DEFAULT_METRIC = "messageCount"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def key_count_text(key: Column | str, cnt: Column | str) -> Column:
    """``<key>,<count>``: the metric's data text.  Commas in the key stay as
    they are, so a reader splits on the last comma."""
    return F.concat(_c(key), F.lit(","), _c(cnt).cast("string"))


def metric_text_line(job_name: Column | str, metric: Column | str, data: Column | str) -> Column:
    """``JobName=<job>, Metric=<metric>, Count=<data>``, the published line."""
    return F.concat(
        F.lit("JobName="), _c(job_name), F.lit(", Metric="), _c(metric), F.lit(", Count="), _c(data)
    )


def metric_csv_line(job_name: Column | str, metric: Column | str, data: Column | str) -> Column:
    """``<job>, <metric>, <data>``: comma and space between fields, nothing quoted."""
    return F.concat(_c(job_name), F.lit(", "), _c(metric), F.lit(", "), _c(data))


def metric_json(metric: Column | str, data: Column | str, job_name: Column | str, epoch_ms: Column | str) -> Column:
    """Compact JSON object with members metric, data, jobName, epochMs in order.

    Null members are left out; non-ASCII text is written as itself.
    """
    return F.to_json(
        F.struct(
            _c(metric).alias("metric"),
            _c(data).alias("data"),
            _c(job_name).alias("jobName"),
            _c(epoch_ms).cast("bigint").alias("epochMs"),
        )
    )


def default_csv(epoch_ms: Column | str) -> Column:
    """The base CSV form of a result that defines no other: its epoch ms."""
    return _c(epoch_ms).cast("string")


def default_text(epoch_ms: Column | str) -> Column:
    """The base text form of a result that defines no other: ``epochMs=<ms>``."""
    return F.concat(F.lit("epochMs="), _c(epoch_ms).cast("string"))


def console_frame(body: Column | str) -> Column:
    """``result=<length>``, a line feed, then the body; length in code points."""
    b = _c(body)
    return F.concat(F.lit("result="), F.length(b).cast("string"), F.lit("\n"), b)
