"""The previous row in a long ordered sequence, without one task per sequence.

A window ``lag`` over (topic, partition) would put a whole topic partition,
possibly a third of all rows, into one task.  Here each sequence is cut into
buckets of the ordering value; ``lag`` runs within a bucket, and the first row
of a bucket takes the last row of the nearest earlier non-empty bucket from a
per-bucket summary, which has one row per bucket.  The summary is joined on
the window's own partitioning keys, so the rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def with_previous(
    df: DataFrame,
    partition_by: Sequence[str],
    order: str,
    carry: Sequence[str] = (),
    *,
    bucket_width: int = 1 << 20,
    prefix: str = "prev_",
    drop_repeats: bool = False,
) -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<c>`` for each ``c`` in ``carry``: the
    values of the row with the next lower ``order`` in the same sequence, or
    null for the first row.  ``order`` is an integer column.

    With ``drop_repeats``, rows whose ``order`` value repeats are taken as
    copies of one record: one of them is kept, and the previous row of a
    record is the previous distinct ``order`` value.
    """
    parts = list(partition_by)
    fields = [order, *carry]
    b = df.withColumn("_bucket", F.expr(f"floor({order} / {int(bucket_width)})").cast("bigint"))
    within = Window.partitionBy(*parts, "_bucket").orderBy(order)
    lagged = b.select("*", *[F.lag(f).over(within).alias("_lag_" + f) for f in fields])
    if drop_repeats:
        lagged = lagged.filter(F.col("_lag_" + order).isNull() | (F.col("_lag_" + order) != F.col(order)))
    last_of_bucket = b.groupBy(*parts, "_bucket").agg(
        F.max_by(F.struct(*[F.col(f) for f in fields]), F.col(order)).alias("_last")
    )
    across = Window.partitionBy(*parts).orderBy("_bucket")
    prev_bucket = last_of_bucket.select(*parts, "_bucket", F.lag("_last").over(across).alias("_prev"))
    joined = lagged.join(prev_bucket, [*parts, "_bucket"], "left")
    first = F.col("_lag_" + order).isNull()
    return joined.select(
        *[c for c in df.columns],
        *[F.when(first, F.col("_prev")[f]).otherwise(F.col("_lag_" + f)).alias(prefix + f) for f in fields],
    )
