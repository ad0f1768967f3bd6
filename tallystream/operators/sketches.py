"""Fixed-memory summaries: count-min sketch and Misra-Gries heavy hitters.

Both are mergeable: every task builds a partial summary of bounded size and
the partials are combined, so neither grows with the data in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F


def count_min_cells(keys: DataFrame, key: str, width: int, depth: int, seed: int = 17) -> DataFrame:
    """The sketch as a table ``(row, cell, c)`` of ``depth x width`` counters.

    Each input row adds 1 to one cell per sketch row.  The aggregation is
    partial per task (at most depth*width groups), so the shuffle carries at
    most depth*width rows per task whatever the input size.
    """
    rows = keys.select(F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"), F.col(key))
    cells = rows.select("row", F.pmod(F.xxhash64(F.col("row"), F.lit(seed), F.col(key)), F.lit(width)).alias("cell"))
    return cells.groupBy("row", "cell").agg(F.count(F.lit(1)).alias("c"))


def count_min_estimates(
    keys: DataFrame, key: str, *, epsilon: float = 0.0002, delta: float = 0.001, seed: int = 17
) -> DataFrame:
    """Estimated count per distinct key: never below the true count, and above
    it by at most ``epsilon * N`` with probability ``1 - delta`` per key.

    The sketch has ceil(e/epsilon) x ceil(ln(1/delta)) counters, fixed by the
    two parameters, so it is broadcast to the distinct keys to read it.
    """
    width = int(math.ceil(math.e / epsilon))
    depth = int(math.ceil(math.log(1.0 / delta)))
    # The keys are read twice (to fill the sketch and to list the distinct
    # keys); a checkpoint of the single key column replaces a second decode.
    keys = keys.select(key).checkpoint(eager=True)
    sketch = count_min_cells(keys, key, width, depth, seed)
    distinct = keys.distinct()
    probes = distinct.select(
        F.col(key), F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    ).select(key, "row", F.pmod(F.xxhash64(F.col("row"), F.lit(seed), F.col(key)), F.lit(width)).alias("cell"))
    joined = probes.join(F.broadcast(sketch), ["row", "cell"])
    return joined.groupBy(key).agg(F.min("c").alias("cnt_est"))


def _misra_gries_partition(key: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            n += len(pdf)
            counts = pdf[key].value_counts(dropna=True)
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        out = pd.DataFrame({key: list(counters.index) + [None], "c": list(counters.values) + [n]})
        yield out.astype({"c": "int64"})

    return summarize


def misra_gries(keys: DataFrame, key: str, k: int) -> tuple[DataFrame, int]:
    """Merged Misra-Gries summary with ``k`` counters: (summary, N).

    Each task keeps at most k counters while it reads its rows (in Arrow
    batches); the task summaries are added by key, then the (k+1)-th largest
    sum is subtracted from every counter.  Estimates are never above the true
    count and below it by at most N/(k+1).  N, the exact row count, comes
    from the same pass.  The summed table holds at most (tasks x k) rows and
    is checkpointed; the cut and N are two aggregated scalars read from it.
    """
    schema = f"{key} string, c bigint"
    parts = keys.select(key).mapInPandas(_misra_gries_partition(key, k), schema)
    summed = parts.groupBy(key).agg(F.sum("c").alias("c")).checkpoint(eager=True)
    total_row = summed.filter(F.col(key).isNull()).agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n")).first()
    counters = summed.filter(F.col(key).isNotNull())
    top = counters.orderBy(F.col("c").desc()).limit(k + 1).agg(F.count(F.lit(1)).alias("m"), F.min("c").alias("low")).first()
    cut = int(top["low"]) if top["m"] > k else 0
    summary = counters.select(key, (F.col("c") - F.lit(cut)).alias("cnt_est"))
    return summary.filter(F.col("cnt_est") > 0), int(total_row["n"])


def heavy_hitters(keys: DataFrame, key: str, phi: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Keys holding at least ``phi`` of all rows, with no key below ``phi - epsilon``.

    Output ``key, cnt_est, share_est`` with ``cnt_est`` in [cnt - epsilon*N, cnt].
    """
    if not 0 < epsilon < phi <= 1:
        raise ValueError("need 0 < epsilon < phi <= 1")
    k = int(math.ceil(1.0 / epsilon))
    summary, n = misra_gries(keys, key, k)
    return summary.filter(F.col("cnt_est") >= F.lit((phi - epsilon) * n)).select(
        key, "cnt_est", (F.col("cnt_est") / F.lit(float(n) if n else 1.0)).alias("share_est")
    )
