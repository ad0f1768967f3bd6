"""Nearest vectors by inner product: blocks of 8-bit products, then exact scores for what may still win.

Queries and candidates are dealt to a grid of cells of bounded size. In a
cell, one matrix product of 8-bit codes gives every score up to a known
quantisation error. A pair survives if its upper bound reaches the k-th
largest lower bound of its query; survivors are scored again in double
precision, and a heap per query keeps the best. Nothing is lost: a pair that
falls out is certainly not among the k nearest.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tallystream.sources.tables import read_table

#: Vectors of a cell, at most about so many of each kind.
CANDIDATES_PER_CELL, QUERIES_PER_CELL = 8192, 4096
#: Candidates multiplied at once.
TILE = 2048


def _codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, their scale, and the lengths of the coded vectors and of what the codes miss."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None])
    coded = codes * scale[:, None]
    return codes.astype(np.int8), scale, np.linalg.norm(coded, axis=1), np.linalg.norm(vectors - coded, axis=1)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact products of 8-bit codes: sums over 512 places fit a 32-bit float."""
    parts = range(0, left.shape[1], 512)
    return sum((left[:, i : i + 512].astype(np.float32) @ right[:, i : i + 512].astype(np.float32).T).astype(np.float64) for i in parts)


def search_cell(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """Per query its k best (score, -id), best first, a query's own id left out."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    q_codes, q_scale, q_length, q_missed = _codes(queries)
    for at in range(0, len(ids), TILE):
        tile, tile_ids = vectors[at : at + TILE], ids[at : at + TILE]
        codes, scale, length, missed = _codes(tile)
        score = _products(q_codes, codes) * q_scale[:, None] * scale
        error = (q_missed[:, None] * (length + missed) + q_length[:, None] * missed) * (1 + 1e-9) + 1e-9 * q_length[:, None] * length
        own = query_ids[:, None] == tile_ids
        lower = np.where(own, -np.inf, score - error)
        least = np.partition(lower, -k, axis=1)[:, -k] if lower.shape[1] > k else np.full(len(lower), -np.inf)
        least = np.maximum(least, [h[0][0] if len(h) == k else -np.inf for h in heaps])
        row, column = np.nonzero((score + error >= least[:, None]) & ~own)
        exact = np.einsum("ij,ij->i", queries[row], tile[column])
        for i, found in zip(row.tolist(), zip(exact.tolist(), (-tile_ids[column]).tolist(), strict=True), strict=True):
            if len(heaps[i]) < k:
                heapq.heappush(heaps[i], found)
            elif found > heaps[i][0]:
                heapq.heapreplace(heaps[i], found)
    return [sorted(h, reverse=True) for h in heaps]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """Return (query_id, rank, vec_id, score): the k largest inner products of each query, nearest first.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries.
    Every other row is a candidate. Ties go to the smaller vec_id. Vectors that are
    null, all zero, or hold a null or non-finite component take no part, and
    only vectors of one length are compared. A repeated row is a candidate of its
    own, so its vec_id can be found twice. Further columns are ignored, and an empty table gives no rows.
    """
    x = F.col("embedding")
    usable = x.isNotNull() & F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))) & F.exists(x, lambda v: v != 0)
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), x.cast("array<double>").alias("embedding"), is_query.alias("is_query"))
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    across, down = math.ceil(total / CANDIDATES_PER_CELL) or 1, math.ceil(asked / QUERIES_PER_CELL) or 1
    place = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    candidates = rows.select("*", F.lit(False).alias("asks"), place(across, 1).alias("column"), F.explode(every(down)).alias("row"))
    queries = rows.where("is_query").select("*", F.lit(True).alias("asks"), F.explode(every(across)).alias("column"), place(down, 2).alias("row"))

    def cell(pdf: pd.DataFrame) -> pd.DataFrame:
        asks = pdf["asks"].to_numpy(dtype=bool)
        out = []
        if asks.any() and not asks.all():
            data, ids = np.stack(pdf["embedding"].to_numpy()), pdf["vec_id"].to_numpy()
            best = search_cell(ids[asks], data[asks], ids[~asks], data[~asks], k)
            out = [(q, -i, s) for q, heap in zip(ids[asks], best, strict=True) for s, i in heap]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    cells = candidates.unionByName(queries).withColumn("size", F.size("embedding"))
    found = cells.groupBy("row", "column", "size").applyInPandas(cell, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of every twentieth embedding among all others."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
