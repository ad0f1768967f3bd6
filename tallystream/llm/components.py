"""Connected components of a link table, by repeated grouping in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallystream.session import ensure_checkpoint_dir


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Per node the smallest id among its neighbours and itself."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, component) for every node of ``links``; component is its smallest reachable node.

    Each pass hooks a node's larger neighbours to its smallest one (first over
    all neighbours, then over the smaller ones only), which halves the height
    of the trees at least, so the number of passes grows with the logarithm of
    the longest chain. A node with very many links is never gathered: its
    minimum is pre-aggregated and the join back splits if it is skewed. Rows
    with a null end and links of a node to itself add nothing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).where("u > v").distinct().checkpoint()
    state = None
    while True:
        both = _both_ways(edges)
        edges = both.join(_lowest_neighbour(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lows = _lowest_neighbour(edges)
        joined = edges.join(lows, "u")
        edges = joined.select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e")).select("e.*").where("u > v").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
