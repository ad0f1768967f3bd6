"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidate links.

A document is the set of its distinct shingles, runs of a few words. Documents with equal
sets form a class, and only class representatives are compared. One hash per
shingle fills the bins of a sketch (the top bits name the bin, the smallest
hash wins); an empty bin borrows from the first filled bin in an order of its
own, so sketches stay comparable at any length. Representatives that agree on
a whole band of bins share a bucket.

A bucket proposes a star: its smallest member with every other one. Links are
confirmed on full sets and joined into components. Buckets whose members then
still lie in several components are finished exactly. The members outside
the bucket's largest component are compared with all others, block by block,
and only confirmed links come out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallystream.llm.components import connected_components
from tallystream.llm.hashing import mix, pair_hashes, word_hashes
from tallystream.session import ensure_checkpoint_dir
from tallystream.sources.tables import read_table

BINS, ROWS = 128, 4
BANDS = BINS // ROWS
#: Two sets are linked if 100 * |intersection| >= LINK_PERCENT * |union|.
LINK_PERCENT = 80
#: Sketches of linked sets agree on more bins than this, by over four standard deviations.
LEAST_AGREEMENT = int(0.6 * BINS)
#: Members of a crowded bucket that one task compares with as many others.
BLOCK = 512
_ORDERS = np.stack([np.random.default_rng(7 + i).permutation(BINS) for i in range(BINS)])


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one shingle as a whole."""
    words = word_hashes((text or "").encode().lower())
    runs = words[: max(1, len(words) - size + 1)]
    for i in range(1, min(size, len(words))):
        runs = pair_hashes(runs, words[i : i + len(runs)])
    return np.unique(runs)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """One value per bin from sorted distinct hashes (at least one)."""
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], bins[1:] != bins[:-1])))
    filled, values = np.zeros(BINS, dtype=bool), np.zeros(BINS, dtype=np.uint64)
    filled[bins[first]], values[bins[first]] = True, hashes[first]
    if filled.all():
        return values
    donor = _ORDERS[np.arange(BINS), filled[_ORDERS].argmax(axis=1)]
    return np.where(filled, values, values[donor])


def _describe(text: str | None, size: int) -> tuple:
    hashes = shingles(text, size)
    if not len(hashes):
        return 0, None, None, None
    values = sketch(hashes)
    bands = np.arange(BANDS, dtype=np.uint64)
    for column in values.reshape(BANDS, ROWS).T:
        bands = pair_hashes(bands, column)
    key = np.array([mix(hashes).sum(), mix(hashes ^ np.uint64(0x5BD1E995)).sum()], dtype=np.uint64)
    return len(hashes), key.tobytes(), (mix(values) & np.uint64(255)).astype(np.uint8).tobytes(), bands.view(np.int64)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = pd.DataFrame([_describe(t, size) for t in pdf["text"]], columns=["n_shingles", "set_key", "bins", "bands"])
            yield out.assign(doc_id=pdf["doc_id"].to_numpy())[["doc_id", "n_shingles", "set_key", "bins", "bands"]]

    return docs.mapInPandas(describe, "doc_id long, n_shingles long, set_key binary, bins binary, bands array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for at in range(0, len(pdf), 500):
                part = pdf.iloc[at : at + 500]
                yield pd.DataFrame({"node": part["doc_id"].to_numpy(), "hashes": [shingles(t, size).view(np.int64) for t in part["text"]]})

    return docs.mapInPandas(collect, "node long, hashes array<long>")


def _cell_links(left: list[tuple], right: list[tuple], triangle: bool) -> list[tuple[int, int]]:
    """Confirmed links between members (node, component, bins, hashes) of two blocks, one per pair of components."""
    component = np.array([m[1] for m in right])
    bins = np.stack([m[2] for m in right])
    sizes = np.array([len(m[3]) for m in right])
    found = []
    for i, (node, own, own_bins, hashes) in enumerate(left):
        own = component[i] if triangle else own
        near = (component != own) & ((bins == own_bins).sum(axis=1) > LEAST_AGREEMENT)
        near[: i + 1 if triangle else 0] = False
        for j in np.flatnonzero(near):
            if component[j] == own:
                continue
            both = len(np.intersect1d(hashes, right[j][3], assume_unique=True))
            if 100 * both >= LINK_PERCENT * (len(hashes) + sizes[j] - both):
                found.append((node, right[j][0]))
                component[component == component[j]] = own
    return found


def _finish_cell(pdf: pd.DataFrame) -> pd.DataFrame:
    """All links across components between the two blocks of one cell."""
    members = [(n, c, np.frombuffer(b, dtype=np.uint8), np.asarray(h)) for n, c, b, h in zip(pdf["node"], pdf["component"], pdf["bins"], pdf["hashes"], strict=True)]
    block, (row, column) = pdf["block"].to_numpy(), (pdf["row"].iat[0], pdf["col"].iat[0])
    left, right = ([m for m, b in zip(members, block, strict=True) if b == k] for k in (row, column))
    return pd.DataFrame(_cell_links(left, right, row == column) if left and right else [], columns=["a", "b"], dtype="int64")


def _finish(members: DataFrame, components: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that the stars missed, from buckets whose members lie in several components.

    Members of a bucket's largest component need no comparison with each other: they
    meet only the rest, which has few members once a star has linked a group.
    """
    placed = members.where("size > 2").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    held = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = held.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"))
    in_blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    open_buckets = largest.where("main.n < n").select("bucket", F.col("main.component").alias("main"), in_blocks(F.col("main.n")).alias("near"), in_blocks(F.col("n") - F.col("main.n")).alias("far"))
    blocks = placed.join(open_buckets, "bucket").withColumn("is_main", F.col("component") == F.col("main"))
    part = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    blocks = blocks.withColumn("block", F.when(F.col("is_main"), part("near")).otherwise(F.col("near") + part("far")))
    meets = F.sequence(F.when(F.col("is_main"), F.col("near")).otherwise(0), F.col("near") + F.col("far") - 1)
    cells = blocks.select("bucket", "node", "component", "block", F.explode(meets).alias("other")).select("*", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("col"))
    full = cells.join(classes.select("node", "bins"), "node").join(sets, "node")
    return full.groupBy("bucket", "row", "col").applyInPandas(_finish_cell, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case. Documents are linked if their shingle sets have a similarity of 0.8
    or more; component_id is the smallest doc_id reachable over links. A null
    or blank text has no shingles, links to nothing and is kept. Equal texts
    are linked. Further columns are ignored, and an empty table gives an empty
    result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = _sketches(docs, shingle_words).checkpoint()
    ids = sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    classes = ids.join(sketches.select(F.col("doc_id").alias("node"), "n_shingles", "bins", "bands"), "node")

    rows = classes.select("node", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size"), F.min("node").alias("centre"), F.bit_xor(F.xxhash64("node")).alias("who")).where("size > 1")
    one_each = shared.groupBy("who", "size", "centre").agg(F.min("bucket").alias("bucket"))
    members = rows.join(one_each.drop("who"), "bucket").checkpoint()

    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    sets = _sets(docs.join(wanted, "doc_id", "left_semi"), shingle_words).checkpoint()
    pairs = members.where("node <> centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    side = lambda name: sets.select(F.col("node").alias(name), F.col("hashes").alias(f"{name}_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    stars = pairs.join(side("a"), "a").join(side("b"), "b").where(100 * both >= LINK_PERCENT * (F.size("a_set") + F.size("b_set") - both)).select("a", "b").checkpoint()

    first = connected_components(stars, "a", "b")
    more = _finish(members, first, classes, sets)
    linked = connected_components(first.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more), "a", "b")
    known = sketches.select("doc_id", "n_shingles", "set_key").join(ids, "set_key", "left").join(linked, "node", "left")
    component = F.coalesce("component", "node", "doc_id")
    return known.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the whole documents table, by shared pairs of words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)
