"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Vectors are turned into integers and cut into equal parts; each part position
has a codebook of its own, refined by Lloyd's algorithm. Both sides are kept in
trees: blocks of vectors, whose parts are halved again and again along their
widest component, and the codebook's entries. Distance bounds between the boxes
of two nodes rule out entries for many parts at once. Where one entry is
left, the whole node is assigned to it and its sum, kept with the tree, is
added; the parts of nodes that stay uncertain are compared one by one.
All arithmetic is exact, in 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallystream.llm.storage import written
from tallystream.session import ensure_checkpoint_dir
from tallystream.sources.tables import read_table

#: Integer steps per unit of a component, and the largest component; sums of squares then fit 64 bits.
STEPS, LARGEST = 256, 1 << 18
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Vectors of a block, and parts in a leaf of its trees.
BLOCK_ROWS, LEAF = 4096, 16


class Tree(NamedTuple):
    """A binary tree over points, all leaves equally deep; level k has 2**k nodes."""

    order: np.ndarray  # the points' numbers, leaf by leaf; -1 fills up the leaves
    points: np.ndarray  # in that order
    low: list[np.ndarray]  # by level, the boxes of the nodes
    high: list[np.ndarray]


def plant(points: np.ndarray, leaf: int) -> Tree:
    """Halve the points along the widest component of each node until leaves hold ``leaf`` of them."""
    n = len(points)
    depth = max(0, int(np.ceil(np.log2(n / leaf))))
    fill = (leaf << depth) - n
    order = np.concatenate((np.arange(n), np.full(fill, -1)))[None]
    points = np.concatenate((points, np.repeat(points[-1:], fill, axis=0)))[None]
    low, high = [points.min(axis=1)], [points.max(axis=1)]
    for _ in range(depth):
        widest = (high[-1] - low[-1]).argmax(axis=1)
        rank = np.take_along_axis(points, widest[:, None, None], axis=2)[..., 0].argsort(axis=1, kind="stable")
        order = np.take_along_axis(order, rank, axis=1).reshape(2 * len(order), -1)
        points = np.take_along_axis(points, rank[..., None], axis=1).reshape(len(order), -1, points.shape[2])
        low.append(points.min(axis=1))
        high.append(points.max(axis=1))
    return Tree(order.ravel(), points.reshape(-1, points.shape[2]), low, high)


def nearest_entries(parts: Tree, codebook: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (firsts, size, entries): the parts firsts[i] .. firsts[i] + size - 1 of the tree are nearest to entries[i].

    Ties go to the entry with the lower number.
    """
    entries, number = np.unique(codebook, axis=0, return_index=True)  # of equal entries the first
    theirs = plant(entries, 1)
    depth, their_depth = len(parts.low) - 1, len(theirs.low) - 1
    node, entry = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
    for level in range(max(depth, their_depth) + 1):
        mine, other = min(level, depth), min(level, their_depth)
        if level:
            if level <= depth:
                node, entry = np.concatenate((2 * node, 2 * node + 1)), np.tile(entry, 2)
            if level <= their_depth:
                node, entry = np.tile(node, 2), np.concatenate((2 * entry, 2 * entry + 1))
        low, high = parts.low[mine][node], parts.high[mine][node]
        their_low, their_high = theirs.low[other][entry], theirs.high[other][entry]
        gap = np.maximum(np.maximum(low - their_high, their_low - high), 0)
        span = np.maximum(high - their_low, their_high - low)
        least, most = (gap * gap).sum(axis=1), (span * span).sum(axis=1)
        bound = np.full(1 << mine, np.iinfo(np.int64).max)
        np.minimum.at(bound, node, most)
        close = least <= bound[node]
        node, entry = node[close], entry[close]
        if other == their_depth:  # boxes of single entries
            real = theirs.order[entry] >= 0
            node, entry = node[real], entry[real]
            alone = np.bincount(node, minlength=1 << mine)[node] == 1
            size = len(parts.points) >> mine
            yield node[alone] * size, size, number[theirs.order[entry[alone]]]
            node, entry = node[~alone], entry[~alone]
    if len(node):
        by_node = node.argsort(kind="stable")
        node, entry = node[by_node], number[theirs.order[entry[by_node]]]
        points = parts.points.reshape(1 << depth, -1, codebook.shape[1])
        apart = np.stack([((points[node, i] - codebook[entry]) ** 2).sum(axis=1) for i in range(points.shape[1])], axis=1)
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        best = np.minimum.reduceat(apart, starts)
        group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(node)))
        winner = np.minimum.reduceat(np.where(apart == best[group], entry[:, None], len(codebook)), starts)
        firsts = node[starts][:, None] * points.shape[1] + np.arange(points.shape[1])
        yield firsts.ravel(), 1, winner.ravel()


def _integer_vectors(vectors: DataFrame, parts: int, group: str) -> DataFrame:
    """(vec_id, label, parts): usable vectors as integers."""
    x = F.col("embedding")
    usable = F.col("vec_id").isNotNull() & x.isNotNull() & F.forall(x, lambda v: F.coalesce(F.abs(v) < LARGEST, F.lit(False)))
    whole = F.transform(x.cast("array<double>"), lambda v: F.floor(v * STEPS).cast("int"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(group).alias("label"), F.when(usable, whole).alias("parts"))
    return rows.where((F.size("parts") > 0) & (F.size("parts") % parts == 0))


def _blocks(rows: DataFrame, length: int, parts: int) -> DataFrame:
    """Vectors in blocks with a tree over each part position, one row a block."""
    label = rows.schema["label"].dataType.simpleString()

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                some = batch.slice(at, BLOCK_ROWS)
                data = some.column("parts").flatten().to_numpy().reshape(some.num_rows, parts, -1).astype(np.int64)
                trees = [plant(data[:, i], LEAF) for i in range(parts)]
                ends = pa.array([0, some.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(ends, some.column("vec_id")),
                        pa.ListArray.from_arrays(ends, some.column("label")),
                        pa.array([np.concatenate([t.order for t in trees]).astype("<i4").tobytes()], pa.binary()),
                        pa.array([np.concatenate([t.points for t in trees]).astype("<i4").tobytes()], pa.binary()),
                    ],
                    ["vec_ids", "labels", "orders", "points"],
                )

    same = rows.where(F.size("parts") == length)
    return same.mapInArrow(build, f"vec_ids array<bigint>, labels array<{label}>, orders binary, points binary")


def _trees(orders: pa.Scalar, points: pa.Scalar, parts: int) -> list[Tree]:
    """The trees of a block as they were built; boxes come from the order of the points."""
    order = np.frombuffer(orders.as_py(), dtype="<i4").reshape(parts, -1)
    data = np.frombuffer(points.as_py(), dtype="<i4").reshape(parts, order.shape[1], -1).astype(np.int64)
    levels = [1 << k for k in range((order.shape[1] // LEAF).bit_length())]
    boxes = [[data.reshape(parts, n, -1, data.shape[2])] for n in levels]
    return [Tree(order[i], data[i], [b[0][i].min(axis=1) for b in boxes], [b[0][i].max(axis=1) for b in boxes]) for i in range(parts)]


def _refined(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks after one round: each entry moves to the floored mean of its parts; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            for orders, points in zip(batch.column("orders"), batch.column("points"), strict=True):
                for i, tree in enumerate(_trees(orders, points, parts)):
                    held = np.column_stack((tree.points, np.ones(len(tree.points), dtype=np.int64))) * (tree.order >= 0)[:, None]
                    sums = np.concatenate((np.zeros((1, width + 1), dtype=np.int64), held.cumsum(axis=0)))
                    for firsts, size, nearest in nearest_entries(tree, codebooks[i]):
                        np.add.at(total[i], nearest, sums[firsts + size] - sums[firsts])
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel()[places])], ["place", "total"])

    # At most one row for each number of the codebooks.
    rows = blocks.select("orders", "points").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
    total = np.zeros(parts * entries * (width + 1), dtype=np.int64)
    for place, value in rows:
        total[place] = value
    total = total.reshape(parts, entries, width + 1)
    count = total[..., -1:]
    return np.where(count > 0, total[..., :-1] // np.maximum(count, 1), codebooks)


def _coded(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(vec_id, label, codes, error) of every vector in the blocks."""
    parts = len(codebooks)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                block = batch.slice(at, 1)
                ids, labels = block.column("vec_ids").flatten(), block.column("labels").flatten()
                codes, error = np.zeros((len(ids), parts), dtype=np.uint8), np.zeros(len(ids), dtype=np.int64)
                for i, tree in enumerate(_trees(block.column("orders")[0], block.column("points")[0], parts)):
                    code = np.zeros(len(tree.order), dtype=np.uint8)
                    for firsts, size, nearest in nearest_entries(tree, codebooks[i]):
                        code[firsts[:, None] + np.arange(size)] = nearest[:, None]
                    real = tree.order >= 0
                    codes[tree.order[real], i] = code[real]
                    error[tree.order[real]] += ((tree.points - codebooks[i][code]) ** 2).sum(axis=1)[real]
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], ["vec_id", "label", "codes", "error"])

    label = blocks.schema["labels"].dataType.elementType.simpleString()
    return blocks.mapInArrow(encode, f"vec_id long, label {label}, codes binary, error long")


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, group: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Code every vector of ``vectors`` (vec_id, embedding, and the column ``group``).

    Returns the coded rows (vec_id, label, codes, error) and the codebooks (part,
    entry, component), in steps of 1/256. ``codes`` has one byte for each part;
    ``error`` is the squared distance to the coded vector. The codebooks start
    as the parts of the vectors with the smallest ids. Left out are rows without a
    vec_id or vector, vectors that hold a null, a non-finite component or one of
    262,144 or more, and vectors whose length is not that of the first, or not
    a multiple of ``parts``. Repeated rows are coded, and count, one by one. An
    empty table gives no rows and empty codebooks; other columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte: entries must be 1 to 256")
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = _integer_vectors(vectors, parts, group)
    first = [r["parts"] for r in rows.orderBy("vec_id", "parts").select("parts").limit(entries).collect()]
    length = len(first[0]) if first else parts
    if any(len(x) != length for x in first):
        first = [r["parts"] for r in rows.where(F.size("parts") == length).orderBy("vec_id", "parts").select("parts").limit(entries).collect()]
    codebooks = np.array(first, dtype=np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    blocks = written(_blocks(rows, length, parts), "vector-blocks")
    for _ in range(rounds if first else 0):
        codebooks = _refined(blocks, codebooks)
    return _coded(blocks, codebooks), codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the whole embeddings table, with the error of each label's vectors and a digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = coded.withColumn("labelled", F.col("label").isNotNull()).withColumn("label", F.coalesce("label", F.lit(0)))
    errors = coded.groupBy("label", "labelled").agg(F.sum("error").alias("label_error"))
    return coded.join(errors, ["label", "labelled"]).select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
