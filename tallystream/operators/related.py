"""For each key, the other keys that share most members with it: a sparse matrix product in tiles.

Keys are dealt out to tiles of bounded size. A member is one row per tile, with
the places of its keys there, so a member with thousands of keys meets itself
in a few rows instead of millions of pairs. Each pair of tiles counts once, for both
of its tiles, in a matrix of fixed size while its rows stream by, and only the best of
each key leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tallystream.session import ensure_checkpoint_dir

#: Keys of a tile, on average. Members with few keys give a row for almost each pair of them if tiles are small.
TILE_KEYS = 4000
#: Pairs of keys that a row may add together with the other rows of its batch; a row with more adds them by itself.
ROW_PAIRS = 256
#: Rows of a matrix that are put in order at once.
ORDERED_ROWS = 256


def _best(counts: np.ndarray, tiles: tuple[int, int], top: int, least: int) -> Iterator[pa.RecordBatch]:
    """The ``top`` largest counts of each row, ties to the first column."""
    busy = np.flatnonzero(counts.max(axis=1) >= least)
    for rows in np.split(busy, range(ORDERED_ROWS, len(busy), ORDERED_ROWS)):
        # The column breaks ties: one number holds both, so a partial sort is enough.
        order = counts[rows].astype(np.int64) * counts.shape[1] + np.arange(counts.shape[1])[::-1]
        columns = np.argpartition(-order, min(top, order.shape[1]) - 1, axis=1)[:, :top]
        n = np.take_along_axis(counts[rows], columns, axis=1)
        keep = n >= least
        slots = np.repeat(rows, keep.sum(axis=1))
        values = np.full(len(slots), tiles[0]), slots, np.full(len(slots), tiles[1]), columns[keep], n[keep]
        yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in values], ["tile", "slot", "other_tile", "other_slot", "n"])


def _add_pairs(counts: np.ndarray, rows: pa.ListArray, columns: pa.ListArray) -> None:
    """Add 1 to ``counts`` for every pair of a slot in ``rows`` and one in ``columns`` of the same member."""
    (row_at, row), (column_at, column) = ((x.offsets.to_numpy(), x.values.to_numpy()) for x in (rows, columns))
    n_rows, n_columns = np.diff(row_at), np.diff(column_at)
    many = n_rows.astype(np.int64) * n_columns > ROW_PAIRS
    for i in np.flatnonzero(many):
        counts[np.ix_(row[row_at[i] : row_at[i + 1]], column[column_at[i] : column_at[i + 1]])] += 1
    member = np.repeat(np.arange(len(many)), n_rows)
    taken = np.where(many, 0, n_columns)[member]
    first = np.repeat(column_at[member] - taken.cumsum() + taken, taken)
    pairs = np.repeat(row[row_at[0] : row_at[-1]].astype(np.int64), taken) * counts.shape[1] + column[np.arange(len(first)) + first]
    np.add.at(counts.reshape(-1), pairs, 1)


def most_shared(pairs: DataFrame, key: str, member: str, top: int, least: int) -> DataFrame:
    """Return (key, rank, related, n): the ``top`` other keys with which a key shares most members, ``least`` or more.

    ``pairs`` holds a key and a member in each row; repeated rows and nulls don't
    count. Ties go to the key that comes first in binary order.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    pairs = pairs.select(F.col(key).alias("key"), F.col(member).alias("member")).where("key is not null and member is not null").distinct().checkpoint()
    keys = pairs.select("key").distinct()
    tiles = math.ceil(keys.count() / TILE_KEYS) or 1
    keys = keys.withColumn("tile", F.pmod(F.xxhash64("key"), F.lit(tiles)))
    keys = keys.withColumn("slot", F.row_number().over(Window.partitionBy("tile").orderBy("key")) - 1).checkpoint()
    width = (keys.agg(F.max("slot")).first()[0] or 0) + 1
    held = pairs.join(keys, "key").groupBy("member", "tile").agg(F.collect_list("slot").alias("slots"))
    others = held.select("member", F.col("tile").alias("other_tile"), F.col("slots").alias("other_slots"))
    met = held.join(others, "member").where("tile < other_tile or tile = other_tile and size(slots) > 1")

    def best_of_both(counts: np.ndarray, tiles: tuple[int, int]) -> Iterator[pa.RecordBatch]:
        if tiles[0] == tiles[1]:
            np.fill_diagonal(counts, 0)  # a key doesn't count as its own partner
        else:
            yield from _best(counts.T, tiles[::-1], top, least)
        yield from _best(counts, tiles, top, least)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, at = np.zeros((width, width), dtype=np.int32), None
        for batch in batches:
            tile, other = batch.column("tile").to_numpy(), batch.column("other_tile").to_numpy()
            starts = np.flatnonzero((np.diff(tile, prepend=-1) != 0) | (np.diff(other, prepend=-1) != 0))
            for start, end in zip(starts, [*starts[1:], len(tile)], strict=True):
                here = int(tile[start]), int(other[start])
                if at is not None and here != at:
                    yield from best_of_both(counts, at)
                    counts[:] = 0
                at = here
                _add_pairs(counts, *(batch.column(name).slice(start, end - start) for name in ("slots", "other_slots")))
        if at is not None:
            yield from best_of_both(counts, at)

    dealt = met.select("tile", "other_tile", "slots", "other_slots").repartition("tile", "other_tile").sortWithinPartitions("tile", "other_tile")
    best = dealt.mapInArrow(count, "tile long, slot long, other_tile long, other_slot long, n long")
    names = keys.select(F.col("tile").alias("other_tile"), F.col("slot").cast("long").alias("other_slot"), F.col("key").alias("related"))
    named = best.join(keys.withColumn("slot", F.col("slot").cast("long")), ["tile", "slot"]).join(names, ["other_tile", "other_slot"])
    order = Window.partitionBy("key").orderBy(F.desc("n"), "related")
    return named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(F.col("key").alias(key), "rank", "related", "n")
