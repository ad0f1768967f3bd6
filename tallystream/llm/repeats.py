"""Repeated passages of a corpus: every window of a given length that starts in more than one place.

Two equal windows contain the same anchor, the k-gram with the smallest hash.
Each document is therefore split into segments, one per anchor: all windows
that have this anchor, with their text. Only segments with an equal anchor can
share a window, so they meet in one shard, and an index of the shard's text
finds the windows that occur twice. Each distinct segment is sent once,
however many documents hold it, and segments with an anchor of their own are
not sent at all. An anchor with very many different segments doesn't go to one
task: its windows are counted by hash, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tallystream.llm.hashing import BYTE_VALUES, mix, prefix_sums, range_hashes
from tallystream.llm.storage import written
from tallystream.session import ensure_checkpoint_dir

#: Windows of a document handled at once; a longer document is taken in pieces.
PIECE = 1 << 18
#: Units (bytes or words) of an index built in a task; complete anchors are added up to that. An index takes about 95 times as many bytes of memory.
SHARD_UNITS = 1 << 17
#: Texts that a task turns into Python objects at once. Arrow hands over thousands, which would take many megabytes.
TEXTS_AT_ONCE = 200
#: Different segments of one anchor beyond which its windows are counted by hash.
CROWDED = 2_000
_PLACE = np.uint64((1 << 20) - 1)


@dataclass(frozen=True)
class Passages:
    """What repeats: windows of so many units, the anchor's length, and how a text is read and indexed.

    ``units`` gives a text's units (bytes, or hashes of words).
    ``repeated`` takes concatenated segments with their bounds and marks the
    window starts that occur elsewhere.
    """

    window: int
    gram: int
    units: Callable[[str | None], np.ndarray]
    repeated: Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


def _values(units: np.ndarray) -> np.ndarray:
    return BYTE_VALUES[units] if units.dtype == np.uint8 else mix(units.astype(np.uint64) + np.uint64(1))


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, in linear time: a window is a block's end and the next one's start."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    start = np.minimum.accumulate(blocks, axis=1).ravel()
    end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(end[: len(values) - width + 1], start[width - 1 : len(values)])


def segments(units: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, anchor and content hash of each segment; their windows are all the text's windows, each once."""
    found = [[np.zeros(0, dtype=t)] for t in (np.int64, np.int64, np.uint64, np.uint64)]
    for at in range(0, len(units) - window + 1, PIECE):
        piece = units[at : at + PIECE + window - 1]
        sums = prefix_sums(_values(piece))
        places = np.arange(len(piece) - gram + 1)
        grams = range_hashes(sums, places, places + gram)
        anchor = (_least_in_windows((grams & ~_PLACE) | places.astype(np.uint64), window - gram + 1) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        end = np.append(first[1:], len(anchor)) + window - 1
        for part, new in zip(found, (first + at, end + at, grams[anchor[first]], range_hashes(sums, first, end)), strict=True):
            part.append(new)
    return tuple(np.concatenate(part) for part in found)


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of every run of marks."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], marked.astype(np.int8), [0]))))
    return edges[::2], edges[1::2] - 1


def covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` places lie in one of the ranges."""
    steps = np.zeros(length + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, a few at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """The same for pandas."""
    for part in few_rows(batches):
        yield part.to_pandas()


def _find_segments(docs: DataFrame, passages: Passages) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in few_texts(batches):
            found = [segments(passages.units(t), passages.window, passages.gram) for t in part["text"]]
            start, end, anchor, content = (np.concatenate(x) for x in zip(*found, strict=True))
            doc_id = np.repeat(part["doc_id"].to_numpy(np.int64), [len(f[0]) for f in found])
            columns = [doc_id, start, (end - start).astype(np.int32), anchor.view(np.int64), content.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "size", "anchor", "content"])

    return docs.mapInArrow(find, "doc_id long, start long, size int, anchor long, content long")


def _cut_out(texts: DataFrame, passages: Passages, further: tuple[str, ...]) -> DataFrame:
    """The units of the wanted segments of each text, as binary.

    ``further`` columns are read too, though not used: so the texts' shuffle is the same one that gives the result its columns.
    """

    def rows(anchors: list[np.ndarray], contents: list[np.ndarray], parts: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(anchors)), pa.array(np.concatenate(contents)), pa.array(parts, pa.binary())], ["anchor", "content", "units"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pdf in few_texts(batches):
            anchors, contents, parts, size = [], [], [], 0
            for text, start, length, anchor, content, *_ in pdf.itertuples(index=False):
                units = passages.units(text)
                parts += [units[a:b].tobytes() for a, b in zip(start.tolist(), (start + length).tolist(), strict=True)]
                anchors.append(anchor)
                contents.append(content)
                size += int(length.sum())
                if size >= PIECE:
                    yield rows(anchors, contents, parts)
                    anchors, contents, parts, size = [], [], [], 0
            if parts:
                yield rows(anchors, contents, parts)

    return texts.select("text", "wanted.start", "wanted.size", "wanted.anchor", "wanted.content", *further).mapInArrow(cut, "anchor long, content long, units binary")


def _search_shards(cut: DataFrame, passages: Passages) -> DataFrame:
    """Runs of repeated windows (content, first, last) of segments, shard by shard."""
    kind = passages.units("").dtype

    def search(contents: list[int], texts: list[bytes]) -> pd.DataFrame:
        parts = [np.frombuffer(t, dtype=kind) for t in texts]
        start = np.concatenate(([0], np.cumsum([len(p) + 1 for p in parts])))[:-1]
        end = start + [len(p) for p in parts]
        text = np.zeros(end[-1] + 1, dtype=np.int64)
        for s, p in zip(start, parts, strict=True):
            text[s : s + len(p)] = p.astype(np.int64) + 1
        windows = covered(start, end - passages.window + 1, len(text))
        first, last = _runs(passages.repeated(text, start, end, passages.window) & windows)
        which = np.searchsorted(start, first, side="right") - 1
        return pd.DataFrame({"content": np.array(contents, dtype=np.int64)[which], "first": first - start[which], "last": last - start[which]})

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        contents, texts, anchor, size = [], [], None, 0
        for pdf in batches:
            for a, c, t in zip(pdf["anchor"].tolist(), pdf["content"].tolist(), pdf["units"], strict=True):
                if a != anchor and size >= SHARD_UNITS:
                    yield search(contents, texts)
                    contents, texts, size = [], [], 0
                anchor, size = a, size + len(t) // kind.itemsize
                contents.append(c)
                texts.append(t)
        if texts:
            yield search(contents, texts)

    rows = cut.select("anchor", "content", "units").repartition("anchor").sortWithinPartitions("anchor")
    return rows.mapInPandas(shards, "content long, first int, last int")


def _count_windows(cut: DataFrame, passages: Passages) -> DataFrame:
    """The same runs for segments of crowded anchors, by counting every window's hash."""
    kind = passages.units("").dtype

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for at in range(0, len(pdf), 200):
                part = pdf.iloc[at : at + 200]
                end = np.cumsum([len(u) // kind.itemsize for u in part["units"]])
                start = np.concatenate(([0], end[:-1]))
                sums = prefix_sums(_values(np.frombuffer(b"".join(part["units"]), dtype=kind)))
                n = end - start - passages.window + 1
                which = np.repeat(np.arange(len(part)), n)
                first = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
                place = start[which] + first
                yield pd.DataFrame({"content": part["content"].to_numpy()[which], "first": first, "hash": range_hashes(sums, place, place + passages.window).view(np.int64)})

    rows = cut.select("content", "units").mapInPandas(windows, "content long, first int, hash long")
    twice = rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    return rows.join(twice, "hash").select("content", "first", F.col("first").alias("last"))


def repeated_ranges(docs: DataFrame, passages: Passages, further: tuple[str, ...] = ()) -> DataFrame:
    """Add to ``docs`` (doc_id, text) arrays with each ``start`` and ``end`` of its repeated passages, null if it has none.

    Both count units; passages may overlap. Windows are compared
    over all documents, the same one included. Rows without doc_id are left out.
    Of the other columns, those named by ``further`` stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", *further).where("doc_id is not null")  # one plain projection, so that its shuffle is reused
    found = written(_find_segments(docs, passages), "segments")
    distinct = found.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "size")).alias("at"))
    rivals = distinct.groupBy("anchor").agg(F.count("*").alias("different")).where("different > 1")
    wanted = distinct.join(rivals, "anchor").select("at.*", "anchor", "content", "different").checkpoint()

    def cut(which: Column) -> DataFrame:
        by_text = wanted.where(which).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "anchor", "content")).alias("wanted"))
        return _cut_out(docs.join(by_text, "doc_id"), passages, further)

    crowded = F.col("different") > CROWDED
    partly = _search_shards(cut(~crowded), passages).unionByName(_count_windows(cut(crowded), passages))
    copies = distinct.where("n > 1").select("content", F.lit(0).alias("first"), (F.col("at.size") - passages.window).alias("last"))
    places = found.select("doc_id", "start", "content").join(partly.unionByName(copies), "content")
    ranges = places.select("doc_id", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + passages.window).alias("end"))
    of_text = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return docs.join(of_text, "doc_id", "left").select("doc_id", "text", "ranges.start", "ranges.end", *further)
