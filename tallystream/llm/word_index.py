"""Repeated word passages, found by backward search in compressed indexes.

Removes every word that lies in a window of 35 words which also starts
elsewhere in the corpus. Each shard of text (see ``repeats``) gets an
FM-index: the words that stand before each suffix, in suffix order, kept in a
wavelet matrix of packed bits. Documents' windows stream through it from their
last word to the first; a window whose matches shrink to one, itself, is
dropped at once, and those that keep two or more over the full length repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallystream.llm.hashing import word_hashes
from tallystream.llm.repeats import Passages, covered, few_texts, repeated_ranges
from tallystream.sources.tables import read_table

WINDOW_WORDS = 35


class WaveletMatrix:
    """Counts of any symbol before any place, one packed bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, distinct: int):
        self.levels = []
        for bit in range(max(1, (distinct - 1).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, dtype=bool)), bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))[:-1]
            self.levels.append((bit, packed, before, int(len(ones) - ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        every = np.arange(distinct)
        self.first = self._descend(every, np.zeros(distinct, dtype=np.int64))

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            block = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & below)
            places = np.where((symbols >> bit) & 1 == 1, zeros + ones, places - ones)
        return places

    def count_before(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self._descend(symbols, places) - self.first[symbols]


class WordIndex:
    """FM-index of a text of symbols 0 .. distinct - 1."""

    def __init__(self, text: np.ndarray, distinct: int):
        rank, reach = text, 1
        while rank.max() + 1 < len(rank):
            following = np.concatenate((rank[reach:] + 1, np.zeros(min(reach, len(rank)), dtype=np.int64)))[: len(rank)]
            rank = np.unique(rank * (len(text) + 2) + following, return_inverse=True)[1]
            reach *= 2
        order = np.argsort(rank)
        self.before = WaveletMatrix(text[order - 1], distinct)
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=distinct))))[:-1]

    def narrow(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Matches of each pattern once a symbol is put before it."""
        start = self.starts[symbols]
        return start + self.before.count_before(symbols, low), start + self.before.count_before(symbols, high)


def repeated_windows(text: np.ndarray, start: np.ndarray, end: np.ndarray, window: int) -> np.ndarray:
    """Marks places whose next ``window`` symbols also start elsewhere in the text."""
    distinct, symbols = np.unique(text, return_inverse=True)
    index = WordIndex(symbols, len(distinct))
    places = np.flatnonzero(covered(start, end - window + 1, len(text)))
    low, high = np.zeros(len(places), dtype=np.int64), np.full(len(places), len(text))
    for offset in range(window - 1, -1, -1):
        low, high = index.narrow(symbols[places + offset], low, high)
        several = high - low > 1
        places, low, high = places[several], low[several], high[several]
    marks = np.zeros(len(text), dtype=bool)
    marks[places] = True
    return marks


def _words(text: str | None) -> np.ndarray:
    """Words as numbers of 62 bits, so that no two words of a corpus are taken for one another."""
    return (word_hashes((text or "").encode()) >> np.uint64(2)).astype(np.int64)


REPEATED_WORDS = Passages(window=WINDOW_WORDS, gram=6, units=_words, repeated=repeated_windows)


_WITHOUT_REPEATS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """Return (doc_id, n_words, n_removed, kept) for every row of ``docs`` (doc_id, text).

    Words are runs of characters other than ASCII white space. ``kept`` are the
    remaining words, joined by one space. All copies of a repeated window go,
    the first one too. A null text has no words; an empty table gives an empty
    result; further columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in few_texts(batches):
            rows = []
            for doc_id, text, start, end in part[["doc_id", "text", "start", "end"]].itertuples(index=False):
                words, removed = (text or "").encode().split(), 0
                size = len(words)
                if start is not None:
                    gone = covered(start, end, size)
                    removed, words = int(gone.sum()), [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                rows.append({"doc_id": doc_id, "n_words": size, "n_removed": removed, "kept": b" ".join(words).decode()})
            yield pa.RecordBatch.from_pylist(rows, _WITHOUT_REPEATS)

    return repeated_ranges(docs, REPEATED_WORDS).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of the whole documents table before and after repeated passages go, with a digest of the rest."""
    rows = remove_repeated_words(read_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
