"""Exact substring de-duplication with suffix arrays, built by induced sorting.

Removes every byte that lies in a string of a given length (400 bytes, if not
said otherwise) which also starts elsewhere in the corpus. Shards of text (see
``repeats``) get a suffix array each: suffixes are classified by whether they are smaller than the next one, the
leftmost ones of each smaller run are sorted, and one pass up and one pass
down the buckets put all others in place. Common prefixes with the neighbour
in that array, computed in text order, tell which strings occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tallystream.llm.hashing import mix, prefix_sums, range_hashes
from tallystream.llm.repeats import Passages, covered, few_rows, repeated_ranges
from tallystream.sources.tables import read_table

LEAST_BYTES = 400


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts after it; the last one counts as smaller."""
    step = np.append(np.sign(np.diff(text)), 1)
    place = np.where(step != 0, np.arange(len(text)), len(text) - 1)
    return step[np.minimum.accumulate(place[::-1])[::-1]] > 0


def _deal(places: np.ndarray, text: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append places to the bucket of their first symbol, in the order given."""
    symbols = text[places]
    order = np.argsort(symbols, kind="stable")
    symbols, places = symbols[order], places[order]
    at = np.flatnonzero(np.concatenate(([True], symbols[1:] != symbols[:-1])))
    for start, end in zip(at.tolist(), [*at[1:].tolist(), len(places)], strict=True):
        buckets[symbols[start]].append(places[start:end])


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Sort all suffixes from sorted leftmost-smaller ones: larger suffixes on the way up, smaller ones on the way down."""
    symbols = int(text.max()) + 1
    seeds: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    _deal(leftmost, text, seeds)
    nothing = np.zeros(0, dtype=np.int64)

    def sweep(order: range, kind: bool, first: list[list[np.ndarray]], then: list[list[np.ndarray]]) -> None:
        for c in order:
            done = 0
            while done < len(first[c]):  # grows while a run of one symbol is followed
                waiting = np.concatenate(first[c][done:])
                done = len(first[c])
                before = waiting[waiting > 0] - 1
                before = before[smaller[before] == kind]
                if len(before):
                    _deal(before, text, first)
            rest = np.concatenate(then[c]) if then[c] else nothing
            before = rest[rest > 0] - 1
            before = before[smaller[before] == kind]
            if len(before):
                _deal(before, text, first)

    larger: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    sweep(range(symbols), False, larger, seeds)
    up = [np.concatenate(x) if x else nothing for x in larger]
    smalls: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    smalls[text[-1]].append(np.array([len(text) - 1]))
    sweep(range(symbols - 1, -1, -1), True, smalls, [[x[::-1]] for x in up])
    return np.concatenate([part for c in range(symbols) for part in (up[c], np.concatenate(smalls[c])[::-1] if smalls[c] else nothing)])


def _sorted_leftmost(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Leftmost-smaller suffixes in order.

    One induced pass sorts the substrings between them, which then get ranks;
    sorting pairs of ranks doubles the length compared until all differ.
    """
    order = _induce(text, smaller, leftmost)
    is_leftmost = np.zeros(len(text), dtype=bool)
    is_leftmost[leftmost] = True
    order = order[is_leftmost[order]]
    index = np.zeros(len(text), dtype=np.int64)
    index[leftmost] = np.arange(len(leftmost))
    end = np.minimum(np.append(leftmost[1:], len(text) - 1) + 1, len(text))
    key = range_hashes(prefix_sums(mix(text)), leftmost, end)[index[order]]
    rank = np.zeros(len(leftmost), dtype=np.int64)
    rank[index[order]] = np.cumsum(np.concatenate(([0], key[1:] != key[:-1])))
    reach = 1
    while len(rank) and rank.max() + 1 < len(rank):
        following = np.concatenate((rank[reach:] + 1, np.zeros(min(reach, len(rank)), dtype=np.int64)))[: len(rank)]
        rank = np.unique(rank * (len(rank) + 1) + following, return_inverse=True)[1]
        reach *= 2
    return leftmost[np.argsort(rank, kind="stable")]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of small non-negative numbers, in order."""
    text = np.append(text.astype(np.int64) + 1, 0)
    smaller = _smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    return _induce(text, smaller, _sorted_leftmost(text, smaller, leftmost))[1:]


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """In text order: length of the common prefix with the neighbour before it in ``order``, and that neighbour.

    Where the symbols before both are equal, the length is one less than that
    of the place before; only the other places, and starts of passages, are
    compared, 8 bytes at a time and up to ``limit``, the longest passage.
    Takes symbols up to 256; 0 ends a passage.
    """
    n = len(text)
    neighbour = np.full(n, -1, dtype=np.int64)
    neighbour[order[1:]] = order[:-1]
    data = np.concatenate((np.where(text > 0, text - 1, 255), np.zeros(limit + 16, dtype=np.int64))).astype(np.uint8)
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    before = np.append(0, text[:-1])
    differs = (before != text[neighbour - 1]) | (before == 0) | (neighbour < 1)
    fresh = np.flatnonzero(differs)
    length = np.zeros(n, dtype=np.int64)
    active = fresh[neighbour[fresh] >= 0]
    for done in range(0, limit, 8):
        differ = (words[active + done].view(np.uint64) ^ words[neighbour[active] + done].view(np.uint64)).ravel()
        lowest = differ & (~differ + np.uint64(1))
        length[active] = done + np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)).astype(np.int64) // 8)
        active = active[differ == 0]
        if not len(active):
            break
    last = np.maximum.accumulate(np.where(differs, np.arange(n), 0))
    return length[last] - (np.arange(n) - last), neighbour


def repeated_windows(text: np.ndarray, start: np.ndarray, end: np.ndarray, window: int) -> np.ndarray:
    """Marks places whose next ``window`` symbols also start elsewhere in the text."""
    longest = int((end - start).max())
    length, neighbour = common_prefixes(text, suffix_array(text), max(longest, window))
    marks = length >= window
    marks[neighbour[marks]] = True
    return marks


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), dtype=np.uint8)


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_WITHOUT_REPEATS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(_SPAN)), ("kept", pa.binary())])


def remove_repeated_bytes(docs: DataFrame, least_bytes: int = LEAST_BYTES, further: tuple[str, ...] = ()) -> DataFrame:
    """Return (doc_id, n_bytes, spans, kept) for every row of ``docs`` (doc_id, text).

    ``spans`` are the removed byte ranges (start, end), ``kept`` the other
    bytes of the UTF-8 text. All copies of a repeated string go, the first one
    too. A cut may fall inside a character. A null text counts as empty; an empty
    table gives an empty result. Strings from ``least_bytes`` on count (8 at least).
    Of the other columns, those named by ``further`` follow; the rest is ignored.
    """
    passages = Passages(window=least_bytes, gram=least_bytes // 8, units=_bytes, repeated=repeated_windows)
    columns = StructType.fromDDL("doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in few_rows(batches):
            rows = []
            for doc_id, text, start, end in part.select(["doc_id", "text", "start", "end"]).to_pandas().itertuples(index=False):
                data = _bytes(text)
                spans, kept = [], data
                if start is not None:
                    gone = covered(start, end, len(data))
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], gone.astype(np.int8), [0]))))
                    spans, kept = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()], data[~gone]
                rows.append({"doc_id": doc_id, "n_bytes": len(data), "spans": spans, "kept": kept.tobytes()})
            found = pa.RecordBatch.from_pylist(rows, _WITHOUT_REPEATS)
            yield pa.RecordBatch.from_arrays([*found.columns, *(part.column(name) for name in further)], [*found.schema.names, *further])

    return repeated_ranges(docs, passages, further).mapInArrow(cut, StructType([*columns, *(docs.schema[name] for name in further)]))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the whole documents table's texts and of what repeats in them, with a digest of the rest."""
    rows = remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
