"""Align the tokens of two tokenizers by the bytes that they cover.

Each tokenizer's tokens form a sparse matrix of tokens by bytes, in compressed
rows. Row by row, the product A·Bᵀ gives the tokens that overlap, and by how
many bytes. Where tokens of both end at the same byte, a group ends; the product of
the matrices of tokens by groups links all tokens that share a group.

How many documents hold a linked pair of ids is a count over the whole corpus. It
reaches the documents by blocks: a block asks once for each of its pairs.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallystream.llm.packing import PATTERN
from tallystream.llm.storage import written
from tallystream.session import ensure_checkpoint_dir
from tallystream.sources.tables import read_table

#: A block is closed once its documents hold so many different pairs, each document's counted by itself.
BLOCK_PAIRS = 1 << 20
#: An id pair as one number: the first tokenizer's id takes the high bits.
ID_BITS = 32


class Matrix(NamedTuple):
    """A sparse matrix in compressed rows: row i has the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def token_bytes(ends: np.ndarray) -> Matrix:
    """Tokens by bytes: each token holds the bytes from the end of the one before it to its own."""
    width = int(ends[-1]) if len(ends) else 0
    return Matrix(np.concatenate(([0], ends)), np.arange(width), np.ones(width, dtype=np.int64), width)


def token_groups(ends: np.ndarray, common: np.ndarray) -> Matrix:
    """Tokens by groups: each token is in the group that ends at or after its own end."""
    return Matrix(np.arange(len(ends) + 1), np.searchsorted(common, ends), np.ones(len(ends), dtype=np.int64), len(common))


def transposed(m: Matrix) -> Matrix:
    order = m.columns.argsort(kind="stable")
    starts = np.concatenate(([0], np.bincount(m.columns, minlength=m.width).cumsum()))
    return Matrix(starts, m.rows()[order], m.values[order], len(m.starts) - 1)


def product(left: Matrix, right: Matrix) -> Matrix:
    """Row products: row i of the result adds up the rows of ``right`` that row i of ``left`` names."""
    taken = np.diff(right.starts)[left.columns]
    row = np.repeat(left.rows(), taken)
    entry = np.arange(len(row)) + np.repeat(right.starts[left.columns] - taken.cumsum() + taken, taken)
    key, value = row * right.width + right.columns[entry], np.repeat(left.values, taken) * right.values[entry]
    if (key[1:] < key[:-1]).any():
        order = key.argsort(kind="stable")
        key, value = key[order], value[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    value = np.add.reduceat(value, first) if len(first) else value
    row, column = np.divmod(key[first], max(right.width, 1))
    return Matrix(np.searchsorted(row, np.arange(len(left.starts))), column, value, right.width)


class Tokenizers:
    """Both tokenizers and the bytes of their tokens: byte-level BPE (A) and BPE over pieces (B)."""

    def __init__(self, ranks_file: str, piece_model: str):
        with open(ranks_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.a = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.a_bytes, self.b_bytes = [b""] * (max(ranks.values()) + 1), []
        for token, rank in ranks.items():
            self.a_bytes[rank] = token
        for i in range(self.b.vocab_size()):
            piece = self.b.id_to_piece(i)
            self.b_bytes.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode())
        self.a_lengths, self.b_lengths = (np.array([*map(len, x)]) for x in (self.a_bytes, self.b_bytes))
        # An id as text, followed by what separates it from the next one: inside a group, and at the end of its side.
        self.a_texts = np.array([f"{i}{mark}" for i in range(len(self.a_bytes)) for mark in ",|"], dtype=object)
        self.b_texts = np.array([f"{i}{mark}" for i in range(len(self.b_bytes)) for mark in ",;"], dtype=object)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and the text by both; none if the text is empty or a tokenizer changes its bytes."""
        none = np.zeros(0, dtype=np.int64)
        if not text:
            return none, none
        spaced = " " + text
        a, b = self.a.encode_to_numpy(spaced, disallowed_special=()).astype(np.int64), self.b.encode(text)
        whole = spaced.encode("utf-8", "surrogatepass")
        if b"".join(map(self.b_bytes.__getitem__, b)) != whole or int(self.a_lengths[a].sum()) != len(whole):
            return none, none
        return a, np.array(b, dtype=np.int64)


@lru_cache(maxsize=1)
def _tokenizers(ranks_file: str, piece_model: str) -> Tokenizers:
    return Tokenizers(ranks_file, piece_model)


class Alignment(NamedTuple):
    """Both sides' token ends, the ends of the groups, and the overlap of each A token (row) with each B token in bytes."""

    a_ends: np.ndarray
    b_ends: np.ndarray
    common: np.ndarray
    overlap: Matrix


def align(a_lengths: np.ndarray, b_lengths: np.ndarray) -> Alignment:
    """Align two divisions of the same bytes into tokens."""
    a_ends, b_ends = a_lengths.cumsum(), b_lengths.cumsum()
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return Alignment(a_ends, b_ends, common, product(token_bytes(a_ends), transposed(token_bytes(b_ends))))


def group_text(known: Tokenizers, a: np.ndarray, b: np.ndarray, found: Alignment) -> str:
    """All groups as text, ``a1,a2|b1;a3|b2,b3``: first A's ids, then B's."""
    a_group, b_group = np.searchsorted(found.common, found.a_ends), np.searchsorted(found.common, found.b_ends)
    texts = np.empty(len(a) + len(b), dtype=object)
    texts[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = known.a_texts[2 * a + (found.a_ends == found.common[a_group])]
    texts[np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")] = known.b_texts[2 * b + (found.b_ends == found.common[b_group])]
    return "".join(texts.tolist())[:-1]


def token_links(docs: DataFrame, ranks_file: str, piece_model: str) -> DataFrame:
    """All linked tokens of every text of ``docs`` (doc_id, text), one row for each pair that shares a group.

    Returns (doc_id, a_place, b_place, a_id, b_id, group, n_bytes); n_bytes is 0
    for tokens that share a group but no byte. Texts without tokens give no row.
    """

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokenizers(ranks_file, piece_model)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                a, b = known.encode(text)
                if len(a):
                    found = align(known.a_lengths[a], known.b_lengths[b])
                    shared = product(token_groups(found.a_ends, found.common), transposed(token_groups(found.b_ends, found.common)))
                    row, column = shared.rows(), shared.columns
                    n_bytes = np.zeros(len(row), dtype=np.int64)
                    n_bytes[np.searchsorted(row * len(b) + column, found.overlap.rows() * len(b) + found.overlap.columns)] = found.overlap.values
                    group = np.searchsorted(found.common, found.a_ends)[row]
                    arrays = [pa.array([doc_id] * len(row), pa.int64()), *map(pa.array, (row, column, a[row], b[column], group, n_bytes))]
                    yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "a_place", "b_place", "a_id", "b_id", "group", "n_bytes"])

    columns = "doc_id long, a_place long, b_place long, a_id long, b_id long, group long, n_bytes long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(link, columns)


#: One row a block: its different id pairs with the number of its documents that hold each, what is known of each
#: document, and the documents' pairs one after the other (place among the block's pairs, and number of links).
BLOCK = pa.schema(
    [
        ("block", pa.int64()), ("pairs", pa.list_(pa.int64())), ("held_by", pa.list_(pa.int32())),
        ("doc_id", pa.list_(pa.int64())), ("n_a", pa.list_(pa.int64())), ("n_b", pa.list_(pa.int64())), ("n_groups", pa.list_(pa.int64())),
        ("n_links", pa.list_(pa.int64())), ("groups_sha256", pa.list_(pa.string())), ("n_pairs", pa.list_(pa.int32())),
        ("place", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())),
    ]
)
_BLOCK_DDL = "block long, pairs array<bigint>, held_by array<int>, doc_id array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, groups_sha256 array<string>, n_pairs array<int>, place array<int>, times array<int>"
FACTS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


def _blocks(docs: DataFrame, ranks_file: str, piece_model: str) -> DataFrame:
    def block(number: int, facts: list[tuple], pairs: list[np.ndarray], times: list[np.ndarray]) -> pa.RecordBatch:
        flat = np.concatenate(pairs)
        different, place = np.unique(flat, return_inverse=True)
        values = [(TaskContext.get().partitionId() << 32) + number, different, np.bincount(place, minlength=len(different))]
        values += [*zip(*facts, strict=True), [*map(len, pairs)], place, np.concatenate(times)]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, BLOCK, strict=True)], schema=BLOCK)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokenizers(ranks_file, piece_model)
        number, waiting, facts, pairs, times = 0, 0, [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                a, b = known.encode(text.as_py())
                found = align(known.a_lengths[a], known.b_lengths[b])
                links = found.overlap
                pair, count = np.unique((a[links.rows()] << ID_BITS) + b[links.columns], return_counts=True)
                digest = hashlib.sha256(group_text(known, a, b, found).encode()).hexdigest() if len(a) else ""
                facts.append((doc_id.as_py(), len(a), len(b), len(found.common), len(links.columns), digest))
                pairs.append(pair)
                times.append(count)
                waiting += len(pair)
                if waiting >= BLOCK_PAIRS:
                    yield block(number, facts, pairs, times)
                    number, waiting, facts, pairs, times = number + 1, 0, [], [], []
        if facts:
            yield block(number, facts, pairs, times)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, _BLOCK_DDL)


def _counts_of_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a block from (block, n, best), which come in the order of blocks and of the pairs in them."""
    names = ["block", "n", "best"]
    last, parts = None, []

    def row() -> pa.RecordBatch:
        columns = [pa.concat_arrays(column) for column in zip(*parts, strict=True)]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
        return pa.RecordBatch.from_arrays([pa.array([last], pa.int64()), *lists], names)

    for batch in batches:
        block = batch.column("block").to_numpy()
        starts = np.flatnonzero(np.diff(block, prepend=block[:1] - 1))
        for start, end in zip(starts, [*starts[1:], len(block)], strict=True):
            if parts and block[start] != last:
                yield row()
                parts = []
            last = int(block[start])
            parts.append([batch.column(name).slice(start, end - start) for name in names[1:]])
    if parts:
        yield row()


def _with_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of blocks whose pairs know their counts in the corpus."""
    for batch in batches:
        for at in range(batch.num_rows):
            part = {name: batch.column(name).slice(at, 1).flatten() for name in batch.schema.names if name != "block"}
            place, times = part["place"].to_numpy(), part["times"].to_numpy().astype(np.int64)
            count, best = part["n"].to_numpy(), part["best"].to_numpy(zero_copy_only=False)
            ends = np.concatenate(([0], part["n_pairs"].to_numpy().cumsum(dtype=np.int64)))
            sums = [np.concatenate(([0], (times * x[place]).cumsum()))[ends] for x in (best, count)]
            yield pa.RecordBatch.from_arrays([*(part[name] for name in FACTS), *(pa.array(np.diff(s)) for s in sums)], [*FACTS, "n_best", "count_sum"])


def alignment_statistics(docs: DataFrame, ranks_file: str, piece_model: str) -> DataFrame:
    """How well the tokens of two tokenizers agree in every text of ``docs`` (doc_id, text).

    Returns one row per row of ``docs``: doc_id; n_a and n_b, the tokens; n_groups;
    n_links, the pairs of tokens that overlap; n_best, the links whose pair of
    ids is held by as many documents as any pair with that A id; count_sum, the
    number of documents that hold the pair, added up over the links; and
    groups_sha256, the hash of ``group_text``. A text has no tokens, zeros and an
    empty hash if it is null or empty, or if a tokenizer changes its bytes.
    Repeated rows count as documents of their own; further columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    blocks = written(_blocks(docs, ranks_file, piece_model), "aligned-blocks", together=1)
    held = blocks.select(F.explode(F.arrays_zip("pairs", "held_by")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.held_by").alias("n"))
    held = written(held, "pair-counts")
    most = held.groupBy(F.shiftright("pair", ID_BITS).alias("a_id")).agg(F.max("n").alias("most"))
    held = held.withColumn("a_id", F.shiftright("pair", ID_BITS)).join(most, "a_id").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    asked = blocks.select("block", F.posexplode("pairs").alias("at", "pair")).join(held, "pair")
    # Sorted rows may go to disk; lists that an aggregation collects stay in memory.
    asked = asked.repartition("block").sortWithinPartitions("block", "at").select("block", "n", "best")
    known = asked.mapInArrow(_counts_of_blocks, "block long, n array<bigint>, best array<boolean>")
    rows = blocks.drop("pairs", "held_by").join(known, "block", "left")
    rows = rows.withColumns({name: F.coalesce(name, F.array().cast(known.schema[name].dataType)) for name in ("n", "best")})
    return rows.mapInArrow(_with_counts, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole documents table by the byte-level vocabulary of 50,257 tokens and the piece vocabulary of 32,000."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return alignment_statistics(read_table(spark, tables_dir, "documents"), *files)
