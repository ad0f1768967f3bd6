"""Harmonic packing of tokenized documents into sequences of fixed capacity.

Pieces are sorted into classes by length: a piece of class k fits k times into
a sequence. Every sequence of class k takes exactly k pieces, so where a piece
goes depends on its rank in its class alone, and workers fill sequences
without asking each other. Documents are cut so that pieces nearly fill their
place. The last, incomplete sequence of each class is broken up; those
pieces, fewer than the sum of all k, are packed by best fit.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tallystream.session import ensure_checkpoint_dir
from tallystream.sources.tables import read_table

CAPACITY = 2048
#: Pieces per sequence, one class each.
COUNTS = (*range(1, 17), 20, 24, 32, 48, 64, 128, 256, 512, 1024, 2048)
#: A piece may leave so many places of its share empty; else the document is cut once more.
SLACK = 16
#: The published split pattern of the byte-level vocabulary.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_TEXT, END_MARK, END_OF_DOCUMENT = "<|endoftext|>", 50256, 1
_SHARES = np.array([CAPACITY // k for k in COUNTS])


def cut_lengths(n: int) -> list[tuple[int, int]]:
    """(length, class) of the pieces of a document of n tokens, in order."""
    pieces = [(CAPACITY, 0)] * (n // CAPACITY)
    rest = n % CAPACITY
    while rest:
        fits = int(np.searchsorted(-_SHARES, -rest, side="right")) - 1
        if _SHARES[fits] - rest > SLACK:
            pieces.append((int(_SHARES[fits + 1]), fits + 1))
        else:
            pieces.append((rest, fits))
        rest -= pieces[-1][0]
    return pieces


@lru_cache(maxsize=2)
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_TEXT: END_MARK})


def _pieces(docs: DataFrame, ranks_file: str) -> DataFrame:
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(ranks_file)
        for pdf in batches:
            rows = []
            for doc_id, text in zip(pdf["doc_id"], pdf["text"], strict=True):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), END_OF_DOCUMENT).astype("<u4")
                start = 0
                for length, kind in cut_lengths(len(ids)):
                    rows.append((doc_id, start, length, zlib.crc32(ids[start : start + length].tobytes()), len(ids), kind))
                    start += length
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "kind"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(split, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, kind int")


def _best_fit(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pack the few pieces of incomplete sequences, longest first, each where it leaves least room."""
    pdf = pdf.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
    room, bins = np.zeros(0, dtype=np.int64), []
    for length in pdf["length"]:
        fits = np.flatnonzero(room >= length)
        if not len(fits):
            room, fits = np.append(room, CAPACITY), np.array([len(room)])
        best = fits[room[fits].argmin()]
        room[best] -= length
        bins.append(best)
    return pdf.assign(bin=bins, kind=len(COUNTS)).drop(columns="full")


def pack_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Pack the tokens of ``docs`` (doc_id, text) into sequences of at most 2048.

    Returns (doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset), one row per piece: tokens start .. start + length of the document
    lie at the offset of the sequence, without gaps. Each document ends with
    token 1. A null text counts as empty. An empty table gives no
    rows; further columns are ignored. Ids must be unique: the pieces of repeated rows
    can get the same offset.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = _pieces(docs, ranks_file).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts))).checkpoint()
    totals = pieces.groupBy("kind", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("kind").orderBy("part")
    totals = totals.select("kind", "part", (F.sum("n").over(before) - F.col("n")).alias("earlier"), F.sum("n").over(Window.partitionBy("kind")).alias("total"))
    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("kind", "part").orderBy("doc_id", "start")) - 1).join(totals, ["kind", "part"])
    count = F.element_at(F.array(*map(F.lit, COUNTS)), F.col("kind") + 1)
    placed = ranked.withColumn("rank", F.col("rank") + F.col("earlier")).withColumn("bin", F.floor(F.col("rank") / count))
    whole = placed.withColumn("full", F.col("bin") < F.floor(F.col("total") / count))
    columns = [*(c for c in pieces.columns if c != "part"), "bin"]
    rest = whole.where("not full").select(*columns, "full").groupBy("full").applyInPandas(_best_fit, whole.select(columns).schema)
    shared = whole.where("full").select(columns).unionByName(rest)
    shared = shared.withColumn("sequence_id", F.col("bin") * (len(COUNTS) + 1) + F.col("kind"))
    order = Window.partitionBy("sequence_id").orderBy("doc_id", "start")
    return shared.withColumn("offset", F.sum("length").over(order) - F.col("length")).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole documents table as pieces of training sequences, by the byte-level vocabulary of 50,257 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
