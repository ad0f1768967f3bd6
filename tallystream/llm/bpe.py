"""BPE encoding and decoding that encodes each recurring chunk of text once.

Texts are cut at white space, wherever a rolling hash of the last four bytes
before it says so. Equal passages are therefore cut alike in every document,
and a worker encodes each distinct chunk once. A cut is safe only if
the tokenizer gives the same ids on both sides of it as over it. That is
checked by encoding the words around a join together, once for each kind of
join (the bytes that meet there); where they disagree, chunks are fused until
they agree.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from tallystream.sources.tables import read_table

#: Chunks that a worker remembers; beyond that it starts anew, with the same results.
REMEMBERED = 600_000
#: One cut in so many is left out by the rolling hash.
SKIP_ONE_IN = 64
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_WEIGHTS = np.array([1, 31, 961, 29791], dtype=np.uint32)


class ChunkEncoder:
    """Encodes texts by chunks; ``encode`` equals the tokenizer's own result for the whole text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        settings["truncation"] = settings["padding"] = None
        self.tokenizer = Tokenizer.from_str(json.dumps(settings))
        special = [t for t in settings.get("added_tokens", []) if t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"])]
        self.mark = (special[-1]["content"], special[-1]["id"]) if special else None
        self.tokens = {number: token for token, number in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        #: Without a decoder of its own, a tokenizer decodes ids to their tokens, with a space between them.
        self.spaced = settings.get("decoder") is None
        #: Ids of each known chunk, and what they decode to.
        self.known: dict[bytes, tuple[bytes, str]] = {}
        self.safe: dict[int, bool] = {}

    def plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _agrees(self, data: bytes, cut: int) -> bool:
        """Whether the words around a cut have the same ids apart and together."""
        left = data[:cut].split()[-1:] if cut < 4096 else data[cut - 4096 : cut].split()[-1:]
        after = data[cut : cut + 4096]
        space = after[: len(after) - len(after.lstrip())]
        right = space + (after.split() or [b""])[0]
        before, behind, both = self.plain([x.decode(errors="ignore") for x in (left[0] if left else b"", right, (left[0] if left else b"") + right)])
        return before + behind == both

    def apart(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk. Many are encoded at once, with a special token between them, which separates like the ends of a text."""
        if self.mark is None:
            return [np.array(i, dtype="<u4").tobytes() for i in self.plain(chunks)]
        text, number = self.mark
        out: list[bytes] = []
        for at in range(0, len(chunks), 256):
            some = chunks[at : at + 256]
            ids = np.array(self.plain([text.join(some)])[0], dtype="<u4")
            ends = np.append(np.flatnonzero(ids == number), len(ids))
            if len(ends) != len(some):  # a chunk holds the special token itself
                out += [np.array(i, dtype="<u4").tobytes() for i in self.plain(some)]
                continue
            data, start = ids.tobytes(), 0
            for end in (4 * ends).tolist():
                out.append(data[start:end])
                start = end + 4
        return out

    def cuts(self, data: bytes) -> np.ndarray:
        """Places where a chunk may begin, in order."""
        array = np.frombuffer(data, dtype=np.uint8)
        space = _SPACE[array]
        starts = np.flatnonzero(space[4:] & ~space[3:-1]) + 4
        if not len(starts):
            return starts
        rolled = sum(array[starts - 1 - i] * w for i, w in enumerate(_WEIGHTS))
        starts = starts[(rolled * np.uint32(2654435761) >> np.uint32(16)) % SKIP_ONE_IN != 0]
        words = np.append(np.flatnonzero(~space), len(data) - 1)
        nexts = words[np.minimum(np.searchsorted(words, starts), len(words) - 1)]
        kinds = (array[starts - 1].astype(np.int64) << 16) | (array[starts].astype(np.int64) << 8) | array[nexts]
        safe = np.ones(len(starts), dtype=bool)
        for kind, at in zip(*(x.tolist() for x in np.unique(kinds, return_index=True)), strict=True):
            if kind not in self.safe:
                self.safe[kind] = self._agrees(data, int(starts[at]))
            if not self.safe[kind]:
                safe &= kinds != kind
        return starts[safe]

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """Ids of each text as little-endian unsigned 32-bit integers, and the decoded texts."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        encoded = [t.encode() for t in texts]
        data = b"\n".join(encoded)
        cuts, chunked, start = self.cuts(data), [], 0
        for text in encoded:
            end = start + len(text)
            inner = cuts[np.searchsorted(cuts, start, side="right") : np.searchsorted(cuts, end)].tolist()
            chunked.append([data[a:b] for a, b in zip([start, *inner], [*inner, end], strict=True)])
            start = end + 1
        new = list({c for chunks in chunked for c in chunks}.difference(self.known))
        for chunk, ids in zip(new, self.apart([c.decode() for c in new]), strict=True):
            self.known[chunk] = ids, " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())) if self.spaced else ""
        found = [[self.known[c] for c in chunks] for chunks in chunked]
        ids = [b"".join([i for i, _ in parts]) for parts in found]
        if self.spaced:
            return ids, [" ".join([d for i, d in parts if i]) for parts in found]
        return ids, self.tokenizer.decode_batch([np.frombuffer(i, dtype="<u4").tolist() for i in ids], skip_special_tokens=False)


@lru_cache(maxsize=2)
def _encoder(path: str) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkEncoder(path)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return (doc_id, ids, decoded) for every row of ``docs`` (doc_id, text).

    ``ids`` are the ids of the whole text, without added special tokens, as
    little-endian unsigned 32-bit integers; ``decoded`` is what they decode
    to, special tokens included. A null text counts as empty and gives no ids.
    The tokenizer file must lie at the same path on every worker. Further
    columns are ignored.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_file)
        for pdf in batches:
            for at in range(0, len(pdf), 500):
                part = pdf.iloc[at : at + 500]
                ids, decoded = encoder.encode([t or "" for t in part["text"]])
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "ids": ids, "decoded": decoded})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(encode, "doc_id long, ids binary, decoded string")


def word_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for the whole documents table."""
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    digest = lambda c: F.sha2(c, 256)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), digest("ids").alias("ids_sha256"), digest(F.encode("decoded", "UTF-8")).alias("decoded_sha256"))
