"""The document tools against plain Python versions that compare everything with everything."""

import collections
import hashlib
import os
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallystream.llm import bpe, fingerprint, minhash, packing, repeats, suffixes, word_index
from tests.llm.rows import corpus, documents

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return documents(spark, texts).repartition(3).cache()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("size", [2, 5])
@pytest.mark.parametrize("block", [512, 2])
def test_near_duplicates(docs, texts, size, block, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", block)
    sets = []
    for text in texts:
        w = re.findall(WORD, lower(text))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: r for r in minhash.near_duplicates(docs, size).collect()}
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def repeated(units, window):
    """Per text, which of its units lie in a window that starts in two places or more."""
    starts = collections.Counter(tuple(u[i : i + window]) for u in units for i in range(len(u) - window + 1))
    out = []
    for u in units:
        gone = [False] * len(u)
        for i in range(len(u) - window + 1):
            if starts[tuple(u[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        out.append(gone)
    return out


@pytest.mark.parametrize("crowded", [2_000, 0])
def test_repeated_bytes(docs, texts, crowded, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    data = [(t or "").encode() for t in texts]
    want = {i: bytes(b for b, g in zip(d, gone, strict=True) if not g) for i, (d, gone) in enumerate(zip(data, repeated(data, 400), strict=True))}
    got = {r.doc_id: r for r in suffixes.remove_repeated_bytes(docs).collect()}
    assert {i: bytes(r.kept) for i, r in got.items()} == want
    assert any(len(want[i]) < len(d) for i, d in enumerate(data))
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.spans) for r in got.values())


@pytest.mark.parametrize("crowded", [2_000, 0])
def test_repeated_words(docs, texts, crowded, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    data = [re.findall(WORD, t or "") for t in texts]
    want = {i: " ".join(w for w, g in zip(d, gone, strict=True) if not g) for i, (d, gone) in enumerate(zip(data, repeated(data, 35), strict=True))}
    assert {r.doc_id: r.kept for r in word_index.remove_repeated_words(docs).collect()} == want


def test_repeats_are_found_in_little_memory():
    """Made-up texts: a task turns few of a batch into Python objects at once, and its largest index stays small."""
    batch = pa.RecordBatch.from_pydict({"text": [f"{i} " * 500 for i in range(10_000)]})
    text = np.random.default_rng(1).integers(1, 257, repeats.SHARD_UNITS)
    tracemalloc.start()
    try:
        assert sum(len(part) for part in repeats.few_texts(iter([batch]))) == 10_000
        texts = tracemalloc.get_traced_memory()[1]
        tracemalloc.reset_peak()
        suffixes.repeated_windows(text, np.array([0]), np.array([len(text)]), 400)
        index = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert texts < 5e6 and index < 20e6


def test_suffix_array_sorts_any_text():
    random = np.random.default_rng(3)
    for n, letters in ((1, 1), (2, 1), (40, 1), (300, 2), (500, 26)):
        text = random.integers(1, letters + 1, n)
        assert suffixes.suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def test_word_tokens_equal_the_tokenizer(docs, texts):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    whole.no_truncation(), whole.no_padding()
    for row in bpe.encode_texts(docs, path).collect():
        ids = whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row.ids), dtype="<u4").tolist() == ids
        assert row.decoded == whole.decode(ids, skip_special_tokens=False)


def test_packing_places_every_token_once(docs, texts):
    whole = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")).collect()
    for i, text in enumerate(texts):
        ids, at = [*whole.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT], 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], dtype="<u4").tobytes())
            at += p.length
        assert at == len(ids)
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY


def test_fingerprints(docs, texts):
    got = {r.doc_id: r for r in fingerprint.edited_fingerprints(docs).collect()}
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
        assert (got[i].fingerprint == got[i].edited_fingerprint) == (sorted(text.split("\n")) == sorted(edited.split("\n")))
    assert got[11].fingerprint == got[12].fingerprint and got[12].near_next > 0.8


def test_fingerprints_add_and_subtract_paragraphs(spark):
    # Made-up paragraphs: the first text is the other two together, in another order.
    rows = spark.createDataFrame([(0, "b c\nd e f\na"), (1, "a\nb c"), (2, "d e f")], "k int, t string")
    lanes = {r.k: r.lanes for r in fingerprint.with_fingerprint(rows, ["k"], "t").collect()}
    both = spark.createDataFrame([(lanes[1], lanes[2], lanes[0])], "a array<long>, b array<long>, c array<long>")
    row = both.select((fingerprint.combine(F.col("a"), F.col("b")) == F.col("c")).alias("added"), (fingerprint.combine(F.col("c"), F.col("b"), -1) == F.col("a")).alias("removed")).first()
    assert row.added and row.removed


@pytest.mark.parametrize("tool", [minhash.near_duplicates, suffixes.remove_repeated_bytes, word_index.remove_repeated_words, fingerprint.edited_fingerprints])
def test_empty_table(docs, tool):
    assert tool(docs.limit(0)).count() == 0


def test_different_words_are_never_taken_for_one_another(spark):
    """Made up: these pairs of words agree in 32 bits of their hash, or in a polynomial of their letters."""
    flips = ["a", "b"]
    for _ in range(10):
        flips = [flips[0] + flips[1], flips[1] + flips[0]]
    for left, right in (("item89355", "item186421"), flips):
        frame = [f"w{i}" for i in range(17)]
        texts = [" ".join([*frame, word, *frame]) for word in (left, right)]
        assert [r.n_removed for r in word_index.remove_repeated_words(documents(spark, texts)).collect()] == [0, 0]
