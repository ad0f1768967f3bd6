"""Token alignment against a plain walk along both token lists."""

import collections
import hashlib
import os

import numpy as np
import pyarrow.parquet as pq
import sentencepiece
from tokenizers import Tokenizer

from tallystream.llm import alignment, storage
from tallystream.llm.alignment import Matrix, align, alignment_statistics, product, token_links, transposed
from tests.llm.rows import corpus, documents

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def _files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def _plain(texts):
    """Expected rows, by offsets of the tokenizers' own libraries."""
    byte_level = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=_files()[1])
    shown = {**{b: chr(b) for b in (*range(33, 127), *range(161, 173), *range(174, 256))}}
    shown |= {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in shown)}
    as_byte = {c: b for b, c in shown.items()}
    rows, held = [], collections.Counter()
    for doc_id, text in enumerate(texts):
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(as_byte[c] for c in byte_level.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            rows.append((doc_id, 0, 0, [], []))
            continue
        a_ends, b_ends = np.cumsum([*map(len, a_bytes)]).tolist(), np.cumsum([*map(len, b_bytes)]).tolist()
        links, groups, i, j = [], [([], [])], 0, 0
        while i < len(a):
            links.append((a[i], b[j]))
            a_stops, b_stops = a_ends[i] <= b_ends[j], b_ends[j] <= a_ends[i]
            if a_stops:
                groups[-1][0].append(a[i])
            if b_stops:
                groups[-1][1].append(b[j])
            if a_stops and b_stops:
                groups.append(([], []))
            i, j = i + a_stops, j + b_stops
        held.update({*links})
        rows.append((doc_id, len(a), len(b), groups[:-1], links))
    most = collections.defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    for doc_id, n_a, n_b, groups, links in rows:
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        yield doc_id, n_a, n_b, len(groups), len(links), sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links), digest


def test_statistics_match_a_plain_walk(spark):
    texts = [*corpus(), "naïve 👩‍👩‍👧 emoji", "a  b   c\n\n\n", " leading", "日本語のテキスト", "\x00", "<s> </s> <|endoftext|>"]
    found = alignment_statistics(documents(spark, texts), *_files()).select(COLUMNS)
    assert sorted(map(tuple, found.collect())) == sorted(_plain(texts))


def test_repeated_rows_count_as_documents_and_no_rows_give_none(spark):
    twice = documents(spark, ["some words here"]).unionAll(documents(spark, ["some words here"]))
    rows = alignment_statistics(twice, *_files()).collect()
    assert len(rows) == 2 and all(r["count_sum"] == 2 * r["n_links"] == 2 * r["n_best"] for r in rows)
    assert alignment_statistics(documents(spark, ["x"]).where("false"), *_files()).collect() == []


def test_blocks_are_held_one_at_a_time(spark, monkeypatch):
    """However many blocks a task has, it writes and reads each by itself."""
    kept = {}
    monkeypatch.setattr(alignment, "written", lambda rows, name, *a, **k: kept.setdefault(name, storage.written(rows.coalesce(1), name, *a, **k)))
    docs = documents(spark, ["some words here", "other words", None, "more"]).repartition(4)
    assert alignment_statistics(docs, *_files()).count() == 4
    files = [pq.ParquetFile(f.removeprefix("file://")) for f in kept["aligned-blocks"].inputFiles()]
    groups = [f.metadata.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert len(groups) > 1 and set(groups) == {1}


def test_links_hold_every_pair_of_a_group(spark):
    rows = token_links(documents(spark, ["unbelievable tokenizers, naïvely", None]), *_files()).toPandas()
    for _, group in rows.groupby("group"):
        assert len(group) == group["a_place"].nunique() * group["b_place"].nunique()
    assert rows["n_bytes"].sum() == len(" unbelievable tokenizers, naïvely".encode())


def test_product_equals_dense_matrices():
    r = np.random.default_rng(1)
    dense = [r.integers(0, 3, shape) * (r.random(shape) < 0.3) for shape in ((7, 9), (9, 5))]

    def sparse(x):
        return Matrix(np.concatenate(([0], (x != 0).sum(axis=1).cumsum())), np.nonzero(x)[1], x[np.nonzero(x)], x.shape[1])

    found, expected = product(*map(sparse, dense)), dense[0] @ dense[1]
    assert (found.rows() == np.nonzero(expected)[0]).all() and (found.columns == np.nonzero(expected)[1]).all()
    assert (found.values == expected[np.nonzero(expected)]).all()
    back = transposed(transposed(found))
    assert all((x == y).all() for x, y in zip(back[:3], found[:3], strict=True))


def test_groups_end_where_both_sides_do():
    assert align(np.array([2, 3, 4]), np.array([2, 1, 2, 4])).common.tolist() == [2, 5, 9]
