"""Vector codes against a plain search of all codebook entries."""

import random

import numpy as np

from tallystream.llm.vector_codes import compress_vectors, nearest_entries, plant

SCHEMA = "vec_id long, embedding array<float>, label int, error int, codes string"


def _table(spark, vectors, ids=None):
    rows = [(i, v, (i or 0) % 3 or None, 7, "x") for i, v in zip(ids or range(len(vectors)), vectors, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


def _plain(vectors, parts, entries, rounds):
    data = np.floor(np.array(vectors, dtype=np.float32).astype(float) * 256).astype(int).reshape(len(vectors), parts, -1)
    books = data[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        apart = ((data[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        for p in range(parts if left else 0):
            for k in {*codes[:, p].tolist()}:
                mine = data[codes[:, p] == k, p]
                books[p, k] = mine.sum(axis=0) // len(mine)
    return codes, apart.min(axis=2).sum(axis=1), books


def test_codes_match_a_plain_search(spark):
    r = random.Random(3)
    vectors = [[r.gauss(0, 0.4) for _ in range(24)] for _ in range(700)]
    vectors += [vectors[0]] * 300 + [[0.0] * 24] * 20 + [[round(x) / 2 for x in v] for v in vectors[:50]]
    coded, books = compress_vectors(_table(spark, vectors), parts=8, entries=32)
    codes, error, expected = _plain(vectors, 8, 32, 2)
    rows = sorted(coded.collect())
    assert [r["vec_id"] for r in rows] == [*range(len(vectors))]
    assert (books == expected).all()
    assert [r["error"] for r in rows] == error.tolist() and [[*r["codes"]] for r in rows] == codes.tolist()
    assert {r["vec_id"]: r["label"] for r in rows} == {i: i % 3 or None for i in range(len(vectors))}


def test_odd_vectors_are_left_out(spark):
    good = [0.5, -0.5, 0.25, 0.1]
    odd = [None, [], [0.1, None, 0.2, 0.3], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0], [0.1] * 3, [0.1] * 8, [3e5, 0.0, 0.0, 0.0]]
    ids = [5, *range(10, 10 + len(odd)), 5, None]
    coded, books = compress_vectors(_table(spark, [good, *odd, good, good], ids), parts=2, entries=4)
    assert [(r["vec_id"], [*r["codes"]], r["error"]) for r in coded.collect()] == [(5, [0, 0], 0)] * 2  # a repeated row is coded twice
    assert books.shape == (2, 2, 2)
    empty, books = compress_vectors(_table(spark, [good]).where("false"), parts=2)
    assert empty.collect() == [] and books.size == 0


def test_whole_nodes_and_ties():
    points = np.array([[i // 10, 0] for i in range(100)])
    book = np.array([[0, 0], [9, 0], [9, 0], [4, 0], [5, 0]])
    tree, nearest, sizes = plant(points, 4), np.full(128, -1), []
    for firsts, size, entries in nearest_entries(tree, book):
        nearest[(firsts[:, None] + np.arange(size))] = entries[:, None]
        sizes.append(size)
    expected = ((points[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
    real = tree.order >= 0
    assert (nearest[real] == expected[tree.order[real]]).all() and max(sizes) > 1
