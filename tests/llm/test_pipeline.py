"""Every stage of the corpus pipeline on odd rows: nulls, empty texts, rows that repeat an id, and no rows."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _say(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(["the", "cat", "dog", "house", "river", "friend"]) + str(r.randrange(90)) for _ in range(n))


def _stages(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    return {name: stage(spark, docs, "").collect() for name, stage in corpus_pipeline.STAGES}


def test_stages_on_odd_rows(spark):
    """Made-up texts; two share a passage of 600 bytes, and one has replacement characters of its own."""
    passage, long = "é" * 300, _say(1, 150)
    rows = [
        (1, _say(2, 80), "en", "a", 1), (2, None, None, None, None), (3, "", "en", "a", 0),
        (4, f"\ufffdé {_say(3, 20)}{passage} one \ufffd", "en", "a", 1), (5, f"{_say(4, 25)}{passage}ü two", "en", "b", 1),
        (6, long, "en", "a", 1), (6, long, "en", "a", 1), (7, long + " more", "en", "a", 1),
    ]
    got = _stages(spark, rows)
    ids = {name: sorted(r.doc_id for r in out) for name, out in got.items()}
    assert ids["language"] == [1, 4, 5, 6, 6, 7]
    assert ids["near duplicates"] == [1, 2, 3, 4, 5, 6, 6]
    cut = {r.doc_id: r for r in got["repeated passages"]}
    assert ids["repeated passages"] == [1, 2, 3, 4, 5, 7]
    assert cut[1].text == rows[0][1] and cut[2].text is None and cut[3].text == ""
    assert (cut[4].text, cut[5].text) == (rows[3][1].replace(passage, ""), rows[4][1].replace(passage + "ü", ""))  # a cut splits the ü
    assert cut[7].text == " more" and all(r.n_chars == len(r.text) for r in cut.values() if r.doc_id in (4, 5, 7))
    pieces = {(r.doc_id, r.start): r for r in got["packing"]}
    assert set(ids["packing"]) == {r[0] for r in rows} and pieces[2, 0].doc_tokens == pieces[3, 0].doc_tokens == 1
    assert len(got["packing"]) == len(pieces) + sum(r.doc_id == 6 for r in pieces.values())


def test_passages_of_fifty_words_are_cut(spark):
    """Made-up texts: two share fifty short words, the third shares nothing."""
    passage = " ".join(f"w{i}x" for i in range(50, 100))
    texts = [f"{_say(5, 60)}\n{passage}\n{_say(6, 60)}", f"{_say(7, 60)}\n{passage}\n{_say(8, 60)}", _say(9, 120)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in corpus_pipeline.remove_repeated_passages(spark, docs, "").collect()}
    assert len(passage) < 400 and {i: r.text for i, r in got.items()} == {i: t.replace(f"\n{passage}\n", "") for i, t in enumerate(texts)}
    assert all(r.n_chars == len(r.text) and (r.lang, r.source) == ("en", "a") for r in got.values())


def test_stages_without_rows(spark):
    assert all(out == [] for out in _stages(spark, []).values())
