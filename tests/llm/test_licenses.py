"""Licence phrases against a plain search of every place."""

import re

from tallystream.llm.licenses import MENTIONS, NOT_A_WORD, NOTICES, scan_licenses
from tests.llm.rows import corpus, documents

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

#: Made up for the test.
TEXTS = [
    "MIT License, MIT LICENSE; mit-license! the mit  license",
    "gnu general public general public license gnu general public license",
    "CC BY cc cc by by; Apache\nLicense",
    "MITLicense apache the license cc-by-sa",
    "K mit license ﬁ Apache Lİcense mit Kicense",
    " ".join(["cc by"] * 3000),
    "license " * 2000 + "mit",
    "by",
]


def _plain(text):
    words, found = [w for w in re.split(NOT_A_WORD, (text or "").translate(ASCII_LOWER)) if w], []
    for phrase, label in MENTIONS.items():
        phrase = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))


def test_mentions_match_a_plain_search(spark):
    texts = [*corpus(), *TEXTS]
    rows = scan_licenses(documents(spark, texts)).collect()
    found = {r["doc_id"]: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in rows}
    assert found == {i: _plain(t) for i, t in enumerate(texts)}
    assert all((r["score"] == 0) == (r["labels"] == "") and 0 <= r["score"] <= 1 for r in rows)
    assert all({*r["base_labels"].split(",")} - {""} <= {*r["labels"].split(",")} for r in rows)


def test_every_notice_is_found(spark):
    rows = sorted(scan_licenses(documents(spark, [f"Some code.\n{text}. More." for _, _, text in NOTICES])).collect())
    for row, (label, _, _) in zip(rows, NOTICES, strict=True):
        assert label in row["labels"].split(",") and row["score"] == 1.0, (label, row)


def test_empty_table_and_repeated_rows(spark):
    docs = documents(spark, ["MIT License"])
    assert scan_licenses(docs.where("false")).collect() == []
    assert [r["n_base"] for r in scan_licenses(docs.unionAll(docs)).collect()] == [1, 1]
