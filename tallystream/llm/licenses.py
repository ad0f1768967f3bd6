"""Find licence notices by a positional index of rare words.

Every notice is known by its words and by one key phrase that must stand in
the text. Of that phrase only the words that fewest documents hold are looked
up. Where two of them stand as far apart in a text as in the notice, they agree
on the place where it would start, and the whole phrase is verified there.

Everything is DataFrame code that runs inside Spark.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallystream.functions.evaluation import computed_once
from tallystream.sources.tables import read_table

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rare words looked up of each key phrase; all must agree on the notice's place.
RARE_WORDS = 2
#: Starts and notices share one number: the notice takes the low bits.
NOTICE_BITS = 8

#: Phrases whose every mention counts, with their labels.
MENTIONS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, key phrase and opening words of common licence notices.
NOTICES = [
    ("agpl-3.0", "gnu affero general public license", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("apache-2.0", "apache license version 2 0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("bsd", "redistribution and use in source and binary forms", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsl-1.0", "boost software license", "Distributed under the Boost Software License, Version 1.0"),
    ("cc-by-4.0", "creative commons attribution 4 0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "cc by nc 4 0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "cc by sa 4 0", "Licensed under CC BY-SA 4.0"),
    ("epl-2.0", "eclipse public license", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("gpl-2.0", "gnu general public license version 2", "This work is licensed under the GNU General Public License, version 2"),
    ("gpl-3.0", "gnu general public license version 3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-notice", "under the terms of the gnu general public license", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "permission to use copy modify and or distribute this software", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "gnu lesser general public license", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mit", "permission is hereby granted free of charge", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "released under the mit license", "Released under the MIT License"),
    ("mpl-2.0", "mozilla public license v 2 0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "free and unencumbered software", "This is free and unencumbered software released into the public domain"),
]


class Notice(NamedTuple):
    label: str
    words: list[str]
    key: list[str]
    key_at: int


def _known() -> list[Notice]:
    """All phrases and notices as words; the phrases come first."""
    known = [Notice(label, phrase.split(), phrase.split(), 0) for phrase, label in MENTIONS.items()]
    for label, key, text in NOTICES:
        words, key = [w for w in re.split(NOT_A_WORD, text.lower()) if w], key.split()
        known.append(Notice(label, words, key, next(i for i in range(len(words)) if words[i : i + len(key)] == key)))
    return known


def text_words(text: Column) -> Column:
    """The words of a text, A to Z in lower case; none for a null text."""
    # Of all letters outside ASCII, only the Kelvin sign has an ASCII letter as its lower case.
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.filter(F.split(lowered, NOT_A_WORD), lambda w: w != "")


def rare_words(docs: DataFrame, notices: list[Notice]) -> list[set[str]]:
    """Of each notice's key phrase, the words that fewest documents hold, counted over all documents."""
    vocabulary = sorted({w for n in notices for w in n.key})
    held = docs.select(F.explode(F.array_intersect(text_words(F.col("text")), F.lit(vocabulary))).alias("word"))
    holders = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # at most the vocabulary
    return [set(sorted({*n.key}, key=lambda w: (holders.get(w, 0), w))[:RARE_WORDS]) for n in notices]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find the licence phrases and notices of every text of ``docs`` (doc_id, text).

    Returns one row per row of ``docs``: doc_id, n_words, n_base (places where a
    phrase of ``MENTIONS`` stands), first_word and last_word (the smallest and
    largest of these places, in words from 0; null without any), base_labels,
    labels (those of the notices too) and score. The score is 0 without a find,
    0.5 for a mere mention, and up to 1 with the share of the notice's words that
    stand in their places. A null or empty text has no words. Repeated rows are
    scanned one by one, and further columns are ignored.
    """
    notices = _known()
    looked_up = rare_words(docs, notices)
    postings: dict[str, list[int]] = {}
    for number, (notice, rare) in enumerate(zip(notices, looked_up, strict=True)):
        for place, word in enumerate(notice.words):
            if word in rare:
                postings.setdefault(word, []).append(number - (place << NOTICE_BITS))
    index = F.create_map(*(x for word, found in postings.items() for x in (F.lit(word), F.array(*(F.lit(p).cast("long") for p in found)))))
    nowhere = F.array().cast("array<bigint>")

    def of_notice(values: list, vote: Column) -> Column:
        return F.get(F.array(*map(F.lit, values)), vote.bitwiseAND((1 << NOTICE_BITS) - 1).cast("int"))

    def start(vote: Column) -> Column:
        return F.shiftright(vote, NOTICE_BITS).cast("int")

    def votes(word: Column, at: Column) -> Column:
        here = at.cast("long") * (1 << NOTICE_BITS)
        return F.when(word.isin(*postings), F.transform(F.element_at(index, word), lambda p: p + here)).otherwise(nowhere)

    def stands(vote: Column) -> Column:
        key = of_notice([n.key for n in notices], vote)
        at = start(vote) + of_notice([n.key_at for n in notices], vote)
        return (at >= 0) & (F.slice("words", F.greatest(at, F.lit(0)) + 1, F.size(key)) == key)

    def fit(vote: Column) -> Column:
        words = of_notice([n.words for n in notices], vote)
        same = F.transform(words, lambda w, i: F.coalesce(F.get("words", start(vote) + i) == w, F.lit(False)))
        return F.size(F.filter(same, lambda x: x)) / F.size(words)

    def text_of(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda v: of_notice([n.label for n in notices], v)))), ",")

    rows = docs.select("doc_id", computed_once(text_words(F.col("text"))).alias("words"))
    rows = rows.select("*", computed_once(F.sort_array(F.flatten(F.transform("words", votes)))).alias("votes"))
    agreed = F.array_distinct(F.filter("votes", lambda v, i: F.coalesce(F.get("votes", i + RARE_WORDS - 1) == v, F.lit(False))))
    rows = rows.select("doc_id", "words", computed_once(F.filter(agreed, stands)).alias("found"))
    is_mention = lambda v: v.bitwiseAND((1 << NOTICE_BITS) - 1) < len(MENTIONS)
    rows = rows.select("*", F.filter("found", is_mention).alias("base"), F.filter("found", lambda v: ~is_mention(v)).alias("notices"))
    places = F.transform("base", start)
    best = F.array_max(F.transform("notices", fit))
    return rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.size("base").cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        text_of(F.col("base")).alias("base_labels"),
        text_of(F.col("found")).alias("labels"),
        F.when(F.size("found") == 0, 0.0).otherwise(0.5 + 0.5 * F.coalesce(best, F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in the whole documents table."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
