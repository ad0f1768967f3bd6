"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte trigrams, weighted by TF-IDF and scaled
to length 1. Document frequencies are counted over all labelled documents in
Spark. The vectors of a bounded sample are clustered into a few centroids per
language, so that a language written in several styles isn't averaged
away. A text gets the language of the centroid with the largest cosine, and is
rejected if it lies further from it than the language's own texts do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallystream.sources.tables import read_table

DIMENSIONS = 4096
CENTROIDS, ROUNDS = 4, 8
#: Different labelled texts whose vectors are clustered, about so many at most.
SAMPLE_ROWS = 4_000
#: But about so many of each language at least, or all if it has fewer, however many languages there are.
LEAST_OF_EACH = 20
#: A text is rejected below this share of the lowest cosine that 99.5 % of a language's sample reach.
REJECT_SHARE = 0.3
UNDETERMINED = "und"
#: Texts whose dense vectors a worker holds at once.
AT_ONCE = 128


def trigram_counts(texts: list[str]) -> np.ndarray:
    """How often each hashed trigram of letters and word edges occurs, one row per text.

    Works on lower-cased UTF-8 bytes; each run of ASCII characters that aren't letters counts as one word edge.
    """
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for row, text in zip(out, texts, strict=True):
        data = np.frombuffer(b" " + text.lower().encode() + b" ", dtype=np.uint8)
        for at in range(0, len(data), 1 << 20):
            part = data[at : at + (1 << 20) + 2]
            letter = (part >= 128) | ((part >= 97) & (part <= 122))
            keep = letter.copy()
            keep[1:] |= letter[:-1]
            keep[:1] = True
            part = np.where(letter, part, 32)[keep].astype(np.uint32)
            code = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
            row += np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMENSIONS)
    return out


def _scaled(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Fixed-size model: weights per trigram, centroids, and the least cosine accepted for each."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    least: np.ndarray

    def vectors(self, texts: list[str]) -> np.ndarray:
        return _scaled(np.log1p(trigram_counts(texts)) * self.weights)

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, cosine and whether it is close enough, for each text."""
        cosines = self.vectors(texts) @ self.centroids.T
        best = cosines.argmax(axis=1)
        top = np.clip(cosines[np.arange(len(texts)), best].astype(float), 0, 1)
        return self.languages[best], top, top >= self.least[best]


def _cluster(vectors: np.ndarray) -> np.ndarray:
    """Centroids of length 1, by repeated assignment to the nearest; the first are spread far apart."""
    centroids = vectors[:1]
    while len(centroids) < min(CENTROIDS, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(ROUNDS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _scaled(np.stack([vectors[nearest == k].mean(axis=0) if (nearest == k).any() else centroids[k] for k in range(len(centroids))]))
    return centroids


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(DIMENSIONS, dtype=np.int64)
    for pdf in batches:
        for at in range(0, len(pdf), AT_ONCE):
            counts += (trigram_counts(pdf["text"].iloc[at : at + AT_ONCE].tolist()) > 0).sum(axis=0)
    yield pd.DataFrame({"trigram": np.arange(DIMENSIONS), "docs": counts})


def fit_languages(labelled: DataFrame) -> LanguageModel | None:
    """Learn every language in (text, lang); None if no row has both.

    Only the sample's vectors and one number per trigram reach the driver:
    about 32 MB, or 160 KB for each language if there are over 200.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    total = labelled.count()
    if not total:
        return None
    found = labelled.select("text").mapInPandas(_document_frequencies, "trigram int, docs long").groupBy("trigram").agg(F.sum("docs")).collect()
    frequency = np.zeros(DIMENSIONS)
    for trigram, docs in found:
        frequency[trigram] = docs
    weights = np.log((1 + total) / (1 + frequency)).astype(np.float32) + np.float32(0.01)

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for at in range(0, len(pdf), AT_ONCE):
                part = pdf.iloc[at : at + AT_ONCE]
                vectors = _scaled(np.log1p(trigram_counts(part["text"].tolist())) * weights).astype(np.float16)
                yield pd.DataFrame({"lang": part["lang"], "vector": [v.tobytes() for v in vectors]})

    # Copies of a text are drawn together, so each text counts once.
    key = F.xxhash64("text").alias("key")
    sizes = dict(labelled.select("lang", key).distinct().groupBy("lang").agg(F.count("*")).collect())
    each = max(LEAST_OF_EACH, SAMPLE_ROWS / len(sizes))
    shares = labelled.sparkSession.createDataFrame([(lang, min(1.0, each / n)) for lang, n in sizes.items()], "lang string, share double")
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    drawn = labelled.join(F.broadcast(shares), "lang").where(draw < F.col("share")).groupBy("lang", key).agg(F.min("text").alias("text"))
    vectors_of: dict[str, list[np.ndarray]] = {}
    for lang, vector in drawn.select("text", "lang").mapInPandas(sampled, "lang string, vector binary").collect():
        vectors_of.setdefault(lang, []).append(np.frombuffer(bytes(vector), dtype=np.float16))
    centroids, names, least = [], [], []
    for lang, own in sorted(vectors_of.items()):
        vectors = np.stack(own).astype(np.float32)
        clustered = _cluster(vectors)
        centroids.append(clustered)
        names += [lang] * len(clustered)
        least += [REJECT_SHARE * float(np.quantile((vectors @ clustered.T).max(axis=1), 0.005))] * len(clustered)
    return LanguageModel(weights, np.vstack(centroids), np.array(names, dtype=object), np.array(least)) if centroids else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return (doc_id, lang_pred, score, accepted) for every row of ``docs`` (doc_id, text).

    A text that is null or has no letter is ``und`` with score 0 and not
    accepted, as is every text without a model. Others get the language
    of the nearest centroid, the cosine as score, and accepted false if they
    are too far from it. Further columns are ignored.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for at in range(0, len(pdf), AT_ONCE):
                part = pdf.iloc[at : at + AT_ONCE]
                known = part["lettered"].to_numpy(dtype=bool) & (broadcast.value is not None)
                lang, score, accepted = np.full(len(part), UNDETERMINED, dtype=object), np.zeros(len(part)), np.zeros(len(part), dtype=bool)
                if known.any():
                    lang[known], score[known], accepted[known] = broadcast.value.predict(part["text"][known].tolist())
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "lang_pred": lang, "score": score, "accepted": accepted})

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", lettered).mapInPandas(predict, "doc_id long, lang_pred string, score double, accepted boolean")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on: one in three."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of the whole documents table, learned from its labelled, not held-out part."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
