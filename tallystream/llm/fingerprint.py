"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Each paragraph (line) becomes a wide vector: one lane counts, for one bit of
the hash, the word pairs whose hash has that bit set; further lanes add up the
hash of the whole paragraph. A document's fingerprint is the sum of its
paragraphs' vectors modulo 2**32 per lane. It does not depend on their
order, and adding or removing a paragraph adds or subtracts its vector. Texts that share
most word pairs have fingerprints close to each other.

Everything is DataFrame code that runs inside Spark's generated Java.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tallystream.sources.tables import read_table

MODULUS = 1 << 32
#: Bits of the hash that are counted; each sum carries two of them, 31 bits apart.
SHIFTS = 31
BITS = 2 * SHIFTS
#: Documents per range of ids, and the most ranges; their edges are broadcast, 24 bytes each.
RANGE_ROWS, MOST_RANGES = 5_000, 100_000
#: Quantiles of the ids between which ranges are of equal width.
QUANTILES = 200


def _paragraph_sum(paragraphs: Column, seed: int, shift: int) -> Column:
    """Sum of 32 bits of every paragraph's hash, modulo 2**32."""

    def add(total: Column, paragraph: Column) -> Column:
        part = F.shiftright(F.xxhash64(paragraph, F.lit(seed)), shift).bitwiseAND(MODULUS - 1)
        return (total + part).bitwiseAND(MODULUS - 1)

    return F.aggregate(paragraphs, F.lit(0).cast("long"), add)


def _word_pairs(paragraphs: Column) -> Column:
    """Hashes of each word with the next one of its paragraph; the last word stands alone."""
    words = F.transform(paragraphs, lambda p: F.filter(F.split(p, r"[ \t\x0B\f\r]+"), lambda w: w != ""))
    rest = lambda w: F.slice(w, F.lit(2), F.size(w))
    return F.flatten(F.transform(words, lambda w: F.zip_with(w, rest(w), lambda a, b: F.xxhash64(a, b))))


def with_fingerprint(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """Return ``keys`` and ``lanes``: the fingerprint of column ``text`` as an array of numbers below 2**32.

    ``keys`` must identify a row. A null or empty text has a fingerprint as
    well. Lane 0 counts the word pairs, the next 62 the bits of
    their hashes, the last 4 sum the paragraphs' hashes. If the input is
    already partitioned by some of the keys, nothing is shuffled.
    """
    lines = texts.select(*keys, F.split(F.coalesce(text, F.lit("")), "\n").alias("paragraphs"))
    lines = lines.select(*keys, F.array(*(_paragraph_sum(F.col("paragraphs"), seed, shift) for seed in (1, 2) for shift in (0, 32))).alias("sums"), _word_pairs(F.col("paragraphs")).alias("pairs"))
    pairs = lines.select(*keys, "sums", F.explode_outer("pairs").alias("hash"))
    mask = 1 | 1 << SHIFTS
    counted = [F.coalesce(F.sum(F.shiftright("hash", i).bitwiseAND(mask)), F.lit(0)).alias(f"s{i}") for i in range(SHIFTS)]
    rows = pairs.groupBy(*keys).agg(F.count("hash").alias("n"), F.first("sums").alias("sums"), *counted)
    low = [F.col(f"s{i}").bitwiseAND((1 << SHIFTS) - 1) for i in range(SHIFTS)]
    high = [F.shiftright(f"s{i}", SHIFTS) for i in range(SHIFTS)]
    return rows.select(*keys, F.concat(F.array("n", *low, *high), "sums").alias("lanes"))


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """Fingerprint after paragraphs are added to a document (sign 1) or taken away (sign -1)."""
    return F.zip_with(left, right, lambda a, b: F.pmod(a + sign * b, F.lit(MODULUS)))


def as_text(lanes: Column) -> Column:
    """A fingerprint as hexadecimal text, 8 digits per lane."""
    return F.array_join(F.transform(lanes, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def _length(lanes: Column) -> Column:
    """Estimated sum of squared counts of the word pairs."""
    signed = F.transform(F.slice(lanes, 2, BITS), lambda ones: (2 * ones - lanes[0]).cast("double"))
    return F.aggregate(signed, F.lit(0.0), lambda total, x: total + x * x) / BITS


def likeness(left: Column, right: Column) -> Column:
    """1 for equal fingerprints, near 0 for texts without common word pairs."""
    apart = _length(F.zip_with(left, right, lambda a, b: a - b))
    close = 1 - F.try_divide(apart, _length(left) + _length(right))
    return F.when(left == right, 1.0).otherwise(F.coalesce(F.greatest(F.lit(0.0), F.least(F.lit(1.0), close)), F.lit(0.0)))


def _ranges(docs: DataFrame) -> Column:
    """Number of the range of ids that a doc_id falls in; ranges hold about equally many documents, in order."""
    share = [i / QUANTILES for i in range(QUANTILES + 1)]
    seen = docs.agg(F.count("*"), F.percentile_approx("doc_id", share, 10_000), F.min("doc_id"), F.max("doc_id")).first()
    edges = sorted({*(seen[1] or [0]), seen[2] or 0, (seen[3] or 0)})
    inner = math.ceil(min(seen[0] / RANGE_ROWS, MOST_RANGES - QUANTILES) / max(1, len(edges) - 1)) or 1
    marks = F.array(*(F.lit(e).cast("long") for e in edges))
    at = F.size(F.filter(marks, lambda e: e <= F.col("doc_id")))
    start, end = F.element_at(marks, at), F.coalesce(F.get(marks, at), F.element_at(marks, at) + 1)
    within = F.floor((F.col("doc_id").cast("double") - start) / (end.cast("double") - start) * inner)
    return at.cast("long") * inner + F.least(within, F.lit(inner - 1))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add the text of the next document by ascending doc_id (after the last: the first).

    Returns (span, edge, doc_id, text, next_text), partitioned by span, a
    range of ids. The first document of each range also appears at the end of
    the range before it, with ``edge`` true and no next text.
    """
    span = _ranges(docs)
    firsts = docs.select("doc_id", span.alias("span")).groupBy("span").agg(F.min("doc_id").alias("doc_id"))
    in_order = Window.orderBy("span")
    edges = firsts.select("doc_id", F.coalesce(F.lag("span").over(in_order), F.max("span").over(Window.partitionBy())).alias("before"))
    marked = docs.join(F.broadcast(edges), "doc_id", "left")
    places = F.array_compact(F.array(F.struct(span.alias("span"), F.lit(False).alias("edge")), F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("span"), F.lit(True).alias("edge")))))
    rows = marked.select("doc_id", "text", F.explode(places).alias("place")).select("place.*", "doc_id", "text")
    return rows.withColumn("next_text", F.lead("text").over(Window.partitionBy("span").orderBy("edge", "doc_id")))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text), an edited version of it and the next document.

    The edited text has its last quarter replaced by the start of the next
    document, as many code points or all there are. Returns (doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next). A
    null text counts as empty; a table of one document has itself as next, and
    an empty table gives no rows. Ids must be unique: rows that share a doc_id are merged.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = F.length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), cut))
    pairs = with_next_text(docs).withColumn("edited", edited)
    versions = F.array(F.struct(F.lit(0).alias("version"), F.col("text").alias("text")), F.struct(F.lit(1).alias("version"), F.col("edited").alias("text")))
    versions = F.when(F.col("edge"), F.slice(versions, 1, 1)).otherwise(versions)
    texts = pairs.select("span", "edge", "doc_id", F.explode(versions).alias("v")).select("span", "edge", "doc_id", "v.version", "v.text")
    facts = texts.select("span", "edge", "doc_id", "version", F.length("text").alias("n_chars"), F.when(F.col("version") == 1, F.sha2(F.encode("text", "UTF-8"), 256)).alias("sha"), "text")
    prints = with_fingerprint(facts, ["span", "edge", "doc_id", "version", "n_chars", "sha"], "text")
    of = lambda version, column: F.max(F.when(F.col("version") == version, F.col(column)))
    rows = prints.groupBy("span", "edge", "doc_id").agg(of(0, "n_chars").cast("long").alias("n_chars"), of(1, "sha").alias("edited_sha256"), of(0, "lanes").alias("own"), of(1, "lanes").alias("edited"))
    rows = rows.withColumn("next", F.lead("own").over(Window.partitionBy("span").orderBy("edge", "doc_id"))).where("not edge")
    return rows.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of the whole documents table, with edited and next documents."""
    return edited_fingerprints(read_table(spark, tables_dir, "documents"))
