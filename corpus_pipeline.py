"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns them in
the same columns; the last returns the pieces of the packed sequences. Every
stage's result is written before the next one starts, so a lost executor costs
one stage at most. An empty table gives an empty result at every stage. Ids are
expected to be unique; what happens to rows that repeat one is said at each stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from tallystream.llm.language import fit_languages, identify_languages
from tallystream.llm.minhash import near_duplicates
from tallystream.llm.packing import pack_documents
from tallystream.llm.suffixes import remove_repeated_bytes
from tallystream.session import work_dir
from tallystream.sources.tables import read_table


#: Strings that repeat are cut from this length on. Fifty words of prose are nearly always longer.
PASSAGE_BYTES = 200


@F.udf(StringType(), useArrow=False)  # Arrow would hold thousands of texts at once
def whole_characters(cut: bytes | None) -> str | None:
    """Text of UTF-8 bytes, without the pieces of characters that a cut has split."""
    return None if cut is None else bytes(cut).decode("utf-8", "ignore")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop null texts, texts without letters and texts unlike every language that the labelled documents are in.

    Rows that repeat an id are kept or dropped together.
    """
    accepted = identify_languages(docs, fit_languages(docs)).where("accepted").select("doc_id")
    return docs.join(accepted, "doc_id", "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies (five-word shingles, similarity 0.8).

    Null and empty texts are like no other and stay, and so do all rows with the id of a document that stays.
    """
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages (strings of 200 bytes and more) that occur elsewhere; drop documents of which nothing is left.

    Null and empty texts stay as they are. Rows that repeat an id count as documents of their own, so their long texts go.
    """
    further = ("has_text", *(name for name in docs.columns if name not in ("doc_id", "text")))
    rows = remove_repeated_bytes(docs.withColumn("has_text", F.col("text").isNotNull()), PASSAGE_BYTES, further)
    rows = rows.withColumn("rest", whole_characters(F.when(F.size("spans") > 0, F.col("kept")))).where("rest is null or trim(rest) <> ''")
    text = F.coalesce("rest", F.when(F.col("has_text"), F.col("kept").cast("string")))
    return rows.withColumns({"text": text, "n_chars": F.when(F.col("rest").isNull(), F.col("n_chars")).otherwise(F.length("rest"))}).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and pack what is left into sequences of 2048 tokens; a null text counts as empty, repeated rows give repeated pieces."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
