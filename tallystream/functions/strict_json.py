"""JSON parsing that accepts a text only as a whole."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F


def allow_repeated_members(spark: SparkSession) -> None:
    """Accept objects that name a member twice, as JSON does; the last one counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def strict_json(text: Column) -> Column:
    """The text as a variant; null unless all of it is one JSON value.

    The parser reads one value and ignores what follows. So the text is parsed
    as the first of two array elements, and its own hash must come out as the
    second: text after the value, or a second value, breaks that.
    """
    mark = F.xxhash64(text)
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))), "$", "array<variant>")
    whole = lambda p: (F.size(p) == 2) & (F.try_variant_get(F.get(p, 1), "$", "bigint") == mark)
    return F.get(F.transform(F.array(pair), lambda p: F.when(whole(p), F.get(p, 0))), 0)
