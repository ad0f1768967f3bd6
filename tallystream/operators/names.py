"""Key normalisation: find keys that differ only in case, edge spaces or Unicode form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Code points with the Unicode White_Space property, in code point order.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_name(name: str) -> str:
    """NFC, then trim Unicode white space at both ends, then full case folding."""
    return unicodedata.normalize("NFC", name).strip(UNICODE_WHITE_SPACE).casefold()


@pandas_udf(StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else normalize_name(s))


def name_variants(key_counts: DataFrame, key: str = "hotel", cnt: str = "cnt") -> DataFrame:
    """Groups of distinct keys that share a normalised form.

    Works on per-key counts, so the Python normalisation runs once per
    distinct key, not per row.  Output ``norm_name, n_variants, variants,
    n_rows``, for normal forms with two or more raw keys; ``variants`` is in
    binary (UTF-8 byte) order.
    """
    normed = key_counts.select(normalized_name(F.col(key)).alias("norm_name"), F.col(key), F.col(cnt))
    grouped = normed.groupBy("norm_name").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.array_sort(F.collect_list(key)).alias("variants"),
        F.sum(cnt).alias("n_rows"),
    )
    return grouped.filter(F.col("n_variants") >= 2).select(
        "norm_name", F.col("n_variants").cast("int"), "variants", F.col("n_rows").cast("bigint")
    )
