"""Canonical vocabularies: map typed spellings of regions and categories to display values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import fold_label, strip_ws
from salesmart.operators.joins import broadcast_if_small


def vocabulary(canon: DataFrame, domain: str) -> DataFrame:
    """(term, display, short_label) rows of one domain; the vocabulary is unique on term."""
    return canon.where(F.col("domain") == domain).select("term", "display", "short_label")


def canonicalize(df: DataFrame, column: str, canon: DataFrame, domain: str) -> DataFrame:
    """Replace ``column`` by its canonical display value.

    The stripped text is folded (lower case, ``0`` read as Cyrillic ``о``,
    doubled spaces halved) and looked up among the domain's terms; a miss
    keeps the stripped text and null stays null. The vocabulary is broadcast
    after a size check.
    """
    vocab = vocabulary(canon, domain).select(F.col("term").alias("_term"), F.col("display").alias("_display"))
    keyed = df.withColumn("_term", fold_label(F.col(column)))
    joined = keyed.join(broadcast_if_small(vocab), "_term", "left")
    return joined.withColumn(column, F.coalesce(F.col("_display"), strip_ws(F.col(column)))).select(*df.columns)
