"""Duplicate handling: exact row dedupe, first row per key, key-violation checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``columns``; nulls equal nulls, text compares exactly.

    Planned as a hash aggregate with a map-side partial step, so a value
    repeated many times collapses before the shuffle.
    """
    return df.select(*columns).distinct()


def first_rows(df: DataFrame, key: str, order: str = "src_row") -> DataFrame:
    """Keep, for each ``key`` value, the row with the lowest ``order`` value.

    Written as an aggregate (min over a struct led by ``order``) rather than a
    window, so it combines map-side and needs no sort; rows tied on ``order``
    must be copies. A null key forms its own group.
    """
    others = [c for c in df.columns if c not in (key, order)]
    best = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in [order, *others]]).select(
        *df.columns
    )


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values occurring in two or more rows, with their row count (``rows``)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


class DimensionKeyError(ValueError):
    """Raised when a dimension that must be unique on its key is not."""


def check_many_to_one(dim: DataFrame, key: str, name: str = "dimension") -> None:
    """Fail when ``dim`` repeats a ``key`` value, which would fan out a fact join."""
    bad = key_violations(dim, key).limit(5).collect()
    if bad:
        sample = ", ".join(f"{r[key]!r} x{r['rows']}" for r in bad)
        raise DimensionKeyError(f"{name} is not unique on {key}: {sample}")
