"""Fact-to-dimension joins that stay balanced when keys are skewed or missing.

A dimension that is unique on its key is attached to a large fact with a
left join. Three cases keep the plan safe at scale:

* a dimension whose rows and bytes are below a checked bound is broadcast;
* otherwise the join is a shuffle join on (key, salt): fact rows of *hot*
  keys (found by an earlier aggregate, so their number is bounded) and of a
  null key are spread over ``salt_buckets`` salts, and only the matching
  dimension rows are replicated, so no single task receives a hot key;
* a null fact key matches a null dimension key, as the cleaning rules
  require, without sending every null to one partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.dedupe import check_many_to_one

# Largest dimension, in rows and in bytes, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 200_000_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its rows and their text are proven to be within bounds."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def is_small(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and BROADCAST_MAX_BYTES bytes.

    At most ``max_rows`` + 1 rows are read, so a huge table is never fully counted just to decide
    the strategy. Text counts with its own length, other values with 16 bytes.
    """
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)) if kind == "string" else F.lit(16) for c, kind in df.dtypes), F.lit(16))
    rows, held = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(size)).first()
    return rows <= max_rows and (held or 0) <= BROADCAST_MAX_BYTES


def hot_keys(counts: DataFrame, key: str, count_col: str, total: int, partitions: int) -> list:
    """Key values holding more than half of one partition's fair share of ``total`` rows.

    At most ``2 * partitions`` values qualify, so the list is bounded.
    """
    threshold = max(1, total // (2 * max(1, partitions)))
    rows = counts.where(F.col(count_col) > threshold).select(key).limit(2 * partitions + 1).collect()
    return [r[key] for r in rows if r[key] is not None]


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    *,
    hot: Sequence | Callable[[], Sequence] = (),
    salt_buckets: int | None = None,
    broadcast_max_rows: int | None = None,
    check_unique: bool = True,
    name: str = "dimension",
) -> DataFrame:
    """Left-join ``dim`` (unique on ``key``) onto ``fact``; no fact row is dropped or repeated.

    ``key`` compares exactly and null-safely. ``hot`` lists fact key values
    known to be frequent (for instance from a per-key aggregate), or is a
    function returning them, called only when the dimension is too large to
    broadcast; those keys and the null key are then salted.
    """
    if check_unique:
        check_many_to_one(dim, key, name)
    dim_cols = [c for c in dim.columns if c != key]
    spark = fact.sparkSession
    if is_small(dim, broadcast_max_rows):
        return fact.join(F.broadcast(dim), fact[key].eqNullSafe(dim[key]), "left").select(
            *[fact[c] for c in fact.columns], *[dim[c] for c in dim_cols]
        )

    buckets = salt_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot_set = list(hot() if callable(hot) else hot)
    is_spread = F.col(key).isNull()
    if hot_set:
        is_spread = is_spread | F.col(key).isin(hot_set)
    salt = F.when(is_spread, F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(buckets))).otherwise(0)
    fact_s = fact.withColumn("_salt", salt.cast("int"))
    dim_spread = F.col(key).isNull()
    if hot_set:
        dim_spread = dim_spread | F.col(key).isin(hot_set)
    dim_s = dim.withColumn(
        "_salt", F.explode(F.when(dim_spread, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0))))
    )
    cond = fact_s[key].eqNullSafe(dim_s[key]) & (fact_s["_salt"] == dim_s["_salt"])
    return fact_s.join(dim_s, cond, "left").select(*[fact_s[c] for c in fact.columns], *[dim_s[c] for c in dim_cols])
