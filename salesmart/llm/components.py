"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.rows import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Each node ``a`` with the smallest node among itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free checksum of distinct links."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b of one ordered type).

    ``root`` is the smallest node that can be reached. Each round points every node's larger
    neighbours, then its smaller ones, at its smallest neighbour, until the links are stars;
    the rounds grow with the logarithm of the longest path. Links live in written tables between
    rounds, and only their count and checksum reach the Spark driver. No links: no rows.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    before = _fingerprint(links)
    while before[0]:
        both = links.union(links.select("b", "a").toDF("a", "b"))
        large = (both.join(_nearest(both), "a").where("b > a and b <> low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lows = _nearest(large)
        small = (large.join(lows, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lows.toDF("a", "b"))).distinct()
        links = stored(small)
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
