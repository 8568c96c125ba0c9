"""Daily summaries that answer any period: exact revenue and a sketch of the distinct orders.

An order can span days and regions, so distinct counts cannot be added up. Sketches can be merged:
the sketch of a month is the union of those of its days, and each order counts once in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import SUM_MONEY

# 2 ** 14 registers: a standard error of 0.8%, so 5% is never reached in practice. Few orders are counted exactly.
SKETCH_BITS = 14


def daily_summaries(fact: DataFrame) -> DataFrame:
    """(date, region, revenue, orders): per day and region the revenue and the order sketch; undated lines are left out."""
    return fact.where("order_date is not null").groupBy(F.col("order_date").alias("date"), "region").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(SUM_MONEY).alias("revenue"),
        F.hll_sketch_agg("order_id", F.lit(SKETCH_BITS)).alias("orders"))


def merged(summaries: DataFrame, *keys: str) -> DataFrame:
    """The summaries of each combination of ``keys`` as one."""
    return summaries.groupBy(*keys).agg(F.sum("revenue").cast(SUM_MONEY).alias("revenue"), F.hll_union_agg("orders").alias("orders"))


def period_totals(days: DataFrame) -> DataFrame:
    """Revenue and transactions of every period of whole months and region, and of all regions together (null).

    Periods run from any month with a line to the same or any later one; a region without lines in a
    period has zeros. The work after the first merge depends on the number of months and regions only.
    """
    months = merged(days.withColumn("month", F.date_format("date", "yyyy-MM")), "month", "region").persist()
    whole = merged(months, "month").withColumn("region", F.lit(None).cast("string"))
    known = sorted(r["month"] for r in months.select("month").distinct().collect())
    if not known:
        return months.select(F.col("month").alias("first_month"), F.col("month").alias("last_month"), "region", "revenue",
                             F.lit(0.0).alias("transactions"))
    all_months = F.array(*map(F.lit, known))
    ends = {"first_month": F.explode(F.filter(all_months, lambda m: m <= F.col("month")))}
    later = {"last_month": F.explode(F.filter(all_months, lambda m: m >= F.col("month")))}
    periods = merged(months.unionByName(whole).withColumns(ends).withColumns(later), "first_month", "last_month", "region")
    regions = months.select("region").distinct().unionByName(whole.select("region").limit(1))
    every = regions.withColumn("first_month", F.explode(all_months)).withColumn(
        "last_month", F.explode(F.filter(all_months, lambda m: m >= F.col("first_month"))))
    same = F.col("p.region").eqNullSafe(F.col("e.region"))
    joined = every.alias("e").join(periods.alias("p"), same & (F.col("p.first_month") == F.col("e.first_month"))
                                   & (F.col("p.last_month") == F.col("e.last_month")), "left")
    return joined.select("e.first_month", "e.last_month", "e.region", F.coalesce("revenue", F.lit(0)).cast(SUM_MONEY).alias("revenue"),
                         F.coalesce(F.hll_sketch_estimate("orders"), F.lit(0)).cast("double").alias("transactions"))
