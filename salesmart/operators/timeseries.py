"""Revenue time series: dense and sparse trends, moving average, seasonal decomposition.

All windows here run over one row per period (day, week or month), a table
bounded by the calendar span rather than by the data volume.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_order_date, period_end, period_ends, period_start, utc_date
from salesmart.functions.money import imputed_revenue
from salesmart.schemas import SALE_COLUMNS, SUM_MONEY
from salesmart.session import materialize

GRAINS = ("day", "week", "month")


def _sums(rows: DataFrame, bucket) -> DataFrame:
    return (
        rows.where(F.col("order_date").isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(SUM_MONEY).alias("revenue"))
    )


def by_grain(rows: DataFrame, trend: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``trend`` for days, weeks and months in one table (grain, bucket, revenue), from one daily sum."""
    days = materialize(trend_sparse(rows, "day").withColumnRenamed("bucket", "order_date"), reliable=False)
    parts = [trend(days, grain).select(F.lit(grain).alias("grain"), "bucket", "revenue") for grain in GRAINS]
    return reduce(DataFrame.unionByName, parts)


def trend_sparse(rows: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue per period labelled by the period's first day (weeks start Monday); empty periods omitted."""
    return _sums(rows, period_start(F.col("order_date"), grain))


def trend_dense(rows: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue per period labelled by the period's last day (weeks end Sunday), zero-filled.

    The periods run from the one holding the first dated row to the one
    holding the last; the spine is generated from those two dates.
    """
    d = F.col("order_date")
    sums = _sums(rows, period_end(d, grain))
    bounds = rows.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).where(F.col("lo").isNotNull())
    spine = bounds.select(F.explode(period_ends(F.col("lo"), F.col("hi"), grain)).alias("bucket"))
    out = spine.join(sums, "bucket", "left")
    return out.select("bucket", F.coalesce(F.col("revenue"), F.lit(0)).cast(SUM_MONEY).alias("revenue"))


def moving_average(series: DataFrame, n: int = 7, value: str = "revenue", order: str = "bucket") -> DataFrame:
    """Add ``moving_avg``: mean of ``value`` over the row and the n - 1 before it; null for the first n - 1 rows."""
    w = Window.orderBy(order)
    frame = w.rowsBetween(-(n - 1), 0)
    ma = F.when(F.row_number().over(w) >= n, F.avg(F.col(value).cast("double")).over(frame))
    return series.withColumn("moving_avg", ma)


def seasonal_decomposition(series: DataFrame, period: int = 12, value: str = "revenue", order: str = "bucket") -> DataFrame:
    """Classical additive decomposition of an evenly spaced monthly series.

    trend: centred 2 x 12 moving average (half weights on the two ends) where
    all terms exist; seasonal: per calendar position, the mean of
    value - trend, centred so the twelve means sum to zero; resid: value -
    trend - seasonal. With fewer than two full periods everything but the
    value is null.
    """
    half = period // 2
    w = Window.orderBy(order)
    y = F.col("_y")
    terms = [F.lag(y, k).over(w) for k in range(1, half)] + [y] + [F.lead(y, k).over(w) for k in range(1, half)]
    ends = [F.lag(y, half).over(w), F.lead(y, half).over(w)]
    s = series.select(F.col(order), F.col(value).cast("double").alias("_y"))
    s = s.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))))
    total = sum(terms[1:], terms[0]) + F.lit(0.5) * ends[0] + F.lit(0.5) * ends[1]
    s = s.withColumn("trend", F.when(F.col("_n") >= 2 * period, total / period))
    s = s.withColumn("_pos", F.month(order))
    detr = s.where(F.col("trend").isNotNull()).groupBy("_pos").agg(F.avg(y - F.col("trend")).alias("_s"))
    centred = detr.withColumn("seasonal", F.col("_s") - F.avg("_s").over(Window.partitionBy(F.lit(0))))
    out = s.join(centred.select("_pos", "seasonal"), "_pos", "left")
    out = out.withColumn("seasonal", F.when(F.col("_n") >= 2 * period, F.col("seasonal")))
    out = out.withColumn("resid", y - F.col("trend") - F.col("seasonal"))
    return out.select(F.col(order), y.alias(value), "trend", "seasonal", "resid")


def revenue_restatements(sales: DataFrame) -> DataFrame:
    """How each sale month's revenue grew with every month in which lines of it were loaded.

    A line counts once, in the UTC month of its earliest upload. ``known_revenue`` is what had been
    reported by the end of ``load_month`` and ``known_share`` its part of all revenue known today
    (null if that is 0). Lines without a load time come last; lines without a sale date are left out.
    The running sum is over pairs of months, not lines.
    """
    lines = sales.groupBy(*SALE_COLUMNS).agg(F.min("loaded_at").alias("loaded_at"))
    revenue = imputed_revenue(*[F.col(c) for c in ("revenue", "quantity", "unit_price", "discount")])
    dated = lines.select(F.date_format(parse_order_date("order_date"), "yyyy-MM").alias("sale_month"),
                         F.date_format(utc_date("loaded_at"), "yyyy-MM").alias("load_month"),
                         revenue.alias("revenue")).where("sale_month is not null")
    added = dated.groupBy("sale_month", "load_month").agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(SUM_MONEY).alias("added_revenue"))
    month = Window.partitionBy("sale_month")
    so_far = month.orderBy(F.col("load_month").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    known, total = F.sum("added_revenue").over(so_far), F.sum("added_revenue").over(month)
    return added.select("*", known.cast(SUM_MONEY).alias("known_revenue"),
                        F.try_divide(known.cast("double"), total.cast("double")).alias("known_share"))
