"""The streaming jobs over uploads that are already stored: they arrive again in load order.

The stored lines are released in steps, each by load time, and every step restarts the streams, so
that the results also show what a stop in between leaves behind. All files lie in the session's
shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import scratch_path
from salesmart.sources.tables import read_sales
from salesmart.streaming import landing, monitors

STEPS = 3


def released(sales: DataFrame, source: str, steps: int = STEPS) -> Iterator[None]:
    """Append ``sales`` to the folder ``source`` in ``steps`` parts of about equal size, oldest first."""
    at = F.col("loaded_at").cast("double")
    shares = [i / steps for i in range(1, steps)]
    edges = sales.agg(F.percentile_approx(at, shares, 1_000)).first()[0] or []
    step = sum(((at > edge).cast("int") for edge in edges), F.lit(0))
    for i in range(steps):
        sales.where(F.coalesce(step, F.lit(0)) == i).write.mode("append").parquet(source)
        yield


def stream_sales_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct business row once, as first uploaded."""
    work = scratch_path(spark, "landing")
    for _ in released(read_sales(spark, folder), f"{work}/uploads"):
        landing.start_landing(spark, f"{work}/uploads", f"{work}/table", f"{work}/progress").awaitTermination()
    return landing.read_landed(spark, f"{work}/table")


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue per sale date over the landed rows."""
    work = scratch_path(spark, "daily")
    for _ in released(read_sales(spark, folder), f"{work}/uploads"):
        landing.start_landing(spark, f"{work}/uploads", f"{work}/table", f"{work}/progress").awaitTermination()
        monitors.start_daily_revenue(spark, f"{work}/table", f"{work}/result", f"{work}/sums").awaitTermination()
    return monitors.read_daily_revenue(spark, f"{work}/result")


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, late lines and the largest lag of every load day."""
    work = scratch_path(spark, "late")
    for _ in released(read_sales(spark, folder), f"{work}/uploads"):
        monitors.start_late_rows(spark, f"{work}/uploads", f"{work}/result", f"{work}/progress").awaitTermination()
    return monitors.read_late_rows(spark, f"{work}/result")
