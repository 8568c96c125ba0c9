"""Calendar (date) dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import calendar_columns


def date_dimension(df: DataFrame, date: str = "order_date") -> DataFrame:
    """One row per day from the earliest to the latest non-null ``date``, gaps included.

    The day range comes from one partial aggregate; the days are generated
    with ``sequence`` and ``explode``, so the table size is the calendar span.
    """
    bounds = df.agg(F.min(date).alias("lo"), F.max(date).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    cal = calendar_columns(F.col("date"))
    return days.select("date", *[c.alias(k) for k, c in cal.items()])
