"""Running monitors over arriving sale lines: revenue per sale date and lateness per load day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from salesmart.functions.dates import parse_order_date, utc_date
from salesmart.functions.money import imputed_revenue
from salesmart.operators.quality import LATE_AFTER_DAYS
from salesmart.schemas import SUM_MONEY
from salesmart.streaming.landing import landed_path, read_uploads, stream_id
from salesmart.streaming.results import merge_updates, read_results

DAILY_SCHEMA = StructType([StructField("order_date", DateType()), StructField("lines", LongType()),
                           StructField("revenue", SUM_MONEY)])
LATE_SCHEMA = StructType([StructField("load_date", DateType()), StructField("lines", LongType()),
                          StructField("late_lines", LongType()), StructField("unparsed", LongType()),
                          StructField("max_lag_days", IntegerType())])


def daily_revenue(rows: DataFrame) -> DataFrame:
    """Lines and revenue (stored, or the imputed line amount) per parsed sale date."""
    rev = imputed_revenue(F.col("revenue"), F.col("quantity"), F.col("unit_price"), F.col("discount"))
    return rows.groupBy(parse_order_date(F.col("order_date")).alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(rev), F.lit(0)).cast(SUM_MONEY).alias("revenue"))


def start_daily_revenue(spark: SparkSession, landing_root: str, results: str, checkpoint: str) -> StreamingQuery:
    """Stateful running totals per sale date over the landed rows; late rows update old dates.

    No watermark: a date is never closed, and the state holds one row per
    calendar date. Changed dates are merged into the result table each batch.
    """
    return (daily_revenue(read_uploads(spark, landed_path(landing_root))).writeStream.outputMode("update")
            .foreachBatch(lambda df, bid: merge_updates(df, bid, results, ["order_date"], stream_id(spark, checkpoint)))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def late_rows(rows: DataFrame) -> DataFrame:
    """Per UTC load day: lines, lines more than 7 days late, unparsed dates, largest lag."""
    d = parse_order_date(F.col("order_date"))
    load_day = utc_date(F.col("loaded_at"))
    lag = F.datediff(load_day, d)
    return rows.groupBy(load_day.alias("load_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag > LATE_AFTER_DAYS).alias("late_lines"),
        F.count_if(d.isNull()).alias("unparsed"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def start_late_rows(spark: SparkSession, source: str, results: str, checkpoint: str,
                    files_per_batch: int | None = None) -> StreamingQuery:
    """Lateness per load day over every arriving row (repeats included).

    Uploads may arrive in any order, so no load day is ever closed; the state
    holds one row per day.
    """
    return (late_rows(read_uploads(spark, source, files_per_batch)).writeStream.outputMode("update")
            .foreachBatch(lambda df, bid: merge_updates(df, bid, results, ["load_date"], stream_id(spark, checkpoint)))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_daily_revenue(spark: SparkSession, results: str) -> DataFrame:
    return read_results(spark, results, DAILY_SCHEMA)


def read_late_rows(spark: SparkSession, results: str) -> DataFrame:
    return read_results(spark, results, LATE_SCHEMA)
