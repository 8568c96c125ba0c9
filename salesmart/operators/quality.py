"""Data-quality profiles and audits of the raw sheets and of each cleaning step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_order_date, utc_date
from salesmart.schemas import SALE_COLUMNS, SALE_LINEAGE_COLUMNS

# A line is late when its sale date is more than this many days before its load day.
LATE_AFTER_DAYS = 7


def profile_nulls(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table row count, null count, and the table's total null cells."""
    cols = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = row.select(
        F.col("_rows").alias("rows"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                            for i, c in enumerate(cols)])).alias("p"),
        sum((F.col(f"_n{i}") for i in range(len(cols))), F.lit(0)).alias("total_null_cells"),
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"), "p.column_name", "rows", "p.nulls",
        F.col("total_null_cells").cast("long"),
    )


def profile_duplicates(df: DataFrame, table_name: str, business: Sequence[str], key: str | None) -> DataFrame:
    """Rows, surplus rows over the business columns (nulls equal) and surplus key values."""
    agg = [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in business])).alias("_distinct_rows"),
    ]
    if key:
        agg.append(F.count_distinct(F.struct(F.col(key))).alias("_distinct_keys"))
    row = df.agg(*agg)
    return row.select(
        F.lit(table_name).alias("table_name"),
        "rows",
        (F.col("rows") - F.col("_distinct_rows")).alias("surplus_rows"),
        ((F.col("rows") - F.col("_distinct_keys")) if key else F.lit(None)).cast("long").alias("surplus_keys"),
    )


def date_bounds(lines: DataFrame, date: str = "sale_date") -> DataFrame:
    """First and last non-null date and the number of lines without a date."""
    return lines.agg(
        F.min(date).alias("first_date"), F.max(date).alias("last_date"),
        F.count_if(F.col(date).isNull()).alias("unparsed"),
    )


def order_id_collisions(lines: DataFrame, date: str = "sale_date") -> DataFrame:
    """Order ids whose lines carry two or more clients or two or more dates (null counts as a value)."""
    agg = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.struct("client_id")).alias("clients"),
        F.count_distinct(F.struct(date)).alias("dates"),
    )
    return agg.where((F.col("clients") >= 2) | (F.col("dates") >= 2))


def load_file_audit(sales: DataFrame) -> DataFrame:
    """Per upload file: rows, first load time, exact and business repeats, unparsed dates, late lines.

    Three partial aggregates nest: distinct whole rows (with multiplicity),
    then distinct business rows per file, then files. Each step combines
    map-side, so a file holding many copies never lands in one task whole.
    """
    all_cols = SALE_COLUMNS + SALE_LINEAGE_COLUMNS
    d = parse_order_date(F.col("order_date"))
    lag = F.datediff(utc_date(F.col("loaded_at")), d)
    rows = sales.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_c"))
    rows = rows.withColumn("_lag", lag).withColumn("_unparsed", d.isNull())
    per_business = rows.groupBy("src_file", *SALE_COLUMNS).agg(
        F.sum("_c").alias("_c"),
        F.count(F.lit(1)).alias("_full"),
        F.min("loaded_at").alias("_loaded"),
        F.sum(F.when(F.col("_unparsed"), F.col("_c")).otherwise(0)).alias("_unparsed"),
        F.sum(F.when(F.col("_lag") > LATE_AFTER_DAYS, F.col("_c")).otherwise(0)).alias("_late"),
        F.max("_lag").alias("_max_lag"),
    )
    return per_business.groupBy("src_file").agg(
        F.sum("_c").cast("long").alias("rows"),
        F.min("_loaded").alias("loaded_at"),
        (F.sum("_c") - F.sum("_full")).cast("long").alias("exact_repeats"),
        (F.sum("_c") - F.count(F.lit(1))).cast("long").alias("business_repeats"),
        F.sum("_unparsed").cast("long").alias("unparsed_dates"),
        F.sum("_late").cast("long").alias("late_lines"),
        F.max("_max_lag").cast("int").alias("max_lag_days"),
    )


def distinct_members(fact: DataFrame, members: Sequence[tuple[str, str]] = (("region", "region"), ("category", "category"))) -> DataFrame:
    """Sorted distinct values per domain, their 1-based position and the domain's count."""
    from pyspark.sql import Window

    parts = [fact.select(F.lit(domain).alias("domain"), F.col(col).alias("value")).distinct() for domain, col in members]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("domain")
    return out.select(
        "domain", "value",
        F.row_number().over(w.orderBy("value")).cast("int").alias("position"),
        F.count(F.lit(1)).over(w).alias("n_values"),
    )
