"""Declared schemas of the raw sheets, the clean fact and the derived tables."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
FRACTION = DecimalType(5, 4)
SUM_MONEY = DecimalType(38, 2)

# The ten business columns of a sale line, in sheet order.
SALE_COLUMNS = [
    "order_id",
    "order_date",
    "client_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount",
    "revenue",
    "cost",
    "manager",
]

# Columns that describe where a sale line came from, not what was sold.
SALE_LINEAGE_COLUMNS = ["src_file", "src_row", "loaded_at"]

SALES_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("order_date", StringType()),
        StructField("client_id", StringType()),
        StructField("product_id", StringType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", MONEY),
        StructField("discount", FRACTION),
        StructField("revenue", MONEY),
        StructField("cost", MONEY),
        StructField("manager", StringType()),
        StructField("src_file", StringType()),
        StructField("src_row", LongType()),
        StructField("loaded_at", TimestampType()),
    ]
)

BUYERS_SCHEMA = StructType(
    [
        StructField("client_id", StringType()),
        StructField("client_name", StringType()),
        StructField("client_type", StringType()),
        StructField("region", StringType()),
        StructField("src_row", LongType()),
    ]
)

GOODS_SCHEMA = StructType(
    [
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("base_price", MONEY),
        StructField("base_cost", MONEY),
        StructField("src_row", LongType()),
    ]
)

CANON_SCHEMA = StructType(
    [
        StructField("term", StringType()),
        StructField("display", StringType()),
        StructField("domain", StringType()),
        StructField("short_label", StringType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("feed_file", StringType()),
        StructField("line_no", LongType()),
        StructField("record", StringType()),
    ]
)

CLEAN_FACT_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("order_date", DateType()),
        StructField("client_id", StringType()),
        StructField("product_id", StringType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", MONEY),
        StructField("discount", FRACTION),
        StructField("revenue", MONEY),
        StructField("cost", MONEY),
        StructField("manager", StringType()),
        StructField("client_name", StringType()),
        StructField("client_type", StringType()),
        StructField("region", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("z_score", DoubleType()),
        StructField("is_outlier", IntegerType()),
        StructField("margin", MONEY),
        StructField("margin_pct", DoubleType()),
        StructField("year", IntegerType()),
        StructField("month", StringType()),
        StructField("quarter", StringType()),
        StructField("week", StringType()),
        StructField("dow", StringType()),
        StructField("abc_class", StringType()),
        StructField("client_segment", StringType()),
    ]
)

CLEAN_FACT_COLUMNS = [f.name for f in CLEAN_FACT_SCHEMA.fields]

DATE_DIMENSION_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("year", IntegerType()),
        StructField("month", StringType()),
        StructField("quarter", StringType()),
        StructField("week", StringType()),
        StructField("dow", StringType()),
    ]
)

# Typed fields of one dashboard-feed record.
FEED_RECORD_SCHEMA = StructType(
    [
        StructField("line_no", LongType()),
        StructField("order_id", StringType()),
        StructField("order_date", DateType()),
        StructField("region", StringType()),
        StructField("category", StringType()),
        StructField("quantity", IntegerType()),
        StructField("revenue", MONEY),
        StructField("is_outlier", IntegerType()),
    ]
)

REPORT_SCHEMA = StructType(
    [
        StructField("section", StringType()),
        StructField("key1", StringType()),
        StructField("key2", StringType()),
        StructField("value", DoubleType()),
    ]
)

__all__ = [
    "BUYERS_SCHEMA",
    "CANON_SCHEMA",
    "CLEAN_FACT_COLUMNS",
    "CLEAN_FACT_SCHEMA",
    "DATE_DIMENSION_SCHEMA",
    "FEED_RECORD_SCHEMA",
    "FEED_SCHEMA",
    "GOODS_SCHEMA",
    "REPORT_SCHEMA",
    "SALES_SCHEMA",
    "SALE_COLUMNS",
    "SALE_LINEAGE_COLUMNS",
]
