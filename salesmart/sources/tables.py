"""Raw sheet readers: each table is read with its declared schema, never inferred."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.schemas import BUYERS_SCHEMA, CANON_SCHEMA, FEED_SCHEMA, GOODS_SCHEMA, SALES_SCHEMA


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with its declared schema.

    Numbers and dates that are stored as text are converted; text that is no value becomes null.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema}
    text = {f.name for f in schema.fields if isinstance(stored.get(f.name), StringType) and f.dataType != StringType()}
    read = StructType([StructField(f.name, StringType() if f.name in text else f.dataType) for f in schema.fields])
    df = spark.read.schema(read).parquet(path)
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) if f.name in text else F.col(f.name)
                      for f in schema.fields])


@dataclass(frozen=True)
class RawSheets:
    """The raw inputs of one cleaning run."""

    sales: DataFrame
    buyers: DataFrame
    goods: DataFrame
    canon: DataFrame


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "deal_lines"), SALES_SCHEMA)


def read_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "buyers"), BUYERS_SCHEMA)


def read_goods(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "goods"), GOODS_SCHEMA)


def read_canon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "canon_terms"), CANON_SCHEMA)


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "page_feed"), FEED_SCHEMA)


def read_raw_sheets(spark: SparkSession, folder: str) -> RawSheets:
    """The sale lines, client sheet, product sheet and vocabularies stored under ``folder``."""
    return RawSheets(
        sales=read_sales(spark, folder),
        buyers=read_buyers(spark, folder),
        goods=read_goods(spark, folder),
        canon=read_canon(spark, folder),
    )
