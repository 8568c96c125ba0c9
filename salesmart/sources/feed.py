"""The browser dashboard's JSON-lines export: typed parse and quarantine of broken lines.

Each line is parsed twice by native JSON readers: as a VARIANT, which keeps
the JSON type of every field (string, number, boolean, null), and with
``from_json`` into strings, which keeps a number's literal text (a variant
folds ``3.0`` into the integer 3). Together they decide each field without a
Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import strip_ws
from salesmart.schemas import MONEY

FIELDS = ["order_id", "order_date", "region", "category", "quantity", "revenue", "is_outlier"]
_TEXT_SCHEMA = ", ".join(f"`{f}` string" for f in FIELDS)
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _typed(df: DataFrame) -> DataFrame:
    # Inside brackets, a text that goes on after its object is no array of one element.
    whole = df.withColumn("_a", F.expr("try_parse_json('[' || record || ']')"))
    single = F.expr("variant_get(_a, '$[1]') is null and schema_of_variant(_a) is not null")
    return whole.withColumn("_v", F.when(single, F.expr("variant_get(_a, '$[0]')"))).withColumn(
        "_kind", F.expr("schema_of_variant(_v)"))


def _kind(field: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '$.{field}'))")


def parse_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) of a feed table with columns feed_file, line_no, record.

    records: one row per line holding a JSON object (repeated lines stay):
    text fields only from JSON strings; order_date only from 'YYYY-MM-DD'
    strings; quantity from a JSON integer or a string of an optional sign and
    digits; revenue from a JSON number or a plain decimal string ('.' as the
    point, no grouping), half-to-even to 2 places; is_outlier from a boolean
    or a number equal to 0 or 1. Anything else is null; extra fields are
    ignored.

    quarantine: feed_file, line_no and the raw record of every empty,
    truncated or non-object line.
    """
    # An object may repeat a field name; its last value counts.
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    t = _typed(feed)
    is_object = F.coalesce(F.col("_kind").startswith("OBJECT"), F.lit(False))
    quarantine = t.where(~is_object).select("feed_file", "line_no", "record")
    # An exploded null leaves no row. A filter would be moved below the parse and repeat it.
    objs = t.select("line_no", "record", F.explode(F.when(is_object, F.array("_v"))).alias("_v")).withColumns(
        {"_t": F.from_json(F.col("record"), _TEXT_SCHEMA), **{f"_kind_{f}": _kind(f) for f in FIELDS}})
    kinds = {f: F.col(f"_kind_{f}") for f in FIELDS}
    text = {f: F.col(f"_t.{f}") for f in FIELDS}
    is_string = {f: kinds[f] == "STRING" for f in FIELDS}
    is_number = {f: kinds[f].rlike(_NUMERIC_TYPES) for f in FIELDS}

    def string_field(f: str) -> Column:
        return F.when(is_string[f], text[f])

    date_text = F.when(is_string["order_date"] & text["order_date"].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text["order_date"])
    qty_text = strip_ws(text["quantity"])
    quantity = F.when(
        (is_number["quantity"] & text["quantity"].rlike(r"^-?[0-9]+$"))
        | (is_string["quantity"] & qty_text.rlike(r"^[+-]?[0-9]+$")),
        qty_text.try_cast("int"),
    )
    rev_text = strip_ws(text["revenue"])
    # The variant keeps every digit of a number; its text form does not.
    revenue_exact = F.when(is_number["revenue"], F.expr("try_variant_get(_v, '$.revenue', 'decimal(38,20)')")).when(
        is_string["revenue"] & rev_text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), rev_text.try_cast("decimal(38,20)"))
    flag_num = F.when(is_number["is_outlier"], text["is_outlier"].try_cast("double"))
    is_outlier = (
        F.when(kinds["is_outlier"] == "BOOLEAN", F.when(text["is_outlier"] == "true", 1).otherwise(0))
        .when(flag_num == 0, 0)
        .when(flag_num == 1, 1)
    )
    records = objs.select(
        "line_no",
        string_field("order_id").alias("order_id"),
        date_text.try_cast("date").alias("order_date"),
        string_field("region").alias("region"),
        string_field("category").alias("category"),
        quantity.alias("quantity"),
        F.bround(revenue_exact, 2).cast(MONEY).alias("revenue"),
        is_outlier.cast("int").alias("is_outlier"),
    )
    return records, quarantine


def write_feed(fact: DataFrame, path: str) -> None:
    """Write the clean fact as a folder of JSON-lines files, one object of the seven fields per row.

    Money is written as a JSON number with both decimal places, dates as 'YYYY-MM-DD'; nulls are left out.
    """
    fact.select(*FIELDS).write.option("dateFormat", "yyyy-MM-dd").option("encoding", "UTF-8").json(path)


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a JSON-lines folder as a feed table; text files hold no line numbers, so ``line_no`` is null."""
    lines = spark.read.schema("record string").option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_name").alias("feed_file"), F.lit(None).cast("long").alias("line_no"), "record")
