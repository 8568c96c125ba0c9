"""Sale lines that someone should look at: uploaded lines that cleaning changed, and doubtful revenues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_order_date
from salesmart.functions.money import imputed_revenue, line_amount
from salesmart.operators.joins import hot_keys, join_dimension
from salesmart.schemas import SALE_COLUMNS
from salesmart.session import materialize


def suspicious_deals(flagged: DataFrame) -> DataFrame:
    """Typed lines that are outliers, or whose stored revenue is not quantity x price less discount."""
    expected = line_amount(F.col("quantity"), F.col("unit_price"), F.col("discount"))
    lines = flagged.withColumn("expected_revenue", expected).withColumn(
        "mismatch", F.coalesce(F.abs(F.col("revenue_filled") - F.col("expected_revenue")) > F.lit("0.01").cast("decimal(3,2)"), F.lit(False)))
    return lines.where((F.col("is_outlier") == 1) | F.col("mismatch")).select(
        "order_id", "order_date", "client_id", "product_id", "quantity", "unit_price", "discount",
        F.col("revenue_filled").alias("revenue"), "manager", "expected_revenue", "is_outlier", "mismatch")


def upload_issues(sales: DataFrame, buyers: DataFrame, goods: DataFrame) -> DataFrame:
    """Every uploaded row that was dropped as a repeat, repaired or left unresolved, one output row per issue.

    Of rows with the same business values the first by load time, row and file is kept. Only sales
    that occur more than once are looked up for it, and frequent ones, like frequent clients and
    products, are spread over many tasks.
    """
    partitions = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    once = sales.groupBy("src_file", "src_row", *SALE_COLUMNS).agg(F.min("loaded_at").alias("loaded_at"))
    # The digest stands for all ten values, nulls included, as one join key.
    sale = F.sha2(F.to_json(F.struct(*SALE_COLUMNS), {"ignoreNullFields": "false"}), 256)
    rows = materialize(once.withColumn("sale", sale))

    def frequent(key: str):
        return lambda: hot_keys(rows.groupBy(key).agg(F.count("*").alias("lines")), key, "lines", rows.count(), partitions)

    first = F.min(F.struct("loaded_at", "src_row", "src_file"))
    repeated = rows.groupBy("sale").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1").select(
        F.col("sale").alias("sale"), F.col("first.src_file").alias("first_file"), F.col("first.src_row").alias("first_row"))
    found = join_dimension(rows, materialize(repeated, reliable=False), "sale", hot=frequent("sale"), check_unique=False)
    found = found.withColumns({"kept_file": F.coalesce("first_file", "src_file"), "kept_row": F.coalesce("first_row", "src_row")})
    for sheet, key in ((buyers, "client_id"), (goods, "product_id")):
        known = sheet.select(key).where(F.col(key).isNotNull()).distinct().withColumn(f"known_{key}", F.lit(True))
        found = join_dimension(found, known, key, hot=frequent(key), check_unique=False)

    def issue(name: str, holds, raw=None, clean=None):
        text = [(F.lit(None) if v is None else v).cast("string") for v in (raw, clean)]
        return F.when(holds, F.struct(F.lit(name).alias("issue"), text[0].alias("raw_value"), text[1].alias("clean_value")))

    filled = imputed_revenue(*map(F.col, ("revenue", "quantity", "unit_price", "discount")))
    own = F.array(
        issue("date", parse_order_date(F.col("order_date")).isNull(), F.col("order_date")),
        issue("client", F.col("known_client_id").isNull(), F.col("client_id")),
        issue("product", F.col("known_product_id").isNull(), F.col("product_id")),
        issue("revenue", F.col("revenue").isNull(), None, filled),
        issue("quantity", F.col("quantity") <= 0, F.col("quantity"), F.lit("1")))
    kept = (F.col("kept_file") == F.col("src_file")) & (F.col("kept_row") == F.col("src_row"))
    issues = F.when(kept, F.array_compact(own)).otherwise(F.array(issue("repeat", F.lit(True))))
    return found.select("src_file", "src_row", F.explode(issues).alias("i"), "kept_file", "kept_row").select(
        "src_file", "src_row", "i.*", "kept_file", "kept_row")
