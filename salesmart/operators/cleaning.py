"""Sale-line repairs and dimension cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import labels
from salesmart.functions.dates import parse_order_date
from salesmart.functions.money import imputed_revenue, repaired_quantity
from salesmart.functions.text import strip_ws
from salesmart.operators.dedupe import first_rows
from salesmart.operators.joins import is_small
from salesmart.operators.vocab import canonicalize
from salesmart.schemas import SALE_COLUMNS
from salesmart.session import materialize

# Most date texts that are parsed once and looked up; with more, each line parses its own.
MAX_DATE_TEXTS = 200_000


def with_sale_date(lines: DataFrame, typed: DataFrame) -> DataFrame:
    """Add ``sale_date``, the parsed order date, to ``lines``, whose date texts all stand in ``typed``.

    Many lines share a date text, so each text is parsed once and the lines look it up.
    """
    parsed = parse_order_date(F.col("order_date")).alias("sale_date")
    dates = materialize(typed.select("order_date").distinct().select("order_date", parsed), reliable=False)
    if is_small(dates, MAX_DATE_TEXTS):
        return lines.join(F.broadcast(dates), "order_date", "left")
    dates.unpersist()
    return lines.select("*", parsed)


def prepare_lines(sales: DataFrame) -> DataFrame:
    """Typed working columns of deduplicated sale lines, next to the raw ones.

    Adds ``sale_date`` (parsed order date), ``revenue_filled`` (stored
    revenue or the imputed line amount, from the raw quantity), ``imputed``,
    ``quantity_fixed`` (non-positive quantities set to 1) and ``repaired``.
    A ``sale_date`` that ``sales`` already holds is kept.
    """
    q = F.col("quantity")
    return sales.select(
        *SALE_COLUMNS,
        F.col("sale_date") if "sale_date" in sales.columns else parse_order_date(F.col("order_date")).alias("sale_date"),
        imputed_revenue(F.col("revenue"), q, F.col("unit_price"), F.col("discount")).alias("revenue_filled"),
        F.col("revenue").isNull().alias("imputed"),
        repaired_quantity(q).alias("quantity_fixed"),
        F.coalesce(q <= 0, F.lit(False)).alias("repaired"),
    )


def clean_clients(buyers: DataFrame, canon: DataFrame) -> DataFrame:
    """First sheet row per client id, with name and type stripped and region canonical."""
    first = first_rows(buyers, "client_id")
    stripped = first.withColumn("client_name", strip_ws("client_name")).withColumn("client_type", strip_ws("client_type"))
    return canonicalize(stripped, "region", canon, "region")


def clean_products(goods: DataFrame, canon: DataFrame) -> DataFrame:
    """First sheet row per product id, with the name stripped and the category canonical."""
    first = first_rows(goods, "product_id")
    stripped = first.withColumn("product_name", strip_ws("product_name"))
    return canonicalize(stripped, "category", canon, "category")


def fill_unknown(df: DataFrame, columns=("region", "client_type", "category"), label: str = labels.UNKNOWN) -> DataFrame:
    """Fill missing members with the unknown label; names are left null on purpose."""
    return df.fillna(label, subset=list(columns))
