"""Deterministic damage and sampling of sales tables, for testing cleaning jobs at scale.

Every operator picks its rows by integer arithmetic on a row-position column
(``src_row`` by default), so the same rows are chosen whatever the
partitioning, and an oracle can reproduce the choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_order_date

# Selector moduli: copies 1/67 (about 1.5%); null client 1/101, null revenue 1/199;
# revenue x8 1/251, quantity -1 1/503, unknown client 1/331, unknown product 1/499.
DUPLICATE_EVERY = 67
NULL_CLIENT_EVERY = 101
NULL_REVENUE_EVERY = 199
INFLATE_EVERY = 251
NEGATIVE_QTY_EVERY = 503
UNKNOWN_CLIENT_EVERY = 331
UNKNOWN_PRODUCT_EVERY = 499
INFLATE_FACTOR = 8
UNKNOWN_CLIENT = "C999999999"
UNKNOWN_PRODUCT = "P99999"

# Seasonal sample: keep 40% of rows times the month weight (Nov 1.8, Dec 2.0, Mar 1.3, Jun 1.2, Jul 1.1).
SAMPLE_BASE_PER_MILLE = 400
MONTH_WEIGHTS = {11: "1.8", 12: "2.0", 3: "1.3", 6: "1.2", 7: "1.1"}


def _every(sel: Column, m: int) -> Column:
    return F.pmod(sel, F.lit(m)) == 0


def inject_duplicates(df: DataFrame, selector: str = "src_row", every: int = DUPLICATE_EVERY) -> DataFrame:
    """Append one identical copy of each selected row (repeats in the input are copied too)."""
    return df.unionByName(df.where(_every(F.col(selector), every)))


def inject_nulls(df: DataFrame, selector: str = "src_row") -> DataFrame:
    """Blank client_id on every 101st and revenue on every 199th selected row."""
    s = F.col(selector)
    return df.withColumn("client_id", F.when(_every(s, NULL_CLIENT_EVERY), F.lit(None)).otherwise(F.col("client_id"))) \
        .withColumn("revenue", F.when(_every(s, NULL_REVENUE_EVERY), F.lit(None)).otherwise(F.col("revenue")))


def inject_bad_values(df: DataFrame, selector: str = "src_row") -> DataFrame:
    """Inflate revenue x8, set quantity to -1, and swap in unknown client and product keys."""
    s = F.col(selector)
    return (
        df.withColumn("revenue", F.when(_every(s, INFLATE_EVERY), (F.col("revenue") * INFLATE_FACTOR).cast(df.schema["revenue"].dataType))
                      .otherwise(F.col("revenue")))
        .withColumn("quantity", F.when(_every(s, NEGATIVE_QTY_EVERY), F.lit(-1)).otherwise(F.col("quantity")))
        .withColumn("client_id", F.when(_every(s, UNKNOWN_CLIENT_EVERY), F.lit(UNKNOWN_CLIENT)).otherwise(F.col("client_id")))
        .withColumn("product_id", F.when(_every(s, UNKNOWN_PRODUCT_EVERY), F.lit(UNKNOWN_PRODUCT)).otherwise(F.col("product_id")))
    )


def text_variant(text: Column, k: Column) -> Column:
    """Spelling k (0..6) of a label: as is, upper, lower, spaces doubled, space appended,
    space prepended, Cyrillic о/О typed as digit 0."""
    variants = [
        text,
        F.upper(text),
        F.lower(text),
        F.replace(text, F.lit(" "), F.lit("  ")),
        F.concat(text, F.lit(" ")),
        F.concat(F.lit(" "), text),
        F.translate(text, "оО", "00"),
    ]
    expr = None
    for i, v in enumerate(variants):
        expr = F.when(k == i, v) if expr is None else expr.when(k == i, v)
    return expr


def inject_text_noise(df: DataFrame, column: str = "region", selector: str = "src_row") -> DataFrame:
    """Re-type ``column`` in spelling ``selector % 7``; null stays null."""
    return df.withColumn(column, text_variant(F.col(column), F.pmod(F.col(selector), F.lit(7))))


def inject_date_formats(df: DataFrame, selector: str = "src_row") -> DataFrame:
    """Re-type each parseable sale date in format ``selector % 4``: ISO, dotted, slashed, 'DD Mon YYYY'.

    Unparseable and null dates stay; parsing the output gives the input's dates.
    """
    d = parse_order_date(F.col("order_date"))
    k = F.pmod(F.col(selector), F.lit(4))
    rendered = (
        F.when(k == 0, F.date_format(d, "yyyy-MM-dd"))
        .when(k == 1, F.date_format(d, "dd.MM.yyyy"))
        .when(k == 2, F.date_format(d, "dd/MM/yyyy"))
        .otherwise(F.date_format(d, "dd MMM yyyy"))
    )
    return df.withColumn("order_date", F.when(d.isNotNull(), rendered).otherwise(F.col("order_date")))


def sample_by_period(df: DataFrame, selector: str = "src_row") -> DataFrame:
    """Keep a row when selector % 1000 < 400 x weight of its sale month (1 for other or missing months)."""
    month = F.month(parse_order_date(F.col("order_date")))
    weight = F.lit(1).cast("decimal(2,1)")
    expr = None
    for m, w in MONTH_WEIGHTS.items():
        cond = month == m
        expr = F.when(cond, F.lit(w).cast("decimal(2,1)")) if expr is None else expr.when(cond, F.lit(w).cast("decimal(2,1)"))
    weight = F.coalesce(expr.otherwise(weight), weight)
    # Only rows between the lowest and the highest weight's limit depend on their date; the others skip its parsing.
    weights = [1.0, *map(float, MONTH_WEIGHTS.values())]
    share = F.pmod(F.col(selector), F.lit(1000))
    return df.where(F.when(share < SAMPLE_BASE_PER_MILLE * min(weights), True).when(share >= SAMPLE_BASE_PER_MILLE * max(weights), False)
                    .otherwise(share < F.lit(SAMPLE_BASE_PER_MILLE) * weight))
