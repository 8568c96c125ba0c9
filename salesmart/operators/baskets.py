"""Products that are ordered together more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import join_dimension
from salesmart.session import materialize


def cross_sell_pairs(lines: DataFrame, *, order: str = "order_id", product: str = "product_name") -> DataFrame:
    """Per pair of products that share an order: the orders of both, of each, and their lift.

    Lines without a product are left out; how often an order repeats a product does not matter.
    Orders of the same products are counted as one basket first, so pairs are formed once for each
    different basket, and a basket is never longer than the list of products.
    """
    found = lines.where(F.col(product).isNotNull()).groupBy(order).agg(F.sort_array(F.collect_set(product)).alias("products"))
    baskets = materialize(found.groupBy("products").agg(F.count("*").alias("orders")))
    total = baskets.agg(F.sum("orders")).first()[0] or 0
    each = baskets.select(F.explode("products").alias("product"), "orders").groupBy("product").agg(F.sum("orders").alias("orders"))
    first = baskets.where(F.size("products") > 1).select(F.posexplode("products").alias("at", "product_a"), "products", "orders")
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = first.select("product_a", F.explode(later).alias("product_b"), "orders").groupBy("product_a", "product_b").agg(
        F.sum("orders").alias("orders"))
    for side in ("a", "b"):
        counts = each.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        pairs = join_dimension(pairs, counts, f"product_{side}", check_unique=False)
    lift = F.col("orders").cast("double") * F.lit(float(total)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
