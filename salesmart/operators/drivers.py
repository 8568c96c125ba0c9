"""What a revenue change comes from: volume, price or assortment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import share_of_amount
from salesmart.operators.filters import FilterState, apply_filter
from salesmart.schemas import SUM_MONEY


def revenue_change_drivers(fact: DataFrame, state: FilterState, product: str = "product_id") -> DataFrame:
    """Per region and category: revenue of the window and of the one before, and the effects that explain the change.

    For a product sold in both windows of a region, the volume effect is the change in quantity at the
    previous revenue per unit, and the rest is price, discounts included. A product sold in only one
    of them is a change of assortment. The three effects always add up to the change.
    """
    now = state.window()
    rows = apply_filter(fact, state).unionByName(apply_filter(fact, state.previous()))

    def total(column: str, inside: Column) -> Column:
        return F.coalesce(F.sum(F.when(inside, F.col(column))), F.lit(0))

    sums = rows.groupBy("region", "category", product).agg(
        total("revenue", now).cast(SUM_MONEY).alias("r1"), total("revenue", ~now).cast(SUM_MONEY).alias("r0"),
        total("quantity", now).alias("q1"), total("quantity", ~now).alias("q0"))
    change, both = F.col("r1") - F.col("r0"), (F.col("q0") > 0) & (F.col("q1") > 0)
    effects = sums.withColumn("volume", F.when(both, share_of_amount(F.col("r0"), F.col("q1") - F.col("q0"), F.col("q0"))).otherwise(0))
    parts = {"revenue": F.col("r1"), "prev_revenue": F.col("r0"), "volume_effect": F.col("volume"),
             "price_effect": F.when(both, change - F.col("volume")).otherwise(0), "assortment_effect": F.when(both, 0).otherwise(change)}
    return effects.groupBy("region", "category").agg(*[F.sum(v).cast(SUM_MONEY).alias(k) for k, v in parts.items()])
