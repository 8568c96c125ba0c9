"""The cleaning run's quality report: one (step, metric, value) row per measured fact.

Each source table is scanned once: all of its metrics are computed in one
aggregate and stacked into (step, metric, value) rows. The lines removed by
deduplication span two tables; they are derived from the stacked rows, a table
of a few dozen rows, and are also the repeated raw lines, which need no count
of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.plans.mart import Mart
from salesmart.schemas import CLEAN_FACT_COLUMNS, SALE_COLUMNS
from salesmart.session import materialize


def _metrics(df: DataFrame, metrics: list[tuple[int, str, Column]]) -> DataFrame:
    """Aggregate ``metrics`` over ``df`` in one pass and stack them as (step, metric, value)."""
    row = df.agg(*[c.alias(f"_m{i}") for i, (_, _, c) in enumerate(metrics)])
    cells = F.array(*[F.struct(F.lit(s).alias("step"), F.lit(n).alias("metric"), F.col(f"_m{i}").cast("double").alias("value"))
                      for i, (s, n, _) in enumerate(metrics)])
    return row.select(F.explode(cells).alias("c")).select("c.step", "c.metric", "c.value")


def quality_report(mart: Mart) -> DataFrame:
    """Metrics of steps 1-9 of the cleaning run."""
    raw = mart.raw
    cnt = F.count(F.lit(1))
    outliers = F.count_if(F.col("is_outlier") == 1)
    st = mart.stats
    parts = [
        _metrics(raw.sales, [(1, "sales_rows", cnt)]
                 + [(1, f"sales_null_{c}", F.count_if(F.col(c).isNull())) for c in SALE_COLUMNS]),
        _metrics(raw.buyers, [(1, "buyer_rows", cnt),
                              (1, "buyer_duplicate_keys", cnt - F.count_distinct(F.struct("client_id")))]),
        _metrics(raw.goods, [(1, "goods_rows", cnt),
                             (1, "goods_duplicate_keys", cnt - F.count_distinct(F.struct("product_id")))]),
        _metrics(mart.clients, [(2, "buyers_kept", cnt), (3, "regions", F.count_distinct(F.struct("region")))]),
        _metrics(mart.products, [(2, "goods_kept", cnt), (3, "categories", F.count_distinct("category"))]),
        _metrics(mart.lines, [
            (2, "sales_kept", cnt),
            (6, "revenues_imputed", F.count_if(F.col("imputed"))),
            (7, "q1", F.lit(st.q1).cast("double")),
            (7, "q3", F.lit(st.q3).cast("double")),
            (7, "upper_fence", F.lit(st.upper_fence).cast("double")),
            (7, "outliers", outliers),
            (7, "outlier_pct", F.bround(F.try_divide(outliers * 100.0, cnt), 2)),
            (8, "quantities_repaired", F.count_if(F.col("repaired"))),
        ]),
        _metrics(mart.fact, [
            (4, "lines_without_client", F.count_if(F.col("client_name").isNull())),
            (4, "lines_without_product", F.count_if(F.col("product_name").isNull())),
            (5, "unparsed_dates", F.count_if(F.col("order_date").isNull())),
            (6, "null_cells_left", sum((F.count_if(F.col(c).isNull()) for c in CLEAN_FACT_COLUMNS[:15]), F.lit(0))),
        ]),
    ]
    abc = mart.fact.where(F.col("abc_class").isNotNull()).groupBy("abc_class").agg(
        F.bround(F.coalesce(F.sum("revenue"), F.lit(0)), 0).alias("v"))
    parts.append(abc.select(F.lit(9).alias("step"), F.concat(F.lit("revenue_"), F.col("abc_class")).alias("metric"),
                            F.col("v").cast("double").alias("value")))
    seg = mart.rfm.where(F.col("segment").isNotNull()).groupBy("segment").agg(cnt.alias("v"))
    parts.append(seg.select(F.lit(9).alias("step"), F.concat(F.lit("clients_"), F.col("segment")).alias("metric"),
                            F.col("v").cast("double").alias("value")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    stacked = materialize(stacked, reliable=False)
    gone = stacked.agg((F.sum(F.when(F.col("metric") == "sales_rows", F.col("value")))
                        - F.sum(F.when(F.col("metric") == "sales_kept", F.col("value")))).alias("value"))
    names = F.array(*[F.struct(F.lit(s).alias("step"), F.lit(n).alias("metric")) for s, n in ((1, "sales_duplicate_rows"), (2, "sales_removed"))])
    removed = gone.select(F.explode(names).alias("m"), "value").select("m.step", "m.metric", "value")
    return stacked.unionByName(removed).select(F.col("step").cast("int"), "metric", "value")
