"""Global order positions and running totals without a single-task window.

An unpartitioned window moves every row to one task. Here the rows are range
partitioned on the (unique) sort key, each range is ordered inside its own
partition, and per-range offsets (a table with one row per range) are
broadcast back. The sort key must identify rows uniquely, so ties are broken
by the caller (for instance by the entity id).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import materialize

# Rows per range partition.
ROWS_PER_RANGE = 2_000_000


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    *,
    position_col: str = "position",
    running_sum: str | None = None,
    running_col: str = "running",
    rows_per_range: int = ROWS_PER_RANGE,
    n: int | None = None,
) -> DataFrame:
    """Add the 1-based ``position`` of each row in the total order ``order``.

    With ``running_sum`` set, also add ``running_col``: the sum of that column
    over this row and every row before it. Null summands add nothing.
    ``n`` may pass a row count already known to the caller.
    """
    if n is None:
        n = df.count()
    ranges = max(1, math.ceil(n / rows_per_range))
    if ranges == 1:
        # Proven small: one ordered task holds at most ``rows_per_range`` rows.
        whole = Window.orderBy(*order)
        out = df.withColumn(position_col, F.row_number().over(whole).cast("long"))
        if running_sum:
            run = F.sum(F.coalesce(F.col(running_sum), F.lit(0))).over(
                whole.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            out = out.withColumn(running_col, run)
        return out
    parted = df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id())
    within = Window.partitionBy("_range").orderBy(*order)
    parted = parted.withColumn("_local_pos", F.row_number().over(within))
    value = F.coalesce(F.col(running_sum), F.lit(0)) if running_sum else None
    if running_sum:
        parted = parted.withColumn(
            "_local_run", F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
    parted = materialize(parted, reliable=False)
    totals = parted.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_n"), *([F.sum(value).alias("_s")] if running_sum else [])
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        *([F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_before")] if running_sum else []),
    )
    out = parted.join(F.broadcast(offsets), "_range")
    out = out.withColumn(position_col, (F.col("_n_before") + F.col("_local_pos")).cast("long"))
    if running_sum:
        out = out.withColumn(running_col, F.col("_s_before") + F.col("_local_run"))
    return out.drop("_range", "_local_pos", "_local_run", "_n_before", "_s_before")
