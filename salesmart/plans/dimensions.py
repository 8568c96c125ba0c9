"""Stored client and product dimensions, merged batch by batch in upload order.

Rows are applied in ascending ``src_row`` batches. Within a batch the first
row per key is taken; keys already stored are left alone (first row wins),
new keys are inserted. Each batch writes a new data folder and then commits it, so:

* every run offers all rows of its sheet, and only keys that are not stored yet are added, whether
  the sheet has grown at its end or in between, the run before was stopped, or nothing is new;
* a batch folder written but never committed is ignored.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources import store


def stored_dimension(spark, root: str, schema) -> DataFrame:
    """All committed rows of the dimension stored under ``root``."""
    folders = [d for _, d in sorted(store.committed_batches(spark, root).items())]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def upsert_dimension(
    rows: DataFrame,
    key: str,
    root: str,
    clean: Callable[[DataFrame], DataFrame],
    *,
    batches: int = 4,
    stop_after: int | None = None,
) -> DataFrame:
    """Merge ``rows`` into the dimension under ``root``; return the stored dimension.

    ``clean`` turns a batch of sheet rows into dimension rows (first row per
    key, cleaned text). Rows are applied in ``batches`` ranges of ``src_row`` of equal width, those
    without one in the first; a stored key keeps its row. ``stop_after`` applies at most that many
    batches (to model an interrupted run).
    """
    spark = rows.sparkSession
    schema = clean(rows.limit(0)).schema
    found = rows.agg(F.min("src_row").alias("lo"), F.max("src_row").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if not found["n"]:
        return stored_dimension(spark, root, schema)
    low = found["lo"] if found["lo"] is not None else 0
    high = found["hi"] if found["hi"] is not None else low
    span = max(1, math.ceil((high - low + 1) / batches))
    first = max(store.committed_batches(spark, root), default=-1) + 1
    for b in range(batches if stop_after is None else min(batches, stop_after)):
        start, end = low + b * span, min(high, low + (b + 1) * span - 1)
        if start > high:
            break
        part = F.col("src_row").between(start, end)
        batch = clean(rows.where(part | F.col("src_row").isNull() if b == 0 else part))
        existing = stored_dimension(spark, root, schema).select(key)
        new = batch.join(existing, batch[key].eqNullSafe(existing[key]), "left_anti")
        folder = f"{root.rstrip('/')}/data/batch-{first + b:06d}-{uuid.uuid4().hex[:8]}"
        new.write.parquet(folder)
        if not store.commit_batch(spark, root, first + b, folder):
            raise RuntimeError(f"another run is merging into {root}")
    return stored_dimension(spark, root, schema)
