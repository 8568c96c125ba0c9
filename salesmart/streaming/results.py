"""Exactly-once result tables for streaming aggregations.

An update-mode aggregation emits, per micro-batch, the full current values of
the groups that changed. The result table is a series of snapshots: batch b
writes snapshot b = (snapshot b-1 without the changed keys) + the changed
rows, and publishes it. Batches are counted for each stream: a replayed batch
finds its snapshot and does nothing, and a stream with a new checkpoint, which
counts from the start again, also builds its result from the start. Nothing is
deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources import store


def merge_updates(updates: DataFrame, batch_id: int, root: str, keys: Sequence[str], stream: str = "stream") -> None:
    """Fold one batch of updated groups into the result table under ``root``."""
    spark = updates.sparkSession
    own = f"{root.rstrip('/')}/{stream}"
    done = store.committed_batches(spark, own)
    if batch_id not in done:
        updates = updates.persist()
        fresh = updates
        if done:
            old = spark.read.parquet(done[max(done)])
            cond = None
            for k in keys:
                c = old[k].eqNullSafe(updates[k])
                cond = c if cond is None else cond & c
            fresh = old.join(updates, cond, "left_anti").unionByName(updates)
        folder = f"{own}/snapshots/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        # The few result rows are gathered by a shuffle; a plain coalesce would run the whole aggregate in one task.
        fresh.repartition(1).write.parquet(folder)
        updates.unpersist()
        if not store.commit_batch(spark, own, batch_id, folder):
            raise OSError(f"could not record batch {batch_id} of {own}")
        done[batch_id] = folder
    if batch_id == max(done) and store.current(spark, root) != done[batch_id]:
        store.publish(spark, root, done[batch_id])


def read_results(spark: SparkSession, root: str, schema) -> DataFrame:
    """The latest published snapshot of a result table."""
    folder = store.current(spark, root)
    return spark.read.schema(schema).parquet(folder) if folder else spark.createDataFrame([], schema)
