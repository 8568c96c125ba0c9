"""Session helpers: a configured builder for local runs and reliable materialisation."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "salesmart",
                  driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI on, AQE on, UI off.

    In local mode the driver JVM also runs the tasks, so ``driver_memory``
    (for instance "16g") is the memory of the whole run; it only takes effect
    when this call starts the JVM.
    """
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder, unique to this call.

    Jobs that must store tables between steps (CSV exports, dimension stores,
    streaming landing tables) use it when the caller gives no path.
    """
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit output path")
    return f"{root}/salesmart-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, *, reliable: bool = True) -> DataFrame:
    """Compute ``df`` once for several consumers.

    With a checkpoint folder configured (and ``reliable``) the rows are
    written there as a Parquet table and read back: the lineage is cut, so
    losing an executor never forces a rerun of earlier shuffles, and later
    scans read only the columns they need. This is used for the large tables
    (typed sale lines, the fact). Small derived tables pass
    ``reliable=False`` and are persisted to memory and disk (lazily, on first
    use); lost blocks are recomputed from their short lineage.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark) if reliable else None
    if root:
        path = f"{root}/salesmart-table-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
