"""Land uploaded sale lines into an append-only table, each distinct business row once.

Uploads arrive as Parquet files in load order. Each micro-batch keeps, per
distinct business row, its first copy by (loaded_at, src_row), drops rows
already landed (null-safe equality on all ten business columns, so late
rows are never dropped for lateness, only for being repeats) and writes the
rest into a folder named after the batch, partitioned by sale month (copies
share their date text, so a batch only needs to be checked against the
landed months it touches). The folder is named after the stream and the
batch, written under a temporary name and renamed into place, so a restart
that replays a batch finds it landed and skips it, while a new stream on the
same table lands what is new to it: nothing is lost or doubled.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.dates import parse_order_date
from salesmart.schemas import SALE_COLUMNS, SALES_SCHEMA
from salesmart.sources import store


# Files count as new however old they are; Spark would otherwise ignore those a week behind the newest.
MAX_FILE_AGE = "36500d"

# Shuffled parts for each part that is read. Spark merges small ones, so larger batches and tables get more tasks, not longer ones.
SHUFFLE_PARTS = 8


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The identity that Spark stored in a running stream's checkpoint; a restart keeps it."""
    return json.loads(store.read_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"]


def read_uploads(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The folder ``source`` as a stream of sale lines."""
    reader = spark.readStream.schema(SALES_SCHEMA).option("maxFileAge", MAX_FILE_AGE).option("recursiveFileLookup", "true")
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)


def landed_path(root: str) -> str:
    return f"{root.rstrip('/')}/data"


def land_month(order_date) -> F.Column:
    """Partition of a landed row: its sale month, or 'none' without a parseable date.

    Copies of a business row share their date text, so they share this value.
    """
    return F.coalesce(F.date_format(parse_order_date(order_date), "yyyy-MM"), F.lit("none"))


def read_landed(spark: SparkSession, root: str, months: list[str] | None = None) -> DataFrame:
    """Landed rows, optionally only those of some sale months (read with partition pruning)."""
    names = [n for n in store.list_names(spark, landed_path(root)) if n.startswith("batch=")]
    if not names:
        return spark.createDataFrame([], SALES_SCHEMA)
    df = spark.read.option("basePath", landed_path(root)).parquet(*[f"{landed_path(root)}/{n}" for n in names])
    if months is not None:
        df = df.where(F.col("land_month").isin(months))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SALES_SCHEMA.fields])


def first_copies(rows: DataFrame) -> DataFrame:
    """One row per distinct business row: the copy with the smallest (loaded_at, src_row)."""
    best = F.min(F.struct("loaded_at", "src_row", "src_file")).alias("_first")
    return rows.groupBy(*SALE_COLUMNS).agg(best).select(
        *SALE_COLUMNS, "_first.src_file", "_first.src_row", "_first.loaded_at")


def land_batch(batch: DataFrame, batch_id: int, root: str, stream: str = "batch") -> None:
    """Append the new business rows of one micro-batch (once for each stream and batch id)."""
    spark = batch.sparkSession
    target = f"{landed_path(root)}/batch={stream}-{batch_id:012d}"
    if store.exists(spark, target):
        return
    candidates = first_copies(batch).withColumn("land_month", land_month(F.col("order_date"))).persist()
    # The months of one batch form a short list (bounded by the calendar).
    months = [r[0] for r in candidates.select("land_month").distinct().collect()]
    landed = read_landed(spark, root, months).select(*SALE_COLUMNS)
    cond = None
    for c in SALE_COLUMNS:
        e = candidates[c].eqNullSafe(landed[c])
        cond = e if cond is None else cond & e
    new = candidates.join(landed, cond, "left_anti").select(*[f.name for f in SALES_SCHEMA.fields], "land_month")
    staging = f"{root.rstrip('/')}/_staging/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    new.write.partitionBy("land_month").parquet(staging)
    candidates.unpersist()
    if not fs_rename(spark, staging, target):
        raise OSError(f"could not move {staging} to {target}")


def fs_rename(spark: SparkSession, src: str, dst: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s, d = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(conf)
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def start_landing(spark: SparkSession, source: str, root: str, checkpoint: str,
                  files_per_batch: int | None = None) -> StreamingQuery:
    """Stream ``source`` (a folder receiving upload files) into the landing table under ``root``.

    Runs until the files present at start are processed (``availableNow``);
    call again with the same ``checkpoint`` to continue after new arrivals
    or a stop.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf  # of the stream's own session
        read = max(df.rdd.getNumPartitions() for df in (batch, read_landed(batch.sparkSession, root)))
        conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                 max(SHUFFLE_PARTS * read, int(conf.get("spark.sql.shuffle.partitions"))))
        land_batch(batch, batch_id, root, stream_id(spark, checkpoint))

    return (read_uploads(spark, source, files_per_batch).writeStream.foreachBatch(land)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
