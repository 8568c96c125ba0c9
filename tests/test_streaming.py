"""Streaming jobs: uploads out of order, failed moves, new checkpoints, and equality with batch results."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from salesmart.sources.tables import read_sales
from salesmart.streaming import landing, monitors, replay, results
from tests.support import diff_multisets, spark_rows


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    return read_sales(spark, f"{data_dir}/sf0.001")


@pytest.mark.parametrize("job,batch", [
    ("stream_sales_landing", landing.first_copies),
    ("stream_daily_revenue", lambda s: monitors.daily_revenue(landing.first_copies(s))),
    ("stream_late_rows", monitors.late_rows),
])
def test_streams_with_restarts_equal_the_batch_result(spark, data_dir, sales, job, batch):
    got = getattr(replay, job)(spark, f"{data_dir}/sf0.001")
    assert not diff_multisets(spark_rows(got), spark_rows(batch(sales)))


def test_late_rows_count_uploads_that_arrive_out_of_order(spark, sales, scratch):
    middle = sales.selectExpr("percentile_approx(loaded_at, 0.5)").first()[0]
    for part in (sales.where(sales.loaded_at > middle), sales.where(sales.loaded_at <= middle)):
        part.write.mode("append").parquet(f"{scratch}/uploads")
        monitors.start_late_rows(spark, f"{scratch}/uploads", f"{scratch}/late", f"{scratch}/progress").awaitTermination()
    assert not diff_multisets(spark_rows(monitors.read_late_rows(spark, f"{scratch}/late")), spark_rows(monitors.late_rows(sales)))


def test_a_new_checkpoint_lands_only_what_is_new(spark, sales, scratch):
    sales.where("src_row % 2 = 0").write.parquet(f"{scratch}/even")
    sales.write.parquet(f"{scratch}/all")
    landing.start_landing(spark, f"{scratch}/even", f"{scratch}/table", f"{scratch}/first").awaitTermination()
    landing.start_landing(spark, f"{scratch}/all", f"{scratch}/table", f"{scratch}/second").awaitTermination()
    landed = landing.read_landed(spark, f"{scratch}/table")
    assert landed.count() == landing.first_copies(sales).count()


def test_larger_batches_are_landed_by_more_tasks(spark, sales, scratch):
    sizes = [f"spark.sql.adaptive.{n}" for n in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")]
    settings = {"spark.sql.shuffle.partitions": "1", **dict.fromkeys(sizes, "1k")}
    before = {name: spark.conf.get(name, None) for name in settings}
    sales.withColumn("order_date", F.lit("2024-06-23")).write.parquet(f"{scratch}/uploads")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        landing.start_landing(spark, f"{scratch}/uploads", f"{scratch}/table", f"{scratch}/progress").awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert len(landing.read_landed(spark, f"{scratch}/table").inputFiles()) > 1
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) is None


def test_a_failed_move_stops_the_batch(sales, scratch, monkeypatch):
    monkeypatch.setattr(landing, "fs_rename", lambda *_: False)
    with pytest.raises(OSError):
        landing.land_batch(sales.limit(10), 0, f"{scratch}/table")


def test_updates_are_computed_in_their_own_tasks(spark, scratch):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    for batch in range(2):
        updates = spark.range(0, 8, 1, 4).select("id", task("id").alias("task"))
        results.merge_updates(updates, batch, scratch, ["id"])
        stored = results.read_results(spark, scratch, "id long, task long")
        assert (stored.count(), stored.select("task").distinct().count()) == (8, 4)
