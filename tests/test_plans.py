"""Physical-plan checks: native expressions only, and date windows reach the Parquet scan."""

import datetime as dt

import pytest

from salesmart.operators.filters import FilterState, apply_filter
from salesmart.plans import quality_report as report
from salesmart.plans.mart import Mart, read_published_fact, write_mart
from salesmart.sources.tables import read_raw_sheets


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def mart(spark, data_dir):
    return Mart(read_raw_sheets(spark, f"{data_dir}/sf0.001"))


def test_fact_plan_has_no_python_evaluation(mart):
    text = plan(mart.joined_fact())
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_published_fact_prunes_months_and_pushes_dates(spark, mart, scratch):
    write_mart(mart, f"{scratch}/mart")
    fact = read_published_fact(spark, f"{scratch}/mart")
    rows = apply_filter(fact, FilterState(dt.date(2026, 1, 1), dt.date(2026, 3, 31))).select("order_id", "revenue")
    text = plan(rows)
    assert "PartitionFilters: [isnotnull(month" in text
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in text
    assert "ReadSchema: struct<order_id:string,order_date:date,revenue:decimal(18,2)>" in text
    assert rows.count() == mart.fact.where("order_date between date'2026-01-01' and date'2026-03-31'").count()


@pytest.mark.parametrize("job", ["dashboard_report", "kpi_period_comparison", "region_category_matrix",
                                 "star_measures_job", "cleaning_quality_report", "rfm_segments", "abc_classes"])
def test_jobs_use_no_pairwise_joins(spark, data_dir, job):
    from salesmart.plans import jobs

    text = plan(getattr(jobs, job)(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_answers_build_only_the_tables_they_read(spark, data_dir, monkeypatch):
    from salesmart.plans import jobs, mart

    folder = f"{data_dir}/sf0.001"

    def unread(*_, **__):
        raise AssertionError("built a table that the answer does not read")

    with monkeypatch.context() as m:
        m.setattr(mart.Mart, "joined_fact", unread)
        assert jobs.abc_classes(spark, folder).count() and jobs.rfm_segments(spark, folder).count()
    with monkeypatch.context() as m:
        m.setattr(mart, "rfm_segments", unread)
        m.setattr(mart, "abc_classes", unread)
        assert jobs.opening_view_kpis(spark, folder).count() == 1
    with monkeypatch.context() as m:
        for name in ("revenue_stats", "join_dimension", "clean_clients", "clean_products"):
            m.setattr(mart, name, unread)
        assert jobs.opening_view_kpis(spark, folder).count() == 1 and jobs.trend_dense_job(spark, folder).count()


def test_a_busy_day_and_undated_lines_are_written_by_several_tasks(spark, data_dir, scratch):
    from dataclasses import replace

    from pyspark.sql import functions as F

    raw = read_raw_sheets(spark, f"{data_dir}/sf0.001")
    day = F.when(F.col("src_row") % 3 > 0, "2025-11-03")
    out = write_mart(Mart(replace(raw, sales=raw.sales.withColumn("order_date", day))), f"{scratch}/busy")
    lines = spark.read.parquet(out.fact).select("order_date", F.input_file_name().alias("file"))
    files = lines.groupBy("order_date").agg(F.count_distinct("file").alias("n"))
    assert {r["order_date"]: r["n"] > 1 for r in files.collect()} == {dt.date(2025, 11, 3): True, None: True}


def test_the_quality_report_does_not_shuffle_raw_lines(spark, data_dir, monkeypatch):
    plans, metrics = [], report._metrics

    def seen(df, wanted):
        found = metrics(df, wanted)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(report, "_metrics", seen)
    found = {r["metric"]: r["value"] for r in report.quality_report(Mart(read_raw_sheets(spark, f"{data_dir}/sf0.001"))).collect()}
    assert "hashpartitioning" not in plans[0]
    assert found["sales_duplicate_rows"] == found["sales_removed"] == found["sales_rows"] - found["sales_kept"] > 0
