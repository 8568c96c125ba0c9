"""Invariants: scale-out paths equal the simple paths, totals reconcile, joins keep rows."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.operators import quantiles
from salesmart.operators.joins import join_dimension
from salesmart.operators.ordering import global_positions
from salesmart.plans import jobs
from salesmart.plans.mart import Mart
from salesmart.sources.tables import read_raw_sheets


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bracketed_quantiles_equal_numpy(spark, monkeypatch, seed):
    rnd = random.Random(seed)
    values = [rnd.choice([rnd.randint(0, 50), rnd.random() * 1000, 7]) for _ in range(3000)] + [None] * 5
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "v double").repartition(4)
    # Force the sketch-and-confirm path, which large inputs take.
    monkeypatch.setattr(quantiles, "MAX_CANDIDATES", 50)
    monkeypatch.setattr(quantiles, "APPROX_ACCURACY", 100)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    n, got = quantiles.exact_quantiles(df, "v", probs)
    arr = np.array([v for v in values if v is not None])
    assert n == len(arr)
    assert np.allclose(got, np.quantile(arr, probs), rtol=0, atol=1e-9)


def test_range_partitioned_positions_equal_one_window(spark):
    rnd = random.Random(5)
    rows = [(f"c{i:05d}", rnd.randint(1, 20), Decimal(rnd.randint(-50, 500))) for i in range(2000)]
    df = spark.createDataFrame(rows, "client_id string, frequency int, revenue decimal(18,2)")
    order = [F.col("frequency").asc(), F.col("client_id").asc()]
    many = global_positions(df, order, running_sum="revenue", rows_per_range=150)
    one = global_positions(df, order, running_sum="revenue")
    a = {r["client_id"]: (r["position"], r["running"]) for r in many.collect()}
    b = {r["client_id"]: (r["position"], r["running"]) for r in one.collect()}
    assert a == b
    assert sorted(p for p, _ in a.values()) == list(range(1, 2001))


def test_salted_join_equals_broadcast_join(spark):
    rnd = random.Random(9)
    keys = ["hot"] * 400 + [None] * 50 + [f"k{rnd.randint(0, 80)}" for _ in range(300)]
    fact = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "line long, client_id string")
    dim = spark.createDataFrame([(f"k{i}", f"name{i}") for i in range(60)] + [("hot", "H"), (None, "N")],
                                "client_id string, client_name string")
    salted = join_dimension(fact, dim, "client_id", hot=["hot"], broadcast_max_rows=0, salt_buckets=7)
    plain = join_dimension(fact, dim, "client_id")
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    assert salted.count() == fact.count()


@pytest.fixture(scope="module")
def small_mart(spark, data_dir):
    return Mart(read_raw_sheets(spark, f"{data_dir}/sf0.001"))


def test_joins_keep_rows_and_revenue(spark, small_mart):
    lines = small_mart.lines.agg(F.count(F.lit(1)), F.sum("revenue_filled")).first()
    fact = small_mart.fact.agg(F.count(F.lit(1)), F.sum("revenue")).first()
    assert tuple(lines) == tuple(fact)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    a = sorted(map(tuple, jobs.rfm_scores(spark, folder).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, jobs.rfm_scores(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_mart_without_broadcast_equals_mart_with_broadcast(spark, data_dir, monkeypatch):
    from salesmart.operators import joins

    raw = read_raw_sheets(spark, f"{data_dir}/sf0.001")
    broadcast = sorted(map(tuple, Mart(raw).fact.collect()), key=repr)
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mart = Mart(raw)
        plan = mart.joined_fact()._jdf.queryExecution().executedPlan().toString()
        shuffled = sorted(map(tuple, mart.fact.collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "_salt" in plan and "SortMergeJoin" in plan
    assert shuffled == broadcast
