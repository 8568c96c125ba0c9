"""Period answers from merged sketches, and seasons recovered from series with planted outliers."""

from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.operators.seasonality import decompose, robust_seasonality
from salesmart.operators.summaries import daily_summaries, period_totals
from salesmart.plans import jobs


def test_every_period_is_within_its_bound(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    orders, revenue = defaultdict(set), defaultdict(Decimal)
    for r in jobs._fact(spark, folder, "order_id", "order_date", "revenue", "region").where("order_date is not null").collect():
        for region in (r["region"], None):
            key = r["order_date"].strftime("%Y-%m"), region
            orders[key].add(r["order_id"])
            revenue[key] += r["revenue"] or 0
    months, regions = sorted({m for m, _ in orders}), {r for _, r in orders}
    got = {tuple(r)[:3]: (r["revenue"], r["transactions"]) for r in jobs.any_period_orders(spark, folder).collect()}
    assert set(got) == {(a, b, r) for a in months for b in months if a <= b for r in regions}
    for (first, last, region), (money, estimate) in got.items():
        inside = [m for m in months if first <= m <= last]
        exact = len(set().union(*(orders.get((m, region), ()) for m in inside)))
        assert money == sum(revenue.get((m, region), 0) for m in inside)
        assert abs(estimate - exact) <= 0.05 * exact


def test_many_orders_over_several_days_count_once(spark):
    fact = spark.range(600_000).select(
        F.concat(F.lit("O"), F.col("id") % 200_000).alias("order_id"), F.lit(1).cast("decimal(18,2)").alias("revenue"),
        F.expr("date_add(date'2025-01-20', int(id % 40))").alias("order_date"), F.expr("if(id % 3 = 0, 'a', 'b')").alias("region"))
    got = {tuple(r)[:3]: r["transactions"] for r in period_totals(daily_summaries(fact)).collect()}
    assert got["2025-01", "2025-02", None] == pytest.approx(200_000, rel=0.05)
    assert period_totals(daily_summaries(fact.where("false"))).count() == 0


def planted(years, seed):
    rng, t = np.random.default_rng(seed), np.arange(12 * years)
    season = 30 * np.sin(2 * np.pi * t / 12) + 15 * (t % 12 == 10)
    season -= season[:12].mean()
    clean = 500 + 2 * t + season + rng.normal(0, 1, len(t))
    spoiled = clean.copy()
    hit = rng.choice(np.arange(len(t)), years, replace=False)
    spoiled[hit] += 400
    return t, season, spoiled, hit


@pytest.mark.parametrize("seed", range(5))
def test_planted_seasons_are_found_despite_outliers(seed):
    t, season, spoiled, hit = planted(8, seed)
    trend, found, weights = decompose(spoiled)
    assert np.abs(found - season).max() < 6 and np.abs(trend - 500 - 2 * t).max() < 6
    assert weights[hit].max() < 0.05 and np.median(weights) > 0.8


def test_seasons_of_each_member(spark):
    t, season, spoiled, _ = planted(6, 1)
    rows = [("a", None, f"{2018 + i // 12}-{i % 12 + 1:02d}-15", float(v)) for i, v in enumerate(spoiled)]
    rows += [("b", "x", "2020-01-03", 5.0), ("b", "x", "2020-03-03", None), ("b", "x", None, 9.0)]
    fact = spark.createDataFrame(rows, "region string, category string, d string, revenue double").withColumn("order_date", F.col("d").cast("date"))
    got = robust_seasonality(fact, "region", "category").orderBy("month").collect()
    assert np.abs(np.array([r["seasonal"] for r in got if r["region"] == "a"]) - season).max() < 8
    assert [(str(r["month"]), r["revenue"], r["trend"]) for r in got if r["region"] == "b"] == [
        ("2020-01-01", 5.0, None), ("2020-02-01", 0.0, None), ("2020-03-01", 0.0, None)]
