"""Damage steps, estimates and analyses against values worked out apart from the library."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.operators import defects
from salesmart.plans import jobs
from salesmart.sources.tables import read_buyers, read_sales
from tests.support import duck


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_text_noise_is_one_of_seven_spellings(spark, data_dir):
    folder = f"{data_dir}/odd"
    spell = [str, str.upper, str.lower, lambda t: t.replace(" ", "  "), lambda t: t + " ", lambda t: " " + t,
             lambda t: t.replace("о", "0").replace("О", "0")]
    want = Counter((r["client_id"], r["client_name"], r["client_type"], r["region"] and spell[r["src_row"] % 7](r["region"]), r["src_row"])
                   for r in read_buyers(spark, folder).collect())
    assert Counter(map(tuple, jobs.inject_text_noise(spark, folder).collect())) == want


def test_retyped_dates_are_the_same_dates(spark, folder):
    parsed = {r["raw"]: r["order_date"] for r in jobs.parse_order_dates(spark, folder).collect()}
    before, after = read_sales(spark, folder).collect(), jobs.inject_date_formats(spark, folder).collect()
    forms = ["%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y", "%d %b %Y"]

    def retyped(r):
        day = parsed[r["order_date"]]
        return day.strftime(forms[r["src_row"] % 4]) if day else r["order_date"]

    assert Counter((r["src_file"], r["src_row"], retyped(r)) for r in before) == Counter(
        (r["src_file"], r["src_row"], r["order_date"]) for r in after)


def test_monthly_revenue_splits_into_trend_season_and_rest(spark, folder):
    rows = sorted(map(tuple, jobs.revenue_seasonal_decomposition(spark, folder).collect()))
    y, n = np.array([r[1] for r in rows]), len(rows)
    assert n >= 24 and all((a[0] + dt.timedelta(days=1)).day == 1 for a in rows)
    weights = np.array([0.5, *[1] * 11, 0.5]) / 12
    trend = {t: float(weights @ y[t - 6:t + 7]) for t in range(6, n - 6)}
    by_month = defaultdict(list)
    for t, level in trend.items():
        by_month[rows[t][0].month].append(y[t] - level)
    season = {m: np.mean(v) for m, v in by_month.items()}
    centre = np.mean(list(season.values()))
    for t, (day, _, level, seasonal, rest) in enumerate(rows):
        assert seasonal == pytest.approx(season[day.month] - centre)
        assert level == (pytest.approx(trend[t]) if t in trend else None)
        assert rest == (pytest.approx(y[t] - trend[t] - seasonal, abs=1e-4) if t in trend else None)


def test_estimates_are_within_their_bounds(spark, folder):
    filled = jobs.impute_revenue(spark, folder).where("revenue is not null")
    revenue = np.sort([float(r["revenue"]) for r in filled.collect()])
    found = jobs.approx_revenue_fence(spark, folder).first()
    assert found["n"] == len(revenue)
    for name, p in (("q1", 0.25), ("q3", 0.75)):
        assert abs(np.searchsorted(revenue, found[name]) - p * len(revenue)) <= len(revenue) / 10_000 + 2
    assert found["upper_fence"] == pytest.approx(found["q3"] + 1.5 * (found["q3"] - found["q1"]))

    orders = defaultdict(set)
    for r in jobs.dedupe_sale_lines(spark, folder).join(jobs.parse_order_dates(spark, folder).select(
            F.col("raw").alias("order_date"), F.col("order_date").alias("day")), "order_date").where("day is not null").collect():
        orders[r["day"].strftime("%Y-%m")].add(r["order_id"])
    estimates = {r["month"]: r["transactions_estimate"] for r in jobs.approx_distinct_orders(spark, folder).collect()}
    assert set(estimates) == set(orders)
    assert all(abs(estimates[m] - len(ids)) <= 0.05 * len(ids) + 0.5 for m, ids in orders.items())

    clients = jobs.rfm_segments(spark, folder).collect()
    edges = {r["measure"]: (r["e1"], r["e2"], r["e3"]) for r in jobs.approx_rfm_edges_job(spark, folder).collect()}
    for measure, values in (("recency", [c["recency"] for c in clients if c["recency"] is not None]),
                            ("monetary", [float(c["monetary"]) for c in clients]), ("f_rank", range(1, len(clients) + 1))):
        values = np.sort(list(values))
        for p, edge in zip((0.25, 0.5, 0.75), edges[measure]):
            assert np.searchsorted(values, edge, "left") - 1 <= p * len(values) <= np.searchsorted(values, edge, "right") + 1


def test_categories_get_their_short_names(spark, folder):
    short = dict(duck(folder).execute("SELECT DISTINCT display, short_label FROM canon_terms WHERE domain = 'category'").fetchall())
    by = {r["category"]: (r["revenue"], r["position"]) for r in jobs.revenue_by_category(spark, folder).collect()}
    got = {r["category"]: (r["short_label"], r["revenue"], r["position"]) for r in jobs.category_short_labels(spark, folder).collect()}
    assert got == {c: ({"Не определено": "Н/о"}.get(c) or short.get(c) or c, *rest) for c, rest in by.items()}


def test_browser_answers_equal_plain_sums(spark, folder):
    records = [r for r in jobs.page_feed_parse(spark, folder).collect() if r["order_date"]]
    last = max(r["order_date"] for r in records)
    first = last - dt.timedelta(days=183)
    now = [r for r in records if r["order_date"] >= first]
    before = [r for r in records if first - dt.timedelta(days=184) <= r["order_date"] < first]
    want = {}

    def add(section, key1, key2, value):
        want[section, key1, key2] = want.get((section, key1, key2), 0) + float(value or 0)

    for r in now:
        add("trend", r["order_date"].strftime("%Y-%m-01"), None, r["revenue"])
        add("region", r["region"], None, r["revenue"])
        add("category", r["category"], None, r["revenue"])
    for region in {r["region"] for r in now}:
        for category in {r["category"] for r in now}:
            add("matrix", region, category, sum(r["revenue"] or 0 for r in now if (r["region"], r["category"]) == (region, category)))
    for suffix, rows in (("", now), ("_prev", before)):
        revenue, orders = float(sum(r["revenue"] or 0 for r in rows)), len({r["order_id"] for r in rows} - {None})
        want |= {("kpi", f"revenue{suffix}", None): revenue, ("kpi", f"transactions{suffix}", None): orders,
                 ("kpi", f"average_order{suffix}", None): revenue / orders if orders else 0}
    got = [tuple(r) for r in jobs.browser_dashboard_report(spark, folder).collect()]
    points = Counter((r["order_date"].isoformat(), float(r["revenue"]) if r["revenue"] is not None else None) for r in now if r["is_outlier"] == 1)
    assert Counter((r[1], r[3]) for r in got if r[0] == "outlier") == points
    rest = {r[:3]: r[3] for r in got if r[0] != "outlier" and not r[1].endswith("delta_pct")}
    assert rest == pytest.approx(want)


def test_the_seasonal_sample_parses_only_dates_that_decide(spark, monkeypatch):
    monkeypatch.setattr(defects, "parse_order_date", lambda _: F.raise_error(F.lit("parsed")).cast("date"))
    rows = spark.range(2000).where("id % 1000 < 400 or id % 1000 >= 800").select(F.col("id").alias("src_row"), F.lit("").alias("order_date"))
    assert defects.sample_by_period(rows).count() == 800
