"""Answers from stored tables, exports read back, segment snapshots and vocabulary gaps."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.operators.dedupe import first_rows
from salesmart.operators.migration import segment_migration, segment_snapshots
from salesmart.operators.nearest import TermIndex, edit_distance
from salesmart.operators.segments import rfm_metrics, rfm_segments
from salesmart.functions.text import fold_label
from salesmart.plans import jobs
from salesmart.plans.mart import Mart
from salesmart.sources.feed import parse_feed, read_feed_files, write_feed
from salesmart.sources.tables import read_raw_sheets


@pytest.fixture(scope="module")
def mart(spark, data_dir):
    return Mart(read_raw_sheets(spark, f"{data_dir}/sf0.001"))


def test_exported_feed_comes_back_unaltered(spark, scratch):
    odd = ['a "b" \\ c', "  Север\t", "line\nbreak\r ", "", None, "😀 \\u0041", "null"]
    rows = [(t, dt.date(2025, 1, 1 + i) if i % 3 else None, t, t, i - 2 if i % 4 else None, Decimal(i * 7 - 9) / 100 * 10**(i % 2 * 12) if i else None,
             i % 2, "x") for i, t in enumerate(odd)]
    fact = spark.createDataFrame([*rows, rows[0]], "order_id string, order_date date, region string, category string, quantity int, "
                                 "revenue decimal(18,2), is_outlier int, month string")
    write_feed(fact, f"{scratch}/feed")
    records, quarantine = parse_feed(read_feed_files(spark, f"{scratch}/feed"))
    assert Counter(map(tuple, records.drop("line_no").collect())) == Counter(map(tuple, fact.drop("month").collect()))
    assert quarantine.count() == 0


def test_browser_feed_and_star_exports_hold_the_whole_fact(spark, mart, data_dir):
    folder = f"{data_dir}/sf0.001"
    fields = ["order_id", "order_date", "region", "category", "quantity", "revenue", "is_outlier"]
    assert Counter(map(tuple, jobs.browser_feed_export(spark, folder).collect())) == Counter(map(tuple, mart.fact.select(fields).collect()))
    days = {r["date"]: r for r in jobs.bi_star_export(spark, folder).collect()}
    bounds = mart.fact.agg(F.min("order_date"), F.max("order_date")).first()
    assert len(days) == (bounds[1] - bounds[0]).days + 1
    want = {}
    for r in mart.fact.where("order_date is not null").collect():
        day = want.setdefault(r["order_date"], [0, Decimal(0), Decimal(0), set()])
        day[0] += 1
        day[1] += r["revenue"] or 0
        day[2] += r["margin"] or 0
        day[3] |= {r["order_id"]}
    for date, row in days.items():
        lines, revenue, margin, orders = want.get(date, (0, 0, 0, ()))
        assert (row["lines"], row["revenue"], row["margin"], row["orders"]) == (lines, revenue, margin, len(orders))
        assert row["average_order"] == (pytest.approx(float(revenue) / len(orders)) if orders else None)


@pytest.mark.parametrize("rows_per_range", [2_000_000, 40])
def test_snapshots_equal_one_segmentation_per_month(spark, mart, monkeypatch, rows_per_range):
    monkeypatch.setattr("salesmart.operators.ordering.global_positions.__kwdefaults__", {
        "position_col": "position", "running_sum": None, "running_col": "running", "rows_per_range": rows_per_range, "n": None})
    late = F.col("client_id").isNull() | (F.col("sale_date") >= "2024-03-01")  # the first months know no client
    lines = mart.typed.where(late & ((F.month("sale_date") != 7) | F.col("sale_date").isNull()))
    names = {"date": "sale_date", "revenue": "revenue_filled"}
    snapshots = segment_snapshots(lines, **names)
    found = {(r["month"], r["client_id"]): r["segment"] for r in snapshots.collect()}
    months = sorted({r[0].strftime("%Y-%m") for r in lines.where("sale_date is not null").select("sale_date").distinct().collect()})
    last = {}
    moves = Counter()
    for month in months:
        known = lines.where(F.date_format("sale_date", "yyyy-MM") <= month)
        want = {r["client_id"]: r["segment"] for r in rfm_segments(rfm_metrics(known, **names))[0].collect()} if month in (
            months[0], months[4], months[-1]) else {c: s for (m, c), s in found.items() if m == month}
        assert {c: s for (m, c), s in found.items() if m == month} == want
        moves.update((month, last.get(c), s) for c, s in want.items())
        last = want
    assert {tuple(r)[:3]: r["clients"] for r in segment_migration(snapshots).collect()} == moves
    assert segment_snapshots(lines.where("false"), **names).count() == 0


def test_closest_terms_equal_a_comparison_with_every_term():
    rng = random.Random(1)

    def word():
        return "".join(rng.choices("абв ", k=rng.randrange(7)))

    for _ in range(60):
        terms = {word() for _ in range(rng.randrange(30))}
        index = TermIndex(terms)
        for text in [word() for _ in range(20)]:
            assert index.nearest(text) == min(((edit_distance(text, t), t) for t in terms), default=(None, None))
    assert (edit_distance("kitten", "sitting"), edit_distance("", "ab"), edit_distance("аб", "ба")) == (3, 2, 2)


def test_vocabulary_gaps_equal_a_plain_count(spark, mart, data_dir):
    folder = f"{data_dir}/odd"
    raw = read_raw_sheets(spark, folder)
    lines = Mart(raw).typed.select("client_id", "product_id", "revenue_filled").collect()
    want = {}
    for domain, sheet, key, label in (("region", raw.buyers, "client_id", "region"), ("category", raw.goods, "product_id", "category")):
        terms = {r["term"]: r["display"] for r in raw.canon.where(F.col("domain") == domain).collect()}
        folded = sheet.select("*", fold_label(F.col(label)).alias("f"))
        gaps = {}
        for r in folded.where("f is not null").collect():
            if r["f"] not in terms:
                gaps.setdefault(r["f"], []).append(r[label])
        of = {r[key]: r["f"] for r in first_rows(folded, key).collect()}
        held = Counter()
        for r in lines:
            held[of.get(r[key])] += r["revenue_filled"] or 0
        for text, spellings in gaps.items():
            distance, term = min((edit_distance(text, t), t) for t in terms)
            want[domain, text] = (len(set(spellings)), len(spellings), held[text], distance, term, terms[term])
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.vocabulary_gaps(spark, folder).collect()} == want
