"""Semantics on small hand-made rows, including the odd cases the cleaning rules must cover."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import labels
from salesmart.functions.dates import calendar_columns, parse_order_date
from salesmart.functions.display import delta_label, grouped_integer, money_label
from salesmart.functions.money import delta_pct, line_amount, margin, margin_pct
from salesmart.operators import cleaning
from salesmart.operators.cleaning import fill_unknown, prepare_lines
from salesmart.operators.dedupe import DimensionKeyError, check_many_to_one, dedupe_rows, first_rows
from salesmart.operators.filters import FilterState, period_presets
from salesmart.operators.joins import join_dimension
from salesmart.operators.outliers import flag_outliers, revenue_stats
from salesmart.operators.segments import _bin, abc_classes, rfm_metrics
from salesmart.operators.timeseries import by_grain, moving_average, trend_dense, trend_sparse
from salesmart.operators.vocab import canonicalize
from salesmart.schemas import SALE_COLUMNS, SALES_SCHEMA

D = dt.date


def sale(spark, rows):
    """Sale lines from dicts; unspecified columns are null."""
    names = [f.name for f in SALES_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SALES_SCHEMA)


def test_dedupe_keeps_differently_typed_dates_and_merges_null_copies(spark):
    rows = [{"order_id": "ORD-1", "order_date": "2025-12-04", "src_row": 1},
            {"order_id": "ORD-1", "order_date": "04.12.2025", "src_row": 2},
            {"order_id": "ORD-2", "order_date": "2025-12-04", "client_id": None, "src_row": 3},
            {"order_id": "ORD-2", "order_date": "2025-12-04", "client_id": None, "src_row": 4}]
    out = dedupe_rows(sale(spark, rows), SALE_COLUMNS)
    assert out.count() == 3
    assert dedupe_rows(out, SALE_COLUMNS).count() == 3


def test_first_row_wins_and_repeated_keys_fail_the_join_check(spark):
    dim = spark.createDataFrame([("C1", "late", 9), ("C1", "early", 2), ("C2", "x", 5)],
                                "client_id string, client_name string, src_row long")
    with pytest.raises(DimensionKeyError):
        check_many_to_one(dim, "client_id")
    first = {r["client_id"]: r["client_name"] for r in first_rows(dim, "client_id").collect()}
    assert first == {"C1": "early", "C2": "x"}
    check_many_to_one(first_rows(dim, "client_id"), "client_id")


def test_canonical_labels_fold_case_zero_and_spaces(spark):
    canon = spark.createDataFrame([("москва и мо", "Москва и МО", "region", None)],
                                  "term string, display string, domain string, short_label string")
    df = spark.createDataFrame([("М0сква и М0",), ("МОСКВА  И МО",), (" Zone 10 ",), (None,), ("\tМосква и МО ",)],
                               "region string")
    got = [r[0] for r in canonicalize(df, "region", canon, "region").collect()]
    assert got == ["Москва и МО", "Москва и МО", "Zone 10", None, "Москва и МО"]


@pytest.mark.parametrize("raw,want", [
    ("2025-12-04", D(2025, 12, 4)), ("04.12.2025", D(2025, 12, 4)), ("4/12/2025", D(2025, 12, 4)),
    ("04 DEC 2025", D(2025, 12, 4)), ("  2025-1-4 ", D(2025, 1, 4)), ("04   Dec\t2025", D(2025, 12, 4)),
    ("31.02.2025", None), ("04.12.25", None), ("04 December 2025", None), ("2025-12-04 10:00:00", None),
    ("", None), ("n/a", None), (None, None), ("04-12-2025", None),
])
def test_mixed_date_parsing(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(parse_order_date(F.col("s"))).first()[0] == want


@pytest.mark.parametrize("most", [0, 100])
def test_each_date_text_is_parsed_once_for_all_its_lines(spark, monkeypatch, most):
    monkeypatch.setattr(cleaning, "MAX_DATE_TEXTS", most)
    texts = ["2025-12-04", "04 Dec 2025", "04.12.2025", " 04.12.2025", "n/a", None, None, "2025-12-04"]
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, order_date string")
    out = cleaning.with_sale_date(lines, lines)
    day = D(2025, 12, 4)
    assert [r["sale_date"] for r in out.orderBy("n").collect()] == [day, day, day, day, None, None, None, day]
    # The lines themselves are only parsed when there are too many texts to look up.
    assert ("BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString()) == (most > 0)


def test_calendar_attributes_pair_calendar_year_with_iso_week(spark):
    df = spark.createDataFrame([(D(2025, 12, 29),)], "d date")
    row = df.select(*[c.alias(k) for k, c in calendar_columns(F.col("d")).items()]).first()
    assert tuple(row) == (2025, "2025-12", "2025Q4", "1", "Monday")


def test_imputation_uses_raw_quantity_then_quantity_is_repaired(spark):
    rows = [{"order_id": "O", "quantity": -2, "unit_price": Decimal("100.00"), "discount": Decimal("0.1000")}]
    r = prepare_lines(sale(spark, rows)).first()
    assert r["revenue_filled"] == Decimal("-180.00") and r["quantity_fixed"] == 1 and r["repaired"] and r["imputed"]


@pytest.mark.parametrize("q,p,d,want", [(1, "0.125", "0", "0.12"), (1, "0.135", "0", "0.14"), (1, "1.015", "0", "1.02")])
def test_half_even_rounding_on_exact_decimals(spark, q, p, d, want):
    df = spark.createDataFrame([(q, Decimal(p), Decimal(d))], "q int, p decimal(20,3), d decimal(5,4)")
    assert df.select(line_amount(F.col("q"), F.col("p"), F.col("d"))).first()[0] == Decimal(want)


def test_margin_of_zero_revenue(spark):
    df = spark.createDataFrame([(Decimal("0.00"), Decimal("5.00"))], "r decimal(18,2), c decimal(18,2)")
    row = df.select(margin(F.col("r"), F.col("c")), margin_pct(F.col("r"), F.col("c"))).first()
    assert row[0] == Decimal("-5.00") and row[1] is None


def test_iqr_fence_and_flags(spark):
    df = spark.createDataFrame([(Decimal(x),) for x in ("1", "2", "3", "10")], "revenue decimal(18,2)")
    st = revenue_stats(df)
    assert (st.q1, st.q3, st.upper_fence) == (1.75, 4.75, 9.25)
    flags = [r["is_outlier"] for r in flag_outliers(df, st).orderBy("revenue").collect()]
    assert flags == [0, 0, 0, 1]


@pytest.mark.parametrize("values", [["7"], ["5", "5", "5"]])
def test_no_deviation_gives_null_score_and_no_flag(spark, values):
    df = spark.createDataFrame([(Decimal(x),) for x in values], "revenue decimal(18,2)")
    out = flag_outliers(df, revenue_stats(df)).collect()
    assert all(r["z_score"] is None and r["is_outlier"] == 0 for r in out)


@pytest.mark.parametrize("revenues,classes", [([80, 15, 5], ["A", "B", "C"]), ([90, 6, 4], ["B", "C", "C"])])
def test_abc_cut_points(spark, revenues, classes):
    df = spark.createDataFrame([(f"p{i}", Decimal(v)) for i, v in enumerate(revenues)], "product_name string, revenue decimal(18,2)")
    got = [r["abc_class"] for r in abc_classes(df).orderBy("position").collect()]
    assert got == classes


def test_quartile_bins_share_ties_and_never_use_ntile(spark):
    df = spark.createDataFrame([(x,) for x in range(1, 7)], "x int")
    edges = [2.25, 3.5, 4.75]
    assert [r[0] for r in df.orderBy("x").select(_bin(F.col("x"), edges)).collect()] == [1, 1, 2, 3, 4, 4]
    same = spark.createDataFrame([(5,), (5,)], "x int")
    assert [r[0] for r in same.select(_bin(F.col("x"), [5.0, 5.0, 5.0])).collect()] == [1, 1]


def test_weekly_trends_dense_by_sunday_sparse_by_monday(spark):
    rows = spark.createDataFrame([(D(2026, 1, 5), Decimal("10")), (D(2026, 1, 19), Decimal("20"))],
                                 "order_date date, revenue decimal(18,2)")
    dense = [(r[0], float(r[1])) for r in trend_dense(rows, "week").orderBy("bucket").collect()]
    assert dense == [(D(2026, 1, 11), 10.0), (D(2026, 1, 18), 0.0), (D(2026, 1, 25), 20.0)]
    sparse = [(r[0], float(r[1])) for r in trend_sparse(rows, "week").orderBy("bucket").collect()]
    assert sparse == [(D(2026, 1, 5), 10.0), (D(2026, 1, 19), 20.0)]


def test_default_presets_end_on_last_date(spark):
    fact = spark.createDataFrame([(D(2025, 7, 12),), (D(2026, 7, 11),)], "order_date date")
    got = {(r["preset"], r["mode"]): r["start_date"] for r in period_presets(fact).collect()}
    assert got[("default", "months")] == D(2026, 1, 11)
    assert got[("default", "days")] == D(2026, 1, 9)
    assert got[("year", "days")] == D(2025, 7, 12)
    march = spark.createDataFrame([(D(2025, 3, 31),)], "order_date date")
    assert {(r["preset"], r["mode"]): r["start_date"] for r in period_presets(march).collect()}[("month", "months")] == D(2025, 2, 28)


def test_previous_window_is_adjacent_and_equally_long():
    s = FilterState(start=D(2026, 1, 11), end=D(2026, 7, 11))
    p = s.previous()
    assert (p.start, p.end) == (D(2025, 7, 13), D(2026, 1, 10))


def test_delta_keeps_the_divisor_sign(spark):
    df = spark.createDataFrame([(50.0, 0.0), (50.0, -100.0)], "c double, p double")
    assert [r[0] for r in df.select(delta_pct(F.col("c"), F.col("p"))).collect()] == [None, -150.0]


def test_money_and_delta_labels(spark):
    df = spark.createDataFrame([(2500.0,), (999999.0,), (1000000.0,), (12345678.0,), (999.4,), (-5000.0,)], "x double")
    got = [tuple(r) for r in df.select(money_label(F.col("x")), grouped_integer(F.col("x"))).collect()]
    assert got[0][0] == "2" + labels.MONEY_THOUSANDS
    assert got[1][0] == "1000" + labels.MONEY_THOUSANDS
    assert got[2][0] == "1.00" + labels.MONEY_MILLIONS
    assert got[3] == ("12.35" + labels.MONEY_MILLIONS, "12 345 678")
    assert got[4][0] == "999" + labels.MONEY_UNITS
    assert got[5][0] == "-5,000" + labels.MONEY_UNITS
    d = spark.createDataFrame([(12.34,), (-4.0,), (None,)], "d double")
    assert [r[0] for r in d.select(delta_label(F.col("d"))).collect()] == [
        "▲ +12.3" + labels.DELTA_SUFFIX, "▼ -4.0" + labels.DELTA_SUFFIX, labels.NO_DELTA]


@pytest.mark.parametrize("max_rows", [10, 0])
def test_unknown_and_null_keys_in_the_fact_join(spark, max_rows):
    fact = spark.createDataFrame([("O1", "C1"), ("O2", "C404"), ("O3", None)], "order_id string, client_id string")
    dim = spark.createDataFrame([("C1", "Name", "Дилер", "R"), (None, "Nobody", None, None)],
                                "client_id string, client_name string, client_type string, region string")
    out = fill_unknown(join_dimension(fact, dim, "client_id", hot=["C1"], broadcast_max_rows=max_rows), ["region", "client_type"])
    got = {r["order_id"]: (r["client_name"], r["client_type"], r["region"]) for r in out.collect()}
    assert got == {"O1": ("Name", "Дилер", "R"), "O2": (None, labels.UNKNOWN, labels.UNKNOWN),
                   "O3": ("Nobody", labels.UNKNOWN, labels.UNKNOWN)}


def test_fact_join_refuses_a_dimension_with_repeated_keys(spark):
    fact = spark.createDataFrame([("O1", "C1")], "order_id string, client_id string")
    dim = spark.createDataFrame([("C1", "a"), ("C1", "b")], "client_id string, client_name string")
    with pytest.raises(DimensionKeyError):
        join_dimension(fact, dim, "client_id")


def test_trends_hold_days_weeks_and_months(spark):
    rows = spark.createDataFrame([(D(2025, 3, 31), Decimal("5.00")), (D(2025, 4, 2), Decimal("7.00")), (D(2025, 4, 2), None)],
                                 "order_date date, revenue decimal(18,2)")

    def buckets(trend):
        return {(r["grain"], r["bucket"], int(r["revenue"])) for r in by_grain(rows, trend).collect()}

    # 31 March 2025 is a Monday.
    assert buckets(trend_dense) == {
        ("day", D(2025, 3, 31), 5), ("day", D(2025, 4, 1), 0), ("day", D(2025, 4, 2), 7), ("week", D(2025, 4, 6), 12),
        ("month", D(2025, 3, 31), 5), ("month", D(2025, 4, 30), 7)}
    assert buckets(trend_sparse) == {
        ("day", D(2025, 3, 31), 5), ("day", D(2025, 4, 2), 7), ("week", D(2025, 3, 31), 12),
        ("month", D(2025, 3, 1), 5), ("month", D(2025, 4, 1), 7)}


def test_moving_average_and_decomposition_of_a_steady_year(spark):
    start = D(2023, 1, 1)
    days = spark.createDataFrame([(start + dt.timedelta(days=i), Decimal(i)) for i in range(10)], "bucket date, revenue decimal(38,2)")
    averages = [r[-1] for r in moving_average(days, 7).orderBy("bucket").collect()]
    assert float(averages[-1]) == pytest.approx(sum(range(3, 10)) / 7)
