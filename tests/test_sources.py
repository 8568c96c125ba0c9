"""Sources and sinks: CSV round trip with BOM, JSON feed parsing, atomic stores, dimension upserts."""

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest

from salesmart.operators.cleaning import clean_clients
from salesmart.operators.dedupe import first_rows
from salesmart.plans.dimensions import upsert_dimension
from salesmart.sources.feed import parse_feed


def test_feed_parse_types_and_quarantine(spark):
    # Made-up feed lines covering the defects the export is known to carry.
    lines = [
        (1, '{"order_id": "A", "order_date": "2025-01-02", "region": "\\u0414\\u043e\\u043b", "category": "K", '
            '"quantity": 3, "revenue": 12.345, "is_outlier": 0}'),
        (2, '{"order_id": 5, "order_date": "02.01.2025", "region": null, "quantity": " 4 ", '
            '"revenue": "12 345,50", "is_outlier": true, "note": "x"}'),
        (3, '{"order_id": "C", "quantity": "три", "revenue": "7.5", "is_outlier": 1.0}'),
        (4, '{"order_id": "D", "quantity": 2.0, "revenue": 1e3, "is_outlier": "1"}'),
        (5, '{"order_id": "E", "order_da'),
        (6, ''),
        (7, '[1, 2]'),
    ]
    feed = spark.createDataFrame([("f.jsonl", n, r) for n, r in lines], "feed_file string, line_no long, record string")
    records, quarantine = parse_feed(feed)
    got = {r["line_no"]: r for r in records.collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert (got[1]["region"], got[1]["quantity"], got[1]["revenue"], got[1]["is_outlier"]) == ("Дол", 3, Decimal("12.34"), 0)
    assert (got[2]["order_id"], got[2]["order_date"], got[2]["quantity"], got[2]["revenue"], got[2]["is_outlier"]) == (None, None, 4, None, 1)
    assert (got[3]["quantity"], got[3]["revenue"], got[3]["is_outlier"]) == (None, Decimal("7.50"), 1)
    assert (got[4]["quantity"], got[4]["revenue"], got[4]["is_outlier"]) == (None, Decimal("1000.00"), None)
    assert sorted(r["line_no"] for r in quarantine.collect()) == [5, 6, 7]


def test_upsert_is_first_row_wins_rerunnable_and_resumable(spark, scratch, data_dir):
    buyers = spark.read.parquet(f"{data_dir}/odd/buyers.parquet")
    canon = spark.read.parquet(f"{data_dir}/odd/canon_terms.parquet")

    def clean(df):
        return clean_clients(df, canon)

    expected = sorted(map(tuple, clean(buyers).collect()), key=repr)
    once = upsert_dimension(buyers, "client_id", f"{scratch}/a", clean, batches=5)
    assert sorted(map(tuple, once.collect()), key=repr) == expected
    again = upsert_dimension(buyers, "client_id", f"{scratch}/a", clean, batches=5)
    assert sorted(map(tuple, again.collect()), key=repr) == expected
    upsert_dimension(buyers, "client_id", f"{scratch}/b", clean, batches=5, stop_after=2)
    resumed = upsert_dimension(buyers, "client_id", f"{scratch}/b", clean, batches=5)
    assert sorted(map(tuple, resumed.collect()), key=repr) == expected
    assert resumed.select("client_id").distinct().count() == resumed.count()


@pytest.mark.parametrize("stop_after", [None, 2])
def test_upsert_applies_rows_that_a_longer_sheet_adds(spark, scratch, data_dir, stop_after):
    buyers = spark.read.parquet(f"{data_dir}/sf0.001/buyers.parquet")
    canon = spark.read.parquet(f"{data_dir}/sf0.001/canon_terms.parquet")

    def clean(df):
        return clean_clients(df, canon)

    middle = buyers.approxQuantile("src_row", [0.5], 0.0)[0]
    upsert_dimension(buyers.where(f"src_row <= {middle}"), "client_id", scratch, clean, stop_after=stop_after)
    grown = upsert_dimension(buyers, "client_id", scratch, clean)
    assert sorted(map(tuple, grown.collect()), key=repr) == sorted(map(tuple, clean(buyers).collect()), key=repr)


def test_upsert_finds_clients_inserted_in_the_middle_of_a_later_sheet(spark, scratch):
    schema = "client_id string, src_row long"
    first, second = [("a", 1), ("b", 2)], [("a", 1), ("new", 2), ("b", 3), ("a", 4)]
    for sheet in (first, second, second):
        stored = upsert_dimension(spark.createDataFrame(sheet, schema), "client_id", scratch, lambda df: first_rows(df, "client_id"))
    assert {tuple(r) for r in stored.collect()} == {("a", 1), ("b", 2), ("new", 2)} and stored.count() == 3


def test_feed_takes_whole_objects_only_and_rounds_exactly(spark):
    lines = ['{"revenue": 12.345000000000001} tail', '{"revenue": 1}{"revenue": 2}', '{"revenue": 1},{"revenue": 2}',
             '{"revenue": 12.345000000000001}', '{"revenue": 12.345}', '{"revenue": 1, "revenue": 2}', '[1]', "7"]
    feed = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "feed_file string, line_no long, record string")
    records, quarantine = parse_feed(feed)
    assert {r["line_no"]: str(r["revenue"]) for r in records.collect()} == {3: "12.35", 4: "12.34", 5: "2.00"}
    assert {r["line_no"] for r in quarantine.collect()} == {0, 1, 2, 6, 7}


def _expected_record(line_no, text):
    """Brute-force reading of one feed line with the json module (None for quarantined lines)."""
    import json
    import re
    from decimal import ROUND_HALF_EVEN

    try:
        obj = json.loads(text, parse_float=Decimal, parse_int=int)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def text_of(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    d = obj.get("order_date")
    date = None
    if isinstance(d, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d):
        try:
            date = dt.date.fromisoformat(d)
        except ValueError:
            date = None
    q = obj.get("quantity")
    qty = None
    if isinstance(q, bool):
        qty = None
    elif isinstance(q, int):
        qty = q if -2**31 <= q < 2**31 else None
    elif isinstance(q, str) and re.fullmatch(r"[+-]?[0-9]+", q.strip()):
        qty = int(q.strip()) if -2**31 <= int(q.strip()) < 2**31 else None
    r = obj.get("revenue")
    rev = None
    if isinstance(r, bool):
        rev = None
    elif isinstance(r, (int, Decimal)):
        rev = Decimal(r).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
    elif isinstance(r, str) and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", r.strip()):
        rev = Decimal(r.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
    f = obj.get("is_outlier")
    flag = None
    if isinstance(f, bool):
        flag = int(f)
    elif isinstance(f, (int, Decimal)) and f in (0, 1):
        flag = int(f)
    return (line_no, text_of("order_id"), date, text_of("region"), text_of("category"), qty, rev, flag)


def test_feed_parse_equals_brute_force_on_the_stored_feed(spark, data_dir):
    from salesmart.sources.tables import read_feed

    feed = read_feed(spark, f"{data_dir}/odd")
    records, quarantine = parse_feed(feed)
    raw = [(r["line_no"], r["record"]) for r in feed.collect()]
    want = [e for e in (_expected_record(n, t) for n, t in raw) if e is not None]
    got = [tuple(r) for r in records.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert quarantine.count() == len(raw) - len(want)


def test_each_feed_line_is_parsed_once_for_its_record(spark, capsys):
    feed = spark.range(3).selectExpr("'f' feed_file", "id line_no", "concat('{\"quantity\": ', id, '}') record")
    parse_feed(feed)[0].explain()
    plan = capsys.readouterr().out
    assert (plan.count("parseJson"), plan.count("from_json")) == (1, 1)
