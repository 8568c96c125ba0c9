"""Named jobs: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the raw tables (deal_lines, buyers, goods, canon_terms,
page_feed) as Parquet. Jobs over the clean fact rebuild it from the raw
tables; jobs that only need typed sale lines stop earlier. Dashboard jobs
answer a fixed example filter state, described in each docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import labels
from salesmart.functions.dates import parse_order_date
from salesmart.functions.display import delta_label, grouped_integer, money_label
from salesmart.functions.money import margin, margin_pct
from salesmart.functions.text import fold_label, strip_ws
from salesmart.operators import baskets, defects, drivers, issues, quality
from salesmart.operators.calendar import date_dimension as calendar_days
from salesmart.operators.cleaning import clean_clients, clean_products, fill_unknown
from salesmart.operators.dedupe import check_many_to_one, dedupe_rows, first_rows, key_violations
from salesmart.operators.filters import FilterState, apply_filter, date_range_state, period_presets, preset_state
from salesmart.operators.joins import broadcast_if_small, hot_keys, join_dimension
from salesmart.operators.measures import (
    cross_tab,
    kpi_comparison,
    kpi_totals,
    measures_by_day,
    product_breakdown,
    revenue_by,
    star_measures,
)
from salesmart.operators.migration import segment_migration, segment_snapshots
from salesmart.operators.nearest import nearest_terms
from salesmart.operators.outliers import approx_fence
from salesmart.operators.seasonality import robust_seasonality
from salesmart.operators.segments import approx_rfm_edges, client_retention, frequency_ranks, rfm_metrics as client_metrics
from salesmart.operators.summaries import daily_summaries, period_totals
from salesmart.operators.timeseries import (
    by_grain,
    moving_average,
    revenue_restatements,
    seasonal_decomposition,
    trend_dense,
    trend_sparse,
)
from salesmart.operators.vocab import canonicalize, vocabulary
from salesmart.plans import dashboard
from salesmart.plans.dimensions import upsert_dimension
from salesmart.plans.mart import Mart, read_fact, read_published_fact, typed_lines, write_fact, write_mart
from salesmart.plans.refresh import refresh_by_month
from salesmart.schemas import SALE_COLUMNS, SUM_MONEY
from salesmart.session import materialize, scratch_path
from salesmart.sources import csv as csv_io
from salesmart.sources.feed import FIELDS, parse_feed, read_feed_files, write_feed
from salesmart.sources.tables import read_buyers, read_canon, read_feed, read_goods, read_raw_sheets, read_sales


def _mart(spark: SparkSession, folder: str) -> Mart:
    return Mart(read_raw_sheets(spark, folder))


def _fact(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """These columns of the clean fact; no table is built that they don't need."""
    return _mart(spark, folder).joined_fact(columns)


SALE = ("order_id", "order_date", "revenue")
MEMBERS = ("region", "category")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return typed_lines(read_raw_sheets(spark, folder))


def _flagged(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder).lines


# ---- deduplication and dimensions -------------------------------------------------------


def dedupe_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines with exact repeats of the ten business columns removed (before any cleaning)."""
    return dedupe_rows(read_sales(spark, folder), SALE_COLUMNS)


def dimension_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest sheet row (lowest src_row) of each client id and each product id."""
    b = first_rows(read_buyers(spark, folder), "client_id").select(
        F.lit("buyers").alias("dim"), F.col("client_id").alias("key"), "src_row")
    g = first_rows(read_goods(spark, folder), "product_id").select(
        F.lit("goods").alias("dim"), F.col("product_id").alias("key"), "src_row")
    return b.unionByName(g)


def dimension_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension keys stored in two or more rows (they would fan out a fact join)."""
    b = key_violations(read_buyers(spark, folder), "client_id").select(
        F.lit("buyers").alias("dim"), F.col("client_id").alias("key"), "rows")
    g = key_violations(read_goods(spark, folder), "product_id").select(
        F.lit("goods").alias("dim"), F.col("product_id").alias("key"), "rows")
    return b.unionByName(g)


def canonicalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical display value of every distinct typed region and category (null included)."""
    canon = read_canon(spark, folder)
    parts = []
    for domain, table, col in (("region", read_buyers(spark, folder), "region"),
                               ("category", read_goods(spark, folder), "category")):
        raw = table.select(F.col(col).alias("raw")).distinct().withColumn("canonical", F.col("raw"))
        parts.append(canonicalize(raw, "canonical", canon, domain).select(F.lit(domain).alias("domain"), "raw", "canonical"))
    return parts[0].unionByName(parts[1])


def vocabulary_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Typed regions and categories that the vocabularies lack, the revenue they hold and the closest known term."""
    raw, lines = read_raw_sheets(spark, folder), _mart(spark, folder).typed
    parts = []
    for domain, sheet, key, label in (("region", raw.buyers, "client_id", "region"), ("category", raw.goods, "product_id", "category")):
        terms = vocabulary(raw.canon, domain).select("term", "display")
        typed = sheet.where(F.col(label).isNotNull()).select(fold_label(F.col(label)).alias("folded"), F.col(label).alias("raw"))
        counted = typed.groupBy("folded").agg(F.count_distinct("raw").alias("spellings"), F.count("*").alias("sheet_rows"))
        gaps = counted.join(broadcast_if_small(terms), F.col("folded") == F.col("term"), "left_anti")
        # Lines are summed per key first, so a busy client passes one row.
        sold = lines.groupBy(key).agg(F.sum("revenue_filled").alias("revenue"))
        held = join_dimension(sold, first_rows(sheet, key).select(key, fold_label(F.col(label)).alias("folded")), key, check_unique=False)
        found = nearest_terms(gaps.join(held.groupBy("folded").agg(F.sum("revenue").alias("revenue")), "folded", "left"), "folded", terms)
        shown = terms.groupBy("term").agg(F.min("display").alias("closest_display"))
        parts.append(found.join(broadcast_if_small(shown), F.col("nearest.term") == F.col("term"), "left").select(
            F.lit(domain).alias("domain"), "folded", "spellings", "sheet_rows",
            F.coalesce("revenue", F.lit(0)).cast(SUM_MONEY).alias("revenue"), "nearest.distance",
            F.col("nearest.term").alias("closest_term"), "closest_display"))
    return parts[0].unionByName(parts[1])


def strip_dimension_text(spark: SparkSession, folder: str) -> DataFrame:
    """Client names, client types and product names without outer white space, one row per field."""
    b = read_buyers(spark, folder)
    g = read_goods(spark, folder)
    cells = b.select("src_row", F.explode(F.array(
        F.struct(F.lit("client_name").alias("field"), strip_ws("client_name").alias("value")),
        F.struct(F.lit("client_type").alias("field"), strip_ws("client_type").alias("value")),
    )).alias("c")).select(F.lit("buyers").alias("source"), "src_row", "c.field", "c.value")
    goods = g.select(F.lit("goods").alias("source"), "src_row", F.lit("product_name").alias("field"),
                     strip_ws("product_name").alias("value"))
    return cells.unionByName(goods)


def _joined_raw(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw_sheets(spark, folder)
    deduped = materialize(dedupe_rows(raw.sales, SALE_COLUMNS))
    clients = materialize(clean_clients(raw.buyers, raw.canon), reliable=False)
    products = materialize(clean_products(raw.goods, raw.canon), reliable=False)
    check_many_to_one(clients, "client_id", "buyers")
    check_many_to_one(products, "product_id", "goods")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def hot(key):
        def find():
            counts = deduped.groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
            return hot_keys(counts, key, "lines", deduped.count(), partitions)
        return find

    j = join_dimension(deduped, clients.select("client_id", "client_name", "client_type", "region"), "client_id",
                       hot=hot("client_id"), check_unique=False)
    return join_dimension(j, products.select("product_id", "product_name", "category"), "product_id",
                          hot=hot("product_id"), check_unique=False)


def join_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated sale lines with client and product attributes attached by left joins."""
    return _joined_raw(spark, folder)


def fill_unknown_members(spark: SparkSession, folder: str) -> DataFrame:
    """Joined lines with missing region, client type and category set to the unknown label."""
    return fill_unknown(_joined_raw(spark, folder)).select(
        "order_id", "order_date", "client_id", "product_id", "revenue",
        "client_name", "client_type", "region", "product_name", "category")


def orphan_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Joined lines without a client name and without a product name."""
    return _joined_raw(spark, folder).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("client_name").isNull()).alias("lines_without_client"),
        F.count_if(F.col("product_name").isNull()).alias("lines_without_product"),
    )


# ---- typed lines ------------------------------------------------------------------------


def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct typed order date (null included) with the date it parses to."""
    raw = read_sales(spark, folder).select(F.col("order_date").alias("raw")).distinct()
    return raw.select("raw", parse_order_date(F.col("raw")).alias("order_date"))


def impute_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated lines with missing revenue filled from quantity, price and discount."""
    lines = _lines(spark, folder)
    return lines.select(*[F.col("revenue_filled").alias("revenue") if c == "revenue" else F.col(c) for c in SALE_COLUMNS],
                        "imputed")


def repair_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Imputed lines with zero or negative quantities set to 1."""
    lines = _lines(spark, folder)
    cols = []
    for c in SALE_COLUMNS:
        if c == "revenue":
            cols.append(F.col("revenue_filled").alias("revenue"))
        elif c == "quantity":
            cols.append(F.col("quantity_fixed").alias("quantity"))
        else:
            cols.append(F.col(c))
    return lines.select(*cols, "repaired")


def line_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Margin and margin percentage of each imputed line."""
    lines = _lines(spark, folder)
    return lines.select("order_id", "order_date", "client_id", "product_id",
                        F.col("revenue_filled").alias("revenue"), "cost",
                        margin(F.col("revenue_filled"), F.col("cost")).alias("margin"),
                        margin_pct(F.col("revenue_filled"), F.col("cost")).alias("margin_pct"))


def revenue_iqr_fence(spark: SparkSession, folder: str) -> DataFrame:
    """Exact revenue quartiles, IQR and upper fence over the imputed lines (one row)."""
    st = _mart(spark, folder).stats
    return spark.range(1).select(
        F.lit(st.n).cast("long").alias("n"), F.lit(st.q1).cast("double").alias("q1"),
        F.lit(st.q3).cast("double").alias("q3"), F.lit(st.iqr).cast("double").alias("iqr"),
        F.lit(st.upper_fence).cast("double").alias("upper_fence"))


def revenue_z_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each imputed line's revenue in sample standard deviations from the mean, 3 places."""
    return _flagged(spark, folder).select("order_id", "order_date", "client_id", "product_id",
                                          F.col("revenue_filled").alias("revenue"), "z_score")


def flag_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Imputed lines flagged above the IQR fence or beyond 3 sample deviations."""
    return _flagged(spark, folder).select("order_id", "order_date", "client_id", "product_id",
                                          F.col("revenue_filled").alias("revenue"), "z_score", "is_outlier")


def suspicious_deal_review(spark: SparkSession, folder: str) -> DataFrame:
    """Outliers and lines whose revenue contradicts quantity, price and discount: large deals or typing errors."""
    return issues.suspicious_deals(_flagged(spark, folder))


def upload_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded rows that cleaning dropped, repaired or could not resolve, by file and row, for the branches to correct."""
    return issues.upload_issues(read_sales(spark, folder), read_buyers(spark, folder), read_goods(spark, folder))


def approx_revenue_fence(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch quartiles and fence of the imputed revenues (rank error at most 0.01% of n)."""
    return approx_fence(_lines(spark, folder), "revenue_filled")


def dedupe_normalised_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines deduplicated after date parsing and manager stripping (copies typed differently merge)."""
    s = read_sales(spark, folder)
    d = parse_order_date(F.col("order_date"))
    norm = s.select(
        "order_id", d.alias("order_date"),
        F.when(d.isNull(), strip_ws("order_date")).alias("unparsed_text"),
        "client_id", "product_id", "quantity", "unit_price", "discount", "revenue", "cost",
        strip_ws("manager").alias("manager"),
    )
    return norm.distinct()


def order_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids reused for several clients or several dates."""
    return quality.order_id_collisions(_lines(spark, folder), "sale_date")


def load_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload file: rows, load time, repeats, unparsed dates and late lines."""
    return quality.load_file_audit(read_sales(spark, folder))


def revenue_restatements_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale month and load month: revenue added by late uploads, and the share known by then."""
    return revenue_restatements(read_sales(spark, folder))


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Row and null counts per column of the three raw sheets."""
    parts = [quality.profile_nulls(read_sales(spark, folder), "deal_lines"),
             quality.profile_nulls(read_buyers(spark, folder), "buyers"),
             quality.profile_nulls(read_goods(spark, folder), "goods")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows by whole business row and by key, per raw sheet."""
    b = read_buyers(spark, folder)
    g = read_goods(spark, folder)
    return (quality.profile_duplicates(read_sales(spark, folder), "deal_lines", SALE_COLUMNS, None)
            .unionByName(quality.profile_duplicates(b, "buyers", [c for c in b.columns if c != "src_row"], "client_id"))
            .unionByName(quality.profile_duplicates(g, "goods", [c for c in g.columns if c != "src_row"], "product_id")))


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sale date of the deduplicated lines and the count of unparsed dates."""
    return quality.date_bounds(_lines(spark, folder), "sale_date")


def repair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """What cleaning removed or repaired: duplicates, imputed revenues, outliers, quantities."""
    sales = read_sales(spark, folder)
    flagged = _flagged(spark, folder)
    both = sales.select(F.lit(1).alias("_raw"), F.lit(None).cast("boolean").alias("imputed"),
                        F.lit(None).cast("int").alias("is_outlier"), F.lit(None).cast("boolean").alias("repaired")) \
        .unionByName(flagged.select(F.lit(0).alias("_raw"), "imputed", "is_outlier", "repaired"))
    agg = both.agg(
        F.sum("_raw").cast("long").alias("raw_rows"),
        F.count_if(F.col("_raw") == 0).alias("kept_rows"),
        F.count_if(F.col("imputed")).alias("revenues_imputed"),
        F.count_if(F.col("is_outlier") == 1).alias("outliers"),
        F.count_if(F.col("repaired")).alias("quantities_repaired"),
    )
    return agg.select(
        "raw_rows", "kept_rows", (F.col("raw_rows") - F.col("kept_rows")).alias("removed_rows"),
        "revenues_imputed", "outliers",
        F.bround(F.try_divide(F.col("outliers") * 100.0, F.col("kept_rows")), 2).alias("outlier_pct"),
        "quantities_repaired")


# ---- the clean fact and its tables -------------------------------------------------------


def clean_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the mart from the raw sheets, publish it, and return the published fact."""
    root = scratch_path(spark, "mart")
    write_mart(_mart(spark, folder), root)
    return read_published_fact(spark, root)


def clean_fact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a stored clean fact current with each month's uploads; its months as they stand after every refresh."""
    return refresh_by_month(spark, read_raw_sheets(spark, folder), scratch_path(spark, "refreshed-fact"), scratch_path(spark, "uploads"))


def cleaning_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The (step, metric, value) quality report of a cleaning run, as written next to its clean fact."""
    return spark.read.parquet(write_mart(_mart(spark, folder), scratch_path(spark, "mart")).quality_report)


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Every day from the first to the last sale date with calendar attributes, as a written table."""
    return materialize(calendar_days(_lines(spark, folder).select(F.col("sale_date").alias("order_date")), "order_date"))


def distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct regions and categories of the clean fact, with positions and counts."""
    return quality.distinct_members(_fact(spark, folder, *MEMBERS))


def abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Products (by name) classed A, B or C by cumulative revenue share."""
    return _mart(spark, folder).abc


def abc_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue (whole roubles) and distinct products per ABC class."""
    fact = _mart(spark, folder).fact
    return fact.where(F.col("abc_class").isNotNull()).groupBy("abc_class").agg(
        F.bround(F.coalesce(F.sum("revenue"), F.lit(0)), 0).cast("decimal(38,0)").alias("revenue"),
        F.count_distinct("product_name").alias("products"))


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per client id of the clean fact."""
    lines = _lines(spark, folder)
    return client_metrics(lines, date="sale_date", revenue="revenue_filled").drop("lines")


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency rank and r, f, m quartile scores per client with their sum."""
    return _mart(spark, folder).rfm.select("client_id", "f_rank", "r", "f", "m", "rfm_score")


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The RFM client table with each client's named segment."""
    return _mart(spark, folder).rfm.select("client_id", "recency", "frequency", "monetary",
                                           "r", "f", "m", "rfm_score", "segment")


def segment_client_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clients per RFM segment."""
    rfm = _mart(spark, folder).rfm
    return rfm.where(F.col("segment").isNotNull()).groupBy("segment").agg(F.count(F.lit(1)).alias("clients"))


def segment_migration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clients that moved between RFM segments, or stayed, from each month's end to the next."""
    return segment_migration(segment_snapshots(_lines(spark, folder), date="sale_date", revenue="revenue_filled"))


def client_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per month in which clients were won and month since: how many still buy, and their revenue."""
    return client_retention(_lines(spark, folder), date="sale_date", revenue="revenue_filled")


def approx_rfm_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch quartile edges of recency, frequency rank and monetary value."""
    lines = _lines(spark, folder)
    ranked = frequency_ranks(client_metrics(lines, date="sale_date", revenue="revenue_filled"))
    return approx_rfm_edges(materialize(ranked, reliable=False))


def approx_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and an estimate (within 5%) of distinct transactions per month."""
    lines = _lines(spark, folder).where(F.col("sale_date").isNotNull())
    return lines.groupBy(F.date_format("sale_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("order_id", 0.01).cast("double").alias("transactions_estimate"))


def fact_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the clean fact and the date dimension as CSV with a BOM; the fact as read back."""
    path, mart = scratch_path(spark, "fact-csv"), _mart(spark, folder)
    csv_io.export_fact(mart.fact, path)
    csv_io.export_dates(mart.date_dimension, scratch_path(spark, "dates-csv"))
    return csv_io.read_csv_with_bom(spark, path)


def clean_fact_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load an exported clean-fact CSV folder for the dashboard, ordered by date."""
    path = scratch_path(spark, "fact-csv")
    csv_io.export_fact(_mart(spark, folder).joined_fact(), path)
    return csv_io.load_fact(spark, path)


def star_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, margin, orders and average order per month, client segment and client type."""
    fact = _mart(spark, folder).fact
    return star_measures(fact, calendar_days(fact, "order_date"))


def product_revenue_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, margin, quantity and lines per product and category, ranked by revenue."""
    return product_breakdown(_fact(spark, folder, "product_name", "category", "revenue", "margin", "quantity"))


def cross_sell_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Products that share orders, with how much more often than chance."""
    return baskets.cross_sell_pairs(_fact(spark, folder, "order_id", "product_name"))


# ---- dashboard ------------------------------------------------------------------------


def _first_members(fact: DataFrame, domain: str, n: int) -> tuple[str, ...]:
    rows = quality.distinct_members(fact).where((F.col("domain") == domain) & (F.col("position") <= n)) \
        .orderBy("position").collect()
    return tuple(r["value"] for r in rows)


def period_presets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Preset windows (month, quarter, default, year) by calendar months and by days."""
    return period_presets(_lines(spark, folder).select(F.col("sale_date").alias("order_date")))


def filtered_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Example state: last quarter by months, the first two regions, outliers excluded."""
    fact = _fact(spark, folder, *SALE, "client_id", "product_id", *MEMBERS, "is_outlier")
    state = preset_state(fact, "quarter", "months", regions=_first_members(fact, "region", 2), keep_outliers=False)
    return apply_filter(fact, state).select("order_id", "order_date", "client_id", "product_id",
                                            "region", "category", "revenue", "is_outlier")


def _comparison_state(fact: DataFrame) -> FilterState:
    return preset_state(fact, "quarter", "months", categories=_first_members(fact, "category", 1), keep_outliers=False)


def kpi_period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Example state: last quarter by months, the first category, outliers excluded."""
    fact = _fact(spark, folder, *SALE, *MEMBERS, "is_outlier")
    return kpi_comparison(fact, _comparison_state(fact))


def kpi_delta_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI card arrow labels of the period comparison's deltas."""
    fact = _fact(spark, folder, *SALE, *MEMBERS, "is_outlier")
    k = kpi_comparison(fact, _comparison_state(fact))
    arr = F.array(*[F.struct(F.lit(n).alias("kpi"), F.col(f"{n}_delta_pct").alias("delta"))
                    for n in ("revenue", "transactions", "average_order")])
    return k.select(F.explode(arr).alias("d")).select("d.kpi", "d.delta", delta_label(F.col("d.delta")).alias("label"))


def kpi_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """KPIs over the whole date range, all members, outliers kept."""
    fact = _fact(spark, folder, *SALE)
    return kpi_totals(apply_filter(fact, date_range_state(fact)))


def opening_view_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, transactions and average order of the last six months against the six before."""
    fact = _fact(spark, folder, *SALE)
    return kpi_comparison(fact, preset_state(fact, "default", "months"))


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, price and assortment behind the opening view's revenue change, per region and category."""
    fact = _fact(spark, folder, "order_date", "revenue", "quantity", "product_id", *MEMBERS)
    return drivers.revenue_change_drivers(fact, preset_state(fact, "default", "months"))


def any_period_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and transactions (within 5%) of every period of months and region, from stored daily summaries alone."""
    return period_totals(materialize(daily_summaries(_fact(spark, folder, *SALE, "region"))))


def _default_rows(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Dates, revenues and further columns of the last six months."""
    fact = _fact(spark, folder, "order_date", "revenue", *columns)
    return apply_filter(fact, preset_state(fact, "default", "months"))


def outlier_points(spark: SparkSession, folder: str) -> DataFrame:
    """Date and revenue of each flagged line in the default six-month window."""
    rows = _default_rows(spark, folder, "is_outlier")
    return rows.where(F.col("is_outlier") == 1).select("order_date", "revenue")


def trend_dense_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per day, week (by Sunday) and month (by last day) of the default window, empty periods zero."""
    rows = _default_rows(spark, folder)
    return by_grain(rows, trend_dense)


def trend_sparse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per day, week (by Monday) and month (by first day) of the default window, empty periods omitted."""
    rows = _default_rows(spark, folder)
    return by_grain(rows, trend_sparse)


def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per region over the default window, ranked ascending."""
    rows = _default_rows(spark, folder, "region")
    return revenue_by(rows, "region", ascending=True)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category over the default window, ranked descending."""
    rows = _default_rows(spark, folder, "category")
    return revenue_by(rows, "category", ascending=False)


def region_category_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Region x category revenue over the default window, long form, empty cells zero."""
    rows = _default_rows(spark, folder, *MEMBERS)
    return cross_tab(rows, "region", "category")


def amount_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The region breakdown with scaled money labels and space-grouped bar labels."""
    rows = _default_rows(spark, folder, "region")
    by = revenue_by(rows, "region", ascending=True)
    return by.select("region", "revenue", money_label(F.col("revenue")).alias("money_label"),
                     grouped_integer(F.col("revenue")).alias("bar_label"))


def category_short_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The category breakdown with each category's short display name."""
    rows = _default_rows(spark, folder, "category")
    by = revenue_by(rows, "category", ascending=False)
    shorts = read_canon(spark, folder).where((F.col("domain") == "category") & F.col("short_label").isNotNull()) \
        .select(F.col("display").alias("category"), F.col("short_label").alias("_short")).distinct()
    shorts = shorts.unionByName(spark.range(1).select(F.lit(labels.UNKNOWN).alias("category"),
                                                      F.lit(labels.UNKNOWN_SHORT).alias("_short")))
    joined = by.join(shorts, "category", "left")
    return joined.select("category", F.coalesce(F.col("_short"), F.col("category")).alias("short_label"),
                         "revenue", "position")


def dashboard_report(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's answer to the default state (six months, all members, monthly trend)."""
    fact = _fact(spark, folder, *SALE, *MEMBERS, "is_outlier")
    return dashboard.dashboard_report(fact, preset_state(fact, "default", "months"))


def stored_fact_dashboards(spark: SparkSession, folder: str) -> DataFrame:
    """Every preset period's dashboard, with and without outliers, answered from a fact that is cleaned and stored once."""
    path = scratch_path(spark, "fact")
    write_fact(_mart(spark, folder), path)
    fact = read_fact(spark, path)
    windows = period_presets(fact).where("mode = 'months' and end_date is not null").orderBy("preset").collect()
    asked = [(w["preset"], kept, FilterState(w["start_date"], w["end_date"], keep_outliers=kept)) for w in windows for kept in (True, False)]
    if not asked:
        return spark.createDataFrame([], "preset string, outliers_kept boolean, section string, key1 string, key2 string, value double")
    names = F.array(*[F.struct(F.lit(preset).alias("preset"), F.lit(kept).alias("outliers_kept")) for preset, kept, _ in asked])
    found = dashboard.dashboard_reports(fact, [state for *_, state in asked])
    return found.select(F.get(names, F.col("state")).alias("s"), "*").select("s.*", "section", "key1", "key2", "value")


def browser_feed_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean fact as the browser dashboard's JSON-lines feed; the records as read back."""
    path = scratch_path(spark, "feed")
    write_feed(_fact(spark, folder, *FIELDS), path)
    return parse_feed(read_feed_files(spark, path))[0].drop("line_no")


def bi_star_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star schema as CSV and compute a BI tool's measures per day from the files alone."""
    mart, facts, days = _mart(spark, folder), scratch_path(spark, "fact-csv"), scratch_path(spark, "dates-csv")
    csv_io.export_fact(mart.fact, facts)
    csv_io.export_dates(mart.date_dimension, days)
    return measures_by_day(csv_io.read_csv_with_bom(spark, facts), csv_io.read_csv_with_bom(spark, days, mart.date_dimension.schema))


def page_feed_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the JSON-lines export; broken lines are written to a quarantine table."""
    records, quarantine = parse_feed(read_feed(spark, folder))
    quarantine.write.parquet(scratch_path(spark, "feed-quarantine"))
    return records


def browser_dashboard_report(spark: SparkSession, folder: str) -> DataFrame:
    """The browser dashboard's default view over the JSON export (last 183 days, monthly trend)."""
    records, _ = parse_feed(read_feed(spark, folder))
    records = materialize(records, reliable=False)
    state = preset_state(records, "default", "days")
    return dashboard.browser_dashboard_report(records, state)


def revenue_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day moving average of daily revenue over the whole history (zero days count)."""
    fact = _fact(spark, folder, "order_date", "revenue")
    return moving_average(trend_dense(fact, "day"), 7)


def robust_seasonality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trend and yearly season of monthly revenue per region and category, undisturbed by single large deals."""
    return robust_seasonality(_fact(spark, folder, "order_date", "revenue", *MEMBERS), *MEMBERS)


def revenue_seasonal_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue split into trend, yearly seasonal pattern and remainder."""
    fact = _fact(spark, folder, "order_date", "revenue")
    return seasonal_decomposition(trend_dense(fact, "month"))


# ---- stored dimensions --------------------------------------------------------------------


def buyer_dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the client sheet into a stored dimension in upload order; the first row per id wins."""
    canon = read_canon(spark, folder)
    root = scratch_path(spark, "buyers-dim")
    return upsert_dimension(read_buyers(spark, folder), "client_id", root, lambda df: clean_clients(df, canon))


def goods_dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the product sheet into a stored dimension in upload order; the first row per id wins."""
    canon = read_canon(spark, folder)
    root = scratch_path(spark, "goods-dim")
    return upsert_dimension(read_goods(spark, folder), "product_id", root, lambda df: clean_products(df, canon))


# ---- defect injection ------------------------------------------------------------------------


def inject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table plus one copy of every 67th row by src_row."""
    return defects.inject_duplicates(read_sales(spark, folder))


def inject_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table with client ids and revenues blanked on deterministic rows."""
    return defects.inject_nulls(read_sales(spark, folder))


def inject_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table with inflated revenues, negative quantities and unknown keys on deterministic rows."""
    return defects.inject_bad_values(read_sales(spark, folder))


def inject_text_noise(spark: SparkSession, folder: str) -> DataFrame:
    """The client sheet with regions re-typed in one of seven spellings."""
    return defects.inject_text_noise(read_buyers(spark, folder))


def inject_date_formats(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table with parseable dates re-typed in one of the four accepted formats."""
    return defects.inject_date_formats(read_sales(spark, folder))


def sample_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """A deterministic seasonal sample of the sales table (about 40% x month weight)."""
    return defects.sample_by_period(read_sales(spark, folder))



# ---- star-schema dimensions and feed quarantine ------------------------------------------


def client_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The star schema's client dimension: first row per client id, cleaned, with its RFM segment.

    Client ids that appear only in sale lines (unknown to the client sheet)
    are included with null attributes, so every fact client id finds a row.
    """
    mart = _mart(spark, folder)
    return mart.clients.select("client_id", "client_name", "client_type", "region").join(
        mart.rfm.select("client_id", F.col("segment").alias("client_segment")), "client_id", "full_outer")


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The star schema's product dimension: first row per product id, cleaned, with its ABC class."""
    mart = _mart(spark, folder)
    return mart.products.select("product_id", "product_name", "category", "base_price", "base_cost").join(
        mart.abc.select("product_name", "abc_class"), "product_name", "left").select(
        "product_id", "product_name", "category", "base_price", "base_cost", "abc_class")


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the JSON-lines export that are empty, truncated or not JSON objects."""
    return parse_feed(read_feed(spark, folder))[1]
