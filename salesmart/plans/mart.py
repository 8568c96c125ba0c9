"""The clean sales mart: raw sheets -> 26-column fact, date dimension, RFM and ABC tables.

Order of work (kept from the source method): raw duplicates are removed
first, dimensions are cleaned before joining, dates are parsed, revenue is
imputed, outliers are flagged on the imputed revenue, then quantities are
repaired and labels derived.

Plan shape at scale:

* one shuffle deduplicates the sale lines (map-side partial aggregation
  collapses repeated copies); the typed lines are then materialised once;
* revenue statistics are exact quantiles found by bracketing plus one
  partial aggregate, attached to the rows as literals;
* RFM metrics and product revenue are map-side partial aggregates of the
  lines, so hot clients never meet in one task; their results are small
  per-client and per-product tables;
* segments are merged into the client dimension (a join of two per-client
  tables) and ABC classes into the product dimension, so the fact needs one
  client join and one product join; the client join is salted on hot keys
  found from the per-client line counts, the product join is broadcast
  behind a row-count check.

Every table of a run is built on first use, so an answer pays only for what it
reads: segments need no fact, and the plain fact needs neither segments nor
ABC classes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import calendar_columns
from salesmart.functions.money import margin, margin_pct
from salesmart.operators.calendar import date_dimension
from salesmart.operators.cleaning import clean_clients, clean_products, fill_unknown, prepare_lines, with_sale_date
from salesmart.operators.dedupe import check_many_to_one, dedupe_rows
from salesmart.operators.joins import hot_keys, join_dimension
from salesmart.operators.outliers import RevenueStats, flag_outliers, revenue_stats
from salesmart.operators.segments import RfmEdges, abc_classes, rfm_metrics, rfm_segments
from salesmart.schemas import CLEAN_FACT_COLUMNS, CLEAN_FACT_SCHEMA, SALE_COLUMNS, SUM_MONEY
from salesmart.session import materialize
from salesmart.sources.tables import RawSheets


class Mart:
    """The tables of one cleaning run over ``raw``, each built when it is first read."""

    def __init__(self, raw: RawSheets):
        self.raw = raw

    @cached_property
    def deduped(self) -> DataFrame:
        """Raw sale lines without exact repeats."""
        return dedupe_rows(self.raw.sales, SALE_COLUMNS)

    @cached_property
    def typed(self) -> DataFrame:
        """Typed sale lines, stored once for the statistics and tables that read them."""
        return materialize(prepare_lines(with_sale_date(self.deduped, self.raw.sales)))

    @cached_property
    def clients(self) -> DataFrame:
        clients = materialize(clean_clients(self.raw.buyers, self.raw.canon), reliable=False)
        check_many_to_one(clients, "client_id", "buyers")
        return clients

    @cached_property
    def products(self) -> DataFrame:
        products = materialize(clean_products(self.raw.goods, self.raw.canon), reliable=False)
        check_many_to_one(products, "product_id", "goods")
        return products

    @cached_property
    def stats(self) -> RevenueStats:
        """Revenue fence, mean and deviation, and the last sale date."""
        return revenue_stats(self.typed, "revenue_filled", [F.max("sale_date").alias("last_date")])

    @cached_property
    def lines(self) -> DataFrame:
        """Typed lines with outlier flags."""
        return flag_outliers(self.typed, self.stats, "revenue_filled")

    @cached_property
    def _segments(self) -> tuple[DataFrame, RfmEdges]:
        return rfm_segments(rfm_metrics(self.typed, date="sale_date", revenue="revenue_filled"))

    @property
    def rfm(self) -> DataFrame:
        """Clients with metrics, scores and segments."""
        return self._segments[0]

    @property
    def rfm_edges(self) -> RfmEdges:
        return self._segments[1]

    @cached_property
    def abc(self) -> DataFrame:
        """Products, by name, with their ABC class."""
        revenue = self.typed.groupBy("product_id").agg(F.sum("revenue_filled").alias("revenue"))
        named = join_dimension(revenue, self.products.select("product_id", "product_name"), "product_id", check_unique=False)
        return materialize(abc_classes(named.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(SUM_MONEY).alias("revenue"))), reliable=False)

    @cached_property
    def labelled_clients(self) -> DataFrame:
        """Client attributes with each client's segment; clients known only from sale lines are included."""
        segments = self.rfm.select("client_id", F.col("segment").alias("client_segment"))
        return self.clients.select("client_id", "client_name", "client_type", "region").join(segments, "client_id", "full_outer")

    @cached_property
    def labelled_products(self) -> DataFrame:
        """Product attributes with each product's ABC class."""
        return self.products.select("product_id", "product_name", "category").join(
            self.abc.select("product_name", "abc_class"), "product_name", "left")

    def _hot(self, key: str) -> Callable[[], list]:
        """Keys that hold too many lines for one task, counted only when a join asks for them."""
        def find() -> list:
            counts = self.typed.groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
            partitions = int(self.typed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            return hot_keys(counts, key, "lines", self.typed.count(), partitions)

        return find

    def joined_fact(self, columns: Sequence[str] = CLEAN_FACT_COLUMNS) -> DataFrame:
        """These columns of the clean fact, not stored.

        Only tables that hold one of them are built and joined: without the outlier columns no
        quantile is searched, and without attributes of a dimension it is not cleaned.
        """
        wanted = set(columns)
        rows = self.lines if wanted & {"z_score", "is_outlier"} else self.typed
        # Both sides are unique by construction (checked dimensions joined to per-key tables).
        if wanted & {"client_name", "client_type", "region", "client_segment"}:
            clients = (self.labelled_clients if "client_segment" in wanted
                       else self.clients.select("client_id", "client_name", "client_type", "region"))
            rows = join_dimension(rows, clients, "client_id", hot=self._hot("client_id"), check_unique=False)
        if wanted & {"product_name", "category", "abc_class"}:
            products = self.labelled_products if "abc_class" in wanted else self.products.select("product_id", "product_name", "category")
            rows = join_dimension(rows, products, "product_id", hot=self._hot("product_id"), check_unique=False)
        filled = fill_unknown(rows, [c for c in ("region", "client_type", "category") if c in rows.columns])
        renamed = {
            "order_date": F.col("sale_date"), "quantity": F.col("quantity_fixed"), "revenue": F.col("revenue_filled"),
            "margin": margin(F.col("revenue_filled"), F.col("cost")),
            "margin_pct": margin_pct(F.col("revenue_filled"), F.col("cost")), **calendar_columns(F.col("sale_date")),
        }
        return filled.select(*[renamed[c].alias(c) if c in renamed else c for c in columns])

    @cached_property
    def fact(self) -> DataFrame:
        """The clean fact, stored once for its many readers."""
        return materialize(self.joined_fact())

    @property
    def date_dimension(self) -> DataFrame:
        return date_dimension(self.fact, "order_date")


def typed_lines(raw: RawSheets) -> DataFrame:
    """Deduplicated, typed sale lines for a single pass (not stored)."""
    return prepare_lines(dedupe_rows(raw.sales, SALE_COLUMNS))


@dataclass(frozen=True)
class MartOutput:
    """Folders of one published rebuild."""

    snapshot: str
    fact: str
    date_dimension: str
    quality_report: str


def write_fact(mart: Mart, path: str) -> None:
    """Store the clean fact under ``path`` in one folder per month."""
    parts = int(mart.typed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Each month is dealt over several tasks by order, so neither a busy day nor the undated lines
    # meet in one; files are sorted by date, so a date window prunes folders and row groups.
    share = F.pmod(F.xxhash64("order_id", "product_id", "client_id"), F.lit(max(4, parts // 8)))
    (mart.joined_fact().repartition(parts, "month", share).sortWithinPartitions("month", "order_date")
     .write.partitionBy("month").parquet(path))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """A stored clean fact, columns in fact order."""
    df = spark.read.parquet(path)
    # ``month`` comes back from the folder names; cast every column to its declared type.
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_FACT_SCHEMA.fields])


def write_mart(mart: Mart, root: str) -> MartOutput:
    """Write the fact (partitioned by month), date dimension and quality report, then publish.

    The whole rebuild lands in a new snapshot folder under ``root``; only
    after every table is complete does the pointer move, so readers switch
    from the previous rebuild to this one in one step.
    """
    from salesmart.plans.quality_report import quality_report
    from salesmart.sources import store

    spark = mart.raw.sales.sparkSession
    snap = store.new_snapshot(root)
    out = MartOutput(snap, f"{snap}/fact", f"{snap}/date_dimension", f"{snap}/quality_report")
    write_fact(mart, out.fact)
    # The side tables read the written fact, so the joins run only once.
    written = Mart(mart.raw)
    written.__dict__.update(mart.__dict__, fact=spark.read.parquet(out.fact).select(*CLEAN_FACT_COLUMNS))
    written.date_dimension.coalesce(1).write.parquet(out.date_dimension)
    quality_report(written).coalesce(1).write.parquet(out.quality_report)
    store.publish(spark, root, snap)
    return out


def read_published_fact(spark, root: str) -> DataFrame:
    """The clean fact of the current rebuild under ``root``, columns in fact order."""
    from salesmart.sources import store

    snap = store.current(spark, root)
    if snap is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return read_fact(spark, f"{snap}/fact")
