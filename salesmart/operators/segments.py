"""Product ABC classes and client RFM segments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart import labels
from salesmart.operators.ordering import global_positions
from salesmart.operators.quantiles import approx_quantiles, exact_quantiles_many
from salesmart.schemas import SUM_MONEY
from salesmart.session import materialize

# Upper bounds of the cumulative revenue share of classes A and B; C takes the rest up to 1.
ABC_A_SHARE = "0.80"
ABC_B_SHARE = "0.95"

# RFM quartile cut points and the score bands of the four segments.
RFM_PROBS = [0.25, 0.5, 0.75]
SEGMENT_BANDS = [
    (3, 4, labels.SEGMENT_CHURNING),
    (5, 7, labels.SEGMENT_DORMANT),
    (8, 9, labels.SEGMENT_REGULAR),
    (10, 12, labels.SEGMENT_VIP),
]


def abc_classes(item_revenue: DataFrame, item: str = "product_name", revenue: str = "revenue") -> DataFrame:
    """Classify items by cumulative revenue share.

    ``item_revenue`` holds one row per item. Items are ordered by revenue
    descending, ties by item ascending; the running sum includes the row.
    The class is A while 0 < share <= 0.80, B up to 0.95, C up to 1, and null
    outside (0, 1]; the comparisons are exact decimal ones (running sum
    against a fraction of the total), so the item that crosses 80% is B.
    Output: item, revenue, cum_share, abc_class, position.
    """
    base = item_revenue.select(F.col(item), F.coalesce(F.col(revenue), F.lit(0)).cast(SUM_MONEY).alias("revenue"))
    size = base.agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("total")).first()
    ranked = global_positions(
        base, [F.col("revenue").desc(), F.col(item).asc()], running_sum="revenue", running_col="_run", n=size["n"]
    )
    total = size["total"]
    run = F.col("_run")
    tot = F.lit(total).cast(SUM_MONEY) if total is not None else F.lit(None).cast(SUM_MONEY)

    def share_at_most(fraction: str) -> Column:
        f = F.lit(fraction).cast("decimal(3,2)")
        return F.when(tot > 0, run <= tot * f).when(tot < 0, run >= tot * f)

    positive = F.when(tot > 0, run > 0).when(tot < 0, run < 0).otherwise(F.lit(False))
    cls = (
        F.when(~positive, F.lit(None))
        .when(share_at_most(ABC_A_SHARE), F.lit("A"))
        .when(share_at_most(ABC_B_SHARE), F.lit("B"))
        .when(share_at_most("1.00"), F.lit("C"))
    )
    return ranked.select(
        F.col(item),
        F.col("revenue"),
        F.try_divide(run.cast("double"), tot.cast("double")).alias("cum_share"),
        cls.alias("abc_class"),
        F.col("position").cast("int").alias("position"),
    )


def rfm_metrics(lines: DataFrame, *, client: str = "client_id", date: str = "order_date",
                order: str = "order_id", revenue: str = "revenue", anchor=None) -> DataFrame:
    """Recency, frequency and monetary value per non-null client.

    recency: days from the client's last dated line to the last date of the
    whole table (lines without a client count for that anchor); frequency:
    lines with an order id (lines, not orders); monetary: revenue sum, 0 if none.
    Also returns ``lines`` (all of the client's lines), used to find hot keys.
    ``anchor`` may pass the table's last date when the caller already has it.
    """
    if anchor is None:
        anchor = lines.agg(F.max(date)).first()[0]
    per_client = lines.where(F.col(client).isNotNull()).groupBy(client).agg(
        F.max(date).alias("_last"),
        F.count(F.col(order)).alias("frequency"),
        F.coalesce(F.sum(revenue), F.lit(0)).cast(SUM_MONEY).alias("monetary"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_client.select(
        F.col(client),
        F.datediff(F.lit(anchor).cast("date"), F.col("_last")).alias("recency"),
        F.col("frequency"),
        F.col("monetary"),
        F.col("lines"),
    )


def client_retention(lines: DataFrame, *, client: str = "client_id", date: str = "order_date", revenue: str = "revenue") -> DataFrame:
    """Per cohort (month of a client's first line) and months since: clients with a line, their share of the cohort, revenue.

    Lines without a client or date are left out. A client passes one row per month, not its lines.
    """
    monthly = lines.where(F.col(client).isNotNull() & F.col(date).isNotNull()).groupBy(
        F.col(client).alias("client"), F.trunc(date, "month").alias("month")).agg(F.sum(revenue).alias("revenue"))
    dated = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("client")))
    since = F.months_between("month", "cohort").cast("int")
    active = dated.groupBy("cohort", since.alias("months_since")).agg(
        F.count("*").alias("clients"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(SUM_MONEY).alias("revenue"))
    # All clients of a cohort buy in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("clients"))).over(Window.partitionBy("cohort"))
    return active.select(F.date_format("cohort", "yyyy-MM").alias("cohort"), "months_since", "clients", size.alias("cohort_clients"),
                         (F.col("clients") / size).alias("retention"), "revenue")


@dataclass(frozen=True)
class RfmEdges:
    """Quartile edges (e1, e2, e3) of recency, frequency rank and monetary value."""

    recency: list[float | None]
    f_rank: list[float | None]
    monetary: list[float | None]


def _bin(x: Column, edges: list[float | None]) -> Column:
    if any(e is None for e in edges):
        return F.lit(None).cast("int")
    return (F.lit(1) + sum((x > F.lit(e)).cast("int") for e in edges)).cast("int")


def frequency_ranks(metrics: DataFrame, client: str = "client_id") -> DataFrame:
    """Add ``f_rank``: 1..n by frequency ascending, ties by client id ascending."""
    return global_positions(metrics, [F.col("frequency").asc(), F.col(client).asc()], position_col="f_rank")


def rfm_edges(ranked: DataFrame) -> RfmEdges:
    """Exact quartile edges; the frequency ranks are 1..n, so theirs have a closed form."""
    res, row = exact_quantiles_many(
        ranked, {"recency": RFM_PROBS, "monetary": RFM_PROBS}, [F.count(F.col("f_rank")).alias("c")]
    )
    rec, mon, c = res["recency"][1], res["monetary"][1], row["c"]
    frank = [1 + p * (c - 1) for p in RFM_PROBS] if c else [None] * 3
    return RfmEdges(recency=rec, f_rank=frank, monetary=mon)


def approx_rfm_edges(ranked: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch quartile edges of recency, f_rank and monetary (rank error at most count / accuracy)."""
    parts = []
    for measure in ("recency", "f_rank", "monetary"):
        q = approx_quantiles(ranked, measure, RFM_PROBS, accuracy)
        parts.append(q.select(F.lit(measure).alias("measure"), F.col("q0").alias("e1"),
                              F.col("q1").alias("e2"), F.col("q2").alias("e3")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def segment_name(score: Column) -> Column:
    """Segment label of an RFM score; null outside the bands."""
    expr = None
    for lo, hi, name in SEGMENT_BANDS:
        cond = score.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def rfm_segments(metrics: DataFrame, client: str = "client_id") -> tuple[DataFrame, RfmEdges]:
    """The RFM client table: metrics, f_rank, r, f, m, rfm_score and segment.

    Quartile bins are right-closed: bin(x) = 1 + [x > e1] + [x > e2] + [x > e3],
    so equal values share a bin. r = 5 - bin(recency); f and m are the bins of
    the frequency rank and of monetary value. A null recency gives a null r,
    score and segment.
    """
    ranked = materialize(frequency_ranks(metrics, client), reliable=False)
    edges = rfm_edges(ranked)
    r = (F.lit(5) - _bin(F.col("recency"), edges.recency)).cast("int")
    f = _bin(F.col("f_rank"), edges.f_rank)
    m = _bin(F.col("monetary").cast("double"), edges.monetary)
    scored = ranked.withColumn("r", r).withColumn("f", f).withColumn("m", m)
    scored = scored.withColumn("rfm_score", (F.col("r") + F.col("f") + F.col("m")).cast("int"))
    scored = scored.withColumn("segment", segment_name(F.col("rfm_score")))
    return scored, edges
