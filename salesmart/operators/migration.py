"""How clients move between RFM segments from month to month.

Every month with sales has a snapshot: all clients so far, scored on what was known at its end. All
snapshots are scored together: running sums carry each client's history forward, and one global order
over (month, measure) gives the exact ranks and quartiles of every month at once. What reaches the
Spark driver is bounded by the number of months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.ordering import global_positions
from salesmart.operators.quantiles import interpolate, target_ranks
from salesmart.operators.segments import RFM_PROBS, segment_name
from salesmart.schemas import SUM_MONEY
from salesmart.session import materialize


def _snapshots(lines: DataFrame, client: str, date: str, order: str, revenue: str) -> tuple[DataFrame, list]:
    """(at: the month's position, client, recency, frequency, monetary) of every client in every snapshot, and the months."""
    monthly = materialize(lines.where(F.col(date).isNotNull()).groupBy(F.trunc(date, "month").alias("month"), F.col(client).alias("client"))
                          .agg(F.max(date).alias("last"), F.count(order).alias("n"), F.sum(revenue).alias("money")), reliable=False)
    months = sorted(monthly.groupBy("month").agg(F.max("last").alias("last")).collect())
    at = F.array_position(F.array(*[F.lit(m["month"]) for m in months]), F.col("month")).cast("int") - 1
    history = Window.partitionBy("client").orderBy("at")
    known = monthly.where("client is not null").withColumn("at", at).select(
        "client", "at", F.max("last").over(history).alias("last"), F.sum("n").over(history).alias("frequency"),
        F.coalesce(F.sum("money").over(history), F.lit(0)).cast(SUM_MONEY).alias("monetary"),
        F.lead("at", 1, len(months)).over(history).alias("until"))
    ends = F.array(*[F.lit(m["last"]) for m in months])
    every = known.withColumn("at", F.explode(F.sequence("at", F.col("until") - 1)))
    return every.select("at", "client", F.datediff(F.get(ends, F.col("at")), "last").alias("recency"),
                        "frequency", "monetary"), months


def _quartiles(ranked: DataFrame, value: str, place: Column, sizes: Sequence[int]) -> list[list[float]]:
    """Per month: the quartile edges of ``value``, of which a row holds the 0-based ranks below ``place``.

    Rows stand for ``n`` equal values that end at ``place``.
    """
    wanted = [target_ranks(n, RFM_PROBS) if n else [] for n in sizes]
    ranks = F.array(*[F.array(*[F.lit(k) for lo, hi, _ in month for k in (lo, hi)]).cast("array<long>") for month in wanted])
    hits = ranked.withColumn("k", F.explode(F.get(ranks, F.col("at")))).where(
        (F.col("k") < place) & (F.col("k") >= place - F.col("n")))
    found = {(r["at"], r["k"]): float(r["value"]) for r in hits.select("at", "k", F.col(value).alias("value")).distinct().collect()}
    return [[interpolate(found[m, lo], found[m, hi], t) for lo, hi, t in month] for m, month in enumerate(wanted)]


def _bin(value: Column, edges: list[list[float]]) -> Column:
    """1 plus the number of the month's edges that ``value`` exceeds."""
    table = F.array(*[F.array(*map(F.lit, month)).cast("array<double>") for month in edges])
    return F.lit(1) + F.size(F.filter(F.get(table, F.col("at")), lambda edge: value > edge))


def segment_snapshots(lines: DataFrame, *, client: str = "client_id", date: str = "order_date",
                      order: str = "order_id", revenue: str = "revenue") -> DataFrame:
    """(month 'YYYY-MM', client_id, segment): the segment of every client so far at each month's end.

    Only dated lines count. Months without any line have no snapshot.
    """
    rows, months = _snapshots(lines, client, date, order, revenue)
    if not months:
        return lines.sparkSession.createDataFrame([], "month string, client_id string, segment string")
    rows = materialize(rows)
    found = {r["at"]: r["n"] for r in rows.groupBy("at").agg(F.count("*").alias("n")).collect()}
    sizes = [found.get(m, 0) for m in range(len(months))]  # the first months may know no client
    before = F.array(*[F.lit(sum(sizes[:m])) for m in range(len(sizes))])

    place = F.col("place") - F.get(before, F.col("at"))
    by_money = global_positions(rows, [F.col("at"), F.col("monetary"), F.col("client")], position_col="place", n=sum(sizes))
    money_edges = _quartiles(by_money.withColumn("n", F.lit(1)), "monetary", place, sizes)
    days = rows.groupBy("at", "recency").agg(F.count("*").alias("n"))
    up_to = days.withColumn("place", F.sum("n").over(Window.partitionBy("at").orderBy("recency")))
    day_edges = _quartiles(up_to, "recency", F.col("place"), sizes)
    rank_edges = [[1 + p * (n - 1) for p in RFM_PROBS] for n in sizes]

    ranked = global_positions(rows, [F.col("at"), F.col("frequency"), F.col("client")], position_col="place", n=sum(sizes))
    score = (F.lit(5) - _bin(F.col("recency").cast("double"), day_edges) + _bin(place.cast("double"), rank_edges)
             + _bin(F.col("monetary").cast("double"), money_edges))
    names = F.array(*[F.lit(m["month"].isoformat()[:7]) for m in months])
    return ranked.select(F.get(names, F.col("at")).alias("month"), F.col("client").alias("client_id"), segment_name(score).alias("segment"))


def segment_migration(snapshots: DataFrame) -> DataFrame:
    """Clients per month and pair of segments: in the snapshot before (null if not in it) and in this one."""
    before = F.lag("segment").over(Window.partitionBy("client_id").orderBy("month"))
    moves = snapshots.select("month", before.alias("from_segment"), F.col("segment").alias("to_segment"))
    return moves.groupBy("month", "from_segment", "to_segment").agg(F.count("*").alias("clients"))
