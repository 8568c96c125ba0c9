"""Revenue outlier detection: IQR upper fence and sample z-scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.quantiles import approx_quantiles, exact_quantiles_many

# Outlier thresholds: fence = q3 + 1.5 x IQR; |z| above 3 sample deviations.
IQR_FACTOR = 1.5
Z_LIMIT = 3.0


@dataclass(frozen=True)
class RevenueStats:
    """Global statistics of the non-null revenues (count, quartiles, fence, mean, sample
    deviation) and the number of rows they were taken from."""

    n: int
    rows: int
    q1: float | None
    q3: float | None
    mean: float | None
    std: float | None
    extras: dict | None = None

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def upper_fence(self) -> float | None:
        return None if self.q1 is None else self.q3 + IQR_FACTOR * (self.q3 - self.q1)


def revenue_stats(df: DataFrame, column: str = "revenue", extra: list[Column] = ()) -> RevenueStats:
    """Exact quartiles (linear interpolation), mean and sample standard deviation of ``column``.

    The mean divides the exact decimal sum by the count; the deviation uses
    Spark's merged (Welford) estimator, both map-side partial aggregates.
    ``extra`` aggregates ride along in the same scan; their values land in ``extras``.
    """
    extra = [
        F.sum(F.col(column)).alias("s"),
        F.count(F.col(column)).alias("c"),
        F.stddev_samp(F.col(column).cast("double")).alias("sd"),
        F.count(F.lit(1)).alias("rows"),
        *extra,
    ]
    res, row = exact_quantiles_many(df, {column: [0.25, 0.75]}, extra)
    n, (q1, q3) = res[column]
    mean = float(row["s"]) / row["c"] if row["c"] else None
    return RevenueStats(n=n, rows=row["rows"], q1=q1, q3=q3, mean=mean, std=row["sd"], extras=row)


def z_score(revenue: Column, stats: RevenueStats) -> Column:
    """(revenue - mean) / sample deviation, half-to-even to 3 places; null without a usable deviation."""
    if stats.std is None or stats.std == 0 or stats.mean is None:
        return F.lit(None).cast("double")
    raw = (revenue.cast("double") - F.lit(stats.mean)) / F.lit(stats.std)
    return F.bround(raw, 3)


def outlier_flag(revenue: Column, z: Column, stats: RevenueStats) -> Column:
    """1 when revenue is above the IQR fence or |z| (3 places) is above 3, both strict; else 0, never null."""
    cond = F.abs(z) > Z_LIMIT
    if stats.upper_fence is not None:
        cond = (revenue.cast("double") > F.lit(stats.upper_fence)) | cond
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def flag_outliers(df: DataFrame, stats: RevenueStats, column: str = "revenue") -> DataFrame:
    """Add ``z_score`` and ``is_outlier``; no row is removed."""
    z = z_score(F.col(column), stats)
    return df.withColumn("z_score", z).withColumn("is_outlier", outlier_flag(F.col(column), F.col("z_score"), stats))


def approx_fence(df: DataFrame, column: str = "revenue", accuracy: int = 10_000) -> DataFrame:
    """One row: exact n, sketch quartiles (rank error at most n / accuracy) and the fence they imply."""
    q = approx_quantiles(df, column, [0.25, 0.75], accuracy)
    return q.select(
        F.col("n"),
        F.col("q0").alias("q1"),
        F.col("q1").alias("q3"),
        (F.col("q1") + F.lit(IQR_FACTOR) * (F.col("q1") - F.col("q0"))).alias("upper_fence"),
    )
