"""Trend and yearly season of monthly revenue by local regression with outlier weights.

Trend and season are fitted in turn: the season of each calendar month is a smooth of that month's
values over the years, the trend a local regression of what the season leaves. Months far from
both lose their weight, and the fit is repeated, so single large deals bend neither. The first
weights come from medians, which a few large deals in one calendar month do not move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR = 12
SERIES = "month date, revenue double, trend double, seasonal double, resid double, weight double"


def local_regression(values: np.ndarray, weights: np.ndarray, span: float, degree: int = 1) -> np.ndarray:
    """At every place, the value of a line (or mean, for degree 0) fitted to the places within ``span``, near ones counting most."""
    places = np.arange(len(values), dtype=float)
    away = places[None] - places[:, None]
    near = np.clip(1 - np.abs(away / (span + 1)) ** 3, 0, None) ** 3 * np.maximum(weights, 1e-6)
    total = near.sum(axis=1)
    mean, centre = near @ values / total, (near * away).sum(axis=1) / total
    if not degree:
        return mean
    spread = (near * (away - centre[:, None]) ** 2).sum(axis=1)
    slope = (near * (away - centre[:, None])) @ values / np.where(spread > 1e-9, spread, np.inf)
    return mean - slope * centre


def _weights(rest: np.ndarray) -> np.ndarray:
    """1 for months that the fit explains, falling to 0 at six times the median distance."""
    limit = 6 * np.median(np.abs(rest))
    return np.clip(1 - (rest / limit) ** 2, 0, None) ** 2 if limit > 0 else (rest == 0).astype(float)


def decompose(values: np.ndarray, rounds: int = 10) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trend, season and weight (0 to 1) of each month of an evenly spaced series of two years or more."""
    season = np.zeros(len(values))
    rest = values - pd.Series(values).rolling(2 * YEAR + 1, center=True, min_periods=YEAR).median().to_numpy()
    weights = _weights(rest - np.array([np.median(rest[i % YEAR::YEAR]) for i in range(len(values))]))
    for _ in range(rounds):
        for _ in range(3):
            trend = local_regression(values - season, weights, YEAR)
            rest = values - trend
            for k in range(YEAR):
                season[k::YEAR] = local_regression(rest[k::YEAR], weights[k::YEAR], 4, degree=0)
            # A level that a whole year shares belongs to the trend.
            edges = np.pad(season, YEAR // 2, mode="wrap" if len(season) % YEAR == 0 else "reflect")
            level = np.convolve(edges, np.r_[0.5, np.ones(YEAR - 1), 0.5] / YEAR, mode="valid")
            season = season - level
        weights = _weights(values - trend - season)
    return trend, season, weights


def robust_seasonality(fact: DataFrame, *members: str) -> DataFrame:
    """Per combination of ``members`` and month: revenue, trend, seasonal, resid and weight.

    Each series runs from its first to its last month, months without sales counting as zero; it has
    one row per month, so one task can hold it. ``weight`` near 0 marks months that were left out of
    the fit. With less than two years of months only the revenue is given.
    """
    sums = fact.where("order_date is not null").groupBy(*members, F.trunc("order_date", "month").alias("month")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"))

    def fit(series: pd.DataFrame) -> pd.DataFrame:
        revenue = series.set_index(pd.to_datetime(series["month"]))["revenue"].sort_index().asfreq("MS", fill_value=0.0)
        out = pd.DataFrame({"month": revenue.index.date, "revenue": revenue.to_numpy()})
        for member in members:
            out[member] = series[member].iloc[0]
        parts = decompose(out["revenue"].to_numpy()) if len(out) >= 2 * YEAR else [np.full(len(out), None, dtype=float)] * 3
        out["trend"], out["seasonal"], out["weight"] = parts
        out["resid"] = out["revenue"] - out["trend"] - out["seasonal"]
        return out

    keys = ", ".join(f"`{m}` string" for m in members)
    return sums.groupBy(*members).applyInPandas(fit, f"{keys}, {SERIES}")
