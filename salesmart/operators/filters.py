"""Dashboard filter state, preset windows and the previous comparison window."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Preset look-backs: calendar months (server dashboard) and days (browser dashboard).
PRESET_MONTHS = {"month": 1, "quarter": 3, "default": 6}
PRESET_DAYS = {"month": 30, "quarter": 90, "default": 183}
PRESETS = ("month", "quarter", "default", "year")
MODES = ("months", "days")


def date_literal(d: dt.date) -> Column:
    """A date literal; written out as text, because early years do not survive as Python dates."""
    return F.lit(d.isoformat()).cast("date")


@dataclass(frozen=True)
class FilterState:
    """One dashboard query: inclusive date window, member selections, outlier switch, trend grain.

    An empty selection means every member.
    """

    start: dt.date
    end: dt.date
    regions: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    keep_outliers: bool = True
    grain: str = "month"

    def members(self) -> Column:
        """The selection and outlier part of the predicate (no dates)."""
        cond = F.lit(True)
        if self.regions:
            cond = cond & F.col("region").isin(list(self.regions))
        if self.categories:
            cond = cond & F.col("category").isin(list(self.categories))
        if not self.keep_outliers:
            cond = cond & (F.col("is_outlier") == 0)
        return cond

    def window(self, date: str = "order_date") -> Column:
        return F.col(date).between(date_literal(self.start), date_literal(self.end))

    def predicate(self, date: str = "order_date") -> Column:
        """Rows inside the window and the selections; a null date never passes."""
        return self.window(date) & self.members()

    def previous(self) -> FilterState:
        """The window of equal length in days ending the day before ``start``, same selections."""
        n = (self.end - self.start).days + 1
        return replace(self, start=self.start - dt.timedelta(days=n), end=self.start - dt.timedelta(days=1))


def date_window(fact: DataFrame, start: dt.date, end: dt.date, date: str = "order_date") -> Column:
    """Predicate of an inclusive date window.

    When the fact carries its ``month`` partition column the matching month
    range is added, so a fact stored partitioned by month reads only those
    folders (Spark does not derive it from the date predicate).
    """
    pred = F.col(date).between(date_literal(start), date_literal(end))
    if "month" in fact.columns:
        pred = pred & F.col("month").between(start.isoformat()[:7], end.isoformat()[:7])
    return pred


def apply_filter(fact: DataFrame, state: FilterState) -> DataFrame:
    """Rows of the clean fact that the filter state keeps (a null date never passes)."""
    return fact.where(date_window(fact, state.start, state.end) & state.members())


def period_presets(fact: DataFrame, date: str = "order_date") -> DataFrame:
    """Preset windows ending on the last date L: by calendar months and by days; 'year' starts at F."""
    b = fact.agg(F.min(date).alias("F"), F.max(date).alias("L"))
    rows = []
    for preset in PRESETS:
        for mode in MODES:
            if preset == "year":
                start = F.col("F")
            elif mode == "months":
                start = F.add_months(F.col("L"), -PRESET_MONTHS[preset])
            else:
                start = F.date_sub(F.col("L"), PRESET_DAYS[preset])
            rows.append(F.struct(F.lit(preset).alias("preset"), F.lit(mode).alias("mode"),
                                 start.alias("start_date"), F.col("L").alias("end_date")))
    return b.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def preset_state(fact: DataFrame, preset: str = "default", mode: str = "months", **selections) -> FilterState:
    """A filter state for one preset window (reads one bounded row of presets)."""
    row = period_presets(fact).where((F.col("preset") == preset) & (F.col("mode") == mode)).first()
    if row is None or row["end_date"] is None:
        raise ValueError("the fact has no dated rows")
    return FilterState(start=row["start_date"], end=row["end_date"], **selections)


def date_range_state(fact: DataFrame, date: str = "order_date", **selections) -> FilterState:
    """A filter state covering the fact's whole date range."""
    row = fact.agg(F.min(date).alias("lo"), F.max(date).alias("hi")).first()
    if row["lo"] is None:
        raise ValueError("the fact has no dated rows")
    return FilterState(start=row["lo"], end=row["hi"], **selections)
