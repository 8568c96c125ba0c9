"""Date parsing and calendar arithmetic as native column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.text import collapse_ws, strip_ws

# English month abbreviations accepted in "04 Dec 2025" dates, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_ISO = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_DOTTED = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"
_SLASHED = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_NAMED = r"(?U)^[0-9]{1,2}[\s\x{1C}-\x{1F}]+[A-Za-z]{3}[\s\x{1C}-\x{1F}]+[0-9]{4}$"


def _ymd(y: Column, m: Column, d: Column) -> Column:
    """Build a date from validated digit parts; impossible dates (31.02, year 0) give null."""
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(y != "0000", text.try_cast("date"))


def _parts(s: Column, sep: str) -> tuple[Column, Column, Column]:
    """The three ``sep``-separated parts of a text already known to have exactly three."""
    return (F.substring_index(s, sep, 1), F.substring_index(F.substring_index(s, sep, 2), sep, -1),
            F.substring_index(s, sep, -1))


def parse_order_date(col: Column | str) -> Column:
    """Parse a sale date typed in one of four renderings, chosen by separator.

    After stripping outer white space: text with a ``-`` whose first part has
    four characters is year-month-day; else text with ``.`` is day.month.year;
    else text with ``/`` is day/month/year (always day first); else it is
    ``day Mon year`` with an English month abbreviation in any case. Day and
    month take one or two digits, the year exactly four, and the whole text
    must match a real calendar date. Only the chosen rule is tried; anything
    else (a time part, a two-digit year, a full month name, ``n/a``, empty
    text, null) gives null.

    Each rule costs one anchored pattern test; the parts are then cut out
    with ``substring_index`` and the date is built by a plain cast.
    """
    s = strip_ws(col)
    iy, im, id_ = _parts(s, "-")
    dd, dm, dy = _parts(s, ".")
    sd, sm, sy = _parts(s, "/")
    spaced = collapse_ws(s)
    nd, nm, ny = _parts(spaced, " ")
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(nm))
    return (
        F.when(s.contains("-") & (F.length(F.substring_index(s, "-", 1)) == 4),
               F.when(s.rlike(_ISO), _ymd(iy, im, id_)))
        .when(s.contains("."), F.when(s.rlike(_DOTTED), _ymd(dy, dm, dd)))
        .when(s.contains("/"), F.when(s.rlike(_SLASHED), _ymd(sy, sm, sd)))
        .otherwise(F.when(s.rlike(_NAMED) & (month_no > 0), _ymd(ny, month_no.cast("string"), nd)))
    )


def calendar_columns(d: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date: year, 'YYYY-MM', 'YYYYQn', ISO week number, weekday name.

    The week is the ISO-8601 week number without padding, deliberately not
    paired with the ISO year (2025-12-29 is year 2025, week '1').
    """
    c = F.col(d) if isinstance(d, str) else d
    return {
        "year": F.year(c),
        "month": F.date_format(c, "yyyy-MM"),
        "quarter": F.concat(F.year(c).cast("string"), F.lit("Q"), F.quarter(c).cast("string")),
        "week": F.weekofyear(c).cast("string"),
        "dow": F.date_format(c, "EEEE"),
    }


GRAINS = ("day", "week", "month")


def period_start(d: Column, grain: str) -> Column:
    """First day of the day, Monday-to-Sunday week or month holding ``d``."""
    if grain == "day":
        return d
    if grain == "week":
        return F.date_trunc("week", d).cast("date")
    if grain == "month":
        return F.trunc(d, "month")
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def period_end(d: Column, grain: str) -> Column:
    """Last day of the day, Monday-to-Sunday week (its Sunday) or month holding ``d``."""
    if grain == "day":
        return d
    if grain == "week":
        return F.date_add(F.date_trunc("week", d).cast("date"), 6)
    if grain == "month":
        return F.last_day(d)
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def period_ends(lo: Column, hi: Column, grain: str) -> Column:
    """The last days of every period from the one holding ``lo`` to the one holding ``hi``, as an array."""
    if grain == "month":
        firsts = F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("interval 1 month"))
        return F.transform(firsts, F.last_day)
    step = F.expr("interval 7 days" if grain == "week" else "interval 1 day")
    return F.sequence(period_end(lo, grain), period_end(hi, grain), step)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))
