"""Display labels for result tables: scaled money, grouped integers, KPI delta arrows.

Numbers are formatted with ``format_number`` patterns, which round the
double's exact binary value half-to-even.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart import labels


def _fmt(x: Column, pattern: str) -> Column:
    return F.call_function("format_number", x, F.lit(pattern))


def money_label(amount: Column) -> Column:
    """Scaled money text: '1.23 млрд ₽', '4.56 млн ₽', '789 тыс ₽', '1,234 ₽'.

    The unit is chosen before rounding, so 999999 shows as '1000 тыс ₽';
    negative amounts stay unscaled.
    """
    x = amount.cast("double")
    return (
        F.when(x >= 1e9, F.concat(_fmt(x / 1e9, "0.00"), F.lit(labels.MONEY_BILLIONS)))
        .when(x >= 1e6, F.concat(_fmt(x / 1e6, "0.00"), F.lit(labels.MONEY_MILLIONS)))
        .when(x >= 1e3, F.concat(_fmt(x / 1e3, "0"), F.lit(labels.MONEY_THOUSANDS)))
        .otherwise(F.concat(F.format_number(x, 0), F.lit(labels.MONEY_UNITS)))
    )


def grouped_integer(amount: Column) -> Column:
    """Whole-number text with thousands separated by spaces: '12 345 678'."""
    return F.translate(F.format_number(amount.cast("double"), 0), ",", " ")


def delta_label(delta: Column) -> Column:
    """KPI card delta: '▲ +12.3% к пред. периоду', '▼ -4.0% к пред. периоду', or '—' without a delta."""
    d = delta.cast("double")
    arrow = F.when(d >= 0, F.lit(labels.ARROW_UP)).otherwise(F.lit(labels.ARROW_DOWN))
    return F.when(d.isNull(), F.lit(labels.NO_DELTA)).otherwise(
        F.concat(arrow, F.lit(" "), _fmt(d, "+0.0;-0.0"), F.lit(labels.DELTA_SUFFIX))
    )
