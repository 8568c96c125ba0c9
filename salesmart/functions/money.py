"""Money arithmetic: exact decimals, half-to-even rounding, safe ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import MONEY


def line_amount(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """quantity x unit_price x (1 - discount), exact, rounded half-to-even to 2 places."""
    exact = quantity.cast("decimal(10,0)") * unit_price * (F.lit(1).cast("decimal(1,0)") - discount)
    return F.bround(exact, 2).cast(MONEY)


def imputed_revenue(revenue: Column, quantity: Column, unit_price: Column, discount: Column) -> Column:
    """Stored revenue, or the line amount where it is missing (null if a factor is missing)."""
    return F.coalesce(revenue, line_amount(quantity, unit_price, discount))


def repaired_quantity(quantity: Column) -> Column:
    """Zero or negative quantities become 1; null stays null."""
    return F.when(quantity <= 0, F.lit(1)).otherwise(quantity)


def margin(revenue: Column, cost: Column) -> Column:
    """revenue - cost, exact to 2 places."""
    return (revenue - cost).cast(MONEY)


def margin_pct(revenue: Column, cost: Column) -> Column:
    """Margin as a percentage of revenue, half-to-even to 2 places; null for zero or null revenue."""
    m = revenue - cost
    return F.bround(F.try_divide(m * 100, revenue), 2).cast("double")


def delta_pct(current: Column, previous: Column) -> Column:
    """(current - previous) / previous x 100 as double; null when previous is 0 or null.

    The divisor keeps its sign, so 50 after -100 is -150.
    """
    c = current.cast("double")
    p = previous.cast("double")
    return F.when(p != 0, (c - p) / p * 100)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def share_of_amount(amount: Column, part: Column, whole: Column) -> Column:
    """amount x part / whole for whole numbers ``part`` and ``whole`` > 0, exact, rounded half-to-even to 2 places.

    A plain decimal division would round twice, so cents are divided with their remainder.
    """
    cents = (amount * 100).cast("decimal(20,0)") * part.cast("decimal(17,0)")
    divisor = F.when(whole > 0, whole).cast("decimal(17,0)")
    left = F.pmod(cents, divisor)
    down = ((cents - left) / divisor).cast("decimal(36,0)")
    up = (left * 2 > divisor) | ((left * 2 == divisor) & (F.pmod(down, F.lit(2)) == 1))
    return ((down + up.cast("int")) / 100).cast("decimal(38,2)")
