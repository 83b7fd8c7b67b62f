"""Money arithmetic in exact decimals.

Amounts are kept as DECIMAL so sums are exact and rounding is half-up, as a
ledger expects.  The currency rate is a Decimal literal: a Python float would
turn the product into a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(38,2)"
# Rupees to US dollars, the conversion rate used by the order-feed jobs
INR_TO_USD = Decimal("0.012")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity="quantity", unit_price="unit_price") -> Column:
    """quantity * unit_price, exact; NULL when either side is NULL."""
    return _col(quantity) * _col(unit_price)


def total(c) -> Column:
    """Exact sum of a decimal expression as DECIMAL(38,2); NULL if all NULL."""
    return F.sum(_col(c)).cast(TOTAL)


def nan_to_null(c) -> Column:
    """A double with NaN treated as missing (NaN compares greater than any number in Spark)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_usd(amount, rate: Decimal = INR_TO_USD) -> Column:
    """amount * rate rounded half-up to 2 places, computed in decimal."""
    return F.round(_col(amount).cast(MONEY) * F.lit(Decimal(rate)), 2).cast(MONEY)


def percent(numerator, denominator, places: int | None = 2) -> Column:
    """100 * numerator / denominator as DOUBLE, half-up rounded in decimal.

    NULL when the denominator is 0 or NULL.  The rounding is done once, on whole
    cents: with ``n`` and ``d`` the sizes of both sides, the percentage in its last
    place is the whole part of ``(2 * scale * n + d) / (2 * d)``.
    """
    num, den = _col(numerator).cast("decimal(20,2)"), F.nullif(_col(denominator).cast("decimal(20,2)"), F.lit(0))
    if places is None:
        return F.try_divide(num * F.lit(100), den).cast("double")
    cents = [F.abs(side * F.lit(100)).cast("decimal(20,0)") for side in (num, den)]
    top = (cents[0] * F.lit(2 * 10 ** (places + 2)) + cents[1]).cast("decimal(38,0)")
    bottom = (cents[1] * F.lit(2)).cast("decimal(38,0)")
    whole = F.try_divide(top - top % bottom, bottom).cast("decimal(28,0)")
    return (whole.cast("double") / F.lit(float(10 ** places))) * F.when((num < 0) != (den < 0), -1.0).otherwise(1.0)
