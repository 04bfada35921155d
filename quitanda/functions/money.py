"""Exact decimal arithmetic for money and percentages.

Spark keeps only six fractional digits when it divides decimals, and
``round(avg(x), 2)`` rounds twice, so a true x.xx4999 can become x.xx+1.
These helpers round a quotient to cents half away from zero with integer
arithmetic on unscaled values, which is exact for any size of sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"
_WIDE_INT = "decimal(38,0)"


def _unscaled(value: Column, digits: int = 2) -> Column:
    # Every input has at most ``digits`` fractional digits, so the product is whole.
    return (value * F.lit(10 ** digits)).cast(_WIDE_INT)


def round_ratio(numerator: Column, denominator: Column, factor: int = 1, digits: int = 2) -> Column:
    """round(factor * numerator / denominator, 2), half away from zero.

    Inputs are integers or decimals with at most ``digits`` fractional
    digits. NULL when either side is NULL or the denominator is 0.
    """
    n = _unscaled(numerator, digits)
    d = _unscaled(denominator, digits)
    hundredths = F.call_function(
        "div", F.abs(n) * F.lit(200 * factor) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -hundredths).otherwise(hundredths)
    return F.when(d != 0, (signed.cast(_WIDE_INT) / F.lit(100)).cast(MONEY))


def percent(part: Column, whole: Column) -> Column:
    """round(100 * part / whole, 2), half away from zero; NULL when whole is 0."""
    return round_ratio(part, whole, factor=100)


def money(value: Column) -> Column:
    """Cast a sum of money to the library's single money type."""
    return value.cast(MONEY)


def line_value(qty: Column, unit_price: Column) -> Column:
    """Units times unit price; NULL when either is NULL."""
    return qty.cast("decimal(12,0)") * unit_price
