"""Money arithmetic that stays exact.

Amounts arrive as doubles. Rounding to cents is half away from zero on the
number's shortest decimal text; Spark's double-to-decimal cast does exactly
that (it goes through the shortest text and rounds HALF_UP), so every amount is
turned into ``decimal(18,2)`` once, and sums, means and conversions are done in
decimal or in integer units from there on. Nothing here leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_TYPE = "decimal(18,2)"
SUM_TYPE = "decimal(28,2)"
PERCENT_TYPE = "decimal(5,2)"
WHOLE_TYPE = "decimal(38,0)"
# Rates are held with up to 15 decimals: a decimal(17,2) amount times a
# decimal(20,15) rate fits decimal(38,17), so the product is exact. An amount of
# more than 17 digits has no exact cents as a double.
RATE_TYPE = "decimal(20,15)"
FACTOR_TYPE = "decimal(17,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(col: Column | str) -> Column:
    """Round a double to cents, half away from zero, as ``decimal(18,2)``."""
    return _col(col).cast(CENTS_TYPE)


def cents_text(col: Column | str) -> Column:
    """A double rounded to cents and written with exactly two decimals ('90.00')."""
    return _col(col).cast("decimal(38,2)").cast("string")


def rate_decimal(col: Column | str) -> Column:
    """A double rate as the decimal of its shortest text."""
    return _col(col).cast(RATE_TYPE)


def convert(amount_cents: Column, rate: Column) -> Column:
    """Exact product of a cents amount and a rate, rounded half away to cents."""
    return (amount_cents.cast(FACTOR_TYPE) * rate.cast(RATE_TYPE)).cast(CENTS_TYPE)


def half_away_div(numerator: Column, denominator: Column) -> Column:
    """Integer ``numerator / denominator`` rounded half away from zero (a long).

    Both sides are integral and the denominator is positive. Pure integer
    arithmetic, so no intermediate rounding can move a tie.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    two_d = d * F.lit(2)
    up = F.call_function("div", n * F.lit(2) + d, two_d)
    down = -F.call_function("div", n * F.lit(-2) + d, two_d)
    return F.when(n >= 0, up).otherwise(down)


def unscaled(amount: Column, scale: int) -> Column:
    """A decimal with ``scale`` places as its integer count of units (a long)."""
    return (amount * F.lit(10**scale)).cast("long")


def mean_cents(sum_cents: Column, count: Column) -> Column:
    """Exact mean of cents amounts given their decimal sum and count, rounded to cents."""
    units = half_away_div(unscaled(sum_cents, 2), count)
    return (units.cast("decimal(38,0)") / F.lit(100)).cast(CENTS_TYPE)


def mean_whole_via_hundredths(total: Column, count: Column) -> Column:
    """Mean of integers rounded half away to 2 decimals, then again to a whole number.

    Rounding twice is deliberate: a mean of 12.495 becomes 12.50 and then 13.
    """
    hundredths = half_away_div(total * F.lit(100), count)
    return half_away_div(hundredths, F.lit(100)).cast(WHOLE_TYPE)
