"""Rounding and order-independent means.

Money columns arrive as doubles.  Summing doubles gives results that depend
on the order rows meet in a shuffle, so means and revenues here sum a
decimal image of each value (exact), convert the total once, and divide
once.  The answer is then the same on any number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrollkit.functions._cols import as_col

# Decimal places kept when summing money exactly; totals may have up to 23 digits before them.
MONEY_SCALE = 15


def round_half_up(col: Column | str, places: int) -> Column:
    """Round half away from zero on the value's shortest decimal form."""
    return F.round(as_col(col), places)


def exact_sum(col: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Sum of the non-NULL values as a double, added exactly at ``scale`` decimal places.

    A group with a value or total too large for that is added as doubles.  NULL
    when there is no value.
    """
    c = as_col(col)
    exact = c.try_cast(f"decimal(38,{scale})")
    total = F.when(F.count(exact) == F.count(c), F.try_sum(exact).cast("double"))
    return F.coalesce(total, F.sum(c.cast("double")))


def exact_mean(col: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Mean of the non-NULL values: the exact total divided by the count; NULL when there is none."""
    c = as_col(col)
    return F.try_divide(exact_sum(c, scale), F.count(c))


def half_up_mean(col: Column | str, places: int = 2, precision: int = 10) -> Column:
    """Exact mean rounded half up to ``places`` decimals, as DECIMAL(precision, places).

    Only the mean is rounded, never a value.  With ``t`` the total in units of
    10^-MONEY_SCALE, ``d`` such units in one of 10^-places, and ``n`` the count,
    ``sign(t) * ((2|t| + nd) div 2nd)`` is the half-up mean in units of 10^-places.
    It is computed with exact decimal integers, so no intermediate rounding can
    push a value across a half.  NULL when there is no value, or when the mean
    does not fit the requested precision.
    """
    c = as_col(col)
    exact = c.try_cast(f"decimal(38,{MONEY_SCALE})")
    total = F.try_multiply(F.try_sum(exact), F.lit(10**MONEY_SCALE)).try_cast("decimal(38,0)")
    weight = F.count(c).cast("decimal(20,0)") * F.lit(10 ** (MONEY_SCALE - places))
    magnitude = F.abs(total) * F.lit(2) + weight
    twice = weight * F.lit(2)
    quotient = F.try_divide(magnitude - F.try_mod(magnitude, twice), twice).try_cast("decimal(38,0)")
    units = F.when(total < 0, -quotient).otherwise(quotient)
    kind = f"decimal({precision},{places})"
    mean = F.try_divide(units, F.lit(10**places)).try_cast(kind)
    too_large = total.isNull() | (F.count(exact) < F.count(c))
    return F.when(F.count(c) > 0, F.when(too_large, F.round(F.avg(c.cast("double")), places).try_cast(kind)).otherwise(mean))
