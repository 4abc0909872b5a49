"""Numeric helpers shared by the curve and screen calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import nullifzero, rint, try_divide, zeroifnull

CRORE = 1e7


def round_scaled(value: Column, decimals: int) -> Column:
    """Scale by a power of ten, round half to even and scale back, all in double precision.

    This matches pandas and NumPy. Spark's ``round`` and ``bround`` work on decimal digits and
    give different results (1.015 becomes 1.02, not 1.01), which would change the screen's rankings.
    Adding zero normalizes -0.0 to 0.0.
    """
    scale = float(10**decimals)
    return rint(value * scale) / scale + 0.0


def zero_to_null(value: Column) -> Column:
    """Replace 0 with null, since the exchange reports missing prices as 0."""
    return nullifzero(value)


def percent_of(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``; null if ``denominator`` is zero."""
    return try_divide(numerator, denominator) * 100


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``value``, rounded to two decimals; null if ``base`` is zero."""
    return round_scaled(percent_of(value - base, base), 2)


def turnover_crores(turnover: Column) -> Column:
    """Convert turnover to crores, rounded to two decimals."""
    return round_scaled(turnover / CRORE, 2)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zeroifnull(F.sum(value))
