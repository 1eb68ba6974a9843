"""Exact price arithmetic.

Labels and signals compare prices with moving averages using strict
inequalities, so averages are never rounded before a comparison.  Prices are
carried as integer cents; a mean is the exact cent sum divided once, and a
comparison against a mean is done by cross-multiplying with the frame count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(price: Column) -> Column:
    """A two-decimal price as an exact integer number of cents (bigint)."""
    return (price * F.lit(100)).cast("bigint")


def mean_of_cents(cent_sum: Column, count: Column) -> Column:
    """Correctly rounded double of ``cent_sum / (100 * count)``; NULL when ``count`` is 0."""
    return F.when(count > 0, cent_sum.cast("double") / (count.cast("double") * F.lit(100.0)))


def mean_of_units(total: Column, count: Column) -> Column:
    """Correctly rounded double of ``total / count``; NULL when ``count`` is 0."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def ratio_above(num: Column, den: Column, p: int, q: int) -> Column:
    """Exactly decide ``num / den > p / q`` for integers, without dividing (``q > 0``)."""
    return ((den > 0) & (num * q > den * p)) | ((den < 0) & (num * q < den * p))


def ratio_below(num: Column, den: Column, p: int, q: int) -> Column:
    """Exactly decide ``num / den < p / q`` for integers, without dividing (``q > 0``)."""
    return ((den > 0) & (num * q < den * p)) | ((den < 0) & (num * q > den * p))


def close_position(high_c: Column, low_c: Column, close_c: Column) -> Column:
    """Position of the close in the bar, ``(close - low) / (high - low)``; 0.5 for a flat bar.

    Not clamped, so bars with high below low give values outside 0..1.
    """
    span = high_c - low_c
    return F.when(span == 0, F.lit(0.5)).otherwise(
        (close_c - low_c).cast("double") / span.cast("double"))


def invalid_ohlc(open_p: Column, high_p: Column, low_p: Column, close_p: Column) -> Column:
    """True when a price is missing or high/low do not bound the other prices.

    Zero and negative prices are valid (calendar spreads trade there).
    """
    missing = open_p.isNull() | high_p.isNull() | low_p.isNull() | close_p.isNull()
    return missing | (high_p < F.greatest(open_p, close_p, low_p)) | (
        low_p > F.least(open_p, close_p, high_p))


def exact_sample_stddev(n: Column, s1: Column, s2: Column, unit: float = 100.0) -> Column:
    """Sample standard deviation from exact sums of integer values and their squares.

    ``n`` is the count, ``s1`` the exact sum and ``s2`` the exact sum of squares
    (decimal with scale 0).  The numerator ``n*s2 - s1^2`` cancels exactly, so
    the result does not depend on row order or partitioning.  ``unit`` converts
    back from cents.  NULL below two values.
    """
    num = (n.cast("decimal(38,0)") * s2 - s1.cast("decimal(38,0)") * s1.cast("decimal(38,0)"))
    var = num.cast("double") / (n.cast("double") * (n - 1).cast("double"))
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))) / F.lit(unit))
