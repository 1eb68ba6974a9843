"""Label columns for trend, momentum, volatility and signal decisions.

Inputs are exact quantities (cents, cent sums, counts and decimal price
changes), so no label depends on floating-point rounding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trend_direction(close_c: Column, sum20_c: Column, cnt20: Column) -> Column:
    """``UPTREND`` if close > sma_20, ``DOWNTREND`` if below, else ``SIDEWAYS`` (also NULL)."""
    lhs = close_c * cnt20
    return (F.when(lhs > sum20_c, F.lit("UPTREND"))
            .when(lhs < sum20_c, F.lit("DOWNTREND"))
            .otherwise(F.lit("SIDEWAYS")))


def momentum_classification(d1: Column, d5: Column) -> Column:
    """From the 1- and 5-bar price changes: STRONG/WEAK UP/DOWN or NEUTRAL."""
    return (F.when((d1 > 0) & (d5 > 0), F.lit("STRONG_UP"))
            .when((d1 > 0) & (d5 <= 0), F.lit("WEAK_UP"))
            .when((d1 < 0) & (d5 < 0), F.lit("STRONG_DOWN"))
            .when((d1 < 0) & (d5 >= 0), F.lit("WEAK_DOWN"))
            .otherwise(F.lit("NEUTRAL")))


def volatility_classification(range_c: Column, rsum20_c: Column, rcnt20: Column) -> Column:
    """Range above 1.5x its 20-bar mean is HIGH, below 0.5x is LOW, else NORMAL."""
    lhs = range_c * rcnt20 * 2
    return (F.when(lhs > rsum20_c * 3, F.lit("HIGH_VOLATILITY"))
            .when(lhs < rsum20_c, F.lit("LOW_VOLATILITY"))
            .otherwise(F.lit("NORMAL_VOLATILITY")))


def vote_count(labels: list[Column], word: str) -> Column:
    """How many of ``labels`` contain ``word``; NULL labels count as neither."""
    total = F.lit(0)
    for lab in labels:
        total = total + F.when(lab.contains(word), F.lit(1)).otherwise(F.lit(0))
    return total.cast("int")


def decision(bull: Column, bear: Column) -> Column:
    """Five-level decision from vote counts; conflicting or no votes are ``HOLD``."""
    return (F.when((bear == 0) & (bull >= 2), F.lit("STRONG_BUY"))
            .when((bear == 0) & (bull == 1), F.lit("BUY"))
            .when((bull == 0) & (bear >= 2), F.lit("STRONG_SELL"))
            .when((bull == 0) & (bear == 1), F.lit("SELL"))
            .otherwise(F.lit("HOLD")))
