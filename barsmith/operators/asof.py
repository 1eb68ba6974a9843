"""As-of joins: the last value known at a given time, and what is built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.indicators import SERIES_ORDER
from barsmith.operators.joins import bounded_broadcast


def last_known(known: DataFrame, asked: DataFrame, keys: list[str], time: str, value: str) -> DataFrame:
    """``asked`` with the ``value`` that ``known`` has for the same keys at the latest time up to ``time``.

    ``known`` has one row per keys and time at most, and no null values.  Both sides are
    sorted together once, so choose keys with a bounded number of times, such as a
    contract and its day, and ask for each time once.
    """
    if value in asked.columns:
        raise ValueError(f"both sides have a column {value!r}")
    so_far = Window.partitionBy(*keys).orderBy(time, "_asked").rowsBetween(Window.unboundedPreceding, 0)
    both = (known.select(*keys, time, value, F.lit(False).alias("_asked"))
            .unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True))
    return both.withColumn(value, F.last(value, True).over(so_far)).where("_asked").select(*asked.columns, value)


def spread_fair_value(bars: DataFrame) -> DataFrame:
    """Each bar of a calendar spread with the price difference of its two contracts at that moment.

    A spread's symbol is that of the near and of the far contract with a dash between.
    A contract's price is its last close of the same date up to the bar's time, null if it
    has none; of several bars at one time, the last in series order counts.

    Bars of equal time are reduced to one price first, and each time is asked for once,
    so repeated bars do not make a contract's day any longer.
    """
    timed = bars.where(F.col("event_timestamp").isNotNull() & F.col("raw_symbol").isNotNull())
    legs = F.split("raw_symbol", "-")
    spreads = (timed.where(F.col("raw_symbol").rlike(r"\A[^-]+-[^-]+\z"))
               .select("event_timestamp", "trade_date", "raw_symbol", "instrument_id", "close_price",
                       legs[0].alias("near"), legs[1].alias("far")))
    asked = spreads.select(F.explode(F.array("near", "far")).alias("leg"), "trade_date", "event_timestamp").distinct()
    wanted = bounded_broadcast(asked.select(F.col("leg").alias("raw_symbol")).distinct())
    order = [c for c in SERIES_ORDER if c != "event_timestamp"]
    known = (timed.where(F.col("close_price").isNotNull()).join(wanted, "raw_symbol", "left_semi")
             .groupBy(F.col("raw_symbol").alias("leg"), "trade_date", "event_timestamp")
             .agg(F.max(F.struct(*order))["close_price"].alias("price")))
    prices = last_known(known, asked, ["leg", "trade_date"], "event_timestamp", "price").drop("trade_date").checkpoint()
    for side in ("near", "far"):
        spreads = spreads.join(prices.select(F.col("leg").alias(side), "event_timestamp", F.col("price").alias(f"{side}_price")),
                               [side, "event_timestamp"], "left")
    fair = F.col("near_price") - F.col("far_price")
    return spreads.select("event_timestamp", "raw_symbol", "instrument_id", "close_price", "near_price", "far_price",
                          fair.alias("fair_price"), (F.col("close_price") - fair).alias("deviation"))
