"""Exponential moving averages and the relative strength index of each series.

Both depend on every earlier bar, so no fixed look-back is enough.  One step takes an
average from ``e`` to ``(1 - rate) * e + rate * value``, and so do any number of steps
one after the other: a factor for the average before them, and a number to add.  Each
block of a series gives its factor and number, these are combined across the blocks,
and every block then starts from the average that the blocks before it lead to.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.indicators import ordered_series
from barsmith.operators.joins import bounded_broadcast
from barsmith.operators.series import BLOCK_ROWS
from barsmith.session import ship_package

#: What is averaged, and how far an average moves towards a new value.
AVERAGES = {
    "ema_10": ("close", 2 / 11), "ema_20": ("close", 2 / 21), "ema_50": ("close", 2 / 51),
    "gain": ("gain", 1 / 14), "loss": ("loss", 1 / 14),
}
RESULT = "event_timestamp timestamp_ntz, raw_symbol string, instrument_id bigint, close_price decimal(10,2), " \
         "ema_10 double, ema_20 double, ema_50 double, rsi_14 double"


def _with_changes(rows: DataFrame) -> DataFrame:
    """Add ``close``, ``gain`` and ``loss``, and how many closes and changes the series had before the block.

    The last close before a row may lie any number of blocks back, so each block is
    told the last one of those before it (one row per block).
    """
    closed = F.when(F.col("close").isNotNull(), F.col("_seq"))
    earlier = Window.partitionBy("series").orderBy("of_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(F.col("raw_symbol").alias("series"), F.col("_block").alias("of_block"))
              .agg(F.max_by("close", closed).alias("last"), F.count("close").alias("n"))
              .select("series", "of_block", F.last("last", True).over(earlier).alias("last_before"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("closes_before")))
    told = rows.join(bounded_broadcast(before), rows["raw_symbol"].eqNullSafe(F.col("series")) & (F.col("_block") == F.col("of_block")))
    so_far = Window.partitionBy("raw_symbol", "_block").orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("close") - F.coalesce(F.last("close", True).over(so_far), F.col("last_before"))
    return (told.withColumn("change", change)
            .withColumn("gain", F.greatest(F.col("change"), F.when(F.col("change").isNotNull(), 0.0)))
            .withColumn("loss", F.greatest(-F.col("change"), F.when(F.col("change").isNotNull(), 0.0)))
            .drop("series", "of_block", "last_before", "change"))


def _started(values: str) -> Column:
    """Whether the series had a value before the block; the first change needs two closes."""
    return F.col("closes_before") > (0 if values == "close" else 1)


def _carried(rows: DataFrame) -> DataFrame:
    """``series, of_block`` and each average as the block finds it; null if it has not started."""
    block = Window.partitionBy("raw_symbol", "_block")
    so_far = block.orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    counted = rows.select("*", *(f(F.count(c).over(w), n) for c in ("close", "gain") for f, w, n in (
        (Column.alias, so_far, f"{c}_place"), (Column.alias, block, f"{c}_count"))))
    sums = []
    for name, (values, rate) in AVERAGES.items():
        counter = "close" if values == "close" else "gain"
        place, count = F.col(f"{counter}_place"), F.col(f"{counter}_count")
        share = F.when((place == 1) & ~_started(values), 1.0).otherwise(rate)  # an average starts at its first value
        sums += [F.coalesce(F.sum(F.col(values) * share * F.pow(F.lit(1 - rate), count - place)), F.lit(0.0)).alias(f"{name}_add"),
                 F.max(F.pow(F.lit(1 - rate), count)).alias(f"{name}_factor")]
    steps = (counted.groupBy(F.col("raw_symbol").alias("series"), F.col("_block").alias("of_block"), "closes_before")
             .agg(*sums).checkpoint())
    by_block = Window.partitionBy("series").orderBy("of_block")
    most, reach = (steps.agg(F.max("of_block")).first()[0] or 0) + 1, 1
    while reach < most:  # each round combines twice as many blocks
        further = []
        for name in AVERAGES:
            add, factor = F.col(f"{name}_add"), F.col(f"{name}_factor")
            further += [(F.coalesce(F.lag(add, reach).over(by_block), F.lit(0.0)) * factor + add).alias(f"{name}_add"),
                        (F.coalesce(F.lag(factor, reach).over(by_block), F.lit(1.0)) * factor).alias(f"{name}_factor")]
        steps = steps.select("series", "of_block", "closes_before", *further)
        reach *= 2
    return steps.select("series", "of_block", *(
        F.when(_started(values), F.lag(f"{name}_add").over(by_block)).alias(f"{name}_before")
        for name, (values, _) in AVERAGES.items()))


def _follow(block: pa.Table) -> pa.Table:
    """The averages of a block's rows, from where the blocks before left them."""
    block = block.sort_by("_seq")
    found = {}
    for name, (values, rate) in AVERAGES.items():
        before, column = block.column(f"{name}_before")[0].as_py(), block.column(values).to_numpy()
        path = pd.Series(np.concatenate([[np.nan if before is None else before], column]))
        found[name] = path.ewm(alpha=rate, adjust=False, ignore_na=True).mean().to_numpy()[1:]
    moved = found["gain"] + found["loss"]
    with np.errstate(invalid="ignore", divide="ignore"):
        found["rsi_14"] = np.where(moved > 0, 100 * found["gain"] / moved, np.nan)
    kept = block.select(["event_timestamp", "raw_symbol", "instrument_id", "close_price"])
    for name in ("ema_10", "ema_20", "ema_50", "rsi_14"):
        kept = kept.append_column(name, pa.array(found[name], from_pandas=True))
    return kept


def exponential_indicators(bars: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each bar with ``ema_10``, ``ema_20``, ``ema_50`` and ``rsi_14`` of its symbol's series.

    ``ema_N`` starts at the first close and moves by 2/(N+1) of the way to each new one.
    ``rsi_14`` is 100 times the average gain over the sum of average gain and loss, which
    start at the first change and move by 1/14; it is null while both are 0.  Bars without
    a close repeat the values before them.  The block size does not matter.
    """
    ship_package(bars.sparkSession)
    rows, _ = ordered_series(bars, ("raw_symbol",), lookback=0, block_rows=block_rows)
    rows = _with_changes(rows.select("event_timestamp", "raw_symbol", "instrument_id", "close_price", "_seq", "_block",
                                     F.col("close_price").cast("double").alias("close"))).checkpoint()
    carried = bounded_broadcast(_carried(rows))
    told = rows.join(carried, rows["raw_symbol"].eqNullSafe(F.col("series")) & (F.col("_block") == F.col("of_block")))
    return told.drop("series", "of_block").groupBy("raw_symbol", "_block").applyInArrow(_follow, RESULT)
