"""Technical indicators over each symbol's continuous series.

A series is one raw symbol (optionally symbol and instrument) ordered by time,
with ties broken by the prices, volume and instrument id.  Frames count rows,
include the current row and are simply shorter at a series' start; they cross
days and gaps.  All windows share one partitioning and ordering, so the whole
indicator set costs one shuffle and one sort.

``indicator_frame`` returns the bars with the public indicator columns plus
exact helper columns (cent sums and counts, ``_seq``) that labels, signals and
the daily roll-up compare against, so nothing is compared as a rounded double.
"""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from barsmith.functions import labels, prices
from barsmith.operators.series import BLOCK_ROWS, counted_layout, halo_layout, whole_layout
from barsmith.schemas import INDICATOR_COLUMNS
from barsmith.session import checkpoint_root

# Order of rows within a series: time, then every other value of a bar (NULLs first).
SERIES_ORDER = ["event_timestamp", "open_price", "high_price", "low_price", "close_price",
                "volume", "instrument_id", "record_type", "publisher_id"]

# The longest frame spans 50 rows; lags reach 15 rows back.
LOOKBACK_ROWS = 50


def ordered_series(bars: DataFrame, keys: tuple[str, ...], strategy: str = "blocks",
                   lookback: int = LOOKBACK_ROWS, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, WindowSpec]:
    """The bars in series order, and the window to use over them.

    ``blocks`` cuts each series into blocks of ``block_rows`` and checkpoints the
    input first, as it is read twice (to count and to number rows); a continuous
    series is small next to the raw bars it is cut from.  ``copies`` does so with
    equal bars counted as one, for feeds that repeat themselves; a single minute may
    then span many tasks.  ``whole`` orders each series in one task.  All give the
    same values for windows that reach back ``lookback`` rows at most.
    """
    order = [F.col(c).asc_nulls_first() for c in SERIES_ORDER]
    if strategy == "whole":
        return whole_layout(bars, list(keys), order)
    checkpoint_root(bars.sparkSession)
    if strategy == "blocks":
        hours = F.datediff("trade_date", F.lit("1970-01-01").cast("date")) * 24 + F.col("hour_of_day")
        x, w = halo_layout(bars.checkpoint().withColumn("_hours", hours), list(keys), order, "_hours",
                           lookback, block_rows)
        return x.drop("_hours"), w
    if strategy == "copies":
        counted = bars.groupBy(*bars.columns).agg(F.count(F.lit(1)).alias("_copies")).checkpoint()
        return counted_layout(counted, list(keys), order, "event_timestamp", "_copies", lookback, block_rows)
    raise ValueError(f"unknown series strategy {strategy!r}")


def indicator_frame(bars: DataFrame, keys: tuple[str, ...] = ("raw_symbol",), strategy: str = "blocks",
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Continuous bars plus indicators and exact helper columns, one row per input row.

    ``ordered_series`` describes the strategies; all give the same values.
    """
    x, w = ordered_series(bars, keys, strategy, LOOKBACK_ROWS, block_rows)
    x = (x.withColumn("_close_c", prices.cents(F.col("close_price")))
          .withColumn("_high_c", prices.cents(F.col("high_price")))
          .withColumn("_low_c", prices.cents(F.col("low_price")))
          .withColumn("price_range", F.col("high_price") - F.col("low_price"))
          .withColumn("_range_c", prices.cents(F.col("price_range"))))

    def frame(n):
        return w.rowsBetween(-(n - 1), 0)

    x = x.select(
        "*",
        F.sum("_close_c").over(frame(10)).alias("_s10"),
        F.count("_close_c").over(frame(10)).alias("_n10"),
        F.sum("_close_c").over(frame(20)).alias("_s20"),
        F.count("_close_c").over(frame(20)).alias("_n20"),
        F.sum("_close_c").over(frame(50)).alias("_s50"),
        F.count("_close_c").over(frame(50)).alias("_n50"),
        (F.col("close_price") - F.lag("close_price", 1).over(w)).alias("price_change_1m"),
        (F.col("close_price") - F.lag("close_price", 5).over(w)).alias("price_change_5m"),
        (F.col("close_price") - F.lag("close_price", 15).over(w)).alias("price_change_15m"),
        F.sum("_range_c").over(frame(20)).alias("_rs20"),
        F.count("_range_c").over(frame(20)).alias("_rn20"),
        F.sum("volume").over(frame(10)).alias("_vs10"),
        F.count("volume").over(frame(10)).alias("_vn10"),
        F.lag("_high_c", 5).over(w).alias("_high5_c"),
        F.lag("_low_c", 5).over(w).alias("_low5_c"),
    )
    # Sign of sma_10 - sma_20, exactly, and its value on the previous row.
    diff = F.col("_s10") * F.col("_n20") - F.col("_s20") * F.col("_n10")
    x = x.withColumn("_cmp", F.when(diff > 0, 1).when(diff < 0, -1).when(diff == 0, 0))
    x = x.withColumn("_prev_cmp", F.lag("_cmp", 1).over(w)).filter(F.col("_home"))

    return x.select(
        "*",
        prices.mean_of_cents(F.col("_s10"), F.col("_n10")).alias("sma_10"),
        prices.mean_of_cents(F.col("_s20"), F.col("_n20")).alias("sma_20"),
        prices.mean_of_cents(F.col("_s50"), F.col("_n50")).alias("sma_50"),
        prices.mean_of_cents(F.col("_rs20"), F.col("_rn20")).alias("avg_range_20"),
        prices.mean_of_units(F.col("_vs10"), F.col("_vn10")).alias("avg_volume_10"),
        prices.close_position(F.col("_high_c"), F.col("_low_c"), F.col("_close_c"))
        .alias("close_position"),
        ((F.col("_high_c") + F.col("_low_c") + F.col("_close_c")).cast("double") / F.lit(300.0))
        .alias("typical_price"),
        labels.trend_direction(F.col("_close_c"), F.col("_s20"), F.col("_n20"))
        .alias("trend_direction"),
        labels.momentum_classification(F.col("price_change_1m"), F.col("price_change_5m"))
        .alias("momentum_classification"),
        labels.volatility_classification(F.col("_range_c"), F.col("_rs20"), F.col("_rn20"))
        .alias("volatility_classification"),
    ).drop("_home", "_block")


def technical_indicators(bars: DataFrame, keys: tuple[str, ...] = ("raw_symbol",),
                         strategy: str = "blocks", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The 12 continuous-bar columns plus the 14 published indicator columns."""
    return indicator_frame(bars, keys, strategy, block_rows).select(*INDICATOR_COLUMNS)


def sma(frame: DataFrame) -> DataFrame:
    """Simple moving averages of close over the last 10, 20 and 50 rows."""
    return frame.select("event_timestamp", "raw_symbol", "sma_10", "sma_20", "sma_50")


def price_change(frame: DataFrame) -> DataFrame:
    """Close minus the close 1, 5 and 15 rows earlier in the series."""
    return frame.select("event_timestamp", "raw_symbol", "price_change_1m",
                        "price_change_5m", "price_change_15m")


def avg_range(frame: DataFrame) -> DataFrame:
    """Bar range and its 20-row mean (the previous close is ignored)."""
    return frame.select("event_timestamp", "raw_symbol", "price_range", "avg_range_20")


def avg_volume(frame: DataFrame) -> DataFrame:
    """Mean volume over the last 10 rows, the current bar included."""
    return frame.select("event_timestamp", "raw_symbol", "volume", "avg_volume_10")


def bar_labels(frame: DataFrame) -> DataFrame:
    """Trend, momentum and volatility labels of each bar."""
    return frame.select("event_timestamp", "raw_symbol", "trend_direction",
                        "momentum_classification", "volatility_classification")


def bar_shape(bars: DataFrame) -> DataFrame:
    """Range, close position and typical price of each bar; needs no window."""
    high_c, low_c, close_c = (prices.cents(F.col(c)) for c in
                              ("high_price", "low_price", "close_price"))
    return bars.select(
        "event_timestamp", "raw_symbol", "instrument_id",
        (F.col("high_price") - F.col("low_price")).alias("price_range"),
        prices.close_position(high_c, low_c, close_c).alias("close_position"),
        ((high_c + low_c + close_c).cast("double") / F.lit(300.0)).alias("typical_price"),
    )
