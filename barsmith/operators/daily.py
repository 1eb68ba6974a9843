"""Daily roll-ups of the continuous series and of all raw symbols.

The daily market summary groups the indicator frame by (trade_date,
raw_symbol, instrument_id).  Only partial aggregates, about one row per day and
task, are shuffled for it.  First and last bar are taken with
``min_by``/``max_by`` on the series position ``_seq`` (a single bigint), which
keeps the aggregate a hash aggregate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions import prices
from barsmith.schemas import DAILY_SUMMARY_COLUMNS

DAY_KEYS = ["trade_date", "raw_symbol", "instrument_id"]


def daily_rollup(frame: DataFrame) -> DataFrame:
    """All daily summary columns for every symbol-instrument day, with no bar-count filter.

    ``frame`` is an indicator frame (it carries ``_seq``, ``_close_c`` and
    ``_range_c``).  NULL keys form their own groups.
    """
    seq = F.col("_seq")
    close_c = F.col("_close_c")
    agg = frame.groupBy(*DAY_KEYS).agg(
        F.min("event_timestamp").alias("market_open_time"),
        F.max("event_timestamp").alias("market_close_time"),
        F.min_by("open_price", seq).alias("daily_open"),
        F.max("high_price").alias("daily_high"),
        F.min("low_price").alias("daily_low"),
        F.max_by("close_price", seq).alias("daily_close"),
        F.sum("volume").alias("daily_volume"),
        F.count("volume").alias("_vol_n"),
        F.max("volume").alias("max_minute_volume"),
        F.count(F.lit(1)).alias("minutes_traded"),
        F.max_by("sma_10", seq).alias("eod_sma_10"),
        F.max_by("sma_20", seq).alias("eod_sma_20"),
        F.max_by("sma_50", seq).alias("eod_sma_50"),
        F.count(close_c).alias("_close_n"),
        F.sum(close_c).alias("_close_s1"),
        F.sum(close_c.cast("decimal(20,0)") * close_c.cast("decimal(20,0)")).alias("_close_s2"),
        F.sum("_range_c").alias("_range_s"),
        F.count("_range_c").alias("_range_n"),
        F.count_if(F.col("price_change_1m") > 0).alias("up_minutes"),
        F.count_if(F.col("price_change_1m") < 0).alias("down_minutes"),
    )
    regular = (F.hour("market_open_time") >= 9) & (F.hour("market_close_time") <= 16)
    return agg.select(
        *DAY_KEYS, "market_open_time", "market_close_time",
        "daily_open", "daily_high", "daily_low", "daily_close", "daily_volume",
        prices.mean_of_units(F.col("daily_volume"), F.col("_vol_n")).alias("avg_minute_volume"),
        "max_minute_volume", "minutes_traded",
        (F.col("daily_high") - F.col("daily_low")).alias("daily_range"),
        "eod_sma_10", "eod_sma_20", "eod_sma_50",
        prices.exact_sample_stddev(F.col("_close_n"), F.col("_close_s1"), F.col("_close_s2"))
        .alias("price_volatility"),
        prices.mean_of_cents(F.col("_range_s"), F.col("_range_n")).alias("avg_minute_range"),
        "up_minutes", "down_minutes",
        F.when(regular, F.lit("REGULAR_SESSION")).otherwise(F.lit("EXTENDED_SESSION"))
        .alias("session_type"),
    )


def complete_days(rollup: DataFrame, min_bars_exclusive: int = 100) -> DataFrame:
    """Keep days with more than ``min_bars_exclusive`` bars (101 kept, 100 dropped)."""
    return rollup.filter(F.col("minutes_traded") > min_bars_exclusive)


def daily_summary(frame: DataFrame) -> DataFrame:
    """Daily market summary of the continuous series, for days with more than 100 bars."""
    return complete_days(daily_rollup(frame)).select(*DAILY_SUMMARY_COLUMNS)


def daily_bars_all_symbols(bars: DataFrame) -> DataFrame:
    """Daily OHLC, volume and bar count for every raw symbol and instrument.

    Open and close are those of the first and last bar in series order (time,
    then prices and volume, NULLs first), chosen with ``min_by``/``max_by`` on a
    struct key; groups are one symbol-day, so the sort-based aggregate this
    needs works on small groups.
    """
    key = F.struct(*[F.col(c) for c in ("event_timestamp", "open_price", "high_price",
                                        "low_price", "close_price", "volume")])
    return (bars.filter(F.col("trade_date").isNotNull())
            .groupBy(*DAY_KEYS).agg(
                F.min_by("open_price", key).alias("daily_open"),
                F.max("high_price").alias("daily_high"),
                F.min("low_price").alias("daily_low"),
                F.max_by("close_price", key).alias("daily_close"),
                F.sum("volume").alias("daily_volume"),
                F.count(F.lit(1)).alias("bar_count")))
