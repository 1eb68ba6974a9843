"""Typing and slicing of raw bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions import prices, timecols
from barsmith.schemas import BAR_COLUMNS, PRICE


def typed_columns() -> list[Column]:
    """The typed bar columns, from the columns of a raw bar."""
    ts = timecols.event_time(F.col("ts_event"))
    return [
        ts.alias("event_timestamp"),
        F.col("rtype").cast("int").alias("record_type"),
        F.col("publisher_id").cast("int").alias("publisher_id"),
        F.col("instrument_id").cast("bigint").alias("instrument_id"),
        F.col("open").try_cast(PRICE).alias("open_price"),
        F.col("high").try_cast(PRICE).alias("high_price"),
        F.col("low").try_cast(PRICE).alias("low_price"),
        F.col("close").try_cast(PRICE).alias("close_price"),
        F.col("volume").cast("bigint").alias("volume"),
        F.col("symbol").alias("raw_symbol"),
        timecols.trade_date(ts).alias("trade_date"),
        timecols.hour_of_day(ts).alias("hour_of_day"),
    ]


def normalize_bars(raw: DataFrame) -> DataFrame:
    """Type every raw bar, one output row per input row, with no roll.

    ``event_timestamp`` is ``ts_event`` as UTC wall-clock time; ``trade_date``
    and ``hour_of_day`` are its UTC date and hour.  Prices become
    ``decimal(10,2)``; symbols are kept exactly as stored.
    """
    return raw.select(*typed_columns())


def day_slice(bars: DataFrame, continuous: DataFrame, day) -> DataFrame:
    """All typed raw bars and all continuous bars of one trade date, tagged by ``source``."""
    day_col = F.lit(day).cast("date")
    raw_part = bars.filter(F.col("trade_date") == day_col).select(
        F.lit("raw").alias("source"), *BAR_COLUMNS)
    cont_part = continuous.filter(F.col("trade_date") == day_col).select(
        F.lit("continuous").alias("source"), *BAR_COLUMNS)
    return raw_part.unionByName(cont_part)


def invalid_ohlc_bars(bars: DataFrame) -> DataFrame:
    """Bars whose prices are missing or inconsistent (the bars trading signals exclude)."""
    flag = prices.invalid_ohlc(F.col("open_price"), F.col("high_price"),
                               F.col("low_price"), F.col("close_price"))
    return bars.filter(flag).select(*BAR_COLUMNS)


def risk_ratio(bars: DataFrame) -> DataFrame:
    """Range relative to close, for position sizing, plus the UTC trading-hours label."""
    return bars.select(
        "event_timestamp", "raw_symbol",
        risk_ratio_col().alias("risk_ratio"),
        timecols.session_label(F.col("hour_of_day")).alias("trading_session"),
    )


def risk_ratio_col():
    """``(high - low) / close`` as a double from exact cents; NULL for a zero or NULL close."""
    rng = prices.cents(F.col("high_price")) - prices.cents(F.col("low_price"))
    close_c = prices.cents(F.col("close_price"))
    return F.when(close_c != 0, rng.cast("double") / close_c.cast("double"))


def exchange_time_sessions(bars: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Continuous bars with date, hour and session label in the exchange's local time."""
    local = timecols.local_wall_clock(F.col("event_timestamp"), zone)
    return bars.select(
        "event_timestamp", "raw_symbol",
        local.alias("local_timestamp"),
        F.to_date(local).alias("local_date"),
        F.hour(local).alias("local_hour"),
        timecols.session_label(F.hour(local)).alias("trading_session"),
    )
