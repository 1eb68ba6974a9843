"""Declared schemas of the raw tables and column lists of the published datasets."""

from pyspark.sql import types as T

# Raw one-minute bars as delivered (the vendor CSV plus the file they came from).
RAW_BAR_FIELDS = [
    T.StructField("ts_event", T.StringType()),
    T.StructField("rtype", T.IntegerType()),
    T.StructField("publisher_id", T.IntegerType()),
    T.StructField("instrument_id", T.LongType()),
    T.StructField("open", T.DecimalType(12, 2)),
    T.StructField("high", T.DecimalType(12, 2)),
    T.StructField("low", T.DecimalType(12, 2)),
    T.StructField("close", T.DecimalType(12, 2)),
    T.StructField("volume", T.LongType()),
    T.StructField("symbol", T.StringType()),
]
RAW_BARS = T.StructType(RAW_BAR_FIELDS + [T.StructField("source_file", T.StringType())])
RAW_BARS_NO_SOURCE = T.StructType(RAW_BAR_FIELDS)

# Header line of a delivered bar CSV file.
BAR_CSV_HEADER = "ts_event,rtype,publisher_id,instrument_id,open,high,low,close,volume,symbol"

RAW_SYMBOLOGY = T.StructType([
    T.StructField("raw_symbol", T.StringType()),
    T.StructField("instrument_id", T.LongType()),
    T.StructField("date", T.StringType()),
])

PRICE = T.DecimalType(10, 2)

# Typed bar columns shared by normalize_bars and the continuous series.
BAR_COLUMNS = [
    "event_timestamp", "record_type", "publisher_id", "instrument_id",
    "open_price", "high_price", "low_price", "close_price", "volume",
    "raw_symbol", "trade_date", "hour_of_day",
]

INDICATOR_COLUMNS = BAR_COLUMNS + [
    "sma_10", "sma_20", "sma_50",
    "price_change_1m", "price_change_5m", "price_change_15m",
    "price_range", "avg_range_20", "avg_volume_10", "close_position", "typical_price",
    "trend_direction", "momentum_classification", "volatility_classification",
]

DAILY_SUMMARY_COLUMNS = [
    "trade_date", "raw_symbol", "instrument_id", "market_open_time", "market_close_time",
    "daily_open", "daily_high", "daily_low", "daily_close", "daily_volume",
    "avg_minute_volume", "max_minute_volume", "minutes_traded", "daily_range",
    "eod_sma_10", "eod_sma_20", "eod_sma_50", "price_volatility", "avg_minute_range",
    "up_minutes", "down_minutes", "session_type",
]

SIGNAL_COLUMNS = [
    "event_timestamp", "trade_date", "hour_of_day", "raw_symbol", "instrument_id",
    "close_price", "volume", "ma_crossover_signal", "breakout_signal",
    "mean_reversion_signal", "momentum_signal", "bullish_signal_count",
    "bearish_signal_count", "algorithm_signal", "risk_ratio",
    "volatility_classification", "trend_direction", "momentum_classification",
    "trading_session",
]

CONTRACT_COLUMNS = [
    "raw_symbol", "instrument_id", "valid_date", "underlying_symbol",
    "contract_month_code", "contract_year_code", "contract_type", "contract_month_name",
]

# Label vocabularies, as published.
TREND_LABELS = ["UPTREND", "DOWNTREND", "SIDEWAYS"]
DECISION_LABELS = ["STRONG_BUY", "BUY", "HOLD", "SELL", "STRONG_SELL"]
