"""Runnable jobs: each takes a Spark session and a data directory and returns a DataFrame.

The data directory holds the delivered tables as Parquet (``minute_bars``,
``symbology``, ``deliveries``, ``landed_files``, ``csv_lines``).  Each job reads
the whole tables and composes the operators of this package into one lazy
plan; nothing is collected to the driver.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions import timecols
from barsmith.operators import bars as bars_ops
from barsmith.operators import (asof, backtest, daily, exponential, history, indicators, periods, quality, roll, signals, sketches,
                                symbology)
from barsmith.plans import delivery, layers
from barsmith.schemas import BAR_COLUMNS, RAW_BARS
from barsmith.session import work_dir
from barsmith.sources import csv_text, export, files, inferred, landing
from barsmith.sources.tables import read_table, table_path

# Trade date used by the single-day slices when no date is given.
DEFAULT_DAY = dt.date(2010, 6, 30)


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars_ops.normalize_bars(read_table(spark, data_dir, "minute_bars"))


def _continuous(spark, data_dir, **kw) -> DataFrame:
    return roll.continuous_bars(_bars(spark, data_dir), **kw)


def _frame(spark, data_dir, keys=("raw_symbol",)) -> DataFrame:
    return indicators.indicator_frame(_continuous(spark, data_dir), keys)


def _signal_frame(spark, data_dir) -> DataFrame:
    return signals.signal_frame(_frame(spark, data_dir))


# Typing, volume roll and continuous series

def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw bar typed: UTC time stamp, date and hour, two-decimal prices."""
    return _bars(spark, data_dir)


def daily_symbol_volume(spark, data_dir):
    """Total volume per UTC trade date and raw symbol."""
    return roll.daily_symbol_volume(_bars(spark, data_dir))


def daily_max_volume(spark, data_dir):
    """Largest per-symbol volume total of each trade date."""
    return roll.daily_max_volume(roll.daily_symbol_volume(_bars(spark, data_dir)))


def dominant_contract(spark, data_dir):
    """The top-volume symbol(s) of each trade date, ties kept."""
    return roll.dominant_contract(roll.daily_symbol_volume(_bars(spark, data_dir)))


def day_volume_breakdown(spark, data_dir, day=DEFAULT_DAY):
    """Volume of every raw symbol on one trade date."""
    return roll.daily_symbol_volume(_bars(spark, data_dir).filter(F.col("trade_date") == F.lit(day).cast("date")))


def continuous_bars(spark, data_dir):
    """Each trade date's highest-volume symbol stitched into one series."""
    return _continuous(spark, data_dir)


def tie_broken_continuous_bars(spark, data_dir):
    """Continuous series with one winner per date, ties broken by the smallest symbol."""
    return _continuous(spark, data_dir, tie_break=True)


def product_continuous_bars(spark, data_dir):
    """Continuous series per product (two-character root)."""
    return _continuous(spark, data_dir, by_product=True)


def day_slice(spark, data_dir, day=DEFAULT_DAY):
    """Raw and continuous bars of one trade date."""
    b = _bars(spark, data_dir).filter(F.col("trade_date") == F.lit(day).cast("date"))
    return bars_ops.day_slice(b, roll.continuous_bars(b), day)  # a date's winner depends on that date alone


def roll_calendar(spark, data_dir):
    """Winning symbols per date and whether the roll changed them."""
    return roll.roll_calendar(roll.dominant_contract(roll.daily_symbol_volume(_bars(spark, data_dir))))


def volume_share(spark, data_dir):
    """Each symbol's share of its date's volume and whether it won."""
    return roll.volume_share(roll.daily_symbol_volume(_bars(spark, data_dir)))


# Per-bar measures of the continuous series

def bar_shape(spark, data_dir):
    """Range, close position and typical price per continuous bar."""
    return indicators.bar_shape(_continuous(spark, data_dir))


def risk_ratio(spark, data_dir):
    """Range over close and the UTC session label per continuous bar."""
    return bars_ops.risk_ratio(_continuous(spark, data_dir))


def invalid_ohlc_bars(spark, data_dir):
    """Continuous bars with missing or inconsistent prices."""
    return bars_ops.invalid_ohlc_bars(_continuous(spark, data_dir))


def exchange_time_sessions(spark, data_dir, zone="America/New_York"):
    """Continuous bars with local exchange date, hour and session."""
    return bars_ops.exchange_time_sessions(_continuous(spark, data_dir), zone)


# Indicators

def technical_indicators(spark, data_dir):
    """Continuous bars with moving averages, changes, ranges and labels."""
    return indicators.technical_indicators(_continuous(spark, data_dir))


def instrument_keyed_indicators(spark, data_dir):
    """Indicators with each series keyed by symbol and instrument."""
    return indicators.technical_indicators(_continuous(spark, data_dir),
                                           keys=("raw_symbol", "instrument_id"))


def sma(spark, data_dir):
    """10, 20 and 50 bar moving averages of close."""
    return indicators.sma(_frame(spark, data_dir))


def price_change(spark, data_dir):
    """Close against 1, 5 and 15 rows earlier."""
    return indicators.price_change(_frame(spark, data_dir))


def avg_range(spark, data_dir):
    """Bar range and its 20-row mean."""
    return indicators.avg_range(_frame(spark, data_dir))


def avg_volume(spark, data_dir):
    """10-row mean volume."""
    return indicators.avg_volume(_frame(spark, data_dir))


def bar_labels(spark, data_dir):
    """Trend, momentum and volatility labels."""
    return indicators.bar_labels(_frame(spark, data_dir))


def exponential_indicators(spark, data_dir):
    """Exponential moving averages and relative strength index of the continuous series."""
    return exponential.exponential_indicators(_continuous(spark, data_dir))


# Daily roll-ups

def _rollup(spark, data_dir):
    return daily.daily_rollup(_frame(spark, data_dir))


def _rollup_columns(spark, data_dir, cols):
    return _rollup(spark, data_dir).select(*daily.DAY_KEYS, *cols)


def daily_summary(spark, data_dir):
    """Daily market summary for symbol-instrument days with more than 100 bars."""
    return daily.daily_summary(_frame(spark, data_dir))


def daily_session_bounds(spark, data_dir):
    """First and last bar time per symbol-instrument day."""
    return _rollup_columns(spark, data_dir, ["market_open_time", "market_close_time"])


def daily_ohlc(spark, data_dir):
    """Daily open, high, low and close per symbol-instrument day."""
    return _rollup_columns(spark, data_dir, ["daily_open", "daily_high", "daily_low", "daily_close"])


def daily_volume_stats(spark, data_dir):
    """Daily total, mean and largest minute volume."""
    return _rollup_columns(spark, data_dir, ["daily_volume", "avg_minute_volume", "max_minute_volume"])


def daily_activity(spark, data_dir):
    """Bar count and high-low range per symbol-instrument day."""
    return _rollup_columns(spark, data_dir, ["minutes_traded", "daily_range"])


def eod_sma(spark, data_dir):
    """Moving averages at each day's last bar."""
    return _rollup_columns(spark, data_dir, ["eod_sma_10", "eod_sma_20", "eod_sma_50"])


def daily_volatility(spark, data_dir):
    """Sample standard deviation of close and mean bar range per day."""
    return _rollup_columns(spark, data_dir, ["price_volatility", "avg_minute_range"])


def daily_up_down(spark, data_dir):
    """Rising and falling bar counts per day."""
    return _rollup_columns(spark, data_dir, ["up_minutes", "down_minutes"])


def daily_session_type(spark, data_dir):
    """Regular or extended session by the UTC hours of the first and last bar."""
    return _rollup_columns(spark, data_dir, ["session_type"])


def complete_days(spark, data_dir):
    """Symbol-instrument days with more than 100 bars."""
    return daily.complete_days(_rollup(spark, data_dir)).select(*daily.DAY_KEYS, "minutes_traded")


def daily_bars_all_symbols(spark, data_dir):
    """Daily OHLCV and bar count for every raw symbol and instrument."""
    return daily.daily_bars_all_symbols(_bars(spark, data_dir))


# Signals

def ma_crossover_signal(spark, data_dir):
    """sma_10 crossing sma_20."""
    return _signal_frame(spark, data_dir).select("event_timestamp", "raw_symbol", "ma_crossover_signal")


def breakout_signal(spark, data_dir):
    """High-volume breakouts against the bar five rows back."""
    return _signal_frame(spark, data_dir).select("event_timestamp", "raw_symbol", "breakout_signal")


def mean_reversion_signal(spark, data_dir):
    """High-volatility turns back toward sma_20."""
    return _signal_frame(spark, data_dir).select("event_timestamp", "raw_symbol", "mean_reversion_signal")


def momentum_signal(spark, data_dir):
    """Strong momentum closing near the bar's extreme on high volume."""
    return _signal_frame(spark, data_dir).select("event_timestamp", "raw_symbol", "momentum_signal")


def signal_votes(spark, data_dir):
    """Votes and five-level decision for every bar."""
    return signals.signal_votes(_signal_frame(spark, data_dir))


def active_signals(spark, data_dir):
    """Bars with at least one vote, invalid bars included."""
    return signals.active_signals(_signal_frame(spark, data_dir))


def trading_signals(spark, data_dir):
    """Valid bars with at least one vote, newest first."""
    return signals.trading_signals(_signal_frame(spark, data_dir))


def signals_newest_first(spark, data_dir):
    """The signal table read back in descending time."""
    return signals.signals_newest_first(signals.trading_signals(_signal_frame(spark, data_dir), sort=False))


def daily_signal_counts(spark, data_dir):
    """Signal rows per date, symbol and decision."""
    return signals.daily_signal_counts(signals.trading_signals(_signal_frame(spark, data_dir), sort=False))


def signal_hour_profile(spark, data_dir):
    """Signal decisions by UTC hour."""
    return signals.signal_hour_profile(signals.trading_signals(_signal_frame(spark, data_dir), sort=False))


def confirmed_crossovers(spark, data_dir):
    """Moving-average crossovers, and whether a breakout confirmed them within 15 bars."""
    return signals.confirmed_crossovers(_signal_frame(spark, data_dir))


# Backtests and research histories

def signal_backtest(spark, data_dir):
    """Every trade that the signal table leads to, with entry, exit and profit in points."""
    return backtest.signal_backtest(_signal_frame(spark, data_dir))


def strategy_performance(spark, data_dir):
    """Profit, equity and drawdown of the signal strategy per contract and day."""
    return backtest.strategy_performance(_signal_frame(spark, data_dir))


def signal_rule_scorecard(spark, data_dir):
    """What the price did 1, 5 and 15 bars after each rule fired."""
    return signals.signal_rule_scorecard(_signal_frame(spark, data_dir))


def signal_revisions(spark, data_dir):
    """Decisions that newly landed files add, withdraw or change, in past days too."""
    raw = read_table(spark, data_dir, "minute_bars")
    new = landing.with_new_bars(raw, landing.new_lines(raw, read_table(spark, data_dir, "csv_lines")))
    versions = (signals.trading_signals(signals.signal_frame(indicators.indicator_frame(
        roll.continuous_bars(bars_ops.normalize_bars(table)))), sort=False) for table in (raw, new))
    return signals.signal_revisions(*versions)


def crossover_length_sweep(spark, data_dir):
    """Trading results of the moving-average crossover per symbol and pair of lengths."""
    return backtest.crossover_length_sweep(_continuous(spark, data_dir))


def back_adjusted_history(spark, data_dir):
    """Leading contracts of each product as one price history without jumps at rolls."""
    return history.back_adjusted_history(_bars(spark, data_dir))


def product_correlations(spark, data_dir):
    """Correlation of the daily price changes of every two products."""
    return history.product_correlations(history.back_adjusted_history(_bars(spark, data_dir)))


def curated_bar_history(spark, data_dir):
    """One trusted bar per contract and minute; unusable bars go to a quarantine table with a reason."""
    judged = history.judged_bars(read_table(spark, data_dir, "minute_bars"), _symbology(spark, data_dir))
    judged.filter(F.col("reason").isNotNull()).write.parquet(work_dir(spark, "curated_bars") + "/quarantine")
    return history.curated_bar_history(judged)


def hot_series_day_split(spark, data_dir):
    """Indicators over a feed that sent one day over and over: equal bars move as one, and days are cut anywhere."""
    replayed = bars_ops.normalize_bars(read_table(spark, data_dir, "replayed_bars"))
    return indicators.technical_indicators(roll.continuous_bars(replayed), strategy="copies")


def spread_fair_value(spark, data_dir):
    """Calendar spreads against the price difference of their two contracts."""
    return asof.spread_fair_value(_bars(spark, data_dir))


def trading_sessions(spark, data_dir):
    """Sessions of the continuous series between pauses of more than an hour."""
    return periods.trading_sessions(_continuous(spark, data_dir))


def monthly_bar_quantiles(spark, data_dir):
    """Monthly quantiles of bar volumes and ranges, from stored daily summaries."""
    path = work_dir(spark, "bar_sketches")
    sketches.daily_sketches(_bars(spark, data_dir)).write.parquet(path)
    return sketches.monthly_quantiles(spark.read.parquet(path))


# Symbology

def _symbology(spark, data_dir):
    return read_table(spark, data_dir, "symbology")


def root_filter(spark, data_dir, root="NQ"):
    """Symbology rows of one product root."""
    return symbology.root_filter(_symbology(spark, data_dir), root)


def contract_dimension(spark, data_dir):
    """Decoded NQ symbology rows."""
    return symbology.contract_dimension(_symbology(spark, data_dir))


def corrected_year_decode(spark, data_dir):
    """Contract dimension with year codes for four-character symbols too."""
    return symbology.contract_dimension(_symbology(spark, data_dir), year_min_length=4)


def contract_periods(spark, data_dir):
    """Periods in which a symbol named an instrument, with gaps and what was traded."""
    return periods.contract_periods(_symbology(spark, data_dir), _bars(spark, data_dir))


def symbol_decode(spark, data_dir):
    """Every distinct raw symbol decoded."""
    return symbology.symbol_decode(_symbology(spark, data_dir))


def symbol_reuse(spark, data_dir):
    """Symbols naming more than one instrument over time."""
    return symbology.symbol_reuse(_symbology(spark, data_dir))


def symbology_anomalies(spark, data_dir):
    """Symbology rows with missing values, bad dates or non-canonical symbols."""
    return symbology.symbology_anomalies(_symbology(spark, data_dir))


def bars_without_symbology(spark, data_dir):
    """Raw bars with no matching symbology row for their symbol, instrument and date."""
    raw = read_table(spark, data_dir, "minute_bars")
    day = timecols.trade_date(timecols.event_time(F.col("ts_event")))
    return symbology.bars_without_symbology(raw, day, _symbology(spark, data_dir))


# Data quality

def check_not_null(spark, data_dir):
    """Continuous bars with a NULL in a declared not-NULL column."""
    return quality.continuous_not_null(_continuous(spark, data_dir))


def check_unique(spark, data_dir):
    """Trade dates occurring more than once in the daily summary."""
    return quality.check_unique(daily.daily_summary(_frame(spark, data_dir)), "trade_date")


def check_accepted_values(spark, data_dir):
    """Label values outside their vocabularies."""
    sig = _signal_frame(spark, data_dir)
    return quality.accepted_label_values(sig, signals.trading_signals(sig, sort=False))


def quality_report(spark, data_dir):
    """Every declared data check, with failures and pass or fail."""
    # One checkpointed frame feeds all four datasets, so the windows run once.
    frame = indicators.indicator_frame(_continuous(spark, data_dir)).checkpoint()
    sig = signals.signal_frame(frame)
    return quality.quality_report(spark, frame.select(*BAR_COLUMNS), frame,
                                  daily.daily_summary(frame), signals.trading_signals(sig, sort=False))


def duplicate_bar_report(spark, data_dir):
    """Symbol and minute pairs delivered more than once."""
    return quality.duplicate_bar_report(read_table(spark, data_dir, "minute_bars"))


def late_bar_report(spark, data_dir):
    """Bars delivered in a file dated after their trade date."""
    return quality.late_bar_report(read_table(spark, data_dir, "minute_bars"))


# Delivered files and CSV text

def file_discovery(spark, data_dir):
    """Compressed files per job folder, direct and recursive."""
    return files.file_discovery(read_table(spark, data_dir, "landed_files"))


def csv_output_names(spark, data_dir):
    """Plain CSV output name of each discovered compressed file."""
    return files.csv_output_names(files.file_discovery(read_table(spark, data_dir, "landed_files")))


def delivery_audit(spark, data_dir):
    """Manifest entries against landed files."""
    return files.delivery_audit(read_table(spark, data_dir, "deliveries"),
                                read_table(spark, data_dir, "landed_files"))


def raw_bar_ingest(spark, data_dir):
    """Delivered CSV text loaded into a new raw bar table, with a quarantine table and counts per file beside it."""
    path = work_dir(spark, "raw_bar_ingest")
    counts = csv_text.write_ingest(read_table(spark, data_dir, "csv_lines"), f"{path}/bars", f"{path}/quarantine")
    counts.write.parquet(f"{path}/file_counts")
    return spark.read.parquet(f"{path}/bars")


def csv_inferred_scan(spark, data_dir):
    """Records of every delivered CSV file, typed by the file's own values under its own header."""
    return inferred.typed_records(read_table(spark, data_dir, "csv_lines"))


def dataset_profile(spark, data_dir):
    """Row count, column count and column names of each delivered CSV file."""
    return csv_text.dataset_profile(read_table(spark, data_dir, "csv_lines"))


def preview(spark, data_dir):
    """First five data lines of each delivered CSV file."""
    return csv_text.preview(read_table(spark, data_dir, "csv_lines"))


def bars_csv_export(spark, data_dir):
    """Raw bars written as a CSV folder and read back with the declared schema."""
    target = work_dir(spark, "bars_csv_export")
    export.export_csv(read_table(spark, data_dir, "minute_bars"), target,
                      source=table_path(data_dir, "minute_bars"))
    return export.read_csv_folder(spark, target, RAW_BARS)


# Published layers

def raw_table_load(spark, data_dir):
    """Typed raw tables loaded from the delivered bars and symbology, with row counts."""
    return layers.raw_table_load(spark, table_path(data_dir, "minute_bars"),
                                 table_path(data_dir, "symbology"), work_dir(spark, "warehouse"))


def process_new_delivery(spark, data_dir):
    """New files checked, loaded and taken through all layers; returns the published signals."""
    tables = (read_table(spark, data_dir, name) for name in ("minute_bars", "csv_lines", "deliveries", "landed_files"))
    return delivery.process_new_delivery(spark, *tables, table_path(data_dir, "symbology"), work_dir(spark, "delivery"))


def model_build_run(spark, data_dir):
    """All layers built and published; one row per published dataset."""
    return layers.model_build_run(spark, table_path(data_dir, "minute_bars"),
                                  table_path(data_dir, "symbology"), work_dir(spark, "warehouse"))


def ingest_quarantine(spark, data_dir):
    """Delivered CSV lines that do not fit the declared schema, with the reason."""
    return csv_text.quarantined_lines(csv_text.parse_bar_lines(read_table(spark, data_dir, "csv_lines")))


def ingest_file_counts(spark, data_dir):
    """Kept, rejected and skipped line counts per delivered CSV file."""
    return csv_text.ingest_counts(csv_text.parse_bar_lines(read_table(spark, data_dir, "csv_lines")))
