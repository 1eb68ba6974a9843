"""Periods in which a symbol named an instrument, and sessions between pauses in trading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.asof import last_known
from barsmith.operators.indicators import ordered_series
from barsmith.operators.joins import bounded_broadcast
from barsmith.operators.series import BLOCK_ROWS
from barsmith.operators.symbology import anomaly_reason, parse_iso_date

PAIR = ["raw_symbol", "instrument_id"]


def listing_periods(symbology: DataFrame) -> DataFrame:
    """The longest runs of successive listing dates of each symbol and instrument.

    Dates on which nothing at all is listed, such as weekends, do not end a run.  Faulty
    symbology rows are left out and repeated ones count once.
    """
    listed = symbology.where(anomaly_reason().isNull()).select(*PAIR, parse_iso_date(F.col("date")).alias("day")).distinct()
    days = listed.select("day").distinct().withColumn("place", F.row_number().over(Window.orderBy("day")))  # one row per date
    by_day = Window.partitionBy(*PAIR).orderBy("place")
    runs = (listed.join(bounded_broadcast(days), "day")
            .withColumn("run", F.col("place") - F.row_number().over(by_day))
            .groupBy(*PAIR, "run").agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"),
                                       F.count("*").alias("listed_days"), F.min("place").alias("first"), F.max("place").alias("last")))
    missed = F.col("first") - F.lag("last").over(Window.partitionBy(*PAIR).orderBy("first")) - 1
    return runs.select(*PAIR, "first_date", "last_date", "listed_days", missed.cast("bigint").alias("missed_days"))


def contract_periods(symbology: DataFrame, bars: DataFrame) -> DataFrame:
    """Listing periods with the number of bars, and the volume, traded in each.

    Bars are summed up by day before they are matched, so a period meets one row a day.
    """
    periods = listing_periods(symbology).checkpoint()
    daily = (bars.where(F.col("trade_date").isNotNull()).groupBy(*PAIR, "trade_date")
             .agg(F.count("*").alias("bars"), F.sum("volume").alias("traded")))
    starts = periods.select(*PAIR, F.col("first_date").alias("trade_date"), F.struct("first_date", "last_date").alias("period"))
    traded = (last_known(starts, daily, PAIR, "trade_date", "period").where("trade_date <= period.last_date")
              .groupBy(*PAIR, "period.first_date").agg(F.sum("bars").alias("bar_count"), F.sum("traded").alias("volume")))
    return (periods.join(traded, [*PAIR, "first_date"], "left")
            .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("bar_count", "volume")}))


def trading_sessions(bars: DataFrame, pause_minutes: int = 60, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each symbol's sessions: its bars between pauses of more than ``pause_minutes``, also across midnight.

    A series is cut into blocks, and each block sums up its own sessions.  Only these
    sums, a few rows a block, are put together where a session crosses blocks.
    """
    rows, in_block = ordered_series(bars, ("raw_symbol",), lookback=1, block_rows=block_rows)
    before = F.lag("event_timestamp").over(in_block)
    starts = (F.col("_seq") == 0) | (F.col("event_timestamp") > before + F.make_dt_interval(mins=F.lit(pause_minutes)))
    home = rows.withColumn("starts", F.coalesce(starts, F.lit(False)).cast("int")).where("_home")
    parts = (home.withColumn("part", F.sum("starts").over(in_block))
             .groupBy("raw_symbol", "_block", "part").agg(
                 F.min("event_timestamp").alias("session_start"), F.max("event_timestamp").alias("session_end"),
                 F.min(F.struct("_seq", "open_price")).alias("first"), F.max(F.struct("_seq", "close_price")).alias("last"),
                 F.max("high_price").alias("session_high"), F.min("low_price").alias("session_low"),
                 F.sum("volume").alias("volume"), F.count("*").alias("bar_count"), F.max("starts").alias("starts")))
    # Part 0 of a block continues the last session of the block before.
    session = F.sum(F.when(F.col("part") > 0, 1).otherwise(0)).over(Window.partitionBy("raw_symbol").orderBy("_block", "part"))
    return (parts.withColumn("session", session).groupBy("raw_symbol", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.min("first")["open_price"].alias("session_open"), F.max("session_high").alias("session_high"),
        F.min("session_low").alias("session_low"), F.max("last")["close_price"].alias("session_close"),
        F.sum("volume").alias("volume"), F.sum("bar_count").alias("bar_count")).drop("session"))
