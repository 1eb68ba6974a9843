"""Histories for research: one trusted bar per contract and minute, and price series free of roll gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import prices, symbols, timecols
from barsmith.operators.bars import typed_columns
from barsmith.operators.indicators import SERIES_ORDER
from barsmith.operators.joins import bounded_broadcast
from barsmith.operators.symbology import anomaly_reason, parse_iso_date

PRICES = ["open_price", "high_price", "low_price", "close_price"]


def restore_identifiers(bars: DataFrame, symbology: DataFrame) -> DataFrame:
    """Fill in a bar's missing symbol or instrument where that day's symbology lists exactly one.

    Faulty symbology rows are ignored.  Only the days and identifiers of
    incomplete bars are looked up, so the joined side stays small.
    """
    listed = symbology.filter(anomaly_reason().isNull()).select(
        "raw_symbol", "instrument_id", parse_iso_date(F.col("date")).alias("trade_date"))
    out = bars
    for missing, known in (("raw_symbol", "instrument_id"), ("instrument_id", "raw_symbol")):
        asked = bars.filter(F.col(missing).isNull() & F.col(known).isNotNull()).select(known, "trade_date").distinct()
        found = (listed.join(bounded_broadcast(asked), [known, "trade_date"], "left_semi")
                 .groupBy(known, "trade_date")
                 .agg(F.min(missing).alias("_found"), F.max(missing).alias("_other"))
                 .filter(F.col("_found") == F.col("_other")).drop("_other"))
        out = (out.join(bounded_broadcast(found), [known, "trade_date"], "left")
               .withColumn(missing, F.coalesce(missing, "_found")).drop("_found"))
    return out


def set_aside_reason() -> Column:
    """Why a typed bar can't enter the curated history, or NULL."""
    return (F.when(F.col("raw_symbol").isNull(), F.lit("no_symbol"))
            .when(F.col("instrument_id").isNull(), F.lit("no_instrument"))
            .when(F.col("event_timestamp").isNull(), F.lit("no_time"))
            .when(F.col("volume").isNull(), F.lit("no_volume"))
            .when(prices.invalid_ohlc(*map(F.col, PRICES)), F.lit("invalid_prices")))


def judged_bars(raw: DataFrame, symbology: DataFrame) -> DataFrame:
    """Typed bars with restored identifiers, the date of their file, and the ``reason`` if they are unusable."""
    typed = raw.select(*typed_columns(), timecols.file_date(F.col("source_file")).alias("file_date"))
    return restore_identifiers(typed, symbology).withColumn("reason", set_aside_reason())


def curated_bar_history(judged: DataFrame) -> DataFrame:
    """One bar per symbol, instrument and minute: of the usable ones, the latest delivered.

    Of bars in files of one date, the largest volume wins, then close, high, low
    and open.  Copies meet in a partial aggregate before any row moves.
    """
    rank = ["file_date", "volume", "close_price", "high_price", "low_price", "open_price"]
    return (judged.filter(F.col("reason").isNull())
            .groupBy("raw_symbol", "instrument_id", "event_timestamp")
            .agg(F.max(F.struct(*rank)).alias("_best"), F.count(F.lit(1)).alias("delivered_rows"))
            .select("raw_symbol", "instrument_id", "event_timestamp",
                    timecols.trade_date(F.col("event_timestamp")).alias("trade_date"),
                    *[f"_best.{c}" for c in PRICES], "_best.volume", "_best.file_date", "delivered_rows"))


def leading_contracts(days: DataFrame) -> DataFrame:
    """Each product's most traded instrument per date; the smallest id wins a tie."""
    first = Window.partitionBy("product", "trade_date").orderBy(F.col("_volume").desc(), "instrument_id")
    return (days.filter(F.col("_volume").isNotNull()).withColumn("_rank", F.row_number().over(first))
            .filter(F.col("_rank") == 1).select("product", "trade_date", "instrument_id"))


def roll_adjustments(bars: DataFrame) -> DataFrame:
    """Per product and date, the leading instrument and what to add to its prices.

    Works on one row per contract and day.  The bars are read again only for the
    closes at the few times that a roll compares.
    """
    contract = ["product", "instrument_id"]
    closed = F.when(F.col("close_price").isNotNull(), F.col("event_timestamp"))
    days = (bars.groupBy(*contract, "trade_date")
            .agg(F.sum("volume").alias("_volume"), F.max(closed).alias("_closed")).checkpoint())
    by_date = Window.partitionBy("product").orderBy("trade_date")
    leads = (leading_contracts(days)
             .withColumn("_old", F.lag("instrument_id").over(by_date))
             .withColumn("_before", F.lag("trade_date").over(by_date)).checkpoint())
    rolls = leads.filter(F.col("instrument_id") != F.col("_old"))
    sides = F.array(F.struct(F.col("instrument_id").alias("id"), F.lit(1).alias("sign")),
                    F.struct(F.col("_old").alias("id"), F.lit(-1).alias("sign")))
    asked = rolls.select("product", F.col("trade_date").alias("_roll"), F.col("_before").alias("trade_date"),
                         F.explode(sides).alias("_side")).select(
        "product", F.col("_side.id").alias("instrument_id"), "trade_date", "_roll", F.col("_side.sign").alias("_sign"))
    # The last time up to the asked date at which the contract had a close.
    so_far = Window.partitionBy(*contract).orderBy("trade_date")
    times = (days.drop("_volume").unionByName(asked, allowMissingColumns=True)
             .withColumn("event_timestamp", F.max("_closed").over(so_far))
             .filter(F.col("_roll").isNotNull() & F.col("event_timestamp").isNotNull())
             .select(*contract, "event_timestamp", "_roll", "_sign").checkpoint())
    wanted = bounded_broadcast(times.select(*contract, "event_timestamp").distinct())
    order = [c for c in SERIES_ORDER if c not in ("event_timestamp", "instrument_id")]
    closes = (bars.filter(F.col("close_price").isNotNull())
              .join(wanted, [*contract, "event_timestamp"], "left_semi")
              .groupBy(*contract, "event_timestamp").agg(F.max(F.struct(*order)).alias("_last")))
    gaps = (times.join(closes, [*contract, "event_timestamp"])
            .groupBy("product", F.col("_roll").alias("trade_date"))
            .agg(F.sum(F.col("_sign") * F.col("_last.close_price")).alias("_gap"), F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") == 2).drop("_n"))
    later = by_date.rowsBetween(1, Window.unboundedFollowing)
    return (leads.select("product", "trade_date", "instrument_id").join(gaps, ["product", "trade_date"], "left")
            .withColumn("adjustment", F.coalesce(F.sum("_gap").over(later), F.lit(0)).cast("decimal(14,2)"))
            .drop("_gap"))


def back_adjusted_history(bars: DataFrame) -> DataFrame:
    """All bars of each product's leading contracts, shifted so that rolls cause no price jump.

    Prices after the last roll stay as traded.  Spreads, and bars without a
    time, symbol or instrument, take no part.
    """
    outright = (bars.filter(F.col("event_timestamp").isNotNull() & F.col("instrument_id").isNotNull()
                            & ~F.col("raw_symbol").contains("-"))
                .withColumn("product", symbols.product(F.col("raw_symbol"))))
    leads = bounded_broadcast(roll_adjustments(outright))
    return outright.join(leads, ["product", "trade_date", "instrument_id"]).select(
        "product", "event_timestamp", "trade_date", "raw_symbol", "instrument_id",
        *[(F.col(c) + F.col("adjustment")).cast("decimal(14,2)").alias(c) for c in PRICES],
        "volume", "adjustment")


def product_correlations(history: DataFrame) -> DataFrame:
    """How closely the daily price changes of each two products of a back-adjusted history move together.

    Only days count on which both products changed since the same day.  The bars are
    reduced to one price per product and day first, and sums are exact.
    """
    order = ["event_timestamp", *PRICES, "volume", "instrument_id"]
    days = (history.where(F.col("close_price").isNotNull()).groupBy("product", "trade_date")
            .agg(F.max(F.struct(*order))["close_price"].alias("price")))
    by_day = Window.partitionBy("product").orderBy("trade_date")
    changes = (days.select("product", "trade_date", F.lag("trade_date").over(by_day).alias("since"),
                           ((F.col("price") - F.lag("price").over(by_day)) * 100).cast("decimal(16,0)").alias("change"))
               .where(F.col("since").isNotNull()).checkpoint())
    a, b = (changes.select("trade_date", "since", F.col("product").alias(f"product_{s}"), F.col("change").alias(s)) for s in "ab")
    x, y = F.col("a"), F.col("b")

    def total(value: Column) -> Column:
        return F.sum(value.cast("decimal(28,0)"))

    sums = (a.join(b, ["trade_date", "since"]).where("product_a < product_b").groupBy("product_a", "product_b")
            .agg(F.count(F.lit(1)).alias("common_days"), total(x).alias("x"), total(y).alias("y"),
                 total(x * x).alias("xx"), total(y * y).alias("yy"), total(x * y).alias("xy")).where("common_days > 1"))

    def spread(xy: str, x: str, y: str) -> Column:
        n = F.col("common_days").cast("decimal(10,0)")
        whole = [F.col(c).cast("decimal(27,0)") for c in (xy, x, y)]
        return (n * whole[0] - (whole[1].cast("decimal(19,0)") * whole[2].cast("decimal(19,0)"))).cast("double")

    apart = F.sqrt(spread("xx", "x", "x")) * F.sqrt(spread("yy", "y", "y"))
    return sums.select("product_a", "product_b", "common_days", F.when(apart > 0, spread("xy", "x", "y") / apart).alias("correlation"))
