"""Trades that follow from buy and sell decisions, and what they earn.

Each contract (symbol and instrument) is traded on its own, one position at a
time: a decision for the other side closes the position and opens the next one
at the same close, and the contract's last valid bar closes what is still open.
There are no costs.

A trade lies between two neighbours in a contract's list of turns, so the
blocks of ``operators.series`` apply and a long history is not one task.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import prices
from barsmith.operators.indicators import ordered_series
from barsmith.operators.series import BLOCK_ROWS, halo_layout

CONTRACT = ["raw_symbol", "instrument_id"]
#: Lengths of the moving averages that the sweep pairs up.
LENGTHS = (5, 10, 20, 50, 100, 200)


def trades(decisions: DataFrame, last_bars: DataFrame, keys: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The trades of each key, numbered from 1 by entry.

    ``decisions`` holds the keys, ``_at`` (the bar's position in its series),
    ``event_timestamp``, ``close_price`` and ``side`` (LONG or SHORT); ``last_bars``
    holds each key's last valid bar, without a side.
    """
    stretch = F.floor(F.col("_at") / block_rows)
    x, w = halo_layout(decisions.withColumn("_stretch", stretch), keys, [F.col("_at")], "_stretch", 1, block_rows)
    turns = (x.withColumn("_held", F.lag("side").over(w))
             .filter(F.col("_home") & ~F.col("side").eqNullSafe(F.col("_held"))).select(*decisions.columns))
    stops = turns.unionByName(last_bars.withColumn("side", F.lit(None).cast("string"))).checkpoint()
    x, w = halo_layout(stops.withColumn("_stretch", stretch), keys,
                       [F.col("_at"), F.col("side").isNull()], "_stretch", 1, block_rows)
    gain = F.col("exit_price") - F.col("entry_price")
    return (x.select(*keys, "_home", F.col("_seq").alias("trade_no"),
                     F.lag("side").over(w).alias("side"),
                     F.lag("event_timestamp").over(w).alias("entry_timestamp"),
                     F.lag("close_price").over(w).alias("entry_price"),
                     F.col("event_timestamp").alias("exit_timestamp"),
                     F.col("close_price").alias("exit_price"),
                     F.when(F.col("side").isNull(), F.lit("end")).otherwise(F.lit("signal")).alias("exit_reason"))
            .filter(F.col("_home") & (F.col("trade_no") > 0)).drop("_home")
            .withColumn("points", F.when(F.col("side") == "LONG", gain).otherwise(-gain).cast("decimal(11,2)")))


def _last_bars(bars: DataFrame) -> DataFrame:
    return bars.groupBy(*CONTRACT).agg(
        F.max_by("event_timestamp", "_at").alias("event_timestamp"),
        F.max_by("close_price", "_at").alias("close_price"), F.max("_at").alias("_at"))


def signal_backtest(sig: DataFrame) -> DataFrame:
    """The trades that the voted decisions of a signal frame lead to; HOLD changes nothing."""
    decision = F.col("algorithm_signal")
    side = F.when(decision.endswith("BUY"), F.lit("LONG")).when(decision.endswith("SELL"), F.lit("SHORT"))
    bars = (sig.filter(~F.col("_invalid") & F.col("instrument_id").isNotNull())
            .select(*CONTRACT, F.col("_seq").alias("_at"), "event_timestamp", "close_price", side.alias("side"))
            .checkpoint())
    return trades(bars.filter(F.col("side").isNotNull()), _last_bars(bars), CONTRACT)


def strategy_performance(sig: DataFrame) -> DataFrame:
    """Closed and open profit, equity and drawdown of each contract's trades on each day with a valid bar.

    A contract's days begin with its first entry.  The open trade is valued at the day's
    last valid close; at most one is open, the last one entered.
    """
    sig = sig.checkpoint()
    days = (sig.where(~F.col("_invalid") & F.col("instrument_id").isNotNull())
            .groupBy(*CONTRACT, "trade_date").agg(F.max_by("close_price", "_seq").alias("_close")))
    done = signal_backtest(sig).withColumns({
        "_entered": F.col("entry_timestamp").cast("date"), "_left": F.col("exit_timestamp").cast("date")}).checkpoint()
    closed = done.groupBy(*CONTRACT, F.col("_left").alias("trade_date")).agg(F.sum("points").alias("_points"))
    entered = (done.groupBy(*CONTRACT, F.col("_entered").alias("trade_date"))
               .agg(F.max(F.struct("trade_no", "side", "entry_price", "_left")).alias("_trade")))
    day = [*CONTRACT, "trade_date"]
    so_far = Window.partitionBy(*CONTRACT).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    rows = (days.join(closed, day, "left").join(entered, day, "left")
            .withColumn("_trade", F.last("_trade", True).over(so_far)).where(F.col("_trade").isNotNull()))
    moved = F.col("_close") - F.col("_trade.entry_price")
    still_open = F.when(F.col("_trade._left") > F.col("trade_date"), F.when(F.col("_trade.side") == "LONG", moved).otherwise(-moved))
    none = F.lit(0)
    return (rows.withColumn("closed_points", F.coalesce(F.sum("_points").over(so_far), none).cast("decimal(21,2)"))
            .withColumn("open_points", F.coalesce(still_open, none).cast("decimal(21,2)"))
            .withColumn("equity", (F.col("closed_points") + F.col("open_points")).cast("decimal(21,2)"))
            .withColumn("drawdown", (F.greatest(F.max("equity").over(so_far), none) - F.col("equity")).cast("decimal(21,2)"))
            .select(*day, "closed_points", "open_points", "equity", "drawdown"))


def _cross_side(now: Column, before: Column) -> Column:
    return F.when((now > 0) & (before <= 0), F.lit("LONG")).when((now < 0) & (before >= 0), F.lit("SHORT"))


def crossover_trades(bars: DataFrame, lengths: tuple[int, ...] = LENGTHS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Trades of the moving-average crossover for every pair fast < slow of ``lengths``.

    All averages and all pairs' crosses come from one ordering of the series.
    """
    pairs = list(combinations(sorted(set(lengths)), 2))
    x, w = ordered_series(bars, ("raw_symbol",), lookback=max(lengths), block_rows=max(block_rows, *lengths))
    close = prices.cents(F.col("close_price"))
    x = x.select("*", *[f(close).over(w.rowsBetween(1 - n, 0)).alias(f"_{name}{n}")
                        for n in lengths for name, f in (("sum", F.sum), ("count", F.count))])
    # The sign of fast minus slow average, exactly, for each pair.
    above = F.array(*[F.signum(F.col(f"_sum{a}") * F.col(f"_count{b}") - F.col(f"_sum{b}") * F.col(f"_count{a}"))
                      for a, b in pairs])
    x = x.withColumn("_now", above).withColumn("_before", F.lag("_now").over(w))
    pair = [F.struct(F.lit(a).alias("fast"), F.lit(b).alias("slow")) for a, b in pairs]
    crosses = F.array_compact(F.array(*[
        F.when(side.isNotNull(), F.struct(p.alias("pair"), side.alias("side")))
        for i, p in enumerate(pair) for side in [_cross_side(F.col("_now")[i], F.col("_before")[i])]]))
    invalid = prices.invalid_ohlc(*[F.col(f"{c}_price") for c in ("open", "high", "low", "close")])
    rows = (x.filter(F.col("_home") & ~invalid & F.col("instrument_id").isNotNull())
            .select(*CONTRACT, F.col("_seq").alias("_at"), "event_timestamp", "close_price",
                    crosses.alias("_crosses"))
            .checkpoint())
    decisions = (rows.withColumn("_cross", F.explode("_crosses"))
                 .select(*CONTRACT, "_at", "event_timestamp", "close_price", "_cross.pair.*", "_cross.side"))
    ends = _last_bars(rows).withColumn("_pair", F.explode(F.array(*pair))).select("*", "_pair.*").drop("_pair")
    return trades(decisions, ends, [*CONTRACT, "fast", "slow"], block_rows)


def crossover_length_sweep(bars: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Trading results per symbol and pair of moving-average lengths."""
    points = F.col("points")
    return crossover_trades(bars, lengths).groupBy("raw_symbol", "fast", "slow").agg(
        F.count(F.lit(1)).alias("trade_count"), F.count_if(points > 0).alias("winning_trades"),
        F.sum(points).alias("total_points"), F.min(points).alias("worst_points"))
