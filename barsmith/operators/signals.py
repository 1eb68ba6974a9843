"""Rule-based trading signals, their votes and the buy/sell decision.

The four rules read the indicator frame's exact helper columns (cent sums,
counts and lagged cents), so every threshold is decided exactly.  All rules
are evaluated on every bar before any filter; invalid bars feed the windows
of their neighbours and are removed only at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions import labels, prices, timecols
from barsmith.operators.bars import risk_ratio_col
from barsmith.operators.series import BLOCK_ROWS, ahead_layout
from barsmith.schemas import SIGNAL_COLUMNS

SIGNAL_NAMES = ["ma_crossover_signal", "breakout_signal", "mean_reversion_signal",
                "momentum_signal"]


def ma_crossover():
    """``MA_CROSS_UP`` / ``MA_CROSS_DOWN`` where sma_10 crosses sma_20 since the previous row."""
    cmp, prev = F.col("_cmp"), F.col("_prev_cmp")
    return (F.when((cmp > 0) & (prev <= 0), F.lit("MA_CROSS_UP"))
            .when((cmp < 0) & (prev >= 0), F.lit("MA_CROSS_DOWN")))


def breakout():
    """High-volume close above the high, or below the low, of the bar five rows back."""
    loud = F.col("volume") * F.col("_vn10") * 2 > F.col("_vs10") * 3
    return (F.when(loud & (F.col("_close_c") > F.col("_high5_c")), F.lit("BREAKOUT_UP"))
            .when(loud & (F.col("_close_c") < F.col("_low5_c")), F.lit("BREAKOUT_DOWN")))


def mean_reversion():
    """High-volatility bar at least 0.5% from sma_20 whose last change turns back toward it."""
    hot = F.col("volatility_classification") == "HIGH_VOLATILITY"
    scaled = F.col("_close_c") * F.col("_n20") * 1000
    d1 = F.col("price_change_1m")
    return (F.when(hot & (scaled < F.col("_s20") * 995) & (d1 > 0), F.lit("MEAN_REVERT_UP"))
            .when(hot & (scaled > F.col("_s20") * 1005) & (d1 < 0), F.lit("MEAN_REVERT_DOWN")))


def momentum():
    """Above-average volume, strong momentum and a close near the bar's high or low."""
    busy = F.col("volume") * F.col("_vn10") > F.col("_vs10")
    num = F.col("_close_c") - F.col("_low_c")
    den = F.col("_high_c") - F.col("_low_c")
    mom = F.col("momentum_classification")
    return (F.when(busy & (mom == "STRONG_UP") & prices.ratio_above(num, den, 7, 10),
                   F.lit("MOMENTUM_UP"))
            .when(busy & (mom == "STRONG_DOWN") & prices.ratio_below(num, den, 3, 10),
                  F.lit("MOMENTUM_DOWN")))


def signal_frame(x: DataFrame) -> DataFrame:
    """Indicator frame plus the four signals, vote counts, decision, risk ratio and session."""
    x = x.select("*",
                 ma_crossover().alias("ma_crossover_signal"),
                 breakout().alias("breakout_signal"),
                 mean_reversion().alias("mean_reversion_signal"),
                 momentum().alias("momentum_signal"))
    sigs = [F.col(c) for c in SIGNAL_NAMES]
    x = x.select("*",
                 labels.vote_count(sigs, "UP").alias("bullish_signal_count"),
                 labels.vote_count(sigs, "DOWN").alias("bearish_signal_count"))
    return x.select(
        "*",
        labels.decision(F.col("bullish_signal_count"), F.col("bearish_signal_count"))
        .alias("algorithm_signal"),
        risk_ratio_col().alias("risk_ratio"),
        timecols.session_label(F.col("hour_of_day")).alias("trading_session"),
        prices.invalid_ohlc(F.col("open_price"), F.col("high_price"), F.col("low_price"),
                            F.col("close_price")).alias("_invalid"),
    )


VOTE_COLUMNS = ["event_timestamp", "raw_symbol", *SIGNAL_NAMES, "bullish_signal_count",
                "bearish_signal_count", "algorithm_signal"]


def signal_votes(sig: DataFrame) -> DataFrame:
    """Votes and decision for every bar, no filter."""
    return sig.select(*VOTE_COLUMNS)


def active_signals(sig: DataFrame) -> DataFrame:
    """Bars with at least one vote, invalid bars included."""
    votes = F.col("bullish_signal_count") + F.col("bearish_signal_count")
    return sig.filter(votes > 0).select(*VOTE_COLUMNS)


def trading_signals(sig: DataFrame, sort: bool = True) -> DataFrame:
    """Valid bars with at least one vote, newest first (``sort=False`` leaves them unsorted)."""
    votes = F.col("bullish_signal_count") + F.col("bearish_signal_count")
    out = sig.filter((votes > 0) & ~F.col("_invalid")).select(*SIGNAL_COLUMNS)
    return signals_newest_first(out) if sort else out


def signals_newest_first(signals: DataFrame) -> DataFrame:
    """Signal rows in descending time (a range-partitioned global sort)."""
    return signals.orderBy(F.col("event_timestamp").desc_nulls_first())


def daily_signal_counts(signals: DataFrame) -> DataFrame:
    """Signal rows per trade date, symbol and decision."""
    return signals.groupBy("trade_date", "raw_symbol", "algorithm_signal").agg(
        F.count(F.lit(1)).alias("signal_count"))


def signal_hour_profile(signals: DataFrame) -> DataFrame:
    """Signal rows and distinct symbols per UTC hour, session label and decision."""
    return signals.groupBy("hour_of_day", "trading_session", "algorithm_signal").agg(
        F.count(F.lit(1)).alias("signal_count"),
        F.count_distinct("raw_symbol").alias("symbol_count"))


def confirmed_crossovers(sig: DataFrame, within: int = 15, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each crossover with what the next ``within`` rows of its series make of it.

    The first row that decides counts: another cross replaces it, and a breakout in its
    direction confirms it.  Without either it has expired, or is open if the series ends
    first.  Blocks also get the first rows of the block after them to look ahead.
    """
    cross, broke = F.col("ma_crossover_signal"), F.col("breakout_signal")
    rows, w = ahead_layout(sig.select("event_timestamp", "raw_symbol", "instrument_id", "close_price", cross, broke, "_seq"),
                           ["raw_symbol"], within, block_rows)
    following = w.rowsBetween(1, within)
    row = F.struct("_seq", cross.isNotNull().alias("replaces"), "event_timestamp", "close_price")
    decides = {way: F.min(F.when(cross.isNotNull() | (broke == f"BREAKOUT_{way}"), row)).over(following) for way in ("UP", "DOWN")}
    found = rows.select("*", F.when(cross == "MA_CROSS_UP", decides["UP"]).when(cross == "MA_CROSS_DOWN", decides["DOWN"]).alias("next"),
                        F.count(F.lit(1)).over(following).alias("seen"))
    outcome = (F.when(F.col("next.replaces"), "replaced").when(F.col("next").isNotNull(), "confirmed")
               .when(F.col("seen") == within, "expired").otherwise("open"))
    confirmed = F.col("outcome") == "confirmed"
    return (found.where(cross.isNotNull() & F.col("_home")).withColumn("outcome", outcome).select(
        "event_timestamp", "raw_symbol", "instrument_id", "close_price", "ma_crossover_signal", "outcome",
        F.when(confirmed, F.col("next._seq") - F.col("_seq")).cast("int").alias("bars_waited"),
        F.when(confirmed, F.col("next.event_timestamp")).alias("confirm_timestamp"),
        F.when(confirmed, F.col("next.close_price")).alias("confirm_price")))


def signal_rule_scorecard(sig: DataFrame, horizons: tuple[int, ...] = (1, 5, 15), block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often, and by how many points, each rule was right some rows after it fired.

    Firings are those of the signal table.  One counts if its series has a row so many
    rows further on, of the same instrument and with a close.
    """
    columns = ["raw_symbol", "instrument_id", "_close_c", "_seq", "_invalid", *SIGNAL_NAMES]
    rows, w = ahead_layout(sig.select(*columns), ["raw_symbol"], max(horizons), block_rows)
    later = F.array(*(F.struct(F.lit(h).alias("horizon"), F.lead("instrument_id", h).over(w).alias("id"),
                               F.lead("_close_c", h).over(w).alias("close")) for h in horizons))
    fired = (rows.withColumn("later", later).where(F.col("_home") & ~F.col("_invalid"))
             .withColumn("signal_name", F.explode(F.array_compact(F.array(*SIGNAL_NAMES))))
             .select("raw_symbol", "signal_name", "instrument_id", "_close_c", F.inline("later"))
             .where("id = instrument_id and close is not null"))
    gain = F.when(F.col("signal_name").endswith("UP"), F.col("close") - F.col("_close_c")).otherwise(F.col("_close_c") - F.col("close"))
    return fired.groupBy("raw_symbol", "signal_name", "horizon").agg(
        F.count(F.lit(1)).alias("fired_count"), F.count_if(gain > 0).alias("right_count"),
        prices.mean_of_cents(F.sum(gain), F.count(F.lit(1))).alias("mean_points"))


DECISION = ["event_timestamp", "raw_symbol", "instrument_id", "close_price", "algorithm_signal"]


def signal_revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Decisions that two versions of the signal table hold a different number of times."""
    both = (old.select(*DECISION, F.lit(1).alias("_old"), F.lit(0).alias("_new"))
            .union(new.select(*DECISION, F.lit(0), F.lit(1))))
    return (both.groupBy(*DECISION).agg(F.sum("_old").alias("old_rows"), F.sum("_new").alias("new_rows"))
            .where("old_rows != new_rows"))
