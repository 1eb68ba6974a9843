"""The volume roll: which contract leads each trade date, and its continuous series.

Each trade date's winner is the symbol with the largest total volume that day
(ties keep every tied symbol).  The continuous series is every bar of the
winning symbols.  The work is an aggregate down to (date, symbol) totals, a
per-date maximum over that small table, and a semi join of the bars against
the winners, which is broadcast when its size is checked to be small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import symbols
from barsmith.operators.joins import semi_join_small
from barsmith.operators.series import halo_layout
from barsmith.schemas import BAR_COLUMNS


def daily_symbol_volume(bars: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Total non-NULL volume per trade date and raw symbol (NULL keys are their own groups)."""
    return bars.groupBy("trade_date", *extra_keys, "raw_symbol").agg(
        F.sum("volume").alias("daily_volume"))


def daily_max_volume(totals: DataFrame) -> DataFrame:
    """Largest symbol total per trade date, the NULL date included."""
    return totals.groupBy("trade_date").agg(F.max("daily_volume").alias("max_daily_volume"))


def dominant_contract(totals: DataFrame, group_keys: tuple[str, ...] = ("trade_date",)) -> DataFrame:
    """Symbols whose total equals the largest total of their group, keeping all ties.

    The window runs over the (date, symbol) totals, which are small next to
    the bars.  NULL dates and groups whose totals are all NULL have no winner.
    """
    top = F.max("daily_volume").over(Window.partitionBy(*group_keys))
    return (totals.filter(F.col("trade_date").isNotNull())
            .withColumn("_top", top)
            .filter(F.col("daily_volume") == F.col("_top"))
            .drop("_top"))


def continuous_bars(bars: DataFrame, tie_break: bool = False, by_product: bool = False,
                    broadcast_rows: int = 2_000_000) -> DataFrame:
    """Stitch each trade date's highest-volume symbol(s) into one continuous series.

    ``bars`` are typed bars (``normalize_bars``).  With ``tie_break`` only the
    smallest tied symbol is kept; with ``by_product`` the roll competes within
    each product (the two-character root) and a ``product`` column is added.
    Bars with a NULL symbol or date never appear.
    """
    keys = ("trade_date", "product") if by_product else ("trade_date",)
    src = bars.withColumn("product", symbols.product(F.col("raw_symbol"))) if by_product else bars
    totals = daily_symbol_volume(src, ("product",) if by_product else ())
    winners = dominant_contract(totals, keys).filter(F.col("raw_symbol").isNotNull())
    if tie_break:
        first = F.min("raw_symbol").over(Window.partitionBy(*keys))
        winners = winners.withColumn("_first", first).filter(
            F.col("raw_symbol") == F.col("_first")).drop("_first")
    winners = winners.select("trade_date", "raw_symbol")
    out = semi_join_small(src, winners, ["trade_date", "raw_symbol"], broadcast_rows)
    cols = BAR_COLUMNS + (["product"] if by_product else [])
    return out.select(*cols)


def roll_calendar(winners: DataFrame) -> DataFrame:
    """Per trade date, the sorted winning symbols and whether they changed from the previous date.

    The previous date is the latest earlier date that has a winner row.  The
    dates are cut into blocks with the last date of the block before copied in
    (``halo_layout``), so the ordered comparison never runs in a single task.
    """
    per_day = (winners.groupBy("trade_date")
               .agg(F.array_sort(F.array_distinct(F.collect_list("raw_symbol"))).alias("winners"))
               .withColumn("_year", F.year("trade_date")))
    x, w = halo_layout(per_day, [], [F.col("trade_date")], "_year", lookback=1)
    return (x.select("trade_date", "winners", "_home",
                     F.lag("trade_date").over(w).alias("previous_date"),
                     F.lag("winners").over(w).alias("_prev"))
            .filter(F.col("_home"))
            .select("trade_date", "winners",
                    F.size("winners").cast("int").alias("winner_count"),
                    "previous_date",
                    F.coalesce(F.col("_prev") != F.col("winners"), F.lit(False)).alias("rolled")))


def volume_share(totals: DataFrame) -> DataFrame:
    """Each symbol's share of its date's total volume and whether it won the roll."""
    w = Window.partitionBy("trade_date")
    day_sum = F.sum("daily_volume").over(w)
    day_max = F.max("daily_volume").over(w)
    return (totals.filter(F.col("trade_date").isNotNull())
            .select("trade_date", "raw_symbol", "daily_volume",
                    F.when(day_sum != 0, F.col("daily_volume").cast("double") /
                           day_sum.cast("double")).alias("share"),
                    F.coalesce(F.col("daily_volume") == day_max, F.lit(False)).alias("is_winner")))
