"""Trades, back-adjusted prices and curated bars on small made-up histories."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bars import bar, raw_df
from barsmith.operators import backtest, history
from barsmith.operators import bars as bars_ops

START = dt.datetime(2024, 1, 2, 9, 0)
KEYS = "k string, _at bigint, event_timestamp timestamp_ntz, close_price decimal(10,2)"


def expected_trades(decisions, last):
    """One contract's trades, bar by bar."""
    out, held = [], None
    for at, price, side in decisions:
        if held and held[1] != side:
            out.append((held[1], held[0], price, "signal"))
            held = None
        held = held or (price, side)
    return out + ([(held[1], held[0], last, "end")] if held else [])


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_trades_follow_sides_across_blocks(spark, block_rows):
    rng = random.Random(4)
    made = {k: [(at, Decimal(rng.randint(1, 99)), rng.choice(["LONG", "SHORT"]))
                for at in sorted(rng.sample(range(60), n))] for k, n in (("a", 30), ("b", 1), ("c", 0))}
    at_time = [START + dt.timedelta(minutes=i) for i in range(60)]
    decisions = spark.createDataFrame([(k, at, at_time[at], p, s) for k, v in made.items() for at, p, s in v],
                                      KEYS + ", side string")
    last = spark.createDataFrame([(k, 59, at_time[59], Decimal(50)) for k in made], KEYS)
    got = backtest.trades(decisions, last, ["k"], block_rows).orderBy("k", "trade_no").collect()
    for k, v in made.items():
        mine = [r for r in got if r.k == k]
        assert [r.trade_no for r in mine] == list(range(1, len(mine) + 1))
        assert [(r.side, r.entry_price, r.exit_price, r.exit_reason) for r in mine] == expected_trades(v, Decimal(50))
        assert all(r.points == (r.exit_price - r.entry_price) * (1 if r.side == "LONG" else -1) for r in mine)


def test_rolls_shift_earlier_prices(spark):
    def day(n, symbol, inst, close, volume):
        return bar(START + dt.timedelta(days=n), symbol, close, close, close, close, volume, inst)
    rows = [day(0, "NQH4", 1, 100, 9), day(0, "NQM4", 2, 103, 1), day(1, "NQH4", 1, 101, 1), day(1, "NQM4", 2, 105, 9),
            day(2, "NQU4", 3, 200, 9), day(2, "NQH4-NQM4", 4, 5, 99)]  # the third contract has no earlier price: no gap
    got = history.back_adjusted_history(bars_ops.normalize_bars(raw_df(spark, rows))).orderBy("event_timestamp").collect()
    assert [(r.instrument_id, r.close_price, r.adjustment) for r in got] == [(1, 103, 3), (2, 105, 0), (3, 200, 0)]


def test_curated_bars_keep_the_latest_version(spark):
    def at(m, symbol, inst, close, volume, day, high=9):
        return bar(START + dt.timedelta(minutes=m), symbol, 5, high, 1, close, volume, inst,
                   f"landing/J/xfut-md1-202401{day}.csv.zst")
    raw = raw_df(spark, [at(0, "NQH4", 1, 5, 7, "02"), at(0, "NQH4", 1, 6, 3, "04"), at(1, None, 1, 5, 7, "02"),
                         at(2, "NQH4", None, 5, 7, "02"), at(3, None, 2, 5, 7, "02"), at(4, "NQH4", 1, 5, None, "02"),
                         at(5, "NQH4", 1, 5, 7, "02", high=2)])
    names = spark.createDataFrame([("NQH4", 1, "2024-01-02"), ("nqm4", 1, "2024-01-02"), ("NQU4", 2, "2024-01-02"),
                                   ("NQZ4", 2, "2024-01-02")], "raw_symbol string, instrument_id bigint, date string")
    judged = history.judged_bars(raw, names)
    best = history.curated_bar_history(judged).orderBy("event_timestamp").collect()
    assert [(r.raw_symbol, r.instrument_id, r.close_price, r.delivered_rows) for r in best] == [
        ("NQH4", 1, 6, 2), ("NQH4", 1, 5, 1), ("NQH4", 1, 5, 1)]
    aside = judged.filter(F.col("reason").isNotNull())
    assert sorted(r.reason for r in aside.collect()) == ["invalid_prices", "no_symbol", "no_volume"]
    assert sum(r.delivered_rows for r in best) + aside.count() == raw.count()
