"""Hand-worked cases: roll ties and NULLs, signal rules, flat bars, daily boundaries, symbols."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from bars import bar, minutes, raw_df
from barsmith.operators import bars as bars_ops
from barsmith.operators import daily, indicators, roll, signals, symbology

DAY = dt.datetime(2024, 1, 2, 9, 30)


def cont_of(spark, rows, **kw):
    return roll.continuous_bars(bars_ops.normalize_bars(raw_df(spark, rows)), **kw)


def test_roll_keeps_ties_and_skips_null_winners(spark):
    rows = []
    def day(n, m=0):
        return DAY + dt.timedelta(days=n, minutes=m)
    rows += [bar(day(0), "NQH4", 1, 1, 1, 1, 100), bar(day(0, 1), "NQH4", 1, 1, 1, 1, 50),
             bar(day(0), "NQM4", 1, 1, 1, 1, 120)]
    rows += [bar(day(1), "NQH4", 1, 1, 1, 1, 80), bar(day(1), "NQM4", 1, 1, 1, 1, 80)]
    rows += [bar(day(2), "NQH4", 1, 1, 1, 1, 10), bar(day(2), "NQM4", 1, 1, 1, 1, 200)]
    rows += [bar(day(3), "NQH4", 1, 1, 1, 1, 300), bar(day(3), "NQM4", 1, 1, 1, 1, 100)]
    rows += [bar(day(4), "NQM4", 1, 1, 1, 1, 5), bar(day(4), "NQH4-NQM4", 1, 1, 1, 1, 9)]
    rows += [bar(day(5), "NQM4", 1, 1, 1, 1, None)]
    rows += [bar(day(6), None, 1, 1, 1, 1, 50), bar(day(6), "NQM4", 1, 1, 1, 1, 10)]
    got = cont_of(spark, rows).groupBy("trade_date").agg(
        F.array_sort(F.collect_set("raw_symbol")).alias("s"), F.count("*").alias("n")).collect()
    kept = {r.trade_date.day - 2: (r.s, r.n) for r in got}
    assert kept == {0: (["NQH4"], 2), 1: (["NQH4", "NQM4"], 2), 2: (["NQM4"], 1),
                    3: (["NQH4"], 1), 4: (["NQH4-NQM4"], 1)}
    single = cont_of(spark, rows, tie_break=True).filter(F.col("trade_date") == "2024-01-03")
    assert [r.raw_symbol for r in single.collect()] == ["NQH4"]


def _flat_then(spark, last, tenth=None):
    rows = [bar(t, "NQH4", 100, 100, 100, 100, 10) for t in minutes(DAY, 10)]
    if tenth is not None:
        rows[9] = bar(DAY + dt.timedelta(minutes=9), "NQH4", *tenth)
    rows.append(bar(DAY + dt.timedelta(minutes=10), "NQH4", *last))
    sig = signals.signal_frame(indicators.indicator_frame(cont_of(spark, rows)))
    return sig


@pytest.mark.parametrize("last, tenth, decision", [
    ((100, 102, 100, 102, 100), None, "STRONG_BUY"),
    ((100, 102, 100, 102, 10), None, "BUY"),
    ((100, 100, 98, 98, 100), None, "STRONG_SELL"),
    ((100, 100, 98, 98, 10), None, "SELL"),
    ((90, 92, 90, 91, 100), (90, 90, 90, 90, 10), "HOLD"),
    ((100, 100, 100, 100, 10), None, None),
    ((100, 101, 100, 102, 100), None, None),
])
def test_signal_cases(spark, last, tenth, decision):
    sig = _flat_then(spark, last, tenth)
    rows = signals.trading_signals(sig).collect()
    assert [r.algorithm_signal for r in rows] == ([decision] if decision else [])
    if decision == "HOLD":
        r = rows[0]
        assert (r.ma_crossover_signal, r.breakout_signal, r.mean_reversion_signal) == (
            "MA_CROSS_DOWN", "BREAKOUT_DOWN", "MEAN_REVERT_UP")
    if last == (100, 101, 100, 102, 100):
        active = signals.active_signals(sig).collect()
        assert len(active) == 1 and active[0].bullish_signal_count == 3


def test_sixty_flat_bars_are_sideways_neutral_normal(spark):
    rows = [bar(t, "NQH4", 100.10, 100.10, 100.10, 100.10, 7) for t in minutes(DAY, 60)]
    ti = indicators.technical_indicators(cont_of(spark, rows)).collect()
    assert len(ti) == 60
    assert {(r.trend_direction, r.momentum_classification, r.volatility_classification)
            for r in ti} == {("SIDEWAYS", "NEUTRAL", "NORMAL_VOLATILITY")}
    assert {r.close_position for r in ti} == {0.5}
    sig = signals.signal_frame(indicators.indicator_frame(cont_of(spark, rows)))
    assert sig.filter(F.col("ma_crossover_signal").isNotNull()).count() == 0


def _daily_rows(start, n):
    out = []
    for i, t in enumerate(minutes(start, n)):
        c = 100 + i
        out.append(bar(t, "NQH4", c - 0.25, c + 0.5, c - 0.5, c, i + 1))
    return out


def test_daily_summary_101_bars(spark):
    rows = _daily_rows(dt.datetime(2024, 1, 2, 9, 0), 101)
    summ = daily.daily_summary(indicators.indicator_frame(cont_of(spark, rows))).collect()
    assert len(summ) == 1
    r = summ[0]
    assert (r.market_open_time, r.market_close_time) == (dt.datetime(2024, 1, 2, 9, 0),
                                                          dt.datetime(2024, 1, 2, 10, 40))
    assert r.session_type == "REGULAR_SESSION" and r.minutes_traded == 101
    assert (r.up_minutes, r.down_minutes) == (100, 0)
    assert [float(x) for x in (r.daily_open, r.daily_high, r.daily_low, r.daily_close, r.daily_range)] == [
        99.75, 200.5, 99.5, 200.0, 101.0]
    assert r.avg_minute_range == 1.0
    assert (r.daily_volume, r.avg_minute_volume, r.max_minute_volume) == (5151, 51.0, 101)
    assert (r.eod_sma_10, r.eod_sma_20, r.eod_sma_50) == (195.5, 190.5, 175.5)
    assert math.isclose(r.price_volatility, math.sqrt(858.5), rel_tol=1e-12)


@pytest.mark.parametrize("start, n, rows, session", [
    (dt.datetime(2024, 1, 2, 9, 0), 100, 0, None),
    (dt.datetime(2024, 1, 2, 8, 59), 101, 1, "EXTENDED_SESSION"),
    (dt.datetime(2024, 1, 2, 15, 20), 101, 1, "EXTENDED_SESSION"),
    (dt.datetime(2024, 1, 2, 15, 19), 101, 1, "REGULAR_SESSION"),
])
def test_daily_boundaries(spark, start, n, rows, session):
    summ = daily.daily_summary(indicators.indicator_frame(
        cont_of(spark, _daily_rows(start, n)))).collect()
    assert len(summ) == rows
    if rows:
        assert summ[0].session_type == session


def test_symbol_decoding(spark):
    sym = spark.createDataFrame(
        [(s, 1, "2024-01-02") for s in ["NQM5", "NQZ25", "NQM5-NQU5", "NQH", "NQA5", "NQ",
                                        "ESM5", "nqm5", None]],
        "raw_symbol string, instrument_id bigint, date string")
    got = {r.raw_symbol: (r.contract_month_code, r.contract_year_code, r.contract_type,
                          r.contract_month_name)
           for r in symbology.contract_dimension(sym).collect()}
    assert got == {
        "NQM5": ("M", None, "OUTRIGHT", "June"),
        "NQZ25": ("Z", "2", "OUTRIGHT", "December"),
        "NQM5-NQU5": ("M", "5", "SPREAD", "June"),
        "NQH": (None, None, "OUTRIGHT", "March"),
        "NQA5": ("A", None, "OUTRIGHT", "Unknown"),
        "NQ": (None, None, "OUTRIGHT", "Unknown"),
    }
    fixed = {r.raw_symbol: r.contract_year_code
             for r in symbology.contract_dimension(sym, year_min_length=4).collect()}
    assert (fixed["NQM5"], fixed["NQZ25"], fixed["NQH"]) == ("5", "2", None)


def test_dates_and_hours_ignore_session_zone(spark):
    rows = [bar("2024-03-10T01:02:03Z", "NQH4", 1, 1, 1, 1, 1),
            bar("2024-03-10T23:59:00.123456789Z", "NQH4", 1, 1, 1, 1, 1)]
    got = bars_ops.normalize_bars(raw_df(spark, rows)).collect()
    assert [(r.trade_date, r.hour_of_day) for r in got] == [
        (dt.date(2024, 3, 10), 1), (dt.date(2024, 3, 10), 23)]
    assert got[1].event_timestamp == dt.datetime(2024, 3, 10, 23, 59, 0, 123456)


def test_roll_against_brute_force(spark):
    import random
    rng = random.Random(17)
    rows = []
    for n in range(400):
        day = DAY + dt.timedelta(days=rng.randint(0, 5), minutes=rng.randint(0, 50))
        sym = rng.choice(["NQH4", "NQM4", "NQU4", None, "nqh4", "NQH4 "])
        vol = rng.choice([None, 1, 2, 3, 5])
        rows.append(bar(day, sym, 1, 1, 1, 1, vol, inst=n % 3))
    rows.append(bar(None, "NQH4", 1, 1, 1, 1, 99))
    totals = {}
    for r in rows:
        ts, sym, vol = r[0], r[9], r[8]
        if ts is None:
            continue
        key = (ts[:10], sym)
        totals.setdefault(key, None)
        if vol is not None:
            totals[key] = (totals[key] or 0) + vol
    best = {}
    for (d, sym), v in totals.items():
        if v is not None:
            best[d] = max(best.get(d, v), v)
    winners = {(d, s) for (d, s), v in totals.items() if v is not None and v == best[d] and s is not None}
    expected = sorted((r[0][:10], r[9]) for r in rows if r[0] is not None and (r[0][:10], r[9]) in winners)
    got = sorted((str(r.trade_date), r.raw_symbol) for r in cont_of(spark, rows).collect())
    assert got == expected


def test_exchange_time_follows_daylight_saving(spark):
    rows = [bar("2024-03-10T06:59:00Z", "NQH4", 1, 1, 1, 1, 1), bar("2024-03-10T07:00:00Z", "NQH4", 1, 1, 1, 1, 1),
            bar("2024-03-10T13:30:00Z", "NQH4", 1, 1, 1, 1, 1)]
    got = bars_ops.exchange_time_sessions(cont_of(spark, rows)).orderBy("event_timestamp").collect()
    assert [(r.local_timestamp, r.local_hour, r.trading_session) for r in got] == [
        (dt.datetime(2024, 3, 10, 1, 59), 1, "EXTENDED_HOURS"),
        (dt.datetime(2024, 3, 10, 3, 0), 3, "EXTENDED_HOURS"),
        (dt.datetime(2024, 3, 10, 9, 30), 9, "REGULAR_HOURS")]
