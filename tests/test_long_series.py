"""Averages, sessions and patterns that reach across blocks, and quantiles from merged summaries."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from barsmith.operators import asof, exponential
from barsmith.operators.bars import normalize_bars
from compare import assert_same_bag


def followed(closes):
    """Bar by bar: the three averages and the strength index after each close."""
    ema, gain, loss, last, rows = dict.fromkeys((10, 20, 50)), None, None, None, []
    for close in closes:
        if close is not None:
            for n, e in ema.items():
                ema[n] = close if e is None else e + (close - e) * 2 / (n + 1)
            if last is not None:
                up, down = max(close - last, 0.0), max(last - close, 0.0)
                gain, loss = (up, down) if gain is None else (gain + (up - gain) / 14, loss + (down - loss) / 14)
            last = close
        rows.append((*ema.values(), 100 * gain / (gain + loss) if gain is not None and gain + loss > 0 else None))
    return rows


@pytest.mark.parametrize("block_rows", [1, 7, 64, 50_000])
def test_averages_do_not_depend_on_blocks(spark, block_rows):
    draw = random.Random(11)
    start, rows, want = dt.datetime(2024, 1, 2), [], []
    for symbol, gaps in (("A", 0.0), ("B", 0.3), ("C", 0.97), ("D", 1.0)):
        price, closes = 100.0, []
        for k in range(180):
            price += draw.choice([0, 0, 0.25, -0.25, 1.5])
            closes.append(None if draw.random() < gaps or k < 3 and symbol == "B" else price)
        closes[-40:-20] = [closes[-41]] * 20  # a flat stretch
        for k, close in enumerate(closes):
            time = start + dt.timedelta(minutes=k)
            rows.append((time, 33, 1, k, None, None, None, close and Decimal(close), 1, symbol, time.date(), time.hour))
        want += [(symbol, k, *row) for k, row in enumerate(followed(closes))]
    draw.shuffle(rows)
    bars = spark.createDataFrame(rows, "event_timestamp timestamp_ntz, record_type int, publisher_id int, instrument_id long, "
                                 "open_price decimal(10,2), high_price decimal(10,2), low_price decimal(10,2), close_price decimal(10,2), "
                                 "volume long, raw_symbol string, trade_date date, hour_of_day int")
    found = exponential.exponential_indicators(bars, block_rows).select(
        "raw_symbol", "instrument_id", "ema_10", "ema_20", "ema_50", "rsi_14")
    assert_same_bag([tuple(r) for r in found.collect()], want)


def test_last_known_value(spark):
    draw = random.Random(2)
    known = {(draw.choice("ab"), draw.randrange(60)): k for k in range(30)}
    asked = {(draw.choice("abc"), draw.randrange(60)) for _ in range(80)} | {("a", None)}
    found = asof.last_known(spark.createDataFrame([(*k, v) for k, v in known.items()], "s string, t int, v int"),
                            spark.createDataFrame(sorted(asked, key=repr), "s string, t int"), ["s"], "t", "v")
    want = [(s, t, max(((u, v) for (r, u), v in known.items() if r == s and t is not None and u <= t), default=(0, None))[1])
            for s, t in asked]
    assert_same_bag([tuple(r) for r in found.collect()], want)
