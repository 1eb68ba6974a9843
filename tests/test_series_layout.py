"""The series layout in blocks gives the same windows as one partition per series."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bars import bar, raw_df
from barsmith.operators import bars as bars_ops
from barsmith.operators import indicators, roll
from barsmith.operators.series import halo_layout, whole_layout


def _random_rows(seed=7):
    rng = random.Random(seed)
    rows = []
    start = dt.datetime(2024, 1, 1)
    for sym, days, dense in [("NQH4", 40, True), ("ESH4", 40, False), ("YMH4", 3, False)]:
        for dday in range(days):
            if not dense and rng.random() < 0.5:
                continue
            n = rng.randint(30, 120) if dense else rng.randint(1, 4)
            for m in rng.sample(range(600), n):
                t = start + dt.timedelta(days=dday, minutes=m)
                c = rng.randint(9000, 9100) / 4
                rows.append(bar(t, sym, c, c + rng.randint(0, 8) / 4, c - rng.randint(0, 8) / 4,
                                c + rng.choice([-0.25, 0, 0.25]), rng.choice([None, 1, 5, 9])))
    rows += rows[:25]  # exact repeats share a minute with their originals
    return rows


def test_halo_equals_whole_on_sparse_and_dense_series(spark):
    rows = _random_rows()
    bars = bars_ops.normalize_bars(raw_df(spark, rows))
    a = indicators.technical_indicators(bars, block_rows=64)
    b = indicators.technical_indicators(bars, strategy="whole")
    assert a.count() == len(rows)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_positions_are_exact(spark):
    df = spark.createDataFrame([(k, day, i) for k in ("a", "b") for day in range(6)
                                for i in range(day % 3 + 1)], "k string, day int, i int")
    x, _ = halo_layout(df, ["k"], [F.col("day"), F.col("i")], "day", lookback=2, block_rows=5)
    y, _ = whole_layout(df, ["k"], [F.col("day"), F.col("i")])
    home = x.filter("_home").select("k", "day", "i", "_seq")
    assert sorted(home.collect()) == sorted(y.select("k", "day", "i", "_seq").collect())
    halo = x.filter(~F.col("_home")).groupBy("k", "_block").count().collect()
    assert {r["count"] for r in halo} == {2}


def test_busy_day_spans_blocks_with_few_copies(spark):
    rows = spark.range(200_000).selectExpr("'NQH4' k", "1 day", "id")
    x, _ = halo_layout(rows, ["k"], [F.col("id")], "day", lookback=50)
    assert x.select("_block").distinct().count() >= 4
    assert x.count() < 1.05 * 200_000


def test_result_independent_of_row_order_and_partitions(spark):
    rows = _random_rows(11)
    base = indicators.technical_indicators(
        roll.continuous_bars(bars_ops.normalize_bars(raw_df(spark, rows))))
    shuffled = list(rows)
    random.Random(3).shuffle(shuffled)
    other = indicators.technical_indicators(roll.continuous_bars(
        bars_ops.normalize_bars(raw_df(spark, shuffled).repartition(5))))
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_null_series_keys_are_their_own_series(spark):
    rows = _random_rows(5)
    # Made-up rows: a share of the bars lose their instrument id.
    rows = [r[:3] + ((None,) if i % 7 == 0 else (r[3],)) + r[4:] for i, r in enumerate(rows)]
    bars = bars_ops.normalize_bars(raw_df(spark, rows))
    keys = ("raw_symbol", "instrument_id")
    a = indicators.technical_indicators(bars, keys=keys, block_rows=64)
    b = indicators.technical_indicators(bars, keys=keys, strategy="whole")
    assert a.count() == len(rows)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("block_rows", [7, 64])
def test_counted_copies_equal_whole(spark, block_rows):
    rows = _random_rows(13)
    rows += rows[40:43] * 300  # a few bars sent over and over, far beyond one block
    bars = bars_ops.normalize_bars(raw_df(spark, rows))
    a = indicators.technical_indicators(bars, strategy="copies", block_rows=block_rows)
    b = indicators.technical_indicators(bars, strategy="whole")
    assert a.count() == len(rows)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
