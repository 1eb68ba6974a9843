"""Column functions against exact rational arithmetic."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barsmith.functions import labels, prices

ints = st.integers(min_value=-10**9, max_value=10**9)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(ints, ints), min_size=50, max_size=50))
def test_ratio_comparisons_are_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", prices.ratio_above(F.col("n"), F.col("d"), 7, 10).alias("a"),
                    prices.ratio_below(F.col("n"), F.col("d"), 3, 10).alias("b")).collect()
    for r in got:
        if r.d == 0:
            assert not r.a and not r.b
        else:
            assert r.a == (Fraction(r.n, r.d) > Fraction(7, 10))
            assert r.b == (Fraction(r.n, r.d) < Fraction(3, 10))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**11, 10**11), st.integers(1, 50)), min_size=50, max_size=50))
def test_means_are_correctly_rounded(spark, pairs):
    df = spark.createDataFrame(pairs, "s long, n long")
    got = df.select("s", "n", prices.mean_of_cents(F.col("s"), F.col("n")).alias("m")).collect()
    for r in got:
        assert r.m == float(Fraction(r.s, 100 * r.n))


def test_labels_and_decisions(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (-1, -2), (-1, 0), (0, 5), (None, 1)], "d1 int, d5 int")
    got = [r.m for r in df.select(labels.momentum_classification(F.col("d1"), F.col("d5")).alias("m"))
           .collect()]
    assert got == ["STRONG_UP", "WEAK_UP", "STRONG_DOWN", "WEAK_DOWN", "NEUTRAL", "NEUTRAL"]
    votes = spark.createDataFrame([(2, 0), (1, 0), (0, 3), (0, 1), (3, 1), (0, 0)], "u int, d int")
    got = [r.x for r in votes.select(labels.decision(F.col("u"), F.col("d")).alias("x")).collect()]
    assert got == ["STRONG_BUY", "BUY", "STRONG_SELL", "SELL", "HOLD", "HOLD"]


def test_date_parsing_edges(spark):
    import datetime as dt

    from barsmith.functions import timecols
    from barsmith.operators.symbology import parse_iso_date
    df = spark.createDataFrame(
        [("2025-09-15", "landing/J/xfut-md1-20250915.ohlcv-1m.csv.zst"),
         ("2025/09/15", "landing/J/xfut-md1-2025091.csv.zst"),
         ("2025-02-30", "landing/J/xfut-md1-20251340.csv.zst"),
         ("", "landing/J/notes.txt"),
         ("2025-9-15", None)], "d string, p string")
    got = [(r.a, r.b) for r in df.select(parse_iso_date(F.col("d")).alias("a"),
                                         timecols.file_date(F.col("p")).alias("b")).collect()]
    assert got == [(dt.date(2025, 9, 15), dt.date(2025, 9, 15)), (None, None), (None, None),
                   (None, None), (None, None)]
