"""Builders for small raw bar tables used by the hand-worked cases (made-up market rows)."""

import datetime as dt
from decimal import Decimal

from barsmith.schemas import RAW_BARS


def d(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def bar(ts, symbol, o, h, l, c, v, inst=100, src="landing/J/f.csv.zst"):
    text = ts if isinstance(ts, str) or ts is None else ts.strftime("%Y-%m-%dT%H:%M:%S.000000000Z")
    return (text, 33, 1, inst, d(o), d(h), d(l), d(c), v, symbol, src)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_BARS)


def minutes(start: dt.datetime, n: int):
    return [start + dt.timedelta(minutes=i) for i in range(n)]
