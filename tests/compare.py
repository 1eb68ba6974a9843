"""Row comparison helpers: Spark results against DuckDB statements or hand-built rows."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["minute_bars", "symbology", "deliveries", "landed_files", "csv_lines", "replayed_bars"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda r: repr(sort_key(r)))


def assert_same_bag(got_rows, want_rows, context=""):
    got, want = normalized(got_rows), normalized(want_rows)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(f"{context}: {len(got)} rows vs {len(want)} expected; "
                             f"unexpected {extra}; missing {missing}")


def assert_matches_sql(df, data_dir, sql, context=""):
    cols, want = duck_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert_same_bag([tuple(r) for r in df.collect()], want, context)
