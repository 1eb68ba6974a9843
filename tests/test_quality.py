"""Quality checks on hand-built rows and the full report's shape."""

from pyspark.sql import functions as F

from barsmith import jobs
from barsmith.operators import quality


def test_not_null_and_unique_on_starter_rows(spark):
    first, second = quality.starter_tables(spark)
    assert quality.check_not_null(first, ["id"]).count() == 1
    assert quality.check_unique(first, "id").count() == 0
    assert quality.check_not_null(second, ["id"]).count() == 0
    dup = spark.createDataFrame([(1,), (1,), (None,), (None,)], "id int")
    rows = quality.check_unique(dup, "id").collect()
    assert [(r.id, r.occurrences) for r in rows] == [(1, 2)]


def test_accepted_values_ignores_null(spark):
    df = spark.createDataFrame([("UPTREND",), ("FLAT",), (None,)], "trend_direction string")
    rows = quality.check_accepted_values(df, "t", "trend_direction",
                                         ["UPTREND", "DOWNTREND", "SIDEWAYS"]).collect()
    assert [(r.value, r.occurrences) for r in rows] == [("FLAT", 1)]


def test_quality_report_rows(spark, sf_mid):
    rep = {(r.dataset, r.column_name, r.check_name): (r.failures, r.passed)
           for r in jobs.quality_report(spark, sf_mid).collect()}
    assert len(rep) == 17
    assert rep[("starter_first", "id", "not_null")] == (1, False)
    assert rep[("starter_first", "id", "unique")] == (0, True)
    assert rep[("starter_second", "id", "not_null")] == (0, True)
    assert rep[("technical_indicators", "trend_direction", "accepted_values")] == (0, True)
    nulls = jobs.check_not_null(spark, sf_mid).groupBy("checked_column").count().collect()
    for r in nulls:
        assert rep[("continuous_bars", r.checked_column, "not_null")][0] == r["count"]
    days = jobs.daily_summary(spark, sf_mid)
    dups = days.groupBy("trade_date").count().filter(F.col("count") > 1).count()
    assert rep[("daily_summary", "trade_date", "unique")][0] == dups


def test_duplicate_report_against_brute_force(spark):
    import random
    from collections import defaultdict

    from bars import bar, raw_df
    rng = random.Random(8)
    rows = []
    for _ in range(300):
        m = rng.randint(0, 20)
        ts = rng.choice([f"2024-01-02T09:{m:02d}:00Z", f"2024-01-02T09:{m:02d}:00.000000000Z"])
        rows.append(bar(ts, rng.choice(["NQH4", "NQM4", None]), rng.choice([1, None]), 2, 1,
                        rng.choice([1, 2]), rng.choice([3, None]), src=rng.choice(["a", "b"])))
    groups = defaultdict(list)
    for r in rows:
        if r[9] is not None:
            groups[(r[9], r[0][:19])].append(r)
    want = {}
    for (sym, minute), rs in groups.items():
        if len(rs) > 1:
            versions = len({(r[3], r[4], r[5], r[6], r[7], r[8]) for r in rs})
            want[(sym, minute)] = (len(rs), versions, len({r[10] for r in rs}),
                                   "repeat" if versions == 1 else "conflict")
    got = {(r.symbol, r.event_timestamp.strftime("%Y-%m-%dT%H:%M:%S")):
           (r.row_count, r.versions, r.file_count, r.kind)
           for r in quality.duplicate_bar_report(raw_df(spark, rows)).collect()}
    assert got == want
