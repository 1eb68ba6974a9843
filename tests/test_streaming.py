"""Streaming jobs: final state equals the batch result, across restarts and replays."""

import datetime as dt
import os
import random
import time

from pyspark.sql import functions as F

from bars import bar, raw_df
from barsmith.operators import bars as bars_ops
from barsmith.operators import daily, indicators, roll, signals
from barsmith.sources import csv_text
from barsmith.sources import landing as landing_mod
from barsmith.streaming import ingest, refresh


def _land(df, landing, name, when):
    tmp = os.path.join(landing + "-tmp", name)
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    final = os.path.join(landing, name + ".parquet")
    os.makedirs(landing, exist_ok=True)
    os.replace(os.path.join(tmp, part), final)
    os.utime(final, (when, when))


def _day_files(seed=5):
    """Made-up bars in day files; some rows are delivered late in the next day's file."""
    rng = random.Random(seed)
    files = {}
    start = dt.datetime(2024, 1, 1, 14, 0)
    for day in range(8):
        name = f"f{day:02d}"
        for sym, n in (("NQH4", rng.randint(60, 130)), ("NQM4", rng.randint(40, 130))):
            for m in sorted(rng.sample(range(300), n)):
                c = 100 + rng.randint(-20, 20) / 4
                row = bar(start + dt.timedelta(days=day, minutes=m), sym, c, c + 0.5, c - 0.5,
                          c + rng.choice([-0.25, 0.25]), rng.randint(1, 9), src=name)
                late = day < 7 and rng.random() < 0.05
                files.setdefault(f"f{day + 1:02d}" if late else name, []).append(row)
    return files


def _expected(spark, rows):
    frame = indicators.indicator_frame(roll.continuous_bars(bars_ops.normalize_bars(raw_df(spark, rows))))
    return {"continuous_bars": roll.continuous_bars(bars_ops.normalize_bars(raw_df(spark, rows))),
            "daily_summary": daily.daily_summary(frame),
            "trading_signals": signals.trading_signals(signals.signal_frame(frame), sort=False)}


def test_refresh_matches_batch_after_restart(spark, scratch):
    files = _day_files()
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    names = sorted(files)
    base = time.time() - 1000
    for phase in (names[:4], names[4:]):
        for name in phase:
            _land(raw_df(spark, files[name]), landing, name, base + 10 * names.index(name))
        refresh.start(spark, landing, out, ckpt, files_per_batch=2).awaitTermination()
    all_rows = [r for name in names for r in files[name]]
    want = _expected(spark, all_rows)
    for name, df in want.items():
        got = refresh.current(spark, out, name, drained=True)
        assert got.count() == df.count() > 0, name
        assert got.exceptAll(df).count() == 0 and df.exceptAll(got).count() == 0, name


def test_refresh_batch_replay_is_idempotent(spark, scratch):
    files = _day_files(9)
    job = refresh.BarRefresh(spark, os.path.join(scratch, "out"))
    names = sorted(files)
    for i, name in enumerate(names):
        job.process(raw_df(spark, files[name]), i)
    job.process(raw_df(spark, files[names[-1]]), len(names) - 1)
    want = _expected(spark, [r for n in names for r in files[n]])["trading_signals"]
    got = refresh.current(spark, job.root, "trading_signals", drained=True)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ingest_stream_loads_each_file_once(spark, scratch):
    header = "ts_event,rtype,publisher_id,instrument_id,open,high,low,close,volume,symbol"
    good = "2024-01-02T09:3{m}:00Z,33,1,7,100.25,101,99,100.5,{v},NQH4"
    # Made-up delivered lines, including a short line and a bad price.
    files = {f"landing/J/f{i}.csv.zst": [header] + [good.format(m=m, v=i) for m in range(3)]
             + ["2024-01-02T09:39:00Z,33,1,7,1,1,1", good.format(m=9, v=i).replace("100.5", "N/A")]
             for i in range(4)}
    rows = [(p, n + 1, line) for p, ls in files.items() for n, line in enumerate(ls)]
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    base = time.time() - 1000
    paths = sorted(files)
    for phase in (paths[:2], paths[2:]):
        for p in phase:
            df = spark.createDataFrame([r for r in rows if r[0] == p], ingest.LINE_SCHEMA)
            _land(df, landing, os.path.basename(p), base + paths.index(p))
        ingest.start(spark, landing, out, ckpt, files_per_batch=1,
                     raw_table=os.path.join(scratch, "raw")).awaitTermination()
    lines = spark.createDataFrame(rows, ingest.LINE_SCHEMA)
    want = csv_text.raw_bar_ingest(lines)
    got = ingest.read_output(spark, out, "bars")
    assert got.count() == 12
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    table = landing_mod.read_bar_table(spark, os.path.join(scratch, "raw"))
    assert table.count() == 12 and table.select("source_file").distinct().count() == 4
    quarantined = ingest.read_output(spark, out, "quarantine")
    assert quarantined.count() == 8
    assert quarantined.groupBy("path", "line_no").count().filter(F.col("count") > 1).count() == 0


def test_closed_days_leave_out_the_newest_day(spark, scratch):
    files = _day_files(13)
    job = refresh.BarRefresh(spark, os.path.join(scratch, "out"))
    for i, name in enumerate(sorted(files)):
        job.process(raw_df(spark, files[name]), i)
    every = refresh.current(spark, job.root, "continuous_bars", drained=True)
    closed = refresh.current(spark, job.root, "continuous_bars")
    newest = every.agg(F.max("trade_date")).first()[0]
    assert closed.count() == every.filter(F.col("trade_date") < newest).count() > 0
    stored = spark.read.parquet(os.path.join(job.root, "continuous_bars"))
    assert stored.count() <= 2 * every.count()  # however many batches revised a day


def test_late_bars_revise_days_within_stored_years(spark, scratch):
    job = refresh.BarRefresh(spark, os.path.join(scratch, "out"))
    start = dt.datetime(2023, 12, 22, 14, 0)
    # Made-up bars: NQH4 leads every day until late bars of NQM4 arrive for one of them.
    first = [bar(start + dt.timedelta(days=day, minutes=m), sym, 10, 12, 9, 10 + m % 3, v)
             for day in range(20) for sym, v in (("NQH4", 5), ("NQM4", 1)) for m in range(101)]
    late = [bar(start + dt.timedelta(days=5, minutes=200 + m), "NQM4", 10, 12, 9, 11, 90) for m in range(9)]
    job.process(raw_df(spark, first), 0)
    job.process(raw_df(spark, late), 1)
    for name, want in _expected(spark, first + late).items():
        got = refresh.current(spark, job.root, name, drained=True)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, name
        folders = [d for d, inner, _ in os.walk(os.path.join(job.root, name)) if "=" in d and not inner]
        assert len(folders) <= 4  # two slots a year, however many days


def test_small_batch_runs_few_tasks(spark, scratch):
    files, context = _day_files(17), spark.sparkContext
    job = refresh.BarRefresh(spark, os.path.join(scratch, "out"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "61")
    context.setJobGroup("small-batch", "one refreshed day")
    try:
        job.process(raw_df(spark, files["f00"]), 0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        context.setLocalProperty("spark.jobGroup.id", None)
    seen = context.statusTracker()
    stages = [seen.getStageInfo(s) for j in seen.getJobIdsForGroup("small-batch") for s in seen.getJobInfo(j).stageIds]
    ran = [s.numTasks for s in stages if s and s.numCompletedTasks]
    assert ran and max(ran) < 61
