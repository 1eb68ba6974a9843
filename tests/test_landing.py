"""Appending landed files to the raw bar table exactly once."""

import os

import pytest
from bars import bar, raw_df
from barsmith.sources import landing
from barsmith.streaming.ingest import LINE_SCHEMA

HEADER = "ts_event,rtype,publisher_id,instrument_id,open,high,low,close,volume,symbol"


def test_append_is_once_per_file(spark, scratch):
    table = os.path.join(scratch, "ohlcv_1m")
    existing = [bar("2024-01-02T09:30:00Z", "NQH4", 1, 2, 1, 2, 5, src="landing/J/old.csv.zst")]
    landing.initial_load(raw_df(spark, existing), table)
    # Made-up delivered lines: one file already in the table, one new, one with no usable line.
    lines = spark.createDataFrame([
        ("landing/J/old.csv.zst", 1, HEADER),
        ("landing/J/old.csv.zst", 2, "2024-01-02T09:31:00Z,33,1,7,1,2,1,2,9,NQH4"),
        ("landing/J/new.csv.zst", 1, HEADER),
        ("landing/J/new.csv.zst", 2, "2024-01-03T09:30:00Z,33,1,7,1,2,1,2,9,NQH4"),
        ("landing/J/new.csv.zst", 3, "2024-01-03T09:30:00Z,33,1,7,1,2,1,2,9,NQH4"),
        ("landing/J/bad.csv.zst", 1, HEADER),
        ("landing/J/bad.csv.zst", 2, "garbage"),
    ], LINE_SCHEMA)
    counts = {r.source_file: (r.kept, r.rejected, r.skipped)
              for r in landing.append_landed_bars(spark, table, lines).collect()}
    assert counts == {"landing/J/new.csv.zst": (2, 0, 1), "landing/J/bad.csv.zst": (0, 1, 1)}
    first = landing.read_bar_table(spark, table)
    assert first.count() == 3
    again = landing.append_landed_bars(spark, table, lines)
    assert again.count() == 0
    second = landing.read_bar_table(spark, table)
    assert second.exceptAll(first).count() == 0 and first.exceptAll(second).count() == 0
    per_file = dict((r.source_file, r["count"]) for r in second.groupBy("source_file").count().collect())
    assert per_file == {"landing/J/old.csv.zst": 1, "landing/J/new.csv.zst": 2}


@pytest.mark.parametrize("stop", ["quarantined_lines", "kept_bars", "ingest_counts"])
def test_append_after_a_stop_loses_nothing(spark, scratch, monkeypatch, stop):
    lines = spark.createDataFrame([  # made-up delivered lines, one of them unusable
        ("landing/J/new.csv.zst", 1, HEADER), ("landing/J/new.csv.zst", 2, "garbage"),
        ("landing/J/new.csv.zst", 3, "2024-01-03T09:30:00Z,33,1,7,1,2,1,2,9,NQH4")], LINE_SCHEMA)
    table = os.path.join(scratch, stop)

    def broken(parsed):
        raise RuntimeError("stopped")
    with monkeypatch.context() as m:
        m.setattr(landing.csv_text, stop, broken)
        with pytest.raises(RuntimeError):
            landing.append_landed_bars(spark, table, lines)
    assert landing.append_landed_bars(spark, table, lines).count() == 1
    assert landing.append_landed_bars(spark, table, lines).count() == 0
    assert landing.read_bar_table(spark, table).count() == 1
    assert spark.read.parquet(table + "_quarantine").count() == 1


def test_table_has_a_folder_per_load_and_not_per_file(spark, scratch):
    table = os.path.join(scratch, "ohlcv_1m")
    old = raw_df(spark, [bar("2024-01-02T09:30:00Z", "NQH4", 1, 2, 1, 2, 5, src=f"landing/J/{i}.csv.zst") for i in range(20)])
    landing.initial_load(old, table)
    landing.initial_load(old, table)
    assert landing.read_bar_table(spark, table).count() == 20
    assert len([d for d in os.listdir(table) if "=" in d]) <= 2
