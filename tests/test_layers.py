"""Publishing layers: raw loads, views, tables and reruns."""

import os

from barsmith import jobs
from barsmith.plans import layers


def test_raw_load_reports_missing_input(spark, sf_small, scratch):
    rep = layers.raw_table_load(spark, os.path.join(sf_small, "minute_bars.parquet"),
                                os.path.join(scratch, "nothing.parquet"), os.path.join(scratch, "wh"))
    counts = dict(rep.collect())
    assert counts["ohlcv_1m"] == spark.read.parquet(os.path.join(sf_small, "minute_bars.parquet")).count()
    assert counts["symbology"] is None
    assert spark.table("raw.ohlcv_1m").schema["open"].dataType.simpleString() == "decimal(12,2)"


def test_build_publishes_five_datasets_and_reruns_identically(spark, sf_small, scratch):
    bars = os.path.join(sf_small, "minute_bars.parquet")
    sym = os.path.join(sf_small, "symbology.parquet")
    first = sorted(layers.model_build_run(spark, bars, sym, os.path.join(scratch, "wh")).collect())
    again = sorted(layers.model_build_run(spark, bars, sym, os.path.join(scratch, "wh")).collect())
    assert first == again and len(first) == 5
    kinds = {(r.layer, r.dataset): r.kind for r in first}
    assert kinds[("staging", "continuous_bars")] == "view"
    assert kinds[("marts", "daily_summary")] == "table"
    report = spark.read.parquet(os.path.join(scratch, "wh", "quality_report"))
    assert report.count() == 17
    for view, job in (("staging.continuous_bars", jobs.continuous_bars),
                      ("staging.contract_dimension", jobs.contract_dimension),
                      ("intermediate.technical_indicators", jobs.technical_indicators)):
        got, want = spark.table(view), job(spark, sf_small)
        assert got.columns == want.columns
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), view
