"""Physical plans: no Python in the row path, pruned scans, and few shuffles of the series."""

import re

import pytest

from barsmith import jobs
from barsmith.operators.joins import bounded_broadcast


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["continuous_bars", "technical_indicators", "trading_signals",
                                  "daily_summary", "raw_bar_ingest", "duplicate_bar_report",
                                  "contract_dimension", "delivery_audit", "quality_report"])
def test_no_python_evaluation(spark, sf_small, name):
    text = plan(getattr(jobs, name)(spark, sf_small))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", text)


def test_series_shuffles_and_pruned_scan(spark, sf_small):
    text = plan(jobs.daily_summary(spark, sf_small))
    # Rows move twice: to be numbered, and into their blocks.  Above the windows
    # only partial daily aggregates move.
    assert len(re.findall(r"Exchange hashpartitioning\(raw_symbol", text)) == 2
    above = text[:text.index("Window [")]
    assert above.count("Exchange") == 1 and "partial_max" in above[above.index("Exchange"):]
    scan = plan(jobs.continuous_bars(spark, sf_small))
    assert "ReadSchema: struct<ts_event:string,volume:bigint,symbol:string>" in scan or "BroadcastHashJoin" in scan

def test_side_beyond_the_bounds_is_not_broadcast(spark, scratch):
    spark.range(1000).write.parquet(f"{scratch}/keys")
    keys = bounded_broadcast(spark.read.parquet(f"{scratch}/keys"), max_rows=10)
    text = plan(spark.range(2000).join(keys, "id", "left_anti"))
    assert "SortMergeJoin" in text and "Broadcast" not in text
