"""Laws the jobs must satisfy on the delivered tables."""

from pyspark.sql import functions as F

from barsmith import jobs
from barsmith.operators import bars as bars_ops
from barsmith.operators import indicators, roll
from barsmith.sources.tables import read_table


def test_indicator_rows_equal_series_rows(spark, sf_mid):
    assert jobs.technical_indicators(spark, sf_mid).count() == jobs.continuous_bars(spark, sf_mid).count()


def test_signal_laws(spark, sf_mid):
    sig = jobs.trading_signals(spark, sf_mid)
    holds = sig.filter(F.col("algorithm_signal") == "HOLD")
    assert holds.filter((F.col("bullish_signal_count") == 0) | (F.col("bearish_signal_count") == 0)).count() == 0
    total = jobs.daily_signal_counts(spark, sf_mid).agg(F.sum("signal_count")).first()[0]
    assert total == sig.count()
    active = jobs.active_signals(spark, sf_mid)
    invalid = jobs.invalid_ohlc_bars(spark, sf_mid).select("event_timestamp", "raw_symbol")
    kept = active.join(invalid.distinct(), ["event_timestamp", "raw_symbol"], "left_anti")
    assert kept.count() == sig.count()
    times = [r.event_timestamp for r in jobs.signals_newest_first(spark, sf_mid).collect()]
    assert times == sorted(times, reverse=True)


def test_roll_laws(spark, sf_mid):
    share = jobs.volume_share(spark, sf_mid)
    sums = share.groupBy("trade_date").agg(F.sum("share").alias("s")).filter(F.col("s").isNotNull())
    assert sums.filter(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0
    totals = jobs.daily_symbol_volume(spark, sf_mid)
    dated = totals.filter(F.col("trade_date").isNotNull() & F.col("daily_volume").isNotNull())
    won = jobs.dominant_contract(spark, sf_mid).select("trade_date").distinct()
    assert dated.select("trade_date").distinct().join(won, "trade_date", "left_anti").count() == 0
    all_volume = read_table(spark, sf_mid, "minute_bars").agg(F.sum("volume")).first()[0]
    assert totals.agg(F.sum("daily_volume")).first()[0] == all_volume
    single = jobs.tie_broken_continuous_bars(spark, sf_mid).groupBy("trade_date").agg(
        F.count_distinct("raw_symbol").alias("n"))
    assert single.filter(F.col("n") > 1).count() == 0


def test_single_product_laws(spark, sf_mid):
    raw = read_table(spark, sf_mid, "minute_bars").filter(F.col("symbol").startswith("NQ"))
    typed = bars_ops.normalize_bars(raw)
    by_product = roll.continuous_bars(typed, by_product=True).drop("product")
    plain = roll.continuous_bars(typed)
    assert by_product.exceptAll(plain).count() == 0 and plain.exceptAll(by_product).count() == 0
    one = typed.filter(F.col("raw_symbol") != "NQ.FRONT")
    cont = roll.continuous_bars(one)
    keyed = indicators.technical_indicators(cont, keys=("raw_symbol", "instrument_id"))
    plain_ti = indicators.technical_indicators(cont)
    per_symbol = cont.groupBy("raw_symbol").agg(F.count_distinct("instrument_id").alias("n"))
    if per_symbol.filter(F.col("n") > 1).count() == 0:
        assert keyed.exceptAll(plain_ti).count() == 0 and plain_ti.exceptAll(keyed).count() == 0


def test_file_laws(spark, sf_mid):
    found = jobs.file_discovery(spark, sf_mid)
    direct = found.filter(~F.col("recursive")).select("path")
    nested = found.filter(F.col("recursive")).select("path")
    assert direct.exceptAll(nested).count() == 0
    names = jobs.csv_output_names(spark, sf_mid)
    assert names.join(names.select(F.col("input_path").alias("output_path")), "output_path").count() == 0
    counts = jobs.ingest_file_counts(spark, sf_mid)
    lines = read_table(spark, sf_mid, "csv_lines").groupBy("path").count()
    both = counts.join(lines, "path")
    assert both.filter(F.col("kept") + F.col("rejected") + F.col("skipped") != F.col("count")).count() == 0
