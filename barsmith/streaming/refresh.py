"""Keep the continuous series, daily summary and signal table current as bar files arrive.

Bars arrive as a file stream.  Every micro-batch:

1. appends its rows to a raw store partitioned by trade year and batch id
   (a replayed batch overwrites exactly its own partitions);
2. finds the earliest trade date it touches, ``d``;
3. recomputes the continuous series for every date from ``d`` on (a date's
   winner depends only on that date's bars), with the last ``lookback`` rows
   of each symbol before ``d`` taken from the published series as history, so
   every 50-row frame and lag is filled exactly;
4. writes each output's years from that of ``d`` on into the year's slot that is
   not in use (rows of that year before ``d`` are carried over as published), and
   finally a marker row per written year naming slot and batch.

Storage is by year, as a batch's fixed cost is in the partitions it lists and
writes, and the outputs hold few rows a day.  For the same reason the markers are
read once a batch and name the folders to read, and the outputs are written side by side.  A year has two slots, so however
many batches revise it, storage stays within two copies.  A reader keeps, per
year, only the rows of the slot and batch that its marker names (``current``), so
a day whose rows a late bar removed never shows stale rows, and a batch stopped
half way stays invisible (readers keep seeing the previous batch's rows) until
its markers are written.  Earlier years are never rewritten.  The stream's
checkpoint makes a restart resume at the first uncommitted batch.
"""

import datetime as dt
import os
from functools import reduce
from multiprocessing.pool import ThreadPool
from operator import or_

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barsmith.functions import timecols
from barsmith.operators import bars as bars_ops
from barsmith.operators import daily, indicators, roll, signals
from barsmith.schemas import BAR_COLUMNS, DAILY_SUMMARY_COLUMNS, RAW_BARS, SIGNAL_COLUMNS

OUTPUT_COLUMNS = {
    "continuous_bars": BAR_COLUMNS,
    "daily_summary": DAILY_SUMMARY_COLUMNS,
    "trading_signals": SIGNAL_COLUMNS,
}

# Stored beside a batch's rows: where they lie and which batch wrote them.
RAW_STORE = T.StructType([*RAW_BARS.fields, T.StructField("trade_date", T.DateType()),
                          T.StructField("trade_year", T.IntegerType()), T.StructField("refresh_batch", T.LongType())])
MARKERS = "slot int, refresh_batch bigint, last_date date, trade_year int"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _write_years(df: DataFrame, path: str, *parts: str) -> None:
    """Replace the partitions of ``df``, which are trade years and, if given, ``parts`` of them."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trade_year", *parts).parquet(path))


def _markers(spark: SparkSession, root: str) -> dict[int, Row]:
    """The marker row of each published trade year."""
    path = os.path.join(root, "markers")
    return {r.trade_year: r for r in spark.read.schema(MARKERS).parquet(path).collect()} if _exists(spark, path) else {}


def _published(spark: SparkSession, root: str, name: str, markers: dict[int, Row],
               like: DataFrame | None = None) -> DataFrame | None:
    """Output ``name`` as the ``markers`` have it, with the columns it is stored by.

    Its columns have the types of ``like``, if given; else the stored files tell them.
    """
    path = os.path.join(root, name)
    if not (markers and _exists(spark, path)):
        return None
    reader = spark.read
    if like is not None:
        stored = like.select(*OUTPUT_COLUMNS[name]).schema
        reader = reader.schema(stored.add("refresh_batch", "long").add("trade_year", "integer").add("slot", "integer"))
    return reader.parquet(path).filter(reduce(or_, (
        (F.col("trade_year") == year) & (F.col("slot") == m.slot) & (F.col("refresh_batch") == m.refresh_batch)
        for year, m in markers.items())))


def current(spark: SparkSession, root: str, name: str, drained: bool = False) -> DataFrame | None:
    """Rows of output ``name`` as of the last completed batch, in its published column order.

    A day is closed once bars of a later day have arrived; the latest day is
    still open and left out, unless the source is ``drained``.
    """
    markers = _markers(spark, root)
    rows = _published(spark, root, name, markers)
    if rows is None:
        return None
    if not drained:
        rows = rows.filter(F.col("trade_date") < F.lit(max(m.last_date for m in markers.values())))
    return rows.select(*OUTPUT_COLUMNS[name])


class BarRefresh:
    """The per-batch work of the refresh stream, writing below ``root``."""

    def __init__(self, spark: SparkSession, root: str, lookback: int = indicators.LOOKBACK_ROWS):
        self.spark, self.root, self.lookback = spark, root, lookback
        self.raw_path = os.path.join(root, "raw_store")

    def history(self, before: dt.date, fresh: DataFrame, markers: dict[int, Row], window_days: int = 14) -> DataFrame | None:
        """The last ``lookback`` published continuous rows before ``before`` of each symbol in ``fresh``.

        Reads the published rows of the ``window_days`` before ``before``
        first (pruned by year and file statistics); only symbols with fewer than
        ``lookback`` rows there are looked up in older rows.  The last
        rows per symbol are a row-number filter, which Spark runs as a partial
        top-k before the shuffle.
        """
        cont = _published(self.spark, self.root, "continuous_bars", markers, fresh)
        if cont is None:
            return None
        symbols = fresh.select("raw_symbol").distinct()
        start = before - dt.timedelta(days=window_days)
        earlier = (cont.filter((F.col("trade_year") <= before.year) & (F.col("trade_date") < F.lit(before)))
                   .select(*BAR_COLUMNS, "trade_year").join(symbols, "raw_symbol", "left_semi"))
        recent = earlier.filter((F.col("trade_year") >= start.year) & (F.col("trade_date") >= F.lit(start)))
        full = recent.groupBy("raw_symbol").count().filter(F.col("count") >= self.lookback)
        short = symbols.join(full, "raw_symbol", "left_anti")
        if not short.isEmpty():
            older = earlier.filter(F.col("trade_date") < F.lit(start)).join(short, "raw_symbol", "left_semi")
            recent = recent.unionByName(older)
        w = Window.partitionBy("raw_symbol").orderBy(
            *[F.col(c).desc_nulls_last() for c in indicators.SERIES_ORDER])
        return (recent.withColumn("_back", F.row_number().over(w))
                .filter(F.col("_back") <= self.lookback).select(*BAR_COLUMNS))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        day = timecols.trade_date(timecols.event_time(F.col("ts_event")))
        year, number = F.year("trade_date").alias("trade_year"), F.lit(batch_id).cast("bigint").alias("refresh_batch")
        seen = Observation()
        tagged = batch.select(*RAW_BARS.fieldNames(), day.alias("trade_date")).select("*", year, number)
        _write_years(tagged.observe(seen, F.min("trade_date").alias("first")), self.raw_path, "refresh_batch")
        first = seen.get["first"]
        if first is None:
            return

        store = self.spark.read.schema(RAW_STORE).parquet(self.raw_path).filter(
            (F.col("trade_year") >= first.year) & (F.col("trade_date") >= F.lit(first)))
        fresh = roll.continuous_bars(bars_ops.normalize_bars(store.select(*RAW_BARS.fieldNames())))
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        used = _markers(self.spark, self.root)
        hist = self.history(first, fresh, used)
        series = fresh if hist is None else hist.unionByName(fresh)
        # A cached frame would keep all shuffle partitions, however few rows a batch has.
        frame = indicators.indicator_frame(series).filter(F.col("trade_date") >= F.lit(first)).checkpoint()

        markers = [(1 - used[r.trade_year].slot if r.trade_year in used else 0, batch_id, r.last_date, r.trade_year)
                   for r in store.groupBy("trade_year").agg(F.max("trade_date").alias("last_date")).collect()]  # one row per year
        slot = F.create_map(*(F.lit(x) for slot, _, _, trade_year in markers for x in (trade_year, slot)))

        def write(name: str, rows: DataFrame) -> None:
            rows = rows.select(*OUTPUT_COLUMNS[name], year)
            before = _published(self.spark, self.root, name, used, rows)
            if before is not None:
                rows = rows.unionByName(
                    before.filter((F.col("trade_year") == first.year) & (F.col("trade_date") < F.lit(first)))
                    .select(*rows.columns))
            stored = rows.select("*", slot[F.col("trade_year")].alias("slot"), number)
            _write_years(stored.hint("rebalance", "trade_year"), os.path.join(self.root, name), "slot")

        outputs = {"continuous_bars": lambda: fresh, "daily_summary": lambda: daily.daily_summary(frame),
                   "trading_signals": lambda: signals.trading_signals(signals.signal_frame(frame), sort=False)}
        with ThreadPool(len(outputs)) as pool:
            for done in [pool.apply_async(inheritable_thread_target(self.spark)(lambda name=name, rows=rows: write(name, rows())))
                         for name, rows in outputs.items()]:
                done.get()
        _write_years(self.spark.createDataFrame(markers, MARKERS).coalesce(1), os.path.join(self.root, "markers"))
        fresh.unpersist()


def start(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
          files_per_batch: int = 8, available_now: bool = True) -> StreamingQuery:
    """Start the refresh stream over Parquet bar files landing in ``source_dir``."""
    refresh = BarRefresh(spark, root)
    stream = (spark.readStream.schema(RAW_BARS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    writer = stream.writeStream.foreachBatch(refresh.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
