"""Append newly landed bar files to the raw bar table exactly once.

The raw bar table is a Parquet dataset partitioned by ``load``, one partition per
append, so that its cost is in its rows and not in the number of delivered files.
An append parses only the lines of files that the ledger does not name yet.  It
writes their rejected lines, their rows and their names and counts (the ledger's
part), each into the next load's folder, and at last one row that commits the
load.  Readers see committed loads only, and a rerun after a stop at any point
rewrites exactly the same folders.  One append runs at a time.  The first load
enters its files too.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.joins import bounded_broadcast
from barsmith.schemas import RAW_BARS
from barsmith.sources import csv_text

TABLE_COLUMNS = RAW_BARS.fieldNames()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def default_ledger(table_path: str) -> str:
    return table_path.rstrip("/") + "_loaded_files"


def _commits(ledger_path: str) -> str:
    return ledger_path.rstrip("/") + "_commits"


def _committed(spark: SparkSession, path: str, schema: str, ledger_path: str) -> DataFrame:
    """The rows below ``path`` of committed loads; none before the first."""
    if not _exists(spark, _commits(ledger_path)):
        return spark.createDataFrame([], schema)
    loads = spark.read.schema("load bigint").parquet(_commits(ledger_path)).distinct()
    rows = spark.read.schema(f"{schema}, load bigint").parquet(path)
    return rows.join(F.broadcast(loads), "load", "left_semi").drop("load")


def read_bar_table(spark: SparkSession, table_path: str, ledger_path: str | None = None) -> DataFrame:
    """The raw bar table with its declared columns, ``source_file`` last."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_BARS.fields)
    return _committed(spark, table_path, schema, ledger_path or default_ledger(table_path)).select(*TABLE_COLUMNS)


def loaded_files(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Every file that the ledger names."""
    return _committed(spark, ledger_path, "source_file string", ledger_path).distinct()


def not_loaded(spark: SparkSession, rows: DataFrame, file_column: str, ledger_path: str) -> DataFrame:
    """The rows of files that the ledger does not name."""
    if not _exists(spark, _commits(ledger_path)):
        return rows
    done = bounded_broadcast(loaded_files(spark, ledger_path).withColumnRenamed("source_file", file_column), 1_000_000)
    return rows.join(done, file_column, "left_anti").select(*rows.columns)


def add_load(spark: SparkSession, table_path: str, ledger_path: str, rows: DataFrame, counts: DataFrame,
             quarantined: DataFrame | None = None, quarantine_path: str | None = None) -> None:
    """Add the rows of new files, and their ``counts`` per file, as one load: all of it or nothing."""
    last = None
    if _exists(spark, _commits(ledger_path)):
        last = spark.read.schema("load bigint").parquet(_commits(ledger_path)).agg(F.max("load")).first()[0]
    load = (last or 0) + 1

    def write(df, path):
        df.write.mode("overwrite").parquet(os.path.join(path, f"load={load}"))
    if quarantined is not None:
        write(quarantined, quarantine_path)
    write(rows.select(*TABLE_COLUMNS), table_path)
    write(counts.withColumn("loaded_at", F.current_timestamp()), ledger_path)
    spark.range(load, load + 1, 1, 1).toDF("load").write.mode("append").parquet(_commits(ledger_path))


def new_lines(bars: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of files of which ``bars`` holds no row yet."""
    loaded = bounded_broadcast(bars.select(F.col("source_file").alias("path")).distinct())
    return lines.join(loaded, "path", "left_anti")


def with_new_bars(bars: DataFrame, lines: DataFrame) -> DataFrame:
    """``bars`` and the rows that parse from ``lines``, with the raw table's columns."""
    kept = csv_text.kept_bars(csv_text.parse_bar_lines(lines))
    return bars.select(*TABLE_COLUMNS).unionByName(kept.select(*TABLE_COLUMNS))


def append_landed_bars(spark: SparkSession, table_path: str, lines: DataFrame,
                       ledger_path: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """Append the kept rows of every new file in ``lines`` to the table; return per-file counts."""
    ledger_path = ledger_path or default_ledger(table_path)
    quarantine_path = quarantine_path or table_path.rstrip("/") + "_quarantine"
    parsed = csv_text.parse_bar_lines(not_loaded(spark, lines, "path", ledger_path)).checkpoint()
    counts = csv_text.ingest_counts(parsed).withColumnRenamed("path", "source_file")
    if not parsed.isEmpty():
        add_load(spark, table_path, ledger_path, csv_text.kept_bars(parsed), counts,
                 csv_text.quarantined_lines(parsed), quarantine_path)
    return counts


def initial_load(bars: DataFrame, table_path: str, ledger_path: str | None = None) -> None:
    """Write existing raw bars into the table layout and enter their files in the ledger; files it names stay as they are."""
    spark, ledger_path = bars.sparkSession, ledger_path or default_ledger(table_path)
    bars = not_loaded(spark, bars, "source_file", ledger_path)
    none = F.lit(0).cast("long")
    counts = (bars.groupBy("source_file").agg(F.count("*").alias("kept"))
              .select("source_file", "kept", none.alias("rejected"), none.alias("skipped")))
    add_load(spark, table_path, ledger_path, bars, counts)
