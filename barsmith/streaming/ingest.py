"""Ingest delivered bar files continuously as they land.

The landing folder receives files of text lines (``path``, ``line_no``,
``line``), in which every delivered CSV file arrives whole.  A file
stream with the declared line schema (no inference) feeds ``foreachBatch``,
which parses the lines with ``csv_text.parse_bar_lines`` and writes kept bars,
quarantined lines and per-file counts, each into its batch's folder.  A batch
replayed after a restart carries the same id and the same files, and
overwrites exactly its own folders, so every file is loaded once.
"""

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barsmith.sources import csv_text, landing

LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

KEPT_COLUMNS = ["source_file", "line_no"] + [n for n, _, _ in csv_text.BAR_FIELDS]


class LineIngest:
    """Per-batch parsing and writing for the ingest stream, below ``root``.

    With ``raw_table`` the kept rows of files that are not in the raw bar table
    yet (see ``sources.landing``) are also appended to it, so each file is there
    exactly once.
    """

    def __init__(self, root: str, raw_table: str | None = None):
        self.root, self.raw_table = root, raw_table

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.root, name, f"ingest_batch={batch_id}"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = csv_text.parse_bar_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        self._write(csv_text.kept_bars(parsed), "bars", batch_id)
        if self.raw_table is not None:
            ledger = landing.default_ledger(self.raw_table)
            new = landing.not_loaded(batch.sparkSession, parsed, "path", ledger)
            if not new.isEmpty():
                landing.add_load(batch.sparkSession, self.raw_table, ledger, csv_text.kept_bars(new),
                                 csv_text.ingest_counts(new).withColumnRenamed("path", "source_file"))
        self._write(csv_text.quarantined_lines(parsed), "quarantine", batch_id)
        self._write(csv_text.ingest_counts(parsed), "file_counts", batch_id)
        parsed.unpersist()


def start(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
          files_per_batch: int = 4, available_now: bool = True,
          raw_table: str | None = None) -> StreamingQuery:
    """Start the ingest stream over line files landing in ``landing_dir``."""
    ingest = LineIngest(root, raw_table)
    stream = (spark.readStream.schema(LINE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))
    writer = stream.writeStream.foreachBatch(ingest.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Everything the stream has written to output ``name`` (``bars``, ``quarantine``, ``file_counts``)."""
    df = spark.read.parquet(os.path.join(root, name)).drop("ingest_batch")
    return df.select(*KEPT_COLUMNS) if name == "bars" else df
