"""Reading the delivered tables.

Every table is a Parquet dataset under one data directory, named after the
table.  Reads declare nothing beyond the path, so Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``minute_bars``, ``symbology``, ``csv_lines`` ...)."""
    return spark.read.parquet(table_path(data_dir, name))
