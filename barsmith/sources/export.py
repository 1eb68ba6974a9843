"""Writing raw bars out: a CSV folder and a relational database table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def export_csv(df: DataFrame, target: str | None, source: str | None = None) -> bool:
    """Write ``df`` as a CSV folder with a header and no index column, replacing ``target``.

    Skipped (returns False, nothing written) when no target is given or the
    target is the source.  Decimals are written plain, NULL as an empty field,
    text holding commas or quotes is quoted, and spaces around text stay.
    """
    if not target or (source is not None and target.rstrip("/") == source.rstrip("/")):
        return False
    (df.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(target))
    return True


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``export_csv`` with its declared schema."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               batch_rows: int = 10_000, properties: dict | None = None) -> None:
    """Write rows to a relational table in batches of ``batch_rows``, one connection per task."""
    (df.write.mode(mode).option("batchsize", batch_rows)
     .jdbc(url, table, properties=properties or {}))
