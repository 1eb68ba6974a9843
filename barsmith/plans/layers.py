"""Publishing datasets into layered namespaces: raw, staging, intermediate, marts, algorithms.

Staging and intermediate datasets are persistent views (stored SQL over the
layer below); marts and algorithms datasets are tables rebuilt on every run.
The raw layer holds the typed raw tables.  Each namespace is created with a
location below a root folder the caller chooses.
"""

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.operators import bars as bars_ops
from barsmith.operators import daily, indicators, quality, roll, signals
from barsmith.plans import view_sql
from barsmith.schemas import INDICATOR_COLUMNS, RAW_BARS_NO_SOURCE, RAW_SYMBOLOGY

LAYERS = ["raw", "staging", "intermediate", "marts", "algorithms"]

LOAD_REPORT = T.StructType([T.StructField("table_name", T.StringType()),
                            T.StructField("row_count", T.LongType())])
BUILD_REPORT = T.StructType([T.StructField("layer", T.StringType()),
                             T.StructField("dataset", T.StringType()),
                             T.StructField("kind", T.StringType()),
                             T.StructField("row_count", T.LongType())])


def ensure_namespaces(spark: SparkSession, root: str, names=LAYERS) -> None:
    """Create each namespace if absent, located at ``root/<name>.db``."""
    for name in names:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{os.path.join(root, name + '.db')}'")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def create_raw_tables(spark: SparkSession, raw: str = "raw") -> None:
    """Create the typed raw bar and symbology tables if they do not exist yet."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {raw}.ohlcv_1m ({_ddl(RAW_BARS_NO_SOURCE)}) USING parquet")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {raw}.symbology ({_ddl(RAW_SYMBOLOGY)}) USING parquet")


def drop_view(spark: SparkSession, qualified_name: str) -> None:
    """Drop a view by its qualified name if it exists."""
    spark.sql("DROP VIEW IF EXISTS IDENTIFIER(:name)", args={"name": qualified_name})


def publish_view(spark: SparkSession, qualified_name: str, sql: str) -> None:
    """Replace a persistent view with the given SQL body."""
    drop_view(spark, qualified_name)
    spark.sql(f"CREATE VIEW {qualified_name} AS {sql}")


def publish_table(df: DataFrame, qualified_name: str) -> None:
    """Rebuild a table from ``df``, replacing earlier contents."""
    df.write.mode("overwrite").format("parquet").saveAsTable(qualified_name)


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_table(spark: SparkSession, df: DataFrame | None, qualified_name: str,
               schema: T.StructType) -> int | None:
    """Load ``df`` with the declared column types into a table, replacing it; return the row count.

    The count is observed during the write itself, so the input is read once.
    """
    if df is None:
        return None
    obs = Observation(qualified_name)
    publish_table(_conform(df, schema).observe(obs, F.count(F.lit(1)).alias("rows")), qualified_name)
    return int(obs.get["rows"])


def _read_if_present(spark: SparkSession, path: str | None) -> DataFrame | None:
    if path is None:
        return None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return None
    return spark.read.parquet(path)


def raw_table_load(spark: SparkSession, bars_path: str | None, symbology_path: str | None,
                   root: str, raw: str = "raw") -> DataFrame:
    """Load raw bars and symbology into the typed raw tables and report their row counts.

    A missing input is reported with a NULL count; the other table still loads.
    """
    ensure_namespaces(spark, root, [raw])
    create_raw_tables(spark, raw)
    counts = [
        ("ohlcv_1m", load_table(spark, _read_if_present(spark, bars_path), f"{raw}.ohlcv_1m",
                                RAW_BARS_NO_SOURCE)),
        ("symbology", load_table(spark, _read_if_present(spark, symbology_path), f"{raw}.symbology",
                                 RAW_SYMBOLOGY)),
    ]
    return spark.createDataFrame(counts, LOAD_REPORT)


def model_build_run(spark: SparkSession, bars_path: str, symbology_path: str, root: str) -> DataFrame:
    """Build every layer in dependency order and report what was published.

    Loads the raw tables, publishes the continuous series and contract
    dimension (staging views) and indicators (intermediate view over a table of
    their rows), rebuilds the daily summary (marts) and trading signals (algorithms) tables, then runs
    the data-quality report over the published datasets into
    ``root/quality_report``.  The indicator frame feeding both tables is
    checkpointed once, so the writes do not recompute the windows.
    """
    ensure_namespaces(spark, root)
    raw_table_load(spark, bars_path, symbology_path, root)
    publish_view(spark, "staging.continuous_bars", view_sql.CONTINUOUS_BARS_VIEW.format(raw="raw"))
    publish_view(spark, "staging.contract_dimension",
                 view_sql.CONTRACT_DIMENSION_VIEW.format(raw="raw"))

    cont = roll.continuous_bars(bars_ops.normalize_bars(spark.table("raw.ohlcv_1m")))
    frame = indicators.indicator_frame(cont).checkpoint()
    publish_table(frame.select(*INDICATOR_COLUMNS), "intermediate.technical_indicator_rows")
    publish_view(spark, "intermediate.technical_indicators",
                 view_sql.TECHNICAL_INDICATORS_VIEW.format(intermediate="intermediate"))
    publish_table(daily.daily_summary(frame), "marts.daily_summary")
    publish_table(signals.trading_signals(signals.signal_frame(frame), sort=False),
                  "algorithms.trading_signals")

    published = [("staging", "continuous_bars", "view"), ("staging", "contract_dimension", "view"),
                 ("intermediate", "technical_indicators", "view"), ("marts", "daily_summary", "table"),
                 ("algorithms", "trading_signals", "table")]
    rows = [(layer, name, kind, spark.table(f"{layer}.{name}").count())
            for layer, name, kind in published]

    report = quality.quality_report(spark, spark.table("staging.continuous_bars"),
                                    spark.table("intermediate.technical_indicators"),
                                    spark.table("marts.daily_summary"),
                                    spark.table("algorithms.trading_signals"))
    report.write.mode("overwrite").parquet(os.path.join(root, "quality_report"))
    return spark.createDataFrame(rows, BUILD_REPORT)
