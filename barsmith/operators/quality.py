"""Data-quality checks and reports.

Each check returns its failing rows and passes when there are none.  The
report runs every declared check as a few aggregates, one per dataset, rather
than one scan per check.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions import timecols
from barsmith.operators.joins import bounded_broadcast
from barsmith.schemas import BAR_COLUMNS, DECISION_LABELS, TREND_LABELS

# Columns of the continuous series declared not-NULL.
CONTINUOUS_NOT_NULL = ["event_timestamp", "open_price", "high_price", "low_price",
                       "close_price", "volume", "trade_date"]


def check_not_null(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per (checked column, row) where that column is NULL, in a single pass."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    failing = F.filter(names, lambda x: x.isNotNull())
    return (df.withColumn("_nulls", failing).filter(F.size("_nulls") > 0)
            .select(F.explode("_nulls").alias("checked_column"), *(keep or df.columns)))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur in more than one row."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, dataset: str, column: str, accepted: list[str]) -> DataFrame:
    """Distinct non-NULL values outside ``accepted``, with their row counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(dataset).alias("dataset"), F.lit(column).alias("column_name"),
                    "value", "occurrences"))


def continuous_not_null(continuous: DataFrame) -> DataFrame:
    """Not-NULL check of the continuous series."""
    return check_not_null(continuous, CONTINUOUS_NOT_NULL, BAR_COLUMNS)


def accepted_label_values(indicators: DataFrame, signals: DataFrame) -> DataFrame:
    """Label values outside their vocabularies in indicators and signals."""
    return check_accepted_values(indicators, "technical_indicators", "trend_direction",
                                 TREND_LABELS).unionByName(
        check_accepted_values(signals, "trading_signals", "algorithm_signal", DECISION_LABELS))


def starter_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """The two starter datasets: the bag union of ids 1 and NULL, and its rows with id 1."""
    first = spark.createDataFrame([(1,)], "id int").unionByName(
        spark.createDataFrame([(None,)], "id int"))
    return first, first.filter(F.col("id") == 1)


def _counts(df: DataFrame, dataset: str, not_null: list[str], unique: list[str] = (),
            accepted: dict[str, list[str]] | None = None) -> DataFrame:
    """Failure counts of several checks on one dataset from a single aggregate.

    The not-null and accepted-values counts are columns of one aggregate,
    turned into rows with ``unpivot``; each unique check is one grouped count.
    """
    aggs = []
    for c in not_null:
        aggs.append(F.count_if(F.col(c).isNull()).cast("bigint").alias(f"{c}|not_null"))
    for c, values in (accepted or {}).items():
        aggs.append(F.count_distinct(F.when(~F.col(c).isin(values), F.col(c))).cast("bigint")
                    .alias(f"{c}|accepted_values"))
    parts = []
    if aggs:
        row = df.agg(*aggs)
        long = row.unpivot([], row.columns, "_spec", "failures")
        parts.append(long.select(F.lit(dataset).alias("dataset"),
                                 F.split("_spec", r"\|")[0].alias("column_name"),
                                 F.split("_spec", r"\|")[1].alias("check_name"), "failures"))
    for c in unique:
        dup = check_unique(df, c).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(dup.select(F.lit(dataset).alias("dataset"), F.lit(c).alias("column_name"),
                                F.lit("unique").alias("check_name"),
                                F.col("failures").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def quality_report(spark: SparkSession, continuous: DataFrame, indicators: DataFrame,
                   summary: DataFrame, signals: DataFrame) -> DataFrame:
    """Every declared check with its failure count and whether it passed."""
    first, second = starter_tables(spark)
    parts = [
        _counts(continuous, "continuous_bars", CONTINUOUS_NOT_NULL),
        _counts(indicators, "technical_indicators", [], accepted={"trend_direction": TREND_LABELS}),
        _counts(summary, "daily_summary", ["trade_date", "daily_volume"], unique=["trade_date"]),
        _counts(signals, "trading_signals", ["event_timestamp"],
                accepted={"algorithm_signal": DECISION_LABELS}),
        _counts(first, "starter_first", ["id"], unique=["id"]),
        _counts(second, "starter_second", ["id"], unique=["id"]),
    ]
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)


def duplicate_bar_report(raw: DataFrame, broadcast_rows: int = 5_000_000) -> DataFrame:
    """(symbol, minute) pairs held by more than one row, as exact repeats or conflicts.

    Copies collapse before any wide step: row counts per pair are a partial
    (map-side) aggregate, so even a pair with a huge number of copies sends
    one row per task; only the pairs held more than once are joined back
    (broadcast when checked to be small), and their copies are collapsed again
    per (version, file) before the distinct counts.
    """
    ts = timecols.event_time(F.col("ts_event"))
    version = F.struct("instrument_id", "open", "high", "low", "close", "volume")
    bars = (raw.select("symbol", ts.alias("event_timestamp"), version.alias("_v"), "source_file")
            .filter(F.col("symbol").isNotNull() & F.col("event_timestamp").isNotNull()))
    pairs = (bars.groupBy("symbol", "event_timestamp").agg(F.count(F.lit(1)).alias("row_count"))
             .filter(F.col("row_count") > 1))
    pairs = bounded_broadcast(pairs, broadcast_rows)
    held = (bars.join(pairs.select("symbol", "event_timestamp"), ["symbol", "event_timestamp"], "left_semi")
            .groupBy("symbol", "event_timestamp", "_v", "source_file").agg(F.count(F.lit(1)).alias("_n")))
    stats = held.groupBy("symbol", "event_timestamp").agg(
        F.count_distinct("_v").alias("versions"),
        F.count_distinct("source_file").alias("file_count"))
    return (pairs.join(stats, ["symbol", "event_timestamp"])
            .select("symbol", "event_timestamp", "row_count", "versions", "file_count",
                    F.when(F.col("versions") == 1, F.lit("repeat")).otherwise(F.lit("conflict"))
                    .alias("kind")))


def late_bar_report(raw: DataFrame) -> DataFrame:
    """Bars delivered in a file dated after their own trade date, with the days late."""
    day = timecols.trade_date(timecols.event_time(F.col("ts_event")))
    fday = timecols.file_date(F.col("source_file"))
    return (raw.select("source_file", "ts_event", "symbol", day.alias("trade_date"),
                       fday.alias("_file_date"))
            .filter(F.col("_file_date") > F.col("trade_date"))
            .select("source_file", "ts_event", "symbol", "trade_date",
                    F.datediff("_file_date", "trade_date").cast("int").alias("days_late")))
