"""CSV files whose columns are typed by their values, each file under its own header.

Every value has the narrowest type that holds it, and a column has the narrowest one
that holds all its values.  Types join by setting bits and taking maxima, so parts of a
file are typed apart and merged, and a file never affects another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.joins import bounded_broadcast

#: Texts that mean a missing value.
MISSING = ("", "nan", "NaN", "NA", "N/A", "n/a", "null", "NULL", "None")

BOOLEAN, WHOLE, DECIMAL, DOUBLE, DATE, LOCAL_TIME, INSTANT, TEXT = (1 << k for k in range(8))

# A field after its comma: quoted up to the next comma, else whatever stands there.
FIELD = r',("(?:[^"]|"")*+"(?=,|\z)|[^,]*)'
NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Digits below a microsecond are no time that Spark can hold, unless they are zeros.
TIME = DAY + r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6}0*)?)?"


def _fields(line: Column) -> Column:
    def plain(field):
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(field.rlike(r'(?s)\A".*"\z') & (F.length(field) > 1), inner).otherwise(field)
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1)), plain)


def _kind(value: Column) -> Column:
    def is_like(pattern):
        return value.rlike(rf"\A(?:{pattern})\z")
    return (F.when(value.isin(*MISSING), 0)
            .when(is_like("[+-]?[0-9]{1,18}"), WHOLE)
            .when(is_like(NUMBER), DECIMAL)
            .when(is_like(NUMBER + "[eE][+-]?[0-9]{1,3}|[+-]?(?:inf|Infinity)"), DOUBLE)
            .when(F.lower(value).isin("true", "false"), BOOLEAN)
            .when(is_like(DAY) & value.try_cast("date").isNotNull(), DATE)
            .when(is_like(TIME) & value.try_cast("timestamp_ntz").isNotNull(), LOCAL_TIME)
            .when(is_like(TIME + "(?:Z|[+-][0-9]{2}:[0-9]{2})") & value.try_cast("timestamp").isNotNull(), INSTANT)
            .otherwise(TEXT))


def _type(kinds: Column, whole: Column, fraction: Column) -> Column:
    """The name of the narrowest type for values of all ``kinds``; a column without values is text."""
    def within(*allowed):
        return kinds.bitwiseAND(F.lit((TEXT * 2 - 1) & ~sum(allowed))) == 0
    return (F.when(kinds == 0, "string").when(within(BOOLEAN), "boolean").when(within(WHOLE), "bigint")
            .when(within(WHOLE, DECIMAL) & (whole + fraction <= 38), F.format_string("decimal(%d,%d)", whole + fraction, fraction))
            .when(within(WHOLE, DECIMAL, DOUBLE), "double").when(within(DATE), "date").when(within(DATE, LOCAL_TIME), "timestamp_ntz")
            .when(within(INSTANT), "timestamp").otherwise("string"))


def _records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``path, header_no, header`` of each file, and ``path, line_no, fields`` of the lines after it."""
    text = F.regexp_replace("line", r"\A\x{FEFF}|\r\z", "")
    rows = lines.select("path", "line_no", text.alias("line")).where(F.trim("line") != "")
    headers = bounded_broadcast(rows.groupBy("path").agg(F.min(F.struct("line_no", "line")).alias("first"))
                                .select("path", F.col("first.line_no").alias("header_no"), _fields(F.col("first.line")).alias("header")))
    data = rows.join(headers.select("path", "header_no"), "path").where("line_no > header_no")
    return headers, data.select("path", "line_no", _fields(F.col("line")).alias("fields"))


def _columns(headers: DataFrame, data: DataFrame) -> DataFrame:
    values = data.select("path", F.posexplode("fields").alias("position", "value"))
    digits = F.regexp_extract("value", r"\A[+-]?0*([0-9]*)\.?([0-9]*)\z", 1), F.regexp_extract("value", r"\A[+-]?([0-9]*)\.?([0-9]*?)0*\z", 2)
    found = values.groupBy("path", "position").agg(
        F.bit_or(_kind(F.col("value"))).alias("kinds"), *(F.max(F.length(d)).alias(n) for d, n in zip(digits, ("whole", "fraction"))))
    named = headers.select("path", F.posexplode("header").alias("position", "name"))
    columns = named.join(found, ["path", "position"], "full")
    # A name that is missing, repeated or looks numbered gets its position, so that names are unique.
    own = F.coalesce(F.nullif("name", F.lit("")), F.lit("column"))
    numbered = F.concat(own, F.lit(" #"), (F.col("position") + 1).cast("string"))
    repeated = F.array_position(F.col("header"), F.col("name")) != F.col("position") + 1
    plain = F.col("name").isNotNull() & (F.col("name") != "") & ~repeated & ~F.col("name").rlike(r" #[0-9]+\z")
    return columns.join(headers.select("path", "header"), "path").select(
        "path", (F.col("position") + 1).alias("position"), F.when(plain, F.col("name")).otherwise(numbered).alias("name"),
        _type(F.coalesce("kinds", F.lit(0)), F.greatest(F.lit(1), "whole"), F.col("fraction")).alias("type"))


def inferred_columns(lines: DataFrame) -> DataFrame:
    """``path, position, name, type`` of every column of the CSV files whose ``path, line_no, line`` are given.

    A file's first line with text is its header.  Fields beyond it are columns too,
    named by their position, as are columns whose name is missing or repeated.
    """
    return _columns(*_records(lines))


def _typed(value: Column, kind: Column) -> Column:
    """The value as a variant of the named type; numbers keep all their digits."""
    number = F.regexp_replace(F.regexp_replace(value, r"\A\+", ""), r"\A(-?)0*(?=[0-9])|\A(-?)(?=\.)", "$1$2")
    number = F.regexp_replace(F.regexp_replace(number, r"\A(-?)\.", "$10."), r"\.\z", "")
    result = F.when(value.isin(*MISSING), None).when(kind.startswith("decimal"), F.try_parse_json(number))
    for name in ("bigint", "double", "boolean", "date", "timestamp_ntz", "timestamp"):
        result = result.when(kind == name, value.try_cast(name).cast("variant"))
    return result.otherwise(value.cast("variant"))


def typed_records(lines: DataFrame) -> DataFrame:
    """``path, line_no, record`` of the data lines of CSV files given as ``path, line_no, line``.

    ``record`` is a variant object with every field of the line under its column's name
    and with its column's type in that file (see ``inferred_columns``), so files of
    any layout share a result: ``record:close::decimal(12,2)``.  Missing values are null,
    and a short line has only its own fields.  Blank lines are left out.
    """
    headers, data = _records(lines)
    columns = (_columns(headers, data).groupBy("path")
               .agg(F.sort_array(F.collect_list(F.struct("position", "name", "type"))).alias("columns")))
    names = F.transform(F.slice("columns", F.lit(1), F.size("fields")), lambda c: c["name"])
    values = F.transform("fields", lambda v, k: _typed(v, F.get("columns", k)["type"]))
    return data.join(bounded_broadcast(columns), "path").select(
        "path", "line_no", F.to_variant_object(F.map_from_arrays(names, values)).alias("record"))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """One CSV file, plain or compressed, as a table with its own column names and types."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.lit(path).alias("path"), F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("line_no"),
        F.col("value").alias("line"))
    columns = inferred_columns(lines).orderBy("position").collect()  # one row per column of the file
    field = [F.try_variant_get("record", "$['" + c.name.replace("\\", "\\\\").replace("'", "\\'") + "']", c.type).alias(c.name) for c in columns]
    return typed_records(lines).select(*field)
