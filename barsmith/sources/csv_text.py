"""Delivered bar CSV text: parsing with the declared schema, quarantine, profiles and previews.

The input is one row per text line (``path``, ``line_no``, ``line``), so a
file's lines are spread over many tasks.  Parsing is pure column expressions
(split, regular expressions, ``try_cast``); no Python runs per row.
"""


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.joins import bounded_broadcast
from barsmith.schemas import BAR_CSV_HEADER
from barsmith.session import checkpoint_root

BOM = "﻿"

# Fields of a bar line: name, Spark type and the pattern a non-empty value must match.
_INT = r"^-?\d+\z"
_DEC = r"^-?\d+(\.\d+)?\z"
BAR_FIELDS = [
    ("ts_event", "string", None),
    ("rtype", "int", _INT),
    ("publisher_id", "int", _INT),
    ("instrument_id", "bigint", _INT),
    ("open", "decimal(12,2)", _DEC),
    ("high", "decimal(12,2)", _DEC),
    ("low", "decimal(12,2)", _DEC),
    ("close", "decimal(12,2)", _DEC),
    ("volume", "bigint", _INT),
    ("symbol", "string", None),
]


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return and, on line 1, a leading byte order mark."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, f"^{BOM}", "")).otherwise(no_cr)


def _unquote(field: Column) -> Column:
    """A field wrapped in double quotes loses them."""
    return F.regexp_replace(field, r'^"(.*)"$', "$1")


def parse_bar_lines(lines: DataFrame) -> DataFrame:
    """Classify every line as ``kept``, ``skipped`` or ``rejected`` and type the kept ones.

    Adds ``_text`` (cleaned line), ``_class``, ``reason`` and the ten typed
    columns.  Blank lines and header lines are skipped; a line is kept when it
    has exactly ten fields that parse as the declared types.
    """
    text = clean_line(F.col("line"), F.col("line_no"))
    fields = F.transform(F.split(text, ",", -1), lambda x: F.nullif(_unquote(x), F.lit("")))
    df = lines.select("*", text.alias("_text"), fields.alias("_fields"))
    typed, flags = [], []
    for i, (name, typ, pattern) in enumerate(BAR_FIELDS):
        raw = F.get(F.col("_fields"), i)
        if pattern is None:
            typed.append(raw.alias(name))
            continue
        typed.append(F.when(raw.rlike(pattern), raw.try_cast(typ)).alias(name))
        flags.append((name, raw))
    df = df.select("*", *typed)
    bad = [F.when(raw.isNotNull() & F.col(name).isNull(), F.lit(f"bad_{name}")) for name, raw in flags]
    reason = (F.when(F.size("_fields") != len(BAR_FIELDS), F.lit("field_count"))
              .otherwise(F.coalesce(*bad)))
    skip = (F.col("_text") == "") | (F.col("_text") == BAR_CSV_HEADER)
    return (df.withColumn("reason", F.when(~skip, reason))
            .withColumn("_class", F.when(skip, F.lit("skipped"))
                        .when(F.col("reason").isNull(), F.lit("kept"))
                        .otherwise(F.lit("rejected"))))


def _typed_names():
    return [n for n, _, _ in BAR_FIELDS]


def kept_bars(parsed: DataFrame) -> DataFrame:
    """Typed raw bar rows of the kept lines, keyed by ``source_file`` and ``line_no``."""
    return (parsed.filter(F.col("_class") == "kept")
            .select(F.col("path").alias("source_file"), "line_no", *_typed_names()))


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their reason."""
    return parsed.filter(F.col("_class") == "rejected").select("path", "line_no", "line", "reason")


def ingest_counts(parsed: DataFrame) -> DataFrame:
    """Kept, rejected and skipped line counts per file."""
    return parsed.groupBy("path").agg(
        *[F.count_if(F.col("_class") == k).alias(k) for k in ("kept", "rejected", "skipped")])


def raw_bar_ingest(lines: DataFrame) -> DataFrame:
    """Typed raw bar rows parsed from delivered CSV text."""
    return kept_bars(parse_bar_lines(lines))


def write_ingest(lines: DataFrame, bars_path: str, quarantine_path: str) -> DataFrame:
    """Parse ``lines`` once, write kept rows and quarantined lines, and return per-file counts.

    Both folders must be new, so that a rerun cannot double rows; ``landing``
    adds files to a table that exists.  The parsed lines are checkpointed (to
    the session's checkpoint directory), so the two writes and the counts do not
    parse again.
    """
    checkpoint_root(lines.sparkSession)
    parsed = parse_bar_lines(lines).checkpoint()
    kept_bars(parsed).write.parquet(bars_path)
    quarantined_lines(parsed).write.parquet(quarantine_path)
    return ingest_counts(parsed)


def dataset_profile(lines: DataFrame) -> DataFrame:
    """Per file: data row count, column count and column names from its header line."""
    counts = lines.groupBy("path").agg(
        F.count_if((F.col("line_no") > 1) & (F.regexp_replace("line", r"\r\z", "") != ""))
        .alias("row_count"))
    headers = (lines.filter(F.col("line_no") == 1)
               .select("path", F.split(clean_line(F.col("line"), F.col("line_no")), ",", -1)
                       .alias("column_names")))
    prof = counts.join(bounded_broadcast(headers, 1_000_000), on="path", how="left")
    return prof.select("path", "row_count", F.size("column_names").cast("int").alias("column_count"),
                       "column_names")


def preview(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` data lines of each file, exactly as stored.

    The per-file top-``n`` is a ranking filter, which Spark applies as a
    partial limit before the shuffle, so no file's lines gather in one task.
    """
    headers = (lines.filter(F.col("line_no") == 1)
               .select("path", clean_line(F.col("line"), F.col("line_no")).alias("_header")))
    body = (lines.filter(F.col("line_no") > 1)
            .withColumn("_text", F.regexp_replace("line", r"\r\z", ""))
            .filter(F.col("_text") != ""))
    body = body.join(bounded_broadcast(headers, 1_000_000), on="path", how="left").filter(
        F.col("_header").isNull() | (F.col("_text") != F.col("_header")))
    w = Window.partitionBy("path").orderBy("line_no")
    return (body.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)
            .select("path", "line_no", "line"))
