"""Zstandard-compressed CSV deliveries: conversion to plain CSV and batch runs.

A conversion copies the decompressed bytes, file by file in parallel tasks, and
checks each line on the way, so nothing is parsed and written anew.
"""

import os
import re
import uuid
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.session import checkpoint_root, open_storage, ship_package

REPORT_SCHEMA = T.StructType([
    T.StructField("input", T.StringType()),
    T.StructField("output", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def require_zst_file(spark: SparkSession, path: str) -> None:
    """Fail before any job when ``path`` is missing or does not end in ``.zst``."""
    if not path.endswith(".zst"):
        raise ValueError(f"not a .zst file: {path}")
    p, fs = _fs_path(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isFile():
        raise FileNotFoundError(path)


def list_files(spark: SparkSession, directory: str, recursive: bool = False,
               suffix: str = ".zst") -> list[tuple[str, int]]:
    """Files under ``directory`` whose name ends in ``suffix``, as (path, length).

    One call lists the whole tree.  Empty files and names starting with ``_`` or
    ``.`` are included.  Only metadata reaches the driver.
    """
    from pyarrow import fs as storage

    fs, folder = open_storage(directory)
    if fs.get_file_info(folder).type != storage.FileType.Directory:
        raise NotADirectoryError(directory)
    scheme = directory[:len(directory.rstrip("/")) - len(folder.rstrip("/"))]
    return sorted((scheme + f.path, f.size) for f in fs.get_file_info(storage.FileSelector(folder, recursive=recursive))
                  if f.is_file and f.base_name.endswith(suffix))


def profile_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Per CSV file under ``path`` (compressed or not): data row count, column count and names from its own header."""
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("path"), F.regexp_replace("value", r"^\x{FEFF}|\r\z", "").alias("line"),
                     F.monotonically_increasing_id().alias("place")).where("line != ''"))
    return (lines.groupBy("path").agg((F.count("*") - 1).alias("row_count"), F.split(F.min_by("line", "place"), ",", -1).alias("column_names"))
            .select("path", "row_count", F.size("column_names").cast("int").alias("column_count"), "column_names"))


def default_csv_name(path: str) -> str:
    """``x.csv.zst`` -> ``x.csv``, ``b.zst`` -> ``b.csv``, ``a.b.zst`` -> ``a.b.csv``."""
    stem = path[:-4] if path.endswith(".zst") else path
    return stem if stem.endswith(".csv") else stem + ".csv"


# Scheme and authority of a file URI (``file:``, ``hdfs://host:port``).
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _strip_scheme(path: str) -> str:
    return re.sub(_SCHEME, "", path).rstrip("/")


_QUOTED = re.compile(rb'(^|,)"(?:[^"]|"")*+"')
_UNCLOSED = re.compile(rb'(^|,)"')
COMMAS = methodcaller("count", b",")


def line_problem(line: bytes, most: int | None) -> tuple[int, str | None]:
    """How many fields a CSV line has, and why it cannot stand in a file of at most ``most`` columns."""
    if b'"' in line:
        line = _QUOTED.sub(rb"\1", line)
        if _UNCLOSED.search(line):
            return 0, "a quoted field never closes"
    fields = line.count(b",") + 1
    return fields, f"{fields} fields under {most} columns" if most and fields > most else None


def _first_problem(lines: list[bytes], before: int, columns: int) -> str | None:
    """The first line that does not fit, of lines with quotes or many commas among them."""
    for k, line in enumerate(lines, before + 1):
        if line.count(b",") >= columns or b'"' in line:
            _, problem = line_problem(line.removeprefix(b"\xef\xbb\xbf") if k == 1 else line, columns)
            if problem and line.strip():
                return f"line {k}: {problem}"
    return None


def _convert_file(source: str, target: str) -> str | None:
    """Decompress one file next to ``target`` and move it there if all its lines fit; otherwise the reason."""
    (fs, source), (out, target) = open_storage(source), open_storage(target)
    out.create_dir(os.path.dirname(target))
    part = f"{target}.{uuid.uuid4().hex}.part"
    problem = columns = None
    number, rest = 0, b""
    try:
        with fs.open_input_stream(source, compression="zstd") as read, out.open_output_stream(part, compression=None) as write:
            while problem is None:
                chunk = read.read(4 << 20)
                write.write(chunk)
                text = rest + chunk
                lines = text.split(b"\n")
                rest = lines.pop() if chunk else b""
                if columns is None:  # up to the first line with text
                    found = next((k for k, line in enumerate(lines) if line.strip()), None)
                    if found is not None:
                        first = lines[found].removeprefix(b"\xef\xbb\xbf") if number + found == 0 else lines[found]
                        columns, problem = line_problem(first, None)
                        problem = problem and f"line {number + found + 1}: {problem}"
                if problem is None and columns and (b'"' in text or max(map(COMMAS, lines), default=0) >= columns):
                    problem = _first_problem(lines, number, columns)
                number += len(lines)
                if not chunk:
                    break
        if problem is None and columns is None:
            problem = "the file has no line with text"
    except (OSError, ValueError) as error:  # a damaged or missing file is reported, and the others go on
        problem = str(error)
    if problem is None:
        out.move(part, target)
    elif out.get_file_info(part).is_file:
        out.delete_file(part)
    return problem


def convert_files(files: DataFrame, root: str = "") -> DataFrame:
    """Convert the compressed CSV files of ``input_path, output_path``; one report row each.

    Paths may be relative to ``root``.  Each output is one plain CSV file with the
    input's bytes unchanged: every field, blank, order and header stays.  A file
    fails if it is damaged, has no line with text, has a quoted field that never
    closes on its line, or has a line with more fields than its first.  It then
    leaves no output, and the report gives the reason; the others are unaffected.
    A Zstandard stream cannot be split, so a file is the work of one task.
    """
    import pyarrow as pa

    def run(batches):
        for batch in batches:
            rows = []
            for source, target in zip(*(column.to_pylist() for column in batch.columns)):
                problem = _convert_file(os.path.join(root, source), os.path.join(root, target))
                rows.append((source, None if problem else target, "failed" if problem else "success", problem))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], REPORT_SCHEMA.names)

    spark = files.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    spread = files.select("input_path", "output_path").repartition(
        max(spark.sparkContext.defaultParallelism * 4, int(spark.conf.get("spark.sql.shuffle.partitions"))), "input_path")
    return spread.mapInArrow(run, REPORT_SCHEMA).checkpoint()


def zst_to_csv(spark: SparkSession, input_path: str, output_path: str | None = None) -> str:
    """Convert one compressed CSV file to a plain CSV file; a file that cannot be converted is an error."""
    require_zst_file(spark, input_path)
    out = output_path or default_csv_name(input_path)
    report = convert_files(spark.createDataFrame([(input_path, out)], "input_path string, output_path string")).first()
    if report.error:
        raise ValueError(f"{input_path}: {report.error}")
    return out


def batch_convert(spark: SparkSession, input_dir: str, output_dir: str | None = None, recursive: bool = False) -> DataFrame:
    """Convert every ``.zst`` file under ``input_dir``, whatever its name; one report row per file.

    Outputs keep their folders below ``output_dir``, so equal names in different
    folders do not collide.  No files gives an empty report.
    """
    output_dir = output_dir or input_dir.rstrip("/") + "-csv"
    paths = [path for path, _ in list_files(spark, input_dir, recursive)]
    base = len(_strip_scheme(input_dir)) + 1
    names = [(p, os.path.join(output_dir, default_csv_name(_strip_scheme(p)[base:]))) for p in paths]
    return convert_files(spark.createDataFrame(names, "input_path string, output_path string"))


def batch_summary(report: DataFrame) -> DataFrame:
    """Total, succeeded and failed file counts of one batch run."""
    return report.agg(F.count(F.lit(1)).alias("total"),
                      F.count_if(F.col("status") == "success").alias("succeeded"),
                      F.count_if(F.col("status") == "failed").alias("failed"))
