"""Delivery folders: discovering compressed files, naming outputs and auditing manifests.

These jobs work on file listings (``path``, ``length``, ``sha256``) and on the
delivery manifests, so they scale with the number of files, not their bytes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANDING = "landing/"


def job_folder(path: Column) -> Column:
    """``landing/<job_id>`` of a landed path, NULL when the path has no job folder."""
    parts = F.split(path, "/")
    return F.when(path.startswith(LANDING) & (F.size(parts) >= 3),
                  F.concat_ws("/", parts[0], parts[1]))


def file_discovery(landed: DataFrame, suffix: str = ".zst") -> DataFrame:
    """Compressed files of each job folder, listed directly (``recursive`` false) and recursively.

    A name matches when it ends in ``suffix`` (case-sensitive); empty files and
    names starting with ``_`` or ``.`` are listed too.  Both settings appear.
    """
    folder = job_folder(F.col("path"))
    rel = F.substring(F.col("path"), F.length(folder) + 2, 1 << 30)
    base = (landed.select(folder.alias("directory"), rel.alias("_rel"), "path", "length")
            .filter(F.col("directory").isNotNull() & F.col("path").endswith(suffix)))
    nested = base.select("directory", F.lit(True).alias("recursive"), "path", "length")
    direct = (base.filter(~F.col("_rel").contains("/"))
              .select("directory", F.lit(False).alias("recursive"), "path", "length"))
    return direct.unionByName(nested)


def csv_output_name(path: Column, out_root: str = "converted/") -> Column:
    """Plain CSV name of a compressed file, keeping its folders below ``landing/``.

    The final ``.zst`` is removed and ``.csv`` appended unless the rest already
    ends in ``.csv``: ``x.csv.zst`` -> ``x.csv``, ``a.b.zst`` -> ``a.b.csv``.
    """
    rel = F.when(path.startswith(LANDING), F.substring(path, len(LANDING) + 1, 1 << 30)).otherwise(path)
    stem = F.regexp_replace(rel, r"\.zst$", "")
    named = F.when(stem.endswith(".csv"), stem).otherwise(F.concat(stem, F.lit(".csv")))
    return F.concat(F.lit(out_root), named)


def csv_output_names(discovered: DataFrame) -> DataFrame:
    """Output path for every recursively discovered input."""
    return (discovered.filter(F.col("recursive"))
            .select(F.col("path").alias("input_path"),
                    csv_output_name(F.col("path")).alias("output_path")))


def delivery_audit(deliveries: DataFrame, landed: DataFrame) -> DataFrame:
    """Compare manifests with what landed: missing, size, hash, unverified and unexpected files.

    Manifest entries and landed files meet in one full outer join on the path
    ``landing/<job_id>/<filename>``; both sides are one row per file.
    """
    entries = (deliveries.select("job_id", F.explode("files").alias("f"))
               .select("job_id", F.col("f.filename").alias("filename"),
                       F.col("f.size").alias("manifest_size"), F.col("f.hash").alias("_hash"))
               .withColumn("_path", F.concat(F.lit(LANDING), "job_id", F.lit("/"), "filename")))
    folder = job_folder(F.col("path"))
    files = (landed.filter(folder.isNotNull())
             .select(F.col("path").alias("_path"), F.col("length").alias("landed_length"),
                     F.col("sha256").alias("_sha")))
    j = entries.join(files, on="_path", how="full_outer")
    want_hash = F.lower(F.regexp_replace(F.col("_hash"), "^sha256:", ""))
    status = (F.when(F.col("job_id").isNull(), F.lit("unexpected"))
              .when(F.col("landed_length").isNull(), F.lit("missing"))
              .when(F.col("landed_length") != F.col("manifest_size"), F.lit("size_mismatch"))
              .when(F.col("_sha").isNull(), F.lit("unverified"))
              .when(F.lower(F.col("_sha")) != want_hash, F.lit("hash_mismatch"))
              .otherwise(F.lit("ok")))
    parts = F.split(F.col("_path"), "/")
    job = F.coalesce(F.col("job_id"), parts[1])
    name = F.coalesce(F.col("filename"),
                      F.substring(F.col("_path"), F.length(F.concat(F.lit(LANDING), parts[1])) + 2, 1 << 30))
    return j.select(job.alias("job_id"), name.alias("filename"), "manifest_size",
                    "landed_length", status.alias("status"))
