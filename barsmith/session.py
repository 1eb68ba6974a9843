"""Session settings and the shared working folder for jobs that write.

Jobs that publish tables, export files or run streams write below the
session's checkpoint directory (``spark.checkpoint.dir``), the shared folder a
cluster names for lineage cuts.  Only a local session without that setting
gets a fresh temporary folder; a cluster session without it is an error.
"""

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; a new local folder only for local sessions without one."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = sc.getConf().get("spark.checkpoint.dir")
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="barsmith-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` below the checkpoint directory."""
    return os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package, also where it is not installed."""
    context = spark.sparkContext
    if getattr(context, "_barsmith_shipped", False):
        return
    root = Path(__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="barsmith-package-"), "barsmith.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for source in sorted(root.rglob("*.py")):
            z.write(source, source.relative_to(root.parent))
    context.addPyFile(archive)
    context._barsmith_shipped = True


def open_storage(path: str):
    """The Arrow file system of a path or URI, and the path within it, for tasks that write files of their own."""
    from pyarrow import fs

    if path.startswith("file:/"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


# Settings that matter at scale: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed shuffle partitions.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_scale_settings(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Set the runtime SQL settings above, and the shuffle partition count if given.

    For large inputs choose ``shuffle_partitions`` so that one partition holds
    a few hundred megabytes (for example total shuffled bytes / 256 MB).
    Long-running sessions (streams) should also start with
    ``spark.cleaner.referenceTracking.cleanCheckpoints=true`` so checkpoint
    files of finished batches are removed; that setting cannot change at run
    time.
    """
    for key, value in SCALE_SETTINGS.items():
        spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
