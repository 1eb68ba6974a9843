"""From landed files to published signals: refuse damaged files, load the others, rebuild every layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.joins import bounded_broadcast
from barsmith.plans import layers
from barsmith.sources import csv_text, landing
from barsmith.sources.files import LANDING, delivery_audit


def judged_files(paths: DataFrame, deliveries: DataFrame, landed: DataFrame) -> DataFrame:
    """Each ``path`` with the ``reason`` to refuse its file, null if the audit knows it and finds nothing wrong."""
    audit = delivery_audit(deliveries, landed).select(
        F.concat(F.lit(LANDING), "job_id", F.lit("/"), "filename").alias("path"), "status")
    found = audit.groupBy("path").agg(F.sort_array(F.collect_set("status")).alias("statuses"))
    reason = F.when(F.col("statuses").isNull(), F.lit("not in any manifest")).otherwise(
        F.nullif(F.array_join("statuses", ","), F.lit("ok")))
    return paths.select("path").distinct().join(found, "path", "left").select("path", reason.alias("reason"))


def process_new_delivery(spark: SparkSession, bars: DataFrame, lines: DataFrame, deliveries: DataFrame, landed: DataFrame,
                         symbology_path: str, root: str) -> DataFrame:
    """Add the new files among ``lines`` to ``bars``, rebuild all layers from them, and return the published signals.

    Below ``root``, ``refused_files`` lists the files left out and why, ``quarantine`` the
    lines of accepted files that do not parse, ``raw_bars`` the new raw table, and
    ``quality_report`` the checks.  A refused file leaves no trace anywhere else.
    """
    fresh = landing.new_lines(bars, lines)
    judged = judged_files(fresh, deliveries, landed).checkpoint()
    judged.where(F.col("reason").isNotNull()).write.parquet(f"{root}/refused_files")
    accepted = fresh.join(bounded_broadcast(judged.where(F.col("reason").isNull()).select("path")), "path", "left_semi")
    csv_text.quarantined_lines(csv_text.parse_bar_lines(accepted)).write.parquet(f"{root}/quarantine")
    landing.with_new_bars(bars, accepted).write.parquet(f"{root}/raw_bars")
    layers.model_build_run(spark, f"{root}/raw_bars", symbology_path, root)
    return spark.table("algorithms.trading_signals")
