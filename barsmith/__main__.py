"""Run one job from the command line and write its result.

    spark-submit --py-files barsmith.zip barsmith/__main__.py trading_signals /data/tables /out/signals
    python -m barsmith trading_signals /data/tables /out/signals

Arguments: job name (a function of ``barsmith.jobs``), the folder holding the
delivered tables, the output folder, and optionally ``--format`` (parquet by
default) and ``--shuffle-partitions``.
"""

import argparse
import sys

from pyspark.sql import SparkSession

from barsmith import jobs
from barsmith.session import apply_scale_settings


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="barsmith", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_") or not callable(job):
        parser.error(f"unknown job {args.job!r}")
    spark = SparkSession.builder.appName(f"barsmith-{args.job}").getOrCreate()
    apply_scale_settings(spark, args.shuffle_partitions)
    job(spark, args.data_dir).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
