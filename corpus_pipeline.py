"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents left so far and the folder of the
delivered tables.  All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.llm import classifier, decontaminate, neardup, packing, pii, queries
from barsmith.session import work_dir
from barsmith.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality model rejects."""
    return classifier.keep_good(docs, queries.quality_model(spark, data_dir), queries.QUALITY_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return neardup.drop_near_duplicates(docs, size=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents with benchmark passages."""
    return decontaminate.decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put placeholders in place of personal data and secrets."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the texts into training sequences of power-of-two lengths, with their token ids."""
    return packing.pack(docs, queries.tokenizer_file(), end_id=2)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written before the next reads it.

    The sequences of the last stage are stored in buckets of equal length.
    """
    path = work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    *stages, (_, pack) = STAGES
    for place, (_, stage) in enumerate(stages):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{place}")
        docs = spark.read.parquet(f"{path}/{place}")
    packing.write_sequences(pack(spark, docs, data_dir), f"{path}/sequences")
    return packing.read_sequences(spark, f"{path}/sequences")
