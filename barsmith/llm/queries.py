"""The operators of this package applied to whole tables: each takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import bpe, classifier, decontaminate, neardup, packing, pii, quality_rules, shards, tokens, warc
from barsmith.session import work_dir
from barsmith.sources.tables import read_table


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into a token table, read it back and return each document's place and checksum."""
    path = work_dir(spark, "tokens")
    tokens.write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_file(), end_id=1)
    return tokens.checksums(tokens.read_tokens(spark, path))


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with a byte-level vocabulary, decode the ids again and return checksums of both."""
    path = tokenizer_file("byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(read_table(spark, data_dir, "documents"), path), path)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in eight shards of near-equal bytes."""
    placed = shards.assign_shards(read_table(spark, data_dir, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as power-of-two training sequences of at most 4096 tokens, in buckets, and read them back."""
    path = work_dir(spark, "sequences")
    packing.write_sequences(packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file(), end_id=2), path)
    return tokens.checksums(packing.read_sequences(spark, path).drop("ids_crc32")).select(packing.NAMES)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in all documents."""
    return pii.report(read_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all documents with all benchmark items."""
    found = decontaminate.overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), "contaminated")


#: Documents that score less are rejected.
QUALITY_THRESHOLD = 0.3


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by their id, whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str) -> classifier.Model:
    """A quality model fitted on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    return classifier.fit(read_table(spark, data_dir, "documents").select("doc_id", "text"), labels, "quality")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents."""
    scored = classifier.score(read_table(spark, data_dir, "documents"), quality_model(spark, data_dir))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share 80 percent of their four-word shingles."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"), size=4, percent=80)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by quality rules whose cutoffs the labelled ones certify for each language."""
    return quality_rules.judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report each record as read back from the archives."""
    path = work_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
