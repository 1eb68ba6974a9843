"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

A document is the set of its word shingles.  Two permutations give its whole
signature: the first scatters the shingles over a ring, the second ranks the
places of the ring, and coordinate k of the signature is the smallest rank
after turning the ring by k places.  Documents that agree in a band of
coordinates may be similar; the exact similarity of their full sets decides.

Documents with equal sets count once.  The members of a band's bucket are
compared inside tasks, which return a few edges that connect them, never all
pairs.  A large bucket is dealt out in blocks, each with the bucket's first
document.  Whoever is connected with that one needs no other edge to the rest
connected with it, so only the documents left apart are compared with the
other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from barsmith.llm.batches import map_rows, utf8
from barsmith.llm.components import connected_components
from barsmith.session import checkpoint_root, ship_package

RING = 1 << 20
BANDS = 32
ROWS = 5
#: Documents and shingles that a block of a large bucket holds on average.
BLOCK_DOCS = 1000
BLOCK_SHINGLES = 1_000_000


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; A to Z count as lower case.

    A text of fewer than ``size`` words is one shingle; a text without words has none.
    """
    words = text.lower().split()
    if len(words) < size:
        return np.array([xxh3_64_intdigest(b" ".join(words), len(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    last = len(words) - size + 1
    joined = hashes[:last].copy()
    for k in range(1, size):
        joined ^= joined >> np.uint64(32)
        joined *= np.uint64(0x9E3779B97F4A7C15)
        joined += hashes[k:last + k]
    joined ^= joined >> np.uint64(29)
    return np.unique(joined * np.uint64(0xBF58476D1CE4E5B9))


@lru_cache(maxsize=1)
def _turned_ranks() -> np.ndarray:
    """Row i: the ranks of place i of the ring after each turn."""
    ranks = np.random.default_rng(20).permutation(RING).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:BANDS * ROWS - 1]]), BANDS * ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The BANDS * ROWS coordinates of a set that is not empty."""
    ranks = _turned_ranks()
    places = ((shingles * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(44)).astype(np.int64)
    least = ranks[places[:1024]].min(axis=0)
    for start in range(1024, len(places), 1024):
        np.minimum(least, ranks[places[start:start + 1024]].min(axis=0), out=least)
    return least


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, class`` (equal for equal sets, null for empty ones) and ``bands``."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, classes, bands = [], [], []
        for text in utf8(batch.column("text")):
            shingles = shingle_set(text, size)
            counts.append(len(shingles))
            classes.append(xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            bands.append([xxh3_64_intdigest(row.tobytes(), k) - (1 << 63) for k, row in
                          enumerate(signature(shingles).reshape(BANDS, ROWS))] if len(shingles) else None)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(classes, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "class", "bands"])
    return map_rows(docs, "text", "doc_id long, n_shingles long, class binary, bands array<long>", run)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each two sets share ``percent`` of their union, as a square matrix."""
    sizes = np.array([len(s) for s in sets], np.int64)
    values, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[columns] > 1  # others are in one set only
    rows, columns = rows[shared], (np.cumsum(counts > 1) - 1)[columns[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    last = int(columns[-1]) + 1 if len(columns) else 0
    width = max(1, min(last, (16 << 20) // len(sets)))  # columns held at once
    for first in range(0, last, width):
        a, b = np.searchsorted(columns, [first, first + width])
        held = np.zeros((len(sets), width), np.float32)
        held[rows[a:b], columns[a:b] - first] = 1
        common += held @ held.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def forest(links: np.ndarray) -> Iterator[tuple[int, int]]:
    """For each member that is linked with others, an edge to the first member of its component."""
    labels, before = np.arange(len(links)), None
    np.fill_diagonal(links, True)
    while before is None or (labels != before).any():
        before = labels
        labels = np.where(links, labels, len(links)).min(axis=1)
        labels = labels[labels]
    return ((int(label), place) for place, label in enumerate(labels) if label != place)


def _compared(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges ``a, b`` that connect the linked documents of each group of ``group, head, doc_id, text``.

    Where a group has a ``head``, each document that the edges don't connect
    with it gives a row of its ``bucket`` without ``b``.
    """
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_pylist()
        sets = [shingle_set(text, size) for text in utf8(table.column("text").combine_chunks())]
        first = {place: label for label, place in forest(linked(sets, percent))}
        rows = [(None, ids[label], ids[place]) for place, label in first.items()]
        head = table.column("head")[0].as_py()
        if head is not None:
            bucket, home = table.column("group")[0].as_py()["bucket"], ids.index(head)
            home = first.get(home, home)
            rows += [(bucket, doc, None) for place, doc in enumerate(ids) if first.get(place, place) != home]
        return pa.table([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], ["bucket", "a", "b"])

    ship_package(members.sparkSession)
    return members.groupBy("group").applyInArrow(run, "bucket long, a long, b long")


def _block(blocks: str, seed: int = 42) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col(blocks)).cast("int")


def _blocks() -> Column:
    """How many blocks hold the documents of a group."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")


def _edges(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges ``a, b`` that connect all linked documents that share a bucket of ``doc_id, n_shingles, bucket``."""
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("docs"), _blocks().alias("blocks"), F.min("doc_id").alias("head"),
        F.expr("bit_xor(xxhash64(doc_id))").alias("x"), F.sum(F.expr("xxhash64(doc_id, 7) >> 20")).alias("y"))
    # Buckets with the same members are compared once.
    chosen = (buckets.where("docs > 1").groupBy("docs", "blocks", "head", "x", "y").agg(F.min("bucket").alias("bucket"))
              .select("bucket", "blocks", F.when(F.col("blocks") > 1, F.col("head")).alias("head")))
    placed = members.join(chosen, "bucket").withColumn("block", _block("blocks")).checkpoint()
    own = placed.select("doc_id", "bucket", "head", F.explode(F.expr(
        "if(doc_id = head, sequence(0, blocks - 1), array(block))")).alias("i"), F.lit(0).alias("j"))

    def compare(groups: DataFrame) -> DataFrame:
        texts = groups.select("doc_id", "head", F.struct("bucket", "i", "j").alias("group")).join(docs, "doc_id")
        return _compared(texts, size, percent).checkpoint()

    found = compare(own)
    apart = found.where("b is null").select("bucket", F.col("a").alias("doc_id"))
    if apart.isEmpty():
        return found.select("a", "b")

    # Other buckets may have connected a document with the head after all.
    known = connected_components(found.select("a", "b")).checkpoint()
    heads = (placed.where("doc_id = head").select("bucket", F.col("head").alias("node")).join(known, "node", "left")
             .select("bucket", F.coalesce("component", "node").alias("home")))
    apart = (apart.distinct().join(placed, ["bucket", "doc_id"]).join(heads, "bucket")
             .join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .where(F.coalesce("component", "doc_id") != F.col("home")).drop("component", "home").checkpoint())
    known = known.select(F.col("node").alias("a"), F.col("component").alias("b"))
    if apart.isEmpty():
        return known

    parts = apart.groupBy("bucket").agg(_blocks().alias("parts"))
    asking = (apart.join(parts, "bucket").withColumn("i", _block("parts", 7))
              .withColumn("j", F.explode(F.expr("filter(sequence(0, blocks - 1), j -> j != block)"))))
    asked = placed.join(parts, "bucket").withColumn("i", F.explode(F.expr("sequence(0, parts - 1)"))).withColumnRenamed("block", "j")
    groups = asking.select("doc_id", "bucket", "i", "j").union(asked.select("doc_id", "bucket", "i", "j"))
    rest = compare(groups.distinct().withColumn("head", F.lit(None).cast("long")))
    return known.union(rest.select("a", "b"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents of ``doc_id, text`` are linked if the sets of their shingles of
    ``size`` words share at least ``percent`` of their union; ``component_id``
    is the smallest doc_id that links lead to, and that document is kept.
    Documents without words are linked with nothing.  Rows that repeat a doc_id
    are one document to others; rows without a doc_id are alone and have no
    component, and are kept.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    signed = _signed(docs, size).checkpoint()
    own = signed.where("class is not null and doc_id is not null")
    classes = own.groupBy("class").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))

    # Members of buckets, one for each class of equal sets.
    members = (own.join(classes.select("class", F.col("first").alias("doc_id")), ["class", "doc_id"])
               .select("doc_id", "n_shingles", F.explode("bands").alias("bucket")))
    found = connected_components(_edges(members, docs, size, percent))

    # Only classes with copies or links need a join; their documents are dealt out, as a class can be very large.
    salts = 32
    labels = (classes.join(found, F.col("first") == F.col("node"), "left")
              .where("copies > 1 or component is not null")
              .select("class", F.coalesce("component", "first").alias("component"),
                      F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt")))
    return (signed.select("doc_id", "n_shingles", "class", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"))
            .join(labels, ["class", "salt"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that another of their component stands for, with all their columns.

    One row of each component stays, that with the smallest doc_id, also where
    rows repeat a doc_id or have none.  Documents without words stay, once for
    each doc_id.
    """
    checkpoint_root(docs.sparkSession)
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        dropped = near_duplicates(docs, size, percent).where("not kept").select("doc_id")
        return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)

    # Ids do not tell these rows apart; numbers do, once they are stored.
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).checkpoint()
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), size, percent)
    wordless = F.when(F.col("n_shingles") == 0, F.col("id"))
    kept = (found.select(F.col("doc_id").alias("row"), "n_shingles", "component_id")
            .join(rows.select("row", F.col("doc.doc_id").alias("id")), "row")
            .groupBy(wordless.alias("wordless"), F.when(wordless.isNull(), F.col("component_id")).alias("component"))
            .agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")))
    return rows.join(kept.select("first.row"), "row", "left_semi").select("doc.*")
