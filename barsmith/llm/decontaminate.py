"""Benchmark passages inside documents, by a prefix-filtered set join.

Every benchmark item is cut into windows of 13 words; a shorter item is one
window.  A document contains a window only if it contains each of the window's
shingles (five words, or all of a shorter window), so the prefix to join on is
one shingle: the rarest in the documents, the window's anchor.  Where a
document has it, the anchor's place in the window gives the only possible
start, the words around it bound the length, and they are compared one by one.

The documents are read once to count the benchmark's shingles and once to find
the anchors, however large the benchmark is.  Tasks look shingles up in a bit
table of fixed size; the few that pass are joined with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from barsmith.llm.batches import map_rows, utf8
from barsmith.operators.joins import bounded_broadcast

WINDOW = 13
SHINGLE = 5
#: The bit table of shingles has two to this power bits (16 MB).
TABLE_BITS = 27

# Words are runs of digits, lower-case letters (A to Z count as lower case) and everything beyond ASCII.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` neighbours in a row of word hashes."""
    last = max(0, len(hashes) - size + 1)
    joined = hashes[:last].copy()
    for k in range(1, size):
        joined ^= joined >> np.uint64(32)
        joined *= np.uint64(0x9E3779B97F4A7C15)
        joined += hashes[k:last + k]
    return joined


def _word_hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item, window`` (its words), ``length`` and ``shingles`` (hashes, by place) of every window."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for item, text in zip(batch.column("item_id").to_pylist(), utf8(batch.column("text"))):
            found = words(text)
            length = min(WINDOW, len(found))
            hashes = shingle_hashes(_word_hashes(found), min(SHINGLE, length)).view(np.int64) if found else []
            places = length - min(SHINGLE, length) + 1
            rows += [(item, b" ".join(found[i:i + length]), length, hashes[i:i + places])
                     for i in range(len(found) - length + 1 if found else 0)]
        types = [pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int64())]
        columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
        columns[1] = columns[1].cast(pa.string())
        return pa.RecordBatch.from_arrays(columns, ["item", "window", "length", "shingles"])

    texts = benchmark.selectExpr("cast(item_id as long) item_id", "cast(text as string) text")
    return map_rows(texts, "text", "item long, window string, length int, shingles array<long>", run)


class ShingleTable:
    """A bit for every shingle of a set; other shingles can share it, so what passes is joined afterwards."""

    def __init__(self, shingles: DataFrame, sizes: list[int]):
        self.shift = np.uint64(64 - TABLE_BITS)
        place = F.shiftrightunsigned("shingle", 64 - TABLE_BITS)
        bits = (shingles.select(place.alias("place")).groupBy(F.expr("place div 64").alias("at"))
                .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toArrow())
        self.sizes = sizes
        self.table = np.zeros(1 << TABLE_BITS - 6, np.uint64)
        self.table[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)

    def find(self, texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places, in all texts' words put in a row, and hashes of the shingles that may be in the set."""
        hashes = _word_hashes([w for text in texts for w in text])
        text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        for size in self.sizes:
            found = shingle_hashes(hashes, size)
            bit = found >> self.shift
            known = (self.table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
            places = np.flatnonzero(known & (text[:len(found)] == text[size - 1:]))
            yield places, found[places].view(np.int64)


def _occurrences(texts: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """``shingle, n``: how often the documents have each shingle of the benchmark."""
    table = texts.sparkSession.sparkContext.broadcast(
        ShingleTable(windows.select(F.explode("shingles").alias("shingle")), sizes))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [hashes for _, hashes in table.value.find([words(t) for t in utf8(batch.column("text"))])]
        known, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(known), pa.array(counts, pa.int64())], ["shingle", "n"])

    return map_rows(texts, "text", "shingle long, n long", run).groupBy("shingle").agg(F.sum("n").alias("n"))


def _anchored(texts: DataFrame, anchors: DataFrame, sizes: list[int]) -> DataFrame:
    """Where documents have an anchor: the ``text`` by its digest, ``n_words``, the anchor's ``start``,
    ``shingle`` and the words ``around`` it, of which ``before`` come first."""
    table = texts.sparkSession.sparkContext.broadcast(ShingleTable(anchors, sizes))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = utf8(batch.column("text"))
        split = [words(t) for t in texts]
        starts = np.cumsum([0, *map(len, split)])
        rows, digests = [], {}
        for places, hashes in table.value.find(split):
            for at, place, shingle in zip(np.searchsorted(starts, places, "right") - 1, places, hashes):
                if at not in digests:
                    digests[at] = sha256(texts[at]).hexdigest()
                start = int(place - starts[at])
                first = max(0, start - WINDOW + 1)
                rows.append((digests[at], len(split[at]), start, shingle, start - first, split[at][first:start + WINDOW]))
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.string())]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                                          ["text", "n_words", "start", "shingle", "before", "around"])

    return map_rows(texts, "text", "text string, n_words long, start long, shingle long, before int, around array<string>", run)


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``text`` (SHA-256), ``n_words, n_hit, items`` of every distinct text with a benchmark window.

    ``n_hit`` is the number of words inside any window's occurrence, ``items``
    the distinct item_ids with one.  Items without an id mark words but are
    not listed; an id that comes twice counts once.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    windows = benchmark_windows(benchmark).checkpoint()
    sizes = sorted(r[0] for r in windows.select(F.least("length", F.lit(SHINGLE))).distinct().collect())
    counts = bounded_broadcast(_occurrences(texts, windows, sizes))
    # A window with a shingle that no document has occurs nowhere.  Of equally rare
    # shingles the least hash is taken, so that neighbouring windows share anchors.
    anchors = bounded_broadcast(
        windows.select("window", "length", F.posexplode("shingles").alias("place", "shingle")).join(counts, "shingle", "left")
        .groupBy("window", "length").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place")).alias("least"))
        .where("least.n > 0").select("window", "length", "least.shingle", "least.place"))
    inside = F.expr("place <= before and before - place + length <= size(around)")
    same = F.expr("array_join(slice(around, before - place + 1, length), ' ') = window")
    found = (_anchored(texts, anchors.select("shingle"), sizes).distinct().join(anchors, "shingle").where(inside).where(same)
             .select("text", "n_words", (F.col("start") - F.col("place")).alias("begin"), "length", "window").distinct().checkpoint())

    end, earlier = F.col("begin") + F.col("length"), Window.partitionBy("text").orderBy("begin", "length")
    reached = F.coalesce(F.max(end).over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    covered = (found.withColumn("fresh", F.greatest(F.lit(0), end - F.greatest("begin", reached)))
               .groupBy("text", "n_words").agg(F.sum("fresh").alias("n_hit")))
    holders = bounded_broadcast(windows.join(found.select("window").distinct(), "window", "left_semi")
                                .select("window", "item").distinct())
    items = (found.select("text", "window").distinct().join(holders, "window")
             .groupBy("text").agg(F.sort_array(F.collect_set("item")).alias("items")))
    return covered.join(items, "text")


def is_contaminated(share_of: int = 20) -> Column:
    """At least one word in ``share_of`` lies inside benchmark windows."""
    return (F.col("n_hit") > 0) & (share_of * F.col("n_hit") >= F.col("n_words"))


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, items, contaminated`` of every document; a null text has no words."""
    n_words = F.regexp_count(F.col("text").cast("string"), F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    found = bounded_broadcast(hits(docs, benchmark).drop("n_words"))
    return (docs.select("doc_id", F.coalesce(n_words, F.lit(0)).cast("long").alias("n_words"), _digest(F.col("text")).alias("text"))
            .join(found, "text", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.expr("cast(array() as array<long>)")).alias("items"))
            .withColumn("contaminated", is_contaminated()))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    found = bounded_broadcast(hits(docs, benchmark).where(is_contaminated()).select("text"))
    return docs.join(found, _digest(docs["text"]) == found["text"], "left_anti")
