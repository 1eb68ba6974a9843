"""Shards of near-equal size that keep equal texts together.

Groups of equal texts lie in a fixed order, that of their hash, and each shard
takes a contiguous stretch of it.  The capacity is the smallest with which
filling the shards greedily works, found by binary search; the stretches are cut
where that filling starts a new shard.

The driver sees the sizes of a bounded number of stretches, not of every text.  A
stretch that a shard would end in is opened into smaller ones, and the search goes
on, until all shards end between texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.session import checkpoint_root

#: Bits of the hash that tell stretches apart at first, and parts into which a stretch is opened.
FIRST_BITS, PARTS = 16, 1024
#: Cells of a shard that are numbered apart.
CELLS = 4096


def greedy_cuts(sizes: list[int], capacity: int, divisible: frozenset[int] = frozenset()) -> list[tuple[int, int]]:
    """Where a new shard starts when each takes what fits into ``capacity`` (at least the largest indivisible size).

    A cut is a place in ``sizes`` and how much of it the shard before still takes,
    which is more than 0 only for places in ``divisible``.
    """
    cuts, held = [], 0
    for place, size in enumerate(sizes):
        held += size
        while held > capacity:
            taken = size - (held - capacity) if place in divisible else 0
            cuts.append((place, taken))
            held = size - taken
            if place not in divisible:
                break
    return cuts


def minimax_cuts(sizes: list[int], shards: int, divisible: frozenset[int] = frozenset()) -> list[tuple[int, int]]:
    """Cuts of ``sizes`` into at most ``shards`` contiguous parts whose largest sum is smallest."""
    whole = [size for place, size in enumerate(sizes) if place not in divisible]
    low, high = max([0, *whole, -(-sum(sizes) // shards)]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, middle, divisible)) < shards:
            high = middle
        else:
            low = middle + 1
    return greedy_cuts(sizes, low, divisible)


def _stretches(rows: DataFrame, part: Column) -> list[tuple[int, int, int]]:
    """First hash, last hash and total size of each part, in order."""
    found = rows.groupBy(part.alias("part")).agg(F.min("hash").alias("first"), F.max("hash").alias("last"), F.sum("size").alias("total"))
    return sorted(tuple(r)[1:] for r in found.collect())


def shard_starts(rows: DataFrame, shards: int, first_bits: int = FIRST_BITS, parts: int = PARTS) -> list[int]:
    """The hashes at which the second and later shards begin, for ``hash, size`` of all rows.

    Stretches with several texts count as divisible, which gives a capacity that no
    division can fall below; it is reached once no cut falls within such a stretch.
    """
    known = _stretches(rows, F.shiftright("hash", 64 - first_bits))
    while True:
        several = frozenset(k for k, (first, last, _) in enumerate(known) if first != last)
        cuts = minimax_cuts([total for *_, total in known], shards, several)
        opened = {place for place, taken in cuts if taken}
        if not opened:
            return [known[place][0] for place, _ in cuts]
        ranges = [known[k][:2] for k in sorted(opened)]
        within = [F.col("hash").between(first, last) for first, last in ranges]
        # Parts of one stretch are numbered in order; stretches are kept apart by their first hash.
        part = F.coalesce(*(F.when(inside, F.struct(F.lit(first).alias("of"), F.floor((F.col("hash") - first) / ((last - first) // parts + 1)).alias("k")))
                            for inside, (first, last) in zip(within, ranges)))
        known = sorted([s for k, s in enumerate(known) if k not in opened] + _stretches(rows.where(reduce(Column.__or__, within)), part))


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document.

    ``size`` is the text's UTF-8 bytes plus one (a null text: one), and
    ``slot`` numbers a shard's documents from 0 without gaps.  Equal texts
    always share a shard, however many they are; null and empty texts count as
    equal.  With fewer groups than shards, some shards stay empty.

    Slots are numbered in cells by document, not by text, so copies of one text
    spread over many tasks.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("hash")).checkpoint()
    shard = sum((F.when(F.col("hash") >= start, 1).otherwise(0) for start in shard_starts(rows, shards)), F.lit(0)).cast("int")
    rows = rows.select("doc_id", "size", "text_crc32", shard.alias("shard"),
                       F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(CELLS)).cast("int").alias("cell"))
    counts = rows.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = counts.select("shard", "cell", (F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n"))
                           .alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")) - 1
    return (rows.withColumn("place", place)
            .join(F.broadcast(before), ["shard", "cell"])  # at most shards * CELLS rows
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot")))
