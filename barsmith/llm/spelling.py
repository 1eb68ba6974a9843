"""Spelling variants: rare words grouped under the frequent word they differ from by one character.

Words that are one edit apart are found by asymmetric chunks.  The shorter word
gives its two halves, the longer one the grams of those lengths, with their
positions.  An edit touches one half at most, so the other is among the grams,
shifted by no more than one place.  Pairs that share a chunk are then compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import map_batches, slices, utf8
from barsmith.operators.joins import bounded_broadcast
from barsmith.session import checkpoint_root

#: A run of letters, ASCII or U+00C0 to U+00FF, in UTF-8.
RUN = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
#: Distinct words that a task counts before it hands the counts on.
COUNTED_WORDS = 200_000
#: Words that may share a chunk before their other halves are taken apart too.
GROUP_WORDS = 1000


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each run of letters occurs in all texts, A to Z in lower case; a null text has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([w.decode() for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts = Counter()
        for batch in chain.from_iterable(slices(b, "text") for b in batches):
            for text in utf8(batch.column("text")):
                counts.update(RUN.findall(text.lower()))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts = Counter()
        yield counted()

    texts = docs.select(F.col("text").cast("string"))
    return map_batches(texts, run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _without_one(text: Column, keep_place: bool) -> Column:
    """The distinct texts left when one character is deleted, with its place if asked for."""
    def cut(place):
        rest = F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))
        return F.concat(place.cast("string"), F.lit(":"), rest) if keep_place else rest
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text)), cut))


def _chunks(words: DataFrame, growth: int, longer: bool) -> DataFrame:
    """Each word with its chunks, for pairs whose lengths differ by ``growth``.

    The longer word has a gram wherever a half of the shorter one can come to lie: at
    the start, or at the end, shifted by ``growth``.  ``other`` is the rest of the word.
    """
    size = F.length("word") - (growth if longer else 0)
    first, second = (size / 2).cast("int"), size - (size / 2).cast("int")
    length = F.length("word")

    def part(start, count):
        return F.substring(F.col("word"), start, count)

    halves = F.array(
        F.struct(F.lit(0).alias("place"), part(F.lit(1), first).alias("chunk"), part(first + 1, length).alias("other")),
        F.struct(F.lit(1).alias("place"), part(length - second + 1, second).alias("chunk"), part(F.lit(1), length - second).alias("other")))
    return words.select("word", "n", size.alias("size"), F.inline(halves))


def _pairs(words: DataFrame, growth: int, group_words: int) -> DataFrame:
    """``a, a_n, b, b_n``: words one edit apart, b being ``growth`` characters longer; each pair once."""
    keys = ["size", "place", "chunk"]
    short, long = _chunks(words, growth, False), _chunks(words, growth, True) if growth else None
    hot = bounded_broadcast((short.union(long) if growth else short).groupBy(keys).count()
                            .where(F.col("count") > group_words).select(*keys, F.lit(True).alias("hot")))

    def keyed(side, rest, name):
        """In large groups, words must also agree in the other half but for one character."""
        parts = F.when(F.col("hot"), rest).otherwise(F.array(F.lit("")))
        return side.join(hot, keys, "left").select(
            *keys, F.explode(parts).alias("rest"), F.col("word").alias(name), F.col("n").alias(f"{name}_n"),
            F.when(F.col("place") == 1, F.col("other")).alias(f"{name}_start"))

    other = F.col("other")
    a = keyed(short, F.array(other) if growth else _without_one(other, True), "a")
    b = keyed(long if growth else short, _without_one(other, not growth), "b")
    half = (F.col("size") / 2).cast("int")
    found_before = (F.col("place") == 1) & (F.substring("a", F.lit(1), half) == F.substring("b", F.lit(1), half))
    joined = a.join(b, [*keys, "rest"]).where(~found_before)
    if not growth:
        joined = joined.where("a < b")
    return joined.where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n")


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """``a, a_n, b, b_n`` for all pairs of ``word, n`` one inserted, deleted or replaced character apart; each pair once.

    Words must be distinct and have two characters or more.
    """
    return _pairs(words, 0, group_words).union(_pairs(words, 1, group_words))


def variants(counts: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5, group_words: int = GROUP_WORDS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of the words of ``word, n`` that are long and frequent enough.

    ``form`` is the most frequent word one edit away (the first in code-point order
    of equally frequent ones) if it occurs at least ``ratio`` times as often, else
    null.  ``root`` is the end of the chain of forms, the word itself without one.
    Null words are left out; counts must be one per word.
    """
    checkpoint_root(counts.sparkSession)
    words = counts.where((F.length("word") >= shortest) & (F.col("n") >= least)).select("word", "n").checkpoint()
    both = near_words(words, group_words).selectExpr(
        "inline(array(struct(a word, a_n n, struct(-b_n m, b other) near), struct(b word, b_n n, struct(-a_n m, a other) near)))")
    alone = words.selectExpr("word", "n", "cast(null as struct<m: bigint, other: string>) near")
    best = both.union(alone).groupBy("word", "n").agg(F.count("near").alias("n_near"), F.min("near").alias("near"))
    has_form = -F.col("near.m") >= ratio * F.col("n")
    found = best.select("word", F.when(has_form, F.col("near.other")).alias("form"), "n", "n_near",
                        F.when(has_form, -F.col("near.m")).alias("form_n")).checkpoint()
    return found.join(_roots(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(found: DataFrame) -> DataFrame:
    """``word, root`` of each word with a form; every step doubles how far along the chains the roots lie."""
    roots = found.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        if moved.where("next is not null").isEmpty():
            return roots
        roots = moved.drop("next")
