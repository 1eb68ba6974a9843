"""Text-quality rules whose cutoffs limit how many good documents they reject.

Base counts describe each text.  Four rules compare a share of them with a
cutoff: signs, repeated words, repeated lines and capitals.  How strict a rule
may be is decided for each stratum (such as a language) on labelled documents:
a cutoff is allowed if so few good documents exceed it that, by the exact
binomial tail, the true share of good documents it rejects is below the limit.

All rules are tested together, from lenient to strict, by what they reject as a
whole, and the first step that fails ends the test.  Steps in a fixed order need no
further correction for their number, so each has the whole limit and error.  Strata
with too few labelled documents get no cutoffs and reject nothing beyond the base rules.

Everything runs as column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.operators.joins import bounded_broadcast
from barsmith.session import checkpoint_root

SIGNS = "#*$%&|<>"

#: Each rule's share, and its cutoff at each step from lenient to strict; documents above the cutoff are rejected.
RULES = {
    "signs": ("n_symbols / n_words", [3.0, 2.5, 2.0, 1.5, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1]),
    "repeats": ("n_repeat_words / n_words", [0.5, 0.45, 0.45, 0.4, 0.35, 0.35, 0.3, 0.25, 0.25, 0.2, 0.15, 0.15, 0.1]),
    "lines": ("n_dup_lines / n_lines", [0.9, 0.8, 0.8, 0.7, 0.6, 0.6, 0.5, 0.4, 0.4, 0.3, 0.2, 0.2, 0.1]),
    "capitals": ("n_capitals / word_chars", [0.9, 0.8, 0.7, 0.7, 0.6, 0.5, 0.5, 0.4, 0.35, 0.35, 0.3, 0.25, 0.2]),
}
STEPS = len(RULES["signs"][1])

# Windows of three words as hashes with their places (the last two are shorter and equal no other); those that
# occur twice are neighbours once sorted.  Counting up to three new places from one such window to the next gives the words that they cover.
_REPEATED_WORDS = """
    transform(array(transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2)))), h ->
      if(size(words) < 4 or size(array_distinct(h)) = size(h), 0L,
        transform(array(sort_array(transform(h, (x, i) -> struct(x as h, i as i)))), s ->
          aggregate(
            sort_array(transform(
              filter(s, (x, k) -> get(s, k - 1).h <=> x.h or get(s, k + 1).h <=> x.h), x -> x.i)),
            struct(-3 as last, 0L as n),
            (a, i) -> struct(i as last, a.n + least(3, i - a.last) as n),
            a -> a.n))[0]))[0]
"""


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value worked out once."""
    return F.transform(F.array(value), body)[0]


def base_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` and the counts of its ``text``.

    Words lie between white space.  A null text has none, and all its counts are 0.
    ``n_repeat_words`` counts the words in windows of three that occur twice or
    more; windows are told apart by 64-bit hashes.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    line_counts = _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("different")))
    return (docs.select(*keep, words.alias("words"), line_counts.alias("lines"),
                        F.regexp_count(text, F.lit(f"[{SIGNS}]")).cast("long").alias("n_symbols"),
                        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"))
            .select(*keep, F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
                    F.expr("cast(lines.n - lines.different as long)").alias("n_dup_lines"),
                    F.expr(_REPEATED_WORDS).alias("n_repeat_words"), F.col("lines.n").cast("long").alias("n_lines"),
                    "n_capitals"))


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, shifted by 8 so that it is exact to about 13 digits for small n too."""
    x = n + F.lit(9.0)
    series = (x - 0.5) * F.log(x) - x + 0.5 * F.log(2 * F.pi()) + 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3)))
    return series + 1 / (1260 * F.pow(x, F.lit(5))) - sum((F.log(n + float(k)) for k in range(1, 9)), F.lit(0.0))


def binomial_tail(n: Column, k: Column, share: float) -> Column:
    """The chance of at most ``k`` hits in ``n`` draws that each hit with chance ``share``; 1 from the mean on.

    Terms are summed from the largest down; those left out are below a part in 10**16.
    """
    n, k = n.cast("double"), k.cast("double")
    largest = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                    + k * F.log(F.lit(share)) + (n - k) * F.log(F.lit(1 - share)))
    terms = F.least(k, F.ceil(9 * F.sqrt(n * share) + 40)).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))
    summed = F.aggregate(F.sequence(F.lit(0), terms), start, lambda a, j: F.struct(
        (a["term"] * (k - j) * (1 - share) / ((n - k + j + 1) * share)).alias("term"),
        (a["total"] + a["term"]).alias("total")), lambda a: a["total"])
    return F.when(k >= n * share, F.lit(1.0)).otherwise(largest * summed)


def _exceeds(share: str, cutoff: Column) -> Column:
    """Whether a share, such as ``n_symbols / n_words``, is above the cutoff; false without a cutoff."""
    return F.coalesce(F.expr(f"try_divide({share.replace(' / ', ', ')})") > cutoff, F.lit(False))


def certified_cutoffs(good: DataFrame, stratum: str, limit: float = 0.04, error: float = 0.05) -> DataFrame:
    """One row per stratum with each rule's cutoff at the strictest allowed step; null where none is allowed.

    ``good`` holds the base counts of documents labelled as good.  With
    probability 1 - ``error``, the rules of a stratum together reject at most
    ``limit`` of its good documents.
    """
    rejected = [reduce(Column.__or__, (_exceeds(share, F.lit(cutoffs[step])) for share, cutoffs in RULES.values()))
                for step in range(STEPS)]
    counts = good.groupBy(stratum).agg(F.count("*").alias("n"), *(F.count_if(r).alias(f"step_{k}") for k, r in enumerate(rejected)))
    allowed = [F.when(binomial_tail(F.col("n"), F.col(f"step_{k}"), limit) <= error, F.lit(k)) for k in range(STEPS)]
    # Each step rejects all that the one before it does, so the last that passes ends the test.
    return counts.withColumn("step", F.greatest(*allowed)).select(
        stratum, *(F.get(F.array(*map(F.lit, cutoffs)), F.col("step")).alias(rule) for rule, (_, cutoffs) in RULES.items()))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", limit: float = 0.04, error: float = 0.05) -> DataFrame:
    """``doc_id``, base counts, ``base_failed`` and ``kept`` of every document.

    ``labels`` (``doc_id``, ``quality``) marks good documents with 1.  Base rules
    reject documents of fewer than 50 words and those that are more than half
    repeated; they take no part in choosing cutoffs.  A null stratum is one of
    its own.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = base_counts(docs, ["doc_id", "stratum"]).withColumn("base_failed", failed).checkpoint()
    good = labels.where("quality = 1").select("doc_id").distinct()
    cutoffs = certified_cutoffs(counted.where("not base_failed").join(good, "doc_id"), "stratum", limit, error)
    rejected = F.lit(False)
    for rule, (share, _) in RULES.items():
        rejected = rejected | _exceeds(share, F.col(rule))
    return (counted.join(bounded_broadcast(cutoffs, 100_000), "stratum", "left")
            .withColumn("kept", ~F.col("base_failed") & ~rejected)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))
