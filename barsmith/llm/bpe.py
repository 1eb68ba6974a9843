"""Byte-pair encoding and decoding of whole texts, equal to the tokenizers library's.

Each distinct word is first split greedily into the longest tokens.  That guess is
right exactly if no merge would ever have joined parts of two neighbouring tokens,
which is tested for all pairs of a batch at once; only words with a failing pair are
merged step by step.  Merging is local, so texts are split into words as the
vocabulary's byte-level splitter does, and words are remembered.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from barsmith.llm.batches import map_batches, slices
from barsmith.llm.tokens import id_lists

#: Distinct words remembered by one Python worker, none longer than MEMO_CHARS.
MEMO_WORDS, MEMO_CHARS = 250_000, 64
#: Characters whose words are handled at once; longer texts are cut between words.
GROUP_CHARS = 1 << 20

#: Bytes from which a word is merged by way of a queue.
LONG_WORD = 200

NEVER = int(np.iinfo(np.int64).max)

# How byte-level vocabularies split texts, for any text and for ASCII.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ASCII_SPLIT = re.compile(SPLIT.replace(r"[^\s\p{L}\p{N}]", "[^\\sA-Za-z0-9]").replace(r"\p{L}", "[A-Za-z]").replace(r"\p{N}", "[0-9]"),
                         re.ASCII)
# White space after other text always starts a new word.
BORDER = re.compile(r"(?<=\S)[ \n]")
# Outside these ranges, newer Unicode versions turned unassigned characters into letters or digits.
LATER_ASSIGNED = re.compile("[^\0-\u0557\u1e00-\u208e\u20a0-\u20bf\u2100-\u218b\u2190-\u23ff\u2500-\u2bff"
                            "\u3000-\u9fff\uac00-\ud7a3\uff00-\uffef\U0001f300-\U0001f64f]")


def stretches(text: str) -> Iterator[str]:
    """The text in stretches of about GROUP_CHARS that no word crosses."""
    start = 0
    while len(text) - start > GROUP_CHARS and (border := BORDER.search(text, start + GROUP_CHARS)):
        yield text[start:border.start()]
        start = border.start()
    yield text[start:]


def groups(numbered: Iterable[tuple[int, str]]) -> Iterator[list[tuple[int, str]]]:
    """Numbered texts in lists of about GROUP_CHARS."""
    held, size = [], 0
    for item in numbered:
        held.append(item)
        size += len(item[1])
        if size >= GROUP_CHARS:
            yield held
            held, size = [], 0
    yield held


# Byte-level vocabularies spell each byte as a character of its own: printable ones as themselves.
SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = dict(zip(map(chr, [*SHOWN, *range(256, 324)]), [*SHOWN, *(b for b in range(256) if b not in SHOWN)]))


def read_vocabulary(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def spelled_tokens(data: dict) -> list[bytes]:
    """The bytes of each id; the last entry, an empty one, stands for ids that do not exist."""
    spelled = {k: bytes(map(BYTE_OF.__getitem__, token)) for token, k in data["model"]["vocab"].items()}
    spelled |= {t["id"]: t["content"].encode() for t in data["added_tokens"]}
    return [spelled.get(k, b"") for k in range(max(spelled) + 2)]


@lru_cache(maxsize=2)
def library_splitter(path: str):
    """The tokenizers library's own splitter, for texts with rare characters."""
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path).pre_tokenizer


class Vocabulary:
    """Tokens and merges of a byte-level tokenizer file."""

    def __init__(self, path: str):
        import regex

        data = read_vocabulary(path)
        ids, special = data["model"]["vocab"], {t["content"]: t["id"] for t in data["added_tokens"]}
        self.bytes = spelled_tokens(data)
        size = len(self.bytes) - 1
        self.special = {token: np.array([k], "<u4").tobytes() for token, k in special.items()}
        self.special_split = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

        # Each merged token's parts and rank; single bytes have rank -1.
        self.left, self.right = np.arange(size), np.arange(size)
        self.rank = np.full(size, -1)
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self.left[pairs[:, 2]], self.right[pairs[:, 2]], self.rank[pairs[:, 2]] = pairs[:, 0], pairs[:, 1], np.arange(len(pairs))
        keys = pairs[:, 0] * size + pairs[:, 1]
        self.order = np.argsort(keys)
        self.keys = np.append(keys[self.order], NEVER)
        self.order = np.append(self.order, NEVER)
        self.merge = {(a, b): rank << 32 | c for rank, (a, b, c) in enumerate(pairs.tolist())}  # in order of rank
        self.byte_ids = [0] * 256
        for char, byte in BYTE_OF.items():
            self.byte_ids[byte] = ids[char]

        # Tokens that merging can reach, and how long a token with given first four bytes can be.
        parts = np.flatnonzero(self.rank >= 0)
        fits = self.compatible(self.left[parts], self.right[parts], self.rank[parts])
        reached = [*self.byte_ids, *parts[fits].tolist()]
        self.token = {self.bytes[k]: k for k in reached}
        self.reach: dict[bytes, int] = {}
        for token in self.token:
            self.reach[token[:4]] = max(self.reach.get(token[:4], 4), len(token))

        self.any_split = regex.compile(SPLIT)
        self.path = path
        self.memo = dict(self.special)

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """For each pair of adjacent tokens, whether merging leaves the border between them, up to the rank ``before``.

        Goes back through the merges that made both tokens, the latest first.  At each
        point, the two parts at the border would have joined if their own merge comes
        before those that use up the left or the right part; of equal merges, the one
        further left comes first.
        """
        fits = np.ones(len(a), bool)
        rows, size = np.arange(len(a)), len(self.rank)
        end_a = np.broadcast_to(np.asarray(before, np.int64), len(a))
        end_b = end_a - 1
        while len(rows):
            key = a * size + b
            at = np.searchsorted(self.keys, key)
            joined = np.where(self.keys[at] == key, self.order[at], NEVER)
            clash = (joined < end_a) & (joined <= end_b)
            fits[rows[clash]] = False
            made_a, made_b = self.rank[a], self.rank[b]
            go = ~clash & ((made_a >= 0) | (made_b >= 0))
            undo_a = made_a > made_b
            end_a, end_b = np.where(undo_a, made_a, end_a)[go], np.where(undo_a, end_b, made_b)[go]
            a, b, rows = np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go], rows[go]
        return fits

    def longest_tokens(self, word: bytes) -> list[int]:
        """The word as the longest known tokens from left to right."""
        found, at, size = [], 0, len(word)
        token_of, reach = self.token.get, self.reach.get
        while at < size:
            end = min(size, at + reach(word[at:at + 4], 3))
            while (token := token_of(word[at:end])) is None:
                end -= 1
            found.append(token)
            at = end
        return found

    def merged(self, word: bytes) -> list[int]:
        """The word by merging its bytes, lowest rank first and the leftmost of equal ones."""
        if len(word) > LONG_WORD:
            return self.merged_by_queue(word)
        ids, rank = [self.byte_ids[b] for b in word], self.merge.get
        ranks = [rank(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (least := min(ranks)) != NEVER:
            at = ranks.index(least)
            ids[at:at + 2] = [least & 0xFFFFFFFF]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((ids[at - 1], ids[at]), NEVER)
            if at < len(ranks):
                ranks[at] = rank((ids[at], ids[at + 1]), NEVER)
        return ids

    def merged_by_queue(self, word: bytes) -> list[int]:
        """The same in time that grows little faster than the word."""
        ids = [self.byte_ids[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = []

        def offer(at: int) -> None:
            pair = ids[at], ids[after[at]]
            if pair in self.merge:
                heappush(queue, (self.merge[pair], at, *pair))

        for at in range(len(ids) - 1):
            offer(at)
        while queue:
            rank, at, a, b = heappop(queue)
            then = after[at]
            if ids[at] != a or then >= len(ids) or ids[then] != b:
                continue  # one of the two was merged meanwhile
            ids[at], ids[then], after[at] = rank & 0xFFFFFFFF, -1, after[then]
            if after[at] < len(ids):
                before[after[at]] = at
                offer(at)
            if before[at] >= 0:
                offer(before[at])
        return [k for k in ids if k >= 0]

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word as little-endian 32-bit integers."""
        if not words:
            return
        texts = [w.encode() for w in words]
        guesses = [self.longest_tokens(w) for w in texts]
        ends = np.cumsum([len(g) for g in guesses])
        tokens = np.fromiter(chain.from_iterable(guesses), np.int64, ends[-1])
        fits = self.compatible(tokens[:-1], tokens[1:])
        fits[ends[:-1] - 1] = True  # borders of words
        for k in np.unique(np.searchsorted(ends, np.flatnonzero(~fits), side="right")).tolist():
            guesses[k] = self.merged(texts[k])
        ends = list(accumulate(4 * len(g) for g in guesses))
        ids = np.fromiter(chain.from_iterable(guesses), "<u4", ends[-1] // 4).tobytes()
        for start, end in zip([0, *ends], ends):
            yield ids[start:end]

    def words(self, text: str) -> list[str]:
        if text.isascii():
            return ASCII_SPLIT.findall(text)
        if LATER_ASSIGNED.search(text):
            return [text[a:b] for _, (a, b) in library_splitter(self.path).pre_tokenize_str(text)]
        return self.any_split.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; strings of special tokens stand for those tokens."""
        found = [[] for _ in texts]
        parts = ((k, part) for k, text in enumerate(texts)
                 for part in (self.special_split.split(text) if self.special_split else [text]))
        for group in groups((k, s) for k, part in parts for s in stretches(part)):
            words = [[s] if s in self.special else self.words(s) for _, s in group]
            if len(self.memo) > MEMO_WORDS:
                self.memo = dict(self.special)
            new = [w for w in set(chain.from_iterable(words)) if w not in self.memo]
            self.memo.update(zip(new, self.encode_words(new)))
            for (k, _), ws in zip(group, words):
                found[k].append(b"".join(map(self.memo.__getitem__, ws)))
            for w in new:
                if len(w) > MEMO_CHARS:
                    del self.memo[w]
        return [b"".join(f) for f in found]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids`` of every row; a null text is empty and has no ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(tokenizer_path)
        for batch in chain.from_iterable(slices(b, "text") for b in batches):
            ids = known.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), id_lists(ids)], ["doc_id", "ids"])

    texts = docs.select("doc_id", F.col("text").cast("string"))
    return map_batches(texts, run, StructType([texts.schema["doc_id"], StructField("ids", ArrayType(IntegerType()))]))


def decode(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """``tokens`` with ``text`` added, the text that ``ids`` spell.

    Unknown ids are left out, bytes that are no UTF-8 become replacement
    characters, and null ids give an empty text.
    """
    others = tokens.drop("text")
    names = others.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pa.array(spelled_tokens(read_vocabulary(tokenizer_path)))
        for batch in chain.from_iterable(slices(b, "ids") for b in batches):
            ids = batch.column("ids").fill_null([])
            values, ends = ids.flatten().to_numpy(), ids.offsets.to_numpy()
            values = np.where((values < 0) | (values >= len(spelled)), len(spelled) - 1, values)
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends - ends[0]), spelled.take(pa.array(values))), b"")
            text = pa.array([t.decode(errors="replace") for t in joined.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], [*names, "text"])
    return map_batches(others, run, StructType([*others.schema, StructField("text", StringType())]))
