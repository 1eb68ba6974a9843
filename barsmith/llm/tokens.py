"""Token ids of whole texts in Parquet, readable by document, by column or in full.

``write_tokens`` encodes documents and writes one row per document in
ascending document order.  The file layout serves selective reads: ids lie in
a list column of their own, so counts and positions are read without them; row
groups and pages are small enough that the page index skips to a document or a
range of documents; dictionary encoding packs the ids, and delta encoding
(format version 2) the counts and positions.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from barsmith.llm.batches import map_batches, slices, utf8

#: Distinct words remembered by one Python worker (about 200 bytes each).
MEMO_WORDS = 500_000

#: Signs that a tokenizer splits from the letters before them.
ENDINGS = b".,;:!?*#$%&|"

LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.page.row.count.limit": "1000",
}


def _only_letters(word: str) -> bool:
    """Letters whose normal form and lower case do not depend on their neighbours (a capital sigma's and a dotted I's do)."""
    return word.isalpha() and (word.isascii() or is_normalized("NFC", word) and not {"\u03a3", "\u0130"} & set(word))


@lru_cache(maxsize=2)
def encoder(tokenizer_path: str) -> Callable[[bytes], bytes]:
    """A function from a UTF-8 text to its ids as little-endian 32-bit integers.

    For tokenizers that drop white space and never join words across it, ids
    of a text are those of its words in turn, so each distinct word is encoded
    once and remembered.  Others encode every text whole, as do texts that may
    spell a special token.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenize = tokenizer.model.tokenize

    def whole(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def plain(word: str) -> bytes:
        """Ids of a word of letters alone, without the normaliser and splitter, which find nothing to do there."""
        ids = [token.id for token in tokenize(word.lower().encode().decode("latin-1").translate(letters))]
        return pack(f"<{len(ids)}I", *ids)

    # A byte-level vocabulary spells each byte as a character of its own.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = dict(zip([*shown, *(b for b in range(256) if b not in shown)], [*shown, *range(256, 324)]))
    samples = "été", "straße", "zqxjk", "слово"
    by_word = whole("a b\nc  D") == whole("a") + whole("b") + whole("c") + whole("d")
    by_letters = by_word and all(whole(w.upper() + "!?") == plain(w.upper()) + whole("!?") for w in samples)
    marks = [t.content.encode()[:2] for t in tokenizer.get_added_tokens_decoder().values()]

    class Memo(dict):
        """Ids by word; a word that is asked for the first time is encoded.

        When half of MEMO_WORDS are new, they become the earlier words, and of
        those before them only the ones asked for since are still known.
        """

        earlier: dict[bytes, bytes] = {}

        def __missing__(self, word: bytes) -> bytes:
            if len(self) >= MEMO_WORDS // 2:
                self.earlier = dict(self)
                self.clear()
            ids = self.earlier.get(word)
            if ids is None:
                ids = self.encoded(word)
            self[word] = ids
            return ids

        def encoded(self, word: bytes) -> bytes:
            stem = word.rstrip(ENDINGS)
            text = stem.decode()
            if not by_letters or not _only_letters(text):
                return whole(word.decode())
            return self[stem] + self[word[len(stem):]] if len(stem) < len(word) else plain(text)

    ids_of = Memo().__getitem__

    def encode(text: bytes) -> bytes:
        if not by_word or any(mark in text for mark in marks):
            return whole(text.decode())
        return b"".join(map(ids_of, text.lower().split()))

    return encode


def crc(ids: bytes) -> int:
    return zlib.crc32(ids)


def id_lists(ids: list[bytes]) -> pa.ListArray:
    """Arrow lists over the ids' own bytes, without a Python object per id."""
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
    return pa.ListArray.from_arrays(pa.array(ends), values)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``doc_id, text`` and write ``part, doc_id, local_start, n_tokens, ids`` to ``path``.

    ``end_id`` closes every document; a null text is empty and has only that
    id.  Rows ascend by doc_id within and across files (a null doc_id comes
    first); ``part`` numbers the files and ``local_start`` counts the ids
    before the document within its file.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in chain.from_iterable(slices(b, "text") for b in batches):
            ids = [encode(t) + end for t in utf8(batch.column("text"))]
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            starts = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part, np.int32)), batch.column("doc_id"), pa.array(starts),
                 pa.array(counts), id_lists(ids)], ["part", "doc_id", "local_start", "n_tokens", "ids"])

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (map_batches(ordered, run, "part int, doc_id long, local_start long, n_tokens long, ids array<int>")
     .write.options(**LAYOUT).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of written documents; start counts the ids of all documents before.

    The totals of the files (one row per file) are summed up and joined; a
    query that leaves out ``ids`` does not read them.
    """
    rows = spark.read.parquet(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    bases = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    return (rows.join(F.broadcast(bases), "part")  # one row per written file
            .select("doc_id", (F.col("base") + F.col("local_start")).alias("start"), "n_tokens", "ids"))


def checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers; other columns stay."""
    others = tokens.drop("ids")
    names = others.columns

    def run(batches):
        for batch in batches:
            ids = batch.column("ids")
            values = np.asarray(ids.values, dtype="<i4")
            ends = np.asarray(ids.offsets)
            sums = [crc(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(sums, pa.int64())], [*names, "ids_crc32"])
    return map_batches(tokens, run, StructType([*others.schema, StructField("ids_crc32", LongType())]))
