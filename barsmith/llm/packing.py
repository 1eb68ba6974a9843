"""Training sequences whose lengths are powers of two, none of which crosses a document.

Each document is cut by the binary digits of its length: as many pieces of the
longest allowed length as fit, then one piece for each binary digit of the
rest, longest first.  A piece is a sequence of its own, so there is no padding
and no attention across documents; a trainer draws batches from the buckets of
equal length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.batches import map_batches, slices, utf8
from barsmith.llm.tokens import LAYOUT, crc, encoder, id_lists


NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
SCHEMA = ", ".join(f"{name} long" for name in NAMES) + ", ids array<int>"


def binary_lengths(total: int, longest: int) -> list[int]:
    """Powers of two up to ``longest`` (one itself), in falling order, that add up to ``total``."""
    whole, rest = divmod(total, longest)
    return [longest] * whole + [1 << k for k in reversed(range(longest.bit_length())) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, longest: int = 4096) -> DataFrame:
    """One row per piece of ``doc_id, text``; every token lies in exactly one piece.

    Columns: doc_id, start (the document's ids before the piece), length,
    ids_crc32, doc_tokens, sequence_id, offset (always 0: a sequence holds one
    piece) and ids.  ``length`` names the bucket; ``write_sequences`` stores
    buckets apart.  A null text is empty and gives one piece with only ``end_id``.  Sequence ids are
    unique, and ascend with gaps between tasks.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError(f"longest must be a power of two: {longest}")
    end = np.array([end_id], "<u4").tobytes()
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = encoder(tokenizer_path), TaskContext.get().partitionId() << 40
        for batch in chain.from_iterable(slices(b, "text") for b in batches):
            rows, pieces = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                ids, start = encode(text) + end, 0
                total = len(ids) // 4
                for length in binary_lengths(total, longest):
                    piece = ids[4 * start:4 * (start + length)]
                    rows.append((doc, start, length, crc(piece), total, number, 0))
                    pieces.append(piece)
                    start, number = start + length, number + 1
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([*columns, id_lists(pieces)], [*NAMES, "ids"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, SCHEMA)


def write_sequences(sequences: DataFrame, path: str) -> None:
    """Write packed sequences with their ids to ``path``, one folder for each length."""
    sequences.write.options(**LAYOUT).partitionBy("length").parquet(path)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """The written sequences, as ``pack`` returns them; a filter on ``length`` reads that bucket only."""
    return spark.read.schema(SCHEMA).parquet(path).select(*NAMES, "ids")
