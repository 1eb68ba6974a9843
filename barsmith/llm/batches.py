"""Row-by-row work on texts in Arrow batches.

Operators that need Python for a text go through ``map_batches`` or
``map_rows``: Spark streams record batches through the function, so a task
holds one batch at a time.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barsmith.session import ship_package

#: Text bytes handled at once; a single longer text is a batch of its own.  Split into
#: words, a text takes about ten times its size.
BATCH_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the column of texts, or of 32-bit ids, holds at most BATCH_BYTES in each part."""
    values = batch.column(column)
    sizes = pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type) else pc.binary_length(values)
    ends, start = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64), 0
    while start < len(ends):
        full = BATCH_BYTES + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, full, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; null becomes an empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """``mapInArrow`` with this package at hand in the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_rows(df: DataFrame, column: str, schema: str,
             function: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """Apply ``function`` to every part of every batch of ``df``."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, column):
                yield function(part)
    return map_batches(df, run, schema)
