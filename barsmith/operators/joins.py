"""Join helpers whose strategy depends on a checked size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.session import checkpoint_root

#: Most bytes of a side that is sent to every executor.
BROADCAST_BYTES = 256 << 20
#: What a row takes in a broadcast hash table beside its values.
ROW_BYTES = 40


def bounded_broadcast(small: DataFrame, max_rows: int = 10_000_000) -> DataFrame:
    """Return ``small`` marked for broadcast only if it is within ``max_rows`` rows and BROADCAST_BYTES.

    The side is checkpointed first (to the session's checkpoint directory), so
    the size check and the join share one computation and no cache is left
    behind.  Values are measured by their length as JSON text, summed up where
    the rows are.  Beyond either bound the side is marked for a shuffle join: Spark would else
    go by the size of the files it came from, which for well compressed values is
    a small part of what the rows take in memory.
    """
    checkpoint_root(small.sparkSession)
    small = small.checkpoint(eager=True)
    width = F.octet_length(F.to_json(F.struct(*small.columns))) + F.lit(ROW_BYTES)
    rows, size = small.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(small) if rows <= max_rows and size <= BROADCAST_BYTES else small.hint("merge")


def semi_join_small(big: DataFrame, keys_df: DataFrame, on: list[str], max_rows: int) -> DataFrame:
    """Rows of ``big`` whose ``on`` key appears in ``keys_df`` (NULL keys never match)."""
    return big.join(bounded_broadcast(keys_df, max_rows), on=on, how="left_semi")
