"""Ordered series windows that stay parallel when one series is huge.

Indicators are row-framed windows over a series (one symbol) ordered by time.
A plain ``Window.partitionBy(symbol)`` puts a whole series in one task, and the
flagship symbol can hold a large share of all bars.  ``halo_layout`` instead
cuts each series into blocks of equal row counts and copies, into each block,
the last ``lookback`` rows of the block before.  Windows then run per (series,
block) and only the block's own rows are kept, which gives exactly the values of
the uncut window as long as no frame or lag reaches back more than ``lookback``
rows.

Rows get their position ``_seq`` in the series first.  They are numbered within
stretches of time (``part_col``), in parallel, and a small table with one row per
(series, stretch) adds the number of rows before the stretch.  The position
alone then decides the block, so a busy day spans several tasks, and copies are
``lookback`` rows in every ``block_rows``.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsmith.operators.joins import bounded_broadcast

#: Rows of a series that one window task orders and holds, beside the copies.
BLOCK_ROWS = 50_000


def whole_layout(df: DataFrame, keys: list[str], order_cols: list) -> tuple[DataFrame, WindowSpec]:
    """One window partition per series; ``_seq`` is the row's position in it."""
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    out = df.withColumn("_seq", F.row_number().over(w).cast("bigint") - 1).withColumn(
        "_home", F.lit(True))
    return out, Window.partitionBy(*keys).orderBy("_seq")


def with_positions(df: DataFrame, keys: list[str], order_cols: list, part_col: str,
                   copies: str | None = None) -> DataFrame:
    """Add ``_seq``, each row's position in its series from 0.

    ``part_col`` must never fall along ``order_cols`` (NULL comes first).  NULL
    key and part values are ordinary values here.  Where a row stands for as many
    equal rows as its column ``copies`` says, ``_seq`` is the position of the first.
    """
    weight = F.col(copies) if copies else F.lit(1)
    stretch = Window.partitionBy(*keys, part_col).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    place = (F.sum(weight).over(stretch) - weight).cast("bigint")
    names = {c: f"_part_{i}" for i, c in enumerate([*keys, part_col])}
    earlier = (Window.partitionBy(*[names[k] for k in keys]).orderBy(names[part_col])
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (df.groupBy(*[F.col(c).alias(a) for c, a in names.items()]).agg(F.sum(weight).alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("bigint")).drop("_n"))
    starts = bounded_broadcast(starts)
    rows = df.withColumn("_place", place)
    joined = rows.join(starts, [rows[c].eqNullSafe(starts[a]) for c, a in names.items()])
    return joined.withColumn("_seq", F.col("_start") + F.col("_place")).drop("_start", "_place", *names.values())


def halo_layout(df: DataFrame, keys: list[str], order_cols: list, part_col: str,
                lookback: int, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, WindowSpec]:
    """Cut each series into blocks and add the ``lookback`` preceding rows to every block.

    Returns the rows with ``_seq``, ``_block`` and ``_home`` (false for copies),
    and the window spec to use over them.
    """
    if block_rows < lookback:
        raise ValueError(f"blocks of {block_rows} rows are shorter than the {lookback} rows to look back")
    block = F.floor(F.col("_seq") / block_rows)
    near_end = F.col("_seq") % block_rows >= block_rows - lookback
    out = (with_positions(df, keys, order_cols, part_col)
           .withColumn("_block", F.explode(F.when(near_end, F.array(block, block + 1)).otherwise(F.array(block))))
           .withColumn("_home", F.col("_block") == block))
    return out, Window.partitionBy(*keys, "_block").orderBy("_seq")


def ahead_layout(df: DataFrame, keys: list[str], lookahead: int, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, WindowSpec]:
    """Cut series with known positions ``_seq`` into blocks that also hold the ``lookahead`` rows after them.

    Returns the rows with ``_block`` and ``_home`` (false for copies), and the window spec
    to use over them; rows look ahead correctly where ``_home`` is true.
    """
    block = F.floor(F.col("_seq") / block_rows)
    reach = F.floor(F.greatest(F.col("_seq") - lookahead, F.lit(0)) / block_rows)
    out = df.withColumn("_block", F.explode(F.sequence(reach, block))).withColumn("_home", F.col("_block") == block)
    return out, Window.partitionBy(*keys, "_block").orderBy("_seq")


def counted_layout(df: DataFrame, keys: list[str], order_cols: list, part_col: str, copies: str,
                   lookback: int, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, WindowSpec]:
    """``halo_layout`` for rows that each stand for ``copies`` equal rows, which it writes out again.

    Only the counted rows are numbered and moved.  Each goes to all blocks that
    its copies reach and is written out there, so a row with any number of copies
    spans many tasks.  Blocks may be shorter than ``lookback``.
    """
    block, last = F.col("_block"), F.col("_seq") + F.col(copies) - 1
    reached = F.sequence(F.floor(F.col("_seq") / block_rows), F.floor((last + lookback) / block_rows))
    places = F.sequence(F.greatest(F.col("_seq"), block * block_rows - lookback),
                        F.least(last, (block + 1) * block_rows - 1))
    out = (with_positions(df, keys, order_cols, part_col, copies)
           .withColumn("_block", F.explode(reached))
           .repartition(*keys, "_block")
           .withColumn("_seq", F.explode(places))
           .withColumn("_home", F.col("_seq") >= block * block_rows)
           .drop(copies))
    return out, Window.partitionBy(*keys, "_block").orderBy("_seq")
