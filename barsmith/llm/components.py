"""Connected components of a graph held in DataFrames.

Alternating large-star and small-star steps: every node links its neighbours
to the smallest node it knows, first those above it, then those below, until
nothing changes.  Each step aggregates and joins edges; the graph never leaves
the executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.session import checkpoint_root

#: Tasks that share the edges of one node.
SALTS = 16


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _with_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Join each edge with the ``least`` of its node ``a``.

    A node can have most of all edges, so they are dealt out by their other end.
    """
    salted = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return edges.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int")).join(salted, ["a", "salt"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node with an edge; the component is its smallest node.

    ``edges`` has the columns ``a`` and ``b``; direction, repeats and loops do
    not matter, and edges with a null end are left out.
    """
    checkpoint_root(edges.sparkSession)
    edges = (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = None
    while seen != (now := _fingerprint(edges)):
        seen = now
        around = _both_ways(edges)
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = _with_least(around.where("b > a"), least).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (_with_least(large, least).select("a", "b", "least")
                 .selectExpr("inline(array(struct(a as a, least as b), struct(b as a, least as b)))"))
        edges = small.where("a != b").distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
