"""A manifest that proves which rows a dataset holds, as one hash tree over all of them.

Rows are leaves, in the order of their ids, below the root of their source; the
sources' roots lie below one root.  Each node is the hash of up to FANOUT nodes.  A
row's proof is all it takes to get from its hash to the root again.

Leaves are cut into aligned blocks.  Upper levels are built by a butterfly exchange:
in each round, blocks in groups of FANOUT groups swap the roots of their groups, and
each hashes the parent for itself.  So every block ends with the proofs above it, and
nothing has to be sent down the tree again.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.operators.joins import bounded_broadcast
from barsmith.session import checkpoint_root, ship_package

#: Most nodes below one node.
FANOUT = 16
#: Levels of the tree within a block of leaves.
BLOCK_LEVELS = 3

#: Of each level: the place of the own node in its run, and the hashes of the run's other nodes, joined in order.
PROOF = "array<struct<place: int, others: string>>"


def leaf(*values: Column) -> Column:
    """The hash of a row's values, each written as its length in UTF-8 bytes, a colon and itself; null is a dash."""
    def written(value):
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(written, values)), 256)


def fold(node: Column, proof: Column) -> Column:
    """The root that ``node``, the hash of a row, leads to by way of ``proof``."""
    def up(below, level):
        before = level["place"] * 64
        return F.sha2(F.concat(F.substring(level["others"], F.lit(1), before), below,
                               F.substring(level["others"], before + 1, F.length(level["others"]))), 256)
    return F.aggregate(proof, node, up)


def proof_digest(proof: Column) -> Column:
    """One hash for a whole proof: that of all its hashes, from the leaf's neighbours to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: level["others"]), ""), 256)


def _numbered(leaves: DataFrame, block_levels: int) -> DataFrame:
    """Number ``source, kept, leaf``: ``tree`` ascends by source (null first), ``place`` by ``kept.id`` within it.

    Rows are sorted across all tasks, so a large source is the work of many.  Rows with
    equal ids are ordered by their hash, and equal rows are spread by their position.
    """
    order = ["source", "kept.id", "leaf", "spread"]
    leaves = leaves.withColumn("spread", F.monotonically_increasing_id()).checkpoint()
    rows = (leaves.repartitionByRange(*order).sortWithinPartitions(*order).drop("spread")
            .withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)).checkpoint())
    parts = rows.groupBy("part").agg(F.count("*").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n") - F.shiftleft("part", 33)).alias("shift"))
    rows = rows.join(F.broadcast(before), "part").withColumn("row", F.col("row") + F.col("shift"))  # one row per task
    trees = bounded_broadcast(rows.groupBy(F.col("source").alias("of")).agg(F.min("row").alias("tree"), F.count("*").alias("leaves")))
    size = FANOUT ** block_levels
    return (rows.join(trees, F.col("source").eqNullSafe(F.col("of"))).withColumn("place", F.col("row") - F.col("tree"))
            .withColumn("block", F.floor(F.col("place") / size)).withColumn("blocks", F.ceil(F.col("leaves") / size))
            .drop("row", "part", "shift", "of", "leaves"))


def _block_levels(rows: pa.Table, most: int) -> list[list[str]]:
    """The nodes of a block, level by level; a block that is not alone in its tree has all levels, however few its leaves."""
    levels, alone = [rows.column("leaf").to_pylist()], rows.column("blocks")[0].as_py() == 1
    while len(levels[-1]) > 1 if alone else len(levels) <= most:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[k:k + FANOUT]).encode()).hexdigest() for k in range(0, len(below), FANOUT)])
    return levels


def _climb(rows: DataFrame, block_levels: int) -> DataFrame:
    """``tree, block, node, upper`` of each block of leaves: the root of its tree, and the proof that leads there."""
    def roots(block: pa.Table) -> pa.Table:
        top = _block_levels(block.sort_by("place"), block_levels)[-1]
        return block.select(["tree", "block", "blocks"]).slice(0, 1).append_column("node", pa.array(top))

    state = (rows.select("tree", "block", "blocks", "place", "leaf").groupBy("tree", "block")
             .applyInArrow(roots, "tree long, block long, blocks long, node string")
             .withColumn("upper", F.array().cast(PROOF)).checkpoint())
    most = state.agg(F.max("blocks")).first()[0] or 1
    group = 1  # blocks below each node that is swapped
    while group < most:
        state = _swap(state, group)
        group *= FANOUT
    return state.drop("blocks")


def _swap(state: DataFrame, group: int) -> DataFrame:
    """One round: every block gets the nodes of the FANOUT groups around it, one from each, and hashes their parent.

    A block sends its node to those at its own offset in the other groups.  The last
    group may be short; its blocks then serve further offsets in turn.
    """
    blocks = F.col("blocks")

    def size(g):
        return F.least(F.lit(group), blocks - g * group)

    own = F.floor(F.col("block") / group)
    run = own - own % FANOUT
    last = F.least(run + FANOUT, F.ceil(blocks / group)) - 1
    offset = F.col("block") % group

    def partners(g):
        served = F.sequence(offset, F.greatest(size(g) - 1, offset), size(own))
        return F.transform(F.filter(served, lambda o: o < size(g)), lambda o: g * group + o)

    to = F.when(blocks > group, F.flatten(F.transform(F.sequence(run, last), partners))).otherwise(F.array("block"))
    sent = state.select("tree", "blocks", F.struct(own.alias("group"), "node").alias("sent"), F.explode(to).alias("to"),
                        F.when(F.col("to") == F.col("block"), F.col("upper")).alias("upper"))
    met = (sent.groupBy("tree", F.col("to").alias("block"), "blocks")
           .agg(F.sort_array(F.collect_list("sent")).alias("met"), F.any_value("upper", True).alias("upper")))
    mine = F.floor(F.col("block") / group)

    def joined(nodes):
        return F.array_join(F.transform(nodes, lambda m: m["node"]), "")

    level = F.struct((mine % FANOUT).cast("int").alias("place"),
                     joined(F.filter("met", lambda m: m["group"] != mine)).alias("others"))
    return met.select("tree", "block", "blocks",
                      F.when(blocks > group, F.sha2(joined(F.col("met")), 256)).otherwise(F.col("met")[0]["node"]).alias("node"),
                      F.when(blocks > group, F.concat("upper", F.array(level))).otherwise(F.col("upper")).alias("upper"))


def _prove(rows: DataFrame, blocks: DataFrame, block_levels: int) -> DataFrame:
    """``rows`` with ``proof``: that within the row's block, then ``upper``, its block's."""
    names = [c for c in rows.columns if c not in ("place", "block", "blocks")]

    def proofs(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        upper = above.column("upper")[0].as_py()
        runs = []  # of each level, the entry of each of its nodes
        for nodes in _block_levels(block, block_levels)[:-1]:
            level = []
            for start in range(0, len(nodes), FANOUT):
                run = nodes[start:start + FANOUT]
                level += [{"place": k, "others": "".join(run[:k] + run[k + 1:])} for k in range(len(run))]
            runs.append(level)
        proof = [[level[k // FANOUT ** height] for height, level in enumerate(runs)] + upper for k in range(len(block))]
        return block.select(names).append_column("proof", pa.array(proof, kind))

    kind = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.string())]))
    schema = StructType([*rows.select(names).schema, *StructType.fromDDL(f"proof {PROOF}")])
    return (rows.groupBy("tree", "block").cogroup(blocks.select("tree", "block", "upper").groupBy("tree", "block"))
            .applyInArrow(proofs, schema))


def manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the tree over ``source, id, leaf`` and return every row with ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the hash of the row (see the function of that name).  Further columns
    stay, but for those called like a new one.  Rows with null sources make up one
    source, which comes first, as do null ids in theirs; rows with equal ids are
    ordered by their hashes.  An empty table has no rows and no root.
    """
    checkpoint_root(leaves.sparkSession)
    ship_package(leaves.sparkSession)
    others = [c for c in leaves.columns if c not in ("source", "id", "leaf", "subroot", "root", "proof")]
    rows = _numbered(leaves.select("source", F.struct("id", *others).alias("kept"), "leaf"), block_levels)
    sources = _climb(rows, block_levels).withColumnRenamed("node", "subroot").checkpoint()
    tops = _numbered(sources.where("block = 0").select(
        F.lit(None).cast("string").alias("source"), F.struct(F.col("tree").alias("id")).alias("kept"), F.col("subroot").alias("leaf")), block_levels)
    top = _climb(tops, block_levels)
    above = (_prove(tops, top, block_levels).select(F.col("kept.id").alias("tree"), F.col("proof").alias("above"), F.col("tree").alias("all"))
             .join(F.broadcast(top.where("block = 0").select(F.col("tree").alias("all"), F.col("node").alias("root"))), "all"))
    blocks = (sources.join(bounded_broadcast(above.drop("all")), "tree")
              .withColumn("upper", F.concat("upper", "above")).checkpoint())
    proved = _prove(rows, blocks, block_levels)
    roots = bounded_broadcast(blocks.where("block = 0").select("tree", "subroot", "root"))
    return proved.join(roots, "tree").select("source", "kept.*", "leaf", "subroot", "root", "proof")
