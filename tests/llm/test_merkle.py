"""The hash tree against a plain one built level by level."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from barsmith.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the other nodes of its runs, from the bottom up."""
    others, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = nodes[place // 16 * 16:place // 16 * 16 + 16]
            others[k] += run[:place % 16] + run[place % 16 + 1:]
        nodes = [sha("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
        at = [place // 16 for place in at]
    return nodes[0], others


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    names = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted((r[1:] for r in rows if r[0] == s), key=lambda r: (r[0] is not None, r)) for s in names}
    trees = [plain_tree([leaf for _, leaf in leaves[s]]) for s in names]
    root, above = plain_tree([subroot for subroot, _ in trees])
    return [(s, k, leaf, subroot, root, sha("".join(proof + top)), root)
            for s, (subroot, proofs), top in zip(names, trees, above) for (k, leaf), proof in zip(leaves[s], proofs)]


@pytest.mark.parametrize("sizes, block_levels", [
    ([1], 3), ([17, 1, 16], 3), ([700, 2, 33, 1], 1), ([4097, 1], 1), ([3] * 40, 1), ([300, 20], 2)])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes, block_levels):
    draw = random.Random(3)
    rows = [(s and f"s{s}é", draw.randrange(10_000), sha(f"{s} {k}")) for s, size in enumerate(sizes) for k in range(size)]
    rows = [(s or None, *rest) for s, *rest in rows]
    rows[0] = (rows[0][0], None, rows[0][2])
    rows += rows[:2]  # repeated rows are leaves of their own
    draw.shuffle(rows)
    leaves = spark.createDataFrame([(*r, 1, "x") for r in rows], "source string, id long, leaf string, tree int, root string")
    found = merkle.manifest(leaves, block_levels).select(
        "source", "id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")), merkle.fold(F.col("leaf"), F.col("proof")), "tree")
    want = [(*row, 1) for row in plain_manifest(rows)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_changed_rows_miss_the_root(spark):
    leaves = spark.createDataFrame([("a", k, sha(str(k))) for k in range(40)], "source string, id long, leaf string")
    folded = merkle.fold(F.when(F.col("id") == 7, F.lit(sha("else"))).otherwise(F.col("leaf")), F.col("proof"))
    found = merkle.manifest(leaves).select("id", (folded == F.col("root")).alias("same")).where("not same")
    assert [r.id for r in found.collect()] == [7]


def test_an_empty_table_has_no_manifest(spark):
    assert merkle.manifest(spark.createDataFrame([], "source string, id long, leaf string")).count() == 0


def test_leaf_tells_null_empty_and_shifted_values_apart(spark):
    rows = spark.createDataFrame([(None, "ab"), ("", "ab"), ("a", "b"), ("é", None)], "x string, y string")
    found = [r[0] for r in rows.select(merkle.leaf(F.col("x"), F.col("y"))).collect()]
    assert found == [sha("-2:ab"), sha("0:2:ab"), sha("1:a1:b"), sha("2:é-")]
