"""A Merkle tree over the rows of a dataset, and proofs that a row belongs to it.

The rows of each group (say, of each language) are the leaves of a tree whose nodes hash up to eight
nodes below them, and the groups' top nodes are the leaves of one more tree. Only every third level is
stored. The levels between two stored ones are hashed again where proofs need them: the rows of each
subtree meet in one place, at most 512 of them, and nothing else moves.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.storage import stored

#: Nodes are hashed in runs of 2**3, and every third level is stored.
RUN_BITS = 3
STORED = 3

_PROOF = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class Manifest:
    """Stored levels of the groups' trees and of the tree over their top nodes, lowest first."""

    rows: list[DataFrame]
    groups: list[DataFrame]


def digest_of(*values: Column) -> Column:
    """SHA-256, in hex, of values one after the other: ``-`` for a null, else the number of UTF-8
    bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    sized = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*sized).cast("binary"), 256)


def build_manifest(rows: DataFrame, group: str, order: str, leaf: Column, carry: Mapping[str, Column]) -> Manifest:
    """Hash all rows into a tree and store it in the shared folder.

    ``leaf`` is a row's digest. Within a group, rows stand by the column ``order``, nulls first, then
    by digest. Groups stand by their bytes in UTF-8, rows without one first. Repeated rows are leaves
    of their own. ``carry`` names what to keep of each row for :func:`proofs`; names of other columns
    don't matter. An empty table gives a manifest without nodes.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = F.struct(*[column.alias(key) for key, column in carry.items()])
    leaves = rows.select(name.alias("tree"), F.col(order).alias("rank"), leaf.alias("digest"), kept.alias("kept"))
    below = _levels(leaves)
    tops = below[-1].select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "digest", F.struct("tree").alias("kept"))
    return Manifest(below, _levels(tops))


def proofs(manifest: Manifest) -> DataFrame:
    """The carried columns of every row, its ``leaf``, its group's top node ``subroot``, the ``root``
    of all, and its ``proof``.

    A proof lists, from the leaf up, the nodes hashed together with the row's own: those to its left
    and those to its right, each joined into one text.
    """
    top = manifest.groups[-1].select(
        "tree", F.col("digest").alias("root"), F.lit("").alias("subroot"), F.array().cast(_PROOF).alias("proof")
    )
    groups = _down(manifest.groups, top).select("kept.tree", "root", F.col("digest").alias("subroot"), "proof")
    return _down(manifest.rows, groups).select("kept.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the nodes beside its path."""
    return F.aggregate(
        proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]).cast("binary"), 256)
    )


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Every third level of the trees, up to one node for each tree."""
    levels = [_numbered(leaves)]
    height = levels[0].agg(F.max("height")).first()[0] or 0
    for level in range(0, height, STORED):
        above = _regrown(levels[-1], level).select("tree", "height", F.col("subtree").alias("place"), "digest")
        levels.append(stored(above, "manifest"))
    return levels


def _numbered(leaves: DataFrame) -> DataFrame:
    """Leaves with their place in their tree, from 0, and its height.

    Rows are sorted over many tasks, so a large group is never in one. Equal ones are told apart by
    any number, as it makes no difference which comes first.
    """
    hashed = stored(leaves.withColumn("row", F.monotonically_increasing_id()), "manifest")
    keys = ["tree", "rank", "digest", "row"]
    in_order = hashed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("rank", "row")
    in_order = stored(in_order.withColumn("at", F.monotonically_increasing_id()), "manifest")
    part = F.shiftright("at", 33)
    runs = in_order.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("at").alias("count"))
    tree = Window.partitionBy("tree")
    before = F.sum("count").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    size = F.sum("count").over(tree)
    height = F.when(size == 1, 0).otherwise(F.length(F.conv((size - 1).cast("string"), 10, 2**RUN_BITS)))
    runs = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), height.alias("height"))
    placed = in_order.withColumn("part", part).join(runs, ["tree", "part"])
    return placed.select("tree", "height", (F.col("at") + F.col("shift")).alias("place"), "digest", "kept")


def _regrown(nodes: DataFrame, level: int) -> DataFrame:
    """Subtrees of a stored level: each with its top node's digest and, nested, all nodes below."""
    subtree = F.shiftright("place", RUN_BITS * STORED)
    grown = nodes.withColumn("subtree", subtree).repartition("tree", "subtree")
    below = [name for name in ("kept",) if name in nodes.columns]
    for step in range(1, STORED + 1):
        runs = grown.groupBy("tree", "height", "subtree", F.shiftright("place", RUN_BITS).alias("place"))
        grown = runs.agg(F.array_sort(F.collect_list(F.struct("place", "digest", *below))).alias("below"))
        own = F.sha2(F.array_join("below.digest", "").cast("binary"), 256)
        # A tree that has ended in one node keeps it.
        grown = grown.withColumn("digest", F.when(F.col("height") >= level + step, own).otherwise(F.col("below")[0]["digest"]))
        below = ["below"]
    return grown


def _down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Leaves with the proof that leads to their tree's top node and on with that node's own."""
    facts = tops.columns[1:-1]
    found = levels[-1].join(tops, "tree")
    for number in range(len(levels) - 2, -1, -1):
        above = found.select("tree", F.col("place").alias("subtree"), *facts, "proof")
        found = _regrown(levels[number], number * STORED).drop("place", "digest").join(above, ["tree", "subtree"])
        for step in range(STORED, 0, -1):
            nodes = F.col("below.digest")
            found = found.select("tree", "height", *facts, "proof", nodes.alias("nodes"), F.posexplode("below").alias("at", "node"))
            beside = F.struct(
                F.array_join(F.slice("nodes", F.lit(1), F.col("at")), "").alias("left"),
                F.array_join(F.slice("nodes", F.col("at") + 2, F.lit(2**RUN_BITS)), "").alias("right"),
            )
            longer = F.concat(F.array(beside), "proof")
            proof = F.when(F.col("height") >= number * STORED + step, longer).otherwise(F.col("proof"))
            found = found.select("tree", "height", *facts, proof.alias("proof"), "node.*")
    return found
