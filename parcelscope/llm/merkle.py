"""A Merkle manifest of a dataset: one digest that vouches for every row, and proofs.

Each row is a leaf. Rows of one group form a tree over their order, the groups' roots form
a tree of their own, and its root stands for the whole dataset. Every two consecutive nodes
have a parent, the digest of both; a node left over has a parent of its own.

No task ever holds more than a superblock of a tree, ``2**HEIGHT`` consecutive nodes. On the
way up each superblock is reduced to one node, until every tree has one left. On the way
down each superblock is cogrouped with the nodes outside it that its proofs need.

Digests are SHA-256 in lower-case hexadecimal, and parents digest that text.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.texts import stored
from parcelscope.settings import shuffle_partitions

HEIGHT = 9
#: Rows of a table that is broadcast at most; a larger one is joined by a shuffle.
BROADCAST_ROWS = 100_000


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values: ``-`` for null, else the length in bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                             for x in texts]), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes: list[str], whole: bool) -> list[list[str]]:
    """All levels of a superblock, ``nodes`` first. A superblock that isn't a ``whole`` tree
    has others beside it, so it takes ``HEIGHT`` steps up even from a single node."""
    out = [nodes]
    while len(out[-1]) > 1 or (not whole and len(out) <= HEIGHT):
        last = out[-1]
        out.append([digest("".join(last[i:i + 2])) for i in range(0, len(last), 2)])
    return out


def sibling(level: list[str], at: int) -> str:
    """A step of a proof: the parent's other child, after ``<`` if it is the first or ``>`` if
    it is the last, and an empty text for an only child."""
    other = at ^ 1
    return "" if other >= len(level) else ("<" if at & 1 else ">") + level[other]


def fold_proof(leaf: str, proof: list[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for step in proof:
        leaf = digest(step[1:] + leaf if step[:1] == "<" else leaf + step[1:])
    return leaf


def small(frame: DataFrame) -> DataFrame:
    """A stored frame, marked for broadcast if it has few rows."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def with_positions(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``position``, each row's place from 0 in its ``group`` by ``order``. Rows are sorted
    in ranges, so one group may take any number of tasks."""
    placed = stored(rows.repartitionByRange(shuffle_partitions(rows.sparkSession), group, *order)
                    .sortWithinPartitions(group, *order)
                    .withColumn("part", F.spark_partition_id())
                    .withColumn("row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))), "placed")
    runs = placed.groupBy("part", group).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")
    shifts = small(stored(runs.select(F.col("part").alias("of_part"), F.col(group).alias("of_group"),
                                      shift.alias("shift")), "shifts"))
    return (placed.join(shifts, (F.col("part") == F.col("of_part")) & F.col(group).eqNullSafe(F.col("of_group")))
            .select(*rows.columns, (F.col("row") + F.col("shift")).alias("position")))


def _by_superblock(nodes: DataFrame):
    return nodes.withColumn("block", F.shiftright("position", HEIGHT)).groupBy("tree", "block")


def _levels(rows: pd.DataFrame) -> list[list[str]]:
    # Only a tree's last superblock may be short, so a short first one is the whole tree.
    return levels(rows["node"].tolist(), whole=rows["block"].iloc[0] == 0)


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes (tree, position, node)``, the nodes their superblocks are reduced to, and so on
    up to one node for each tree."""
    def reduced(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        return rows.iloc[:1].assign(position=rows["block"].iloc[0], node=_levels(rows)[-1][0])[["tree", "position", "node"]]

    out = [nodes]
    while len(out) == 1 or not out[-1].where("position > 0").isEmpty():
        out.append(stored(_by_superblock(out[-1]).applyInPandas(reduced, "tree bigint, position bigint, node string"),
                          "superblocks"))
    return out


def _join_proofs(nodes: DataFrame, outer: DataFrame, folded: bool = False) -> DataFrame:
    """``nodes`` with their ``proof``: the steps within the superblock, then those of the
    superblock itself in ``outer (tree, position, top, proof)``. ``top`` passes to the nodes.
    With ``folded`` also the root that the proof leads to from ``claimed``."""
    def join(own: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("position")
        inside, outside = _levels(own)[:-1], list(above["proof"].iloc[0])
        own["top"] = above["top"].iloc[0]
        own["proof"] = [[sibling(level, i >> k) for k, level in enumerate(inside)] + outside for i in range(len(own))]
        if folded:
            own["folded_root"] = [fold_proof(*x) for x in zip(own["claimed"], own["proof"], strict=True)]
        return own.drop(columns="block")

    schema = ", ".join(f"{name} {kind}" for name, kind in nodes.dtypes) + ", top string, proof array<string>"
    above = outer.select("tree", F.col("position").alias("block"), "top", "proof").groupBy("tree", "block")
    return _by_superblock(nodes).cogroup(above).applyInPandas(join, schema + (", folded_root string" if folded else ""))


def merkle_manifest(leaves: DataFrame) -> DataFrame:
    """``(id, leaf, subroot, root, proof, folded_root)`` for every row of ``leaves (id, tree,
    leaf, claimed)``.

    ``tree`` names a row's group, whose root is ``subroot``; null is a group too and comes
    first. Rows of a group are ordered by id, null first, equal ids by leaf. ``proof`` lists the
    steps from the leaf to ``root`` (see :func:`sibling`), and ``folded_root`` is where they lead
    from ``claimed``, the leaf that a holder of the row presents: ``root``, if the row is unchanged.
    A table without rows has an empty manifest."""
    # The row number lets equal rows, however many, lie in several ranges.
    leaves = stored(leaves.select("id", F.col("tree").alias("name"), F.col("leaf").alias("node"), "claimed",
                                  F.monotonically_increasing_id().alias("seen")), "leaves")
    groups = with_positions(leaves.select("name").distinct().withColumn("tree", F.lit(0).cast("bigint")), "tree", ["name"])
    groups = small(stored(groups.select(F.col("name").alias("of_name"), F.col("position").alias("tree")), "groups"))
    rows = (with_positions(leaves, "name", ["id", "node", "claimed", "seen"])
            .join(groups, F.col("name").eqNullSafe(F.col("of_name")))
            .select("id", "claimed", "tree", "position", "node"))

    *inner, tops = _layers(rows.select("tree", "position", "node"))
    *upper, last = _layers(tops.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("position"), "node"))
    root = last.select("node").first()

    outer = last.select("tree", "position", F.col("node").alias("top"), F.array().cast("array<string>").alias("proof"))
    for nodes in reversed(upper):
        outer = _join_proofs(nodes, outer)
    outer = outer.select(F.col("position").alias("tree"), F.lit(0).cast("bigint").alias("position"),
                         F.col("node").alias("top"), "proof")
    for nodes in reversed(inner[1:]):
        outer = _join_proofs(nodes, outer)
    return _join_proofs(rows, outer, folded=True).select(
        "id", F.col("node").alias("leaf"), F.col("top").alias("subroot"),
        F.lit(root and root["node"]).cast("string").alias("root"), "proof", "folded_root")
