"""Merkle manifest of a table: one digest stands for all rows, and any row can be checked against it.

Rows are the leaves of one tree per group; neighbours make a parent until one node
is left, and the groups' top nodes make a further tree in the same way. A changed row doesn't rebuild
anything: its version copies the nodes on its way up and shares all others.

Trees are stored by aligned blocks of leaves, so that a task holds one block at a
time, whatever a group's size. Above the blocks, the way up belongs to the block
and reaches its rows through a join.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.llm.stages import Stage

FANOUT = 3
_NODE = "tree long, place long, total long, digest string"
_STEPS = "array<struct<before: string, after: string>>"


def row_digest(*columns: str) -> Column:
    """SHA-256 of the values of ``columns``, each with its length in bytes before it; a null is a dash."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class _Block:
    """The nodes over consecutive leaves of a tree, level by level.

    A block of a larger tree has a fixed height, so that its top is one leaf of the blocks above.
    """

    def __init__(self, leaves: list[str], total: int, height: int):
        self.levels = [leaves]
        part = total > FANOUT ** height
        while len(self.levels) <= height if part else len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append([_digest("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])

    def way(self, place: int) -> list[dict]:
        """The siblings before and after each node from leaf ``place`` up."""
        out = []
        for level in self.levels[:-1]:
            first = place - place % FANOUT
            out.append({"before": "".join(level[first:place]), "after": "".join(level[place + 1:first + FANOUT])})
            place //= FANOUT
        return out


def _copied(leaf: str, way: Iterable[dict]) -> list[str]:
    """The nodes that a version with this leaf has for itself: the leaf and all above it, the root last."""
    nodes = [leaf]
    for step in way:
        nodes.append(_digest(step["before"] + nodes[-1] + step["after"]))
    return nodes


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``number``: 0, 1, ... in the given order, counted per range of rows and then summed up."""
    ranges = Stage(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "ranges").df
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = ranges.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return ranges.withColumn("part", part).join(starts, "part").withColumn(
        "number", F.col("start") + F.col("at") - F.shiftleft("part", 33)).drop("part", "at", "start")


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FANOUT ** height))


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top node of each block of ``nodes``, as a node of the tree above the blocks."""
    def top(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        total = group.column("total")[0].as_py()
        digest = _Block(group.column("digest").to_pylist(), total, height).levels[-1][0]
        return pa.table({"tree": group.column("tree")[:1], "place": group.column("block")[:1],
                         "total": [-(-total // FANOUT ** height)], "digest": [digest]})

    return Stage(_blocks(nodes, height).select("tree", "place", "total", "digest", "block").groupBy("tree", "block")
                 .applyInArrow(top, _NODE), "tops").df


def _above_blocks(nodes: DataFrame, height: int) -> DataFrame:
    """(tree, block, way, top): the siblings on the way up from each block of ``nodes``, and its tree's top."""
    tops = _tops(nodes, height)
    if tops.where("total > 1").isEmpty():
        tops = tops.select("tree", "place", F.array().cast(_STEPS).alias("way"), F.col("digest").alias("top"))
    else:
        tops = _ways(tops, height)
    return tops.withColumnRenamed("place", "block")


def _ways(nodes: DataFrame, height: int) -> DataFrame:
    """(tree, place, way, top) for each of ``nodes``."""
    schema = pa.schema({"tree": pa.int64(), "place": pa.int64(), "way": pa.list_(pa.struct({"before": pa.string(), "after": pa.string()})),
                        "top": pa.string()})

    def ways(group: pa.Table, above: pa.Table) -> pa.Table:
        group, above = group.sort_by("place"), above.to_pylist()[0]
        block = _Block(group.column("digest").to_pylist(), group.column("total")[0].as_py(), height)
        return pa.Table.from_pylist([above | {"place": place, "way": block.way(i) + above["way"]}
                                     for i, place in enumerate(group.column("place").to_pylist())], schema)

    return Stage(_blocks(nodes, height).groupBy("tree", "block").cogroup(_above_blocks(nodes, height).groupBy("tree", "block"))
                 .applyInArrow(ways, f"tree long, place long, way {_STEPS}, top string"), "ways").df


def check_against_manifest(rows: DataFrame, group_col: str = "source", id_col: str = "doc_id", recorded_col: str = "recorded",
                           current_col: str = "current", height: int = 7) -> DataFrame:
    """Each row's place in the manifest of the recorded digests, and the version that its current digest makes.

    ``rows`` has a digest per row as it was recorded and one as it is now (``row_digest``).
    Returned are the id and group, ``leaf`` (the recorded digest), ``subroot`` and ``root`` (the tops of the group's tree and
    of all), ``proof_sha256`` (of the siblings on the way up, which with the leaf give the root), ``copied`` (the
    nodes that the row's own version doesn't share: its current leaf and all above), ``folded_root`` (the last
    of them) and ``verified`` (it equals the root).

    Leaves ascend by id within a group, nulls first; rows with equal ids, repeated rows included, are leaves of
    their own, ordered by their digests. Groups ascend by their bytes, null first. A null digest counts as an
    empty text. Other columns are ignored, and an empty table gives none. A task holds blocks of ``height`` levels.
    """
    digest = lambda name: F.coalesce(F.col(name), F.lit(""))
    leaves = Stage(rows.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), digest(recorded_col).alias("digest"),
                               digest(current_col).alias("current")), "leaves").df
    numbered = _numbered(leaves, "group", "id", "digest", "current")
    trees = Stage(numbered.groupBy("group").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("total")), "trees").df
    nodes = Stage(numbered.join(trees.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of"))).select(
        "group", "id", "digest", "current", "tree", "total", (F.col("number") - F.col("tree")).alias("place")), "nodes").df

    above = _above_blocks(nodes, height)
    subroots = _numbered(above.where("block = 0").select("tree", F.col("top").alias("digest")), "tree")
    roots = _ways(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("number").alias("place"),
                                  F.lit(trees.count()).cast("long").alias("total"), "digest"), height)
    roots = subroots.join(roots.select(F.col("place").alias("number"), F.col("way").alias("rest"), F.col("top").alias("root")), "number")
    above = above.join(roots.select("tree", "rest", "root"), "tree").select(
        "tree", "block", F.concat("way", "rest").alias("way"), F.col("top").alias("subroot"), "root")

    def versions(group: pa.Table, above: pa.Table) -> pa.Table:
        group, above = group.sort_by("place"), above.to_pylist()[0]
        block = _Block(group.column("digest").to_pylist(), group.column("total")[0].as_py(), height)
        proofs, copies = [], []
        for i, leaf in enumerate(group.column("current").to_pylist()):
            way = block.way(i) + above["way"]
            proofs.append(_digest("".join(step["before"] + step["after"] for step in way)))
            copies.append(_copied(leaf, way))
        return pa.table({"group": group.column("group"), "id": group.column("id"), "leaf": group.column("digest"),
                         "subroot": [above["subroot"]] * len(copies), "root": [above["root"]] * len(copies), "proof_sha256": proofs,
                         "copied": copies, "folded_root": [nodes[-1] for nodes in copies],
                         "verified": [nodes[-1] == above["root"] for nodes in copies]})

    kind = leaves.schema
    found = _blocks(nodes, height).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        versions, f"group {kind['group'].dataType.simpleString()}, id {kind['id'].dataType.simpleString()}, leaf string, subroot string, "
                  "root string, proof_sha256 string, copied array<string>, folded_root string, verified boolean")
    return found.withColumnsRenamed({"group": group_col, "id": id_col})
