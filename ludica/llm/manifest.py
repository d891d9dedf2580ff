"""Merkle manifest of a dataset: short proofs that a row belongs to it, unchanged.

Every row has a digest, its leaf. The leaves of a group (say, a source) stand in a fixed order, and each run of
RUN neighbours is hashed to one node of the next level until one is left: the group's subroot. The subroots,
ordered by group, grow into the root in the same way. Whoever knows the root can check a row with the siblings
on its way up, its proof.

Trees grow in blocks of RUN ** LEVELS leaves, so a large group is spread over many tasks. For proofs, each
block finds out which nodes its own leaves can't derive, fetches these once for all of them, and works out every
other node itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludica.sources.storage import materialize

# Neighbours that are hashed together.
RUN = 3
# Levels that one task works out, from a block of RUN ** LEVELS nodes.
LEVELS = 8
# The tree of subroots; the trees of groups are numbered from 0.
TOP = -1

NODE = "tree long, level int, position long, width long, digest string"


def row_digest(*columns: str) -> Column:
    """Lower-case hex SHA-256 of the columns: '-' for a null, else the UTF-8 byte count, ':' and the value."""
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


@dataclass
class Manifest:
    """``leaves``: tree, position, width (leaves of the tree), digest and row; ``nodes``: every node of all trees."""

    leaves: DataFrame
    nodes: DataFrame
    trees: int


def _joined(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _grow_block(block: pa.Table) -> pa.Table:
    """Up to LEVELS levels above neighbouring nodes of one tree and level."""
    block = block.sort_by("position")
    tree, level, first, width = (block.column(c)[0].as_py() for c in ("tree", "level", "position", "width"))
    digests, grown = block.column("digest").to_pylist(), []
    for _ in range(LEVELS):
        if width == 1:
            break
        digests = [_joined(digests[k:k + RUN]) for k in range(0, len(digests), RUN)]
        level, first, width = level + 1, first // RUN, -(-width // RUN)
        n = len(digests)
        grown.append(pa.table({"tree": pa.array([tree] * n, pa.int64()), "level": pa.array([level] * n, pa.int32()),
                               "position": pa.array(range(first, first + n), pa.int64()),
                               "width": pa.array([width] * n, pa.int64()), "digest": digests}))
    return pa.concat_tables(grown) if grown else block.select(["tree", "level", "position", "width", "digest"])[:0]


def _grow(leaves: DataFrame, path: str) -> DataFrame:
    """All nodes above ``leaves`` (rows of NODE at level 0), LEVELS levels at a time."""
    nodes, lowest = [], leaves
    while not nodes or not lowest.isEmpty():
        block = F.floor(F.col("position") / RUN ** LEVELS)
        nodes.append(materialize(lowest.groupBy("tree", block).applyInArrow(_grow_block, NODE), f"{path}-{len(nodes)}"))
        lowest = nodes[-1].where((F.col("level") == LEVELS * len(nodes)) & (F.col("width") > 1))
    above = nodes[0]
    for more in nodes[1:]:
        above = above.unionByName(more)
    return above


def _place(rows: DataFrame, work_dir: str) -> DataFrame:
    """Number the groups and, inside each, the leaves; only counts per partition and group are gathered."""
    order = ["key", "place", "digest"]
    lines = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("part", F.spark_partition_id()).withColumn("line", F.monotonically_increasing_id()),
                        f"{work_dir}/lines")
    earlier = (Window.unboundedPreceding, -1)
    of_key, in_part = Window.partitionBy("key"), Window.partitionBy("part").orderBy("key")
    runs = (lines.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n"), F.min("line").alias("first"))
            .withColumn("before", F.coalesce(F.sum("n").over(of_key.orderBy("part").rowsBetween(*earlier)), F.lit(0)))
            .withColumn("width", F.sum("n").over(of_key))
            .withColumn("opened", (F.col("before") == 0).cast("long")))
    parts = runs.groupBy("part").agg(F.sum("opened").alias("opened")).select(
        "part", F.coalesce(F.sum("opened").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("trees"))
    # A group that goes on from the part before is the last one opened there.
    runs = runs.join(parts, "part").withColumn("tree", F.col("trees") + F.sum("opened").over(in_part) - 1)
    return lines.join(runs.select("part", "key", "tree", "first", "before", "width"), ["part", "key"]).select(
        "tree", (F.col("before") + F.col("line") - F.col("first")).alias("position"), "width", "digest", "row")


def build_manifest(rows: DataFrame, work_dir: str, leaf: str = "leaf", group: str = "source",
                   order: str = "doc_id") -> Manifest:
    """Hash the ``leaf`` digests of ``rows`` into one tree per ``group`` and one over all groups.

    Leaves ascend by ``order``, nulls first and ties by digest; groups ascend by their text in UTF-8 bytes, null
    first, as a group of its own. Repeated rows are leaves of their own. All columns of ``rows`` travel along
    as ``row``, whatever their names, so leave long texts out. An empty table has no trees and no root.
    """
    key = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    given = materialize(rows.select(key.alias("key"), F.col(order).alias("place"), F.col(leaf).alias("digest"),
                                    F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")), f"{work_dir}/given")
    leaves = materialize(_place(given, work_dir), f"{work_dir}/leaves")
    at_level_0 = leaves.select("tree", F.lit(0).alias("level"), "position", "width", "digest")
    nodes = at_level_0.unionByName(_grow(at_level_0, f"{work_dir}/nodes"))
    subroots = nodes.where("width = 1")
    trees = subroots.count()
    tops = materialize(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias(
        "position"), F.lit(trees).cast("long").alias("width"), "digest"), f"{work_dir}/subroots")
    return Manifest(leaves, nodes.unionByName(tops).unionByName(_grow(tops, f"{work_dir}/tops")), trees)


def missing_nodes(known: np.ndarray, width: int) -> list[np.ndarray]:
    """Per level, the fewest positions that have to be fetched to get from the ``known`` leaves to the root."""
    missing = []
    while width > 1:
        parents = np.unique(known // RUN)
        children = (parents[:, None] * RUN + np.arange(RUN)).ravel()
        missing.append(np.setdiff1d(children[children < width], known, assume_unique=True))
        known, width = parents, -(-width // RUN)
    return missing


def _steps(leaves: dict[int, str], fetched: dict, tree: int, width: int) -> tuple[str, dict[int, list]]:
    """The root above ``leaves`` and, for each of them, the digests before and after it on every level."""
    levels, known, level = [], leaves, 0
    while width > 1:
        above, siblings = {}, {}
        for parent in {p // RUN for p in known}:
            children = range(parent * RUN, min(parent * RUN + RUN, width))
            run = [known[c] if c in known else fetched[tree, level, c] for c in children]
            above[parent] = _joined(run)
            siblings |= {c: ("".join(run[:k]), "".join(run[k + 1:])) for k, c in enumerate(children) if c in known}
        levels.append(siblings)
        known, width, level = above, -(-width // RUN), level + 1
    proofs: dict[int, list] = {0: []}
    for siblings in reversed(levels):
        proofs = {c: [own, *proofs[c // RUN]] for c, own in siblings.items()}
    return known[0], proofs


def prove(manifest: Manifest, wanted: Column | None = None) -> DataFrame:
    """``row``, subroot, root and proof of every leaf, or of those that ``wanted`` (a condition on ``row``) selects.

    ``proof`` lists, from the leaf up to the root, the digests ``before`` and ``after`` it on each level.
    """
    trees = manifest.trees
    leaves = (manifest.leaves if wanted is None else manifest.leaves.where(wanted)).withColumn(
        "block", F.floor(F.col("position") / RUN ** LEVELS))

    def find_missing(block: pa.Table) -> pa.Table:
        tree, number, width = (block.column(c)[0].as_py() for c in ("tree", "block", "width"))
        needed = [(of, level, p) for of, known, n in ((tree, np.unique(block.column("position").to_numpy()), width),
                                                      (TOP, np.array([tree]), trees))
                  for level, positions in enumerate(missing_nodes(known, n)) for p in positions.tolist()]
        of, level, position = zip(*needed) if needed else ((), (), ())
        return pa.table({"at": pa.array([tree] * len(of), pa.int64()), "block": pa.array([number] * len(of), pa.int64()),
                         "tree": pa.array(of, pa.int64()), "level": pa.array(level, pa.int32()),
                         "position": pa.array(position, pa.int64())})

    def expand(block: pa.Table, nodes: pa.Table) -> pa.Table:
        if not len(block):
            return pa.table({"subroot": [], "root": [], "proof": [], "row": []})
        tree, width = block.column("tree")[0].as_py(), block.column("width")[0].as_py()
        fetched = dict(zip(zip(*(nodes.column(c).to_pylist() for c in ("tree", "level", "position"))),
                           nodes.column("digest").to_pylist()))
        positions = block.column("position").to_pylist()
        subroot, proofs = _steps(dict(zip(positions, block.column("digest").to_pylist())), fetched, tree, width)
        root, to_root = _steps({tree: subroot}, fetched, TOP, trees)
        steps = [proofs[p] + to_root[tree] for p in positions]
        pairs = [pa.array([s[side] for proof in steps for s in proof], pa.string()) for side in (0, 1)]
        ends = np.cumsum([0, *map(len, steps)])
        return pa.table({"subroot": [subroot] * len(steps), "root": [root] * len(steps), "proof": pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.StructArray.from_arrays(pairs, ["before", "after"])), "row": block.column("row")})

    missing = leaves.select("tree", "block", "position", "width").groupBy("tree", "block").applyInArrow(
        find_missing, "at long, block long, tree long, level int, position long")
    fetched = missing.join(manifest.nodes.drop("width"), ["tree", "level", "position"])
    row = leaves.schema["row"].dataType.simpleString()
    return leaves.groupBy("tree", "block").cogroup(fetched.groupBy("at", "block")).applyInArrow(
        expand, f"subroot string, root string, proof array<struct<before: string, after: string>>, row {row}")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its ``proof`` lead to; it equals the manifest's only for an unchanged row."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's digests, level by level, those before the node first."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
