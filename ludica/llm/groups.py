"""Links inside groups of candidates, without listing a group's pairs.

A group's members are linked pair by pair in the worst case only. Starting from the first member, each one reached
is compared with those not reached yet; in a group of near copies, the first comparison leaves next to nothing.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.sources.storage import materialize

# A group whose members' sizes add up to more than this is split.
GROUP_SIZE = 2_000_000


def reach(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member that each of ``n`` members can be reached from.

    ``linked(k, others)`` says which of ``others`` have a link to ``k``.
    """
    first, left = np.arange(n), np.arange(n)
    while len(left):
        start, left = left[0], left[1:]
        waiting = [start]
        while waiting and len(left):
            near = linked(waiting.pop(), left)
            first[left[near]] = start
            waiting.extend(left[near].tolist())
            left = left[~near]
    return first


def linked_in_groups(members: DataFrame, rows: DataFrame, compare: Callable, work_dir: str) -> DataFrame:
    """Links (a, b) that connect what is similar inside each group: every linked document with the first it reaches.

    ``members`` is a written table of leader (the group's name), doc_id and size. ``rows`` has what ``compare``
    needs by doc_id. ``compare(table)`` returns the function for ``reach``.

    A large group is split, each part with the group's first document in it. Documents that reach that one belong
    together whatever their part; only the others still have to be compared with the other parts.
    """
    def connect(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        ids = group.column("doc_id").to_numpy()
        return pa.table({"leader": group.column("leader"), "a": ids, "b": ids[reach(len(ids), compare(group))],
                         "size": group.column("size"), "first": group.column("first"), "parts": group.column("parts")})

    def connected(placed: DataFrame, keys: list[str]) -> DataFrame:
        # Neither side stays small as a corpus grows, so the plan is the same at every size.
        return placed.join(rows.hint("merge"), "doc_id").groupBy("leader", *keys).applyInArrow(
            connect, "leader long, a long, b long, size long, first long, parts int")

    groups = members.groupBy("leader").agg(F.count(F.lit(1)).alias("n"), F.ceil(F.sum("size") / GROUP_SIZE).cast(
        "int").alias("parts"), F.min("doc_id").alias("first")).where("n > 1").drop("n")
    placed = members.join(groups, "leader").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    in_parts = placed.withColumn("part", F.explode(
        F.when(F.col("doc_id") == F.col("first"), everywhere).otherwise(F.array("part"))))
    links = materialize(connected(in_parts, ["part"]).where("a <> b or parts > 1"), f"{work_dir}/group_links")
    apart = links.where("parts > 1 and b <> first").select("leader", F.col("a").alias("doc_id"), "size", "first", "parts")
    pairs = links.select("a", "b")
    if not apart.isEmpty():
        blocks = apart.groupBy("leader").agg(F.ceil(F.sum("size") / GROUP_SIZE).cast("int").alias("blocks"))
        all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
        columns = ["leader", "doc_id", "size", "first", "parts"]
        again = apart.join(blocks, "leader").select(
            *columns, F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block"), F.explode(everywhere).alias("part"))
        others = placed.join(blocks, "leader").select(*columns, all_blocks, "part")
        pairs = pairs.unionByName(connected(others.unionByName(again).distinct(), ["part", "block"]).select("a", "b"))
    return pairs.where("a <> b")
