"""Exact similarity join of documents on word shingles, reported as groups of linked documents.

Two documents are linked when their sets of word shingles have a Jaccard similarity of at least ``percent``.
All sets are put in one order, rare shingles first. If two sets are similar enough, the first few shingles of
both (their prefixes) have some in common. A longer prefix costs more lookups but lets the join ask for more
common shingles, which unrelated documents rarely have; each document's prefix has the length whose estimated
cost is lowest.

Documents of similar size that share a prefix shingle meet in the group of the smallest document id among them.
Near copies thus meet in a few groups, inside which they are compared without listing their pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ludica.llm.components import connected_components
from ludica.llm.groups import linked_in_groups
from ludica.sources.storage import materialize

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Shingle frequencies are counted in this many cells; shingles that share a cell share a count.
CELLS = 1 << 18
# Most common prefix shingles that a document may ask for.
MOST_MATCHES = 8
# What checking a candidate costs, in lookups of a shingle.
CHECK_COST = 50
# Width of a band of set sizes, in steps from a size to the largest that can be similar to it. Wider bands let
# more unlike documents meet; narrower ones put more documents in two bands.
BAND_STEPS = 3
# A group with more prefix or set entries than this is compared in blocks.
BLOCK_ENTRIES = 2_000_000


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of ``words`` words, A-Z in lower case.

    A text with fewer words is one shingle; one without words, or null, has none.
    """
    found = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    n = max(len(found) - words + 1, min(len(found), 1))
    mixed = np.full(n, len(found) if len(found) < words else words, np.uint64)
    for k in range(min(words, len(found))):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def are_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets, not both empty, have a Jaccard similarity of ``percent`` or more."""
    common = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum()) if len(a) else 0
    return common * 100 >= (len(a) + len(b) - common) * percent


def least_overlap(size, percent: int):
    """Shingles that a set must share with any set similar to it."""
    return -(-size * percent // 100)


def prefix(shingles: np.ndarray, weights: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The rare shingles to look a document up by, and how many of them a similar document has at least.

    ``weights`` has the excess frequency of each cell, as a power of two times 8, 0 for ordinary ones.
    """
    weight = weights[shingles >> np.uint64(46)]
    order = np.argsort(weight, kind="stable")
    needed = int(least_overlap(len(shingles), percent))
    shortest = len(shingles) - needed + 1
    most = min(MOST_MATCHES, needed)
    lookups = np.cumsum(np.exp2(weight[order[:shortest + most - 1]] / 8.0))[shortest - 1:]
    matches = 1 + int(np.argmin(lookups * (1 + CHECK_COST / np.arange(1, most + 1))))
    return shingles[order[:shortest + matches - 1]], matches


def size_bands(size: Column, percent: int) -> Column:
    """The one or two bands of set sizes a document belongs to; any two of similar size have one in common."""
    width = BAND_STEPS * math.log(100 / min(percent, 99))

    def band(largest: Column) -> Column:
        return F.floor(F.log(largest) / width).cast("int")

    # The largest similar size is rounded up a little, as logarithms are not exact.
    return F.array_distinct(F.array(band(size), band(size * (100 / percent + 1e-6))))


def _overlaps(entries: np.ndarray, starts: np.ndarray, n_distinct: int):
    """A function from a member's number to the entries it shares with every member."""
    ends = np.append(starts[1:], len(entries))
    present = np.zeros(n_distinct, np.int32)

    def shared(k: int) -> np.ndarray:
        own = entries[starts[k]:ends[k]]
        present[own] = 1
        counts = np.add.reduceat(present[entries], starts)
        present[own] = 0
        return counts

    return shared


def _members(group: pa.Table, column: str):
    """Sizes and entries of a group's members; entries are numbered from 0."""
    lists = group.column(column).combine_chunks()
    distinct, entries = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    starts = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
    return group.column("size").to_numpy(), _overlaps(entries, starts, len(distinct))


def _with_partner(group: pa.Table, percent: int) -> pa.Table:
    """Members of a group that share enough prefix shingles with another one of similar size.

    Two documents may meet in several groups; only the one with the smallest leader counts.
    """
    sizes, shared = _members(group, "prefix")
    _, groups_shared = _members(group, "leaders")
    matches = group.column("matches").to_numpy()
    keep = np.zeros(len(sizes), bool)
    for k in range(len(sizes)):
        if keep[k]:  # partners are mutual, so most near copies are known before their turn
            continue
        near = ((shared(k) >= np.minimum(matches, matches[k])) & (groups_shared(k) == 1)
                & (np.minimum(sizes, sizes[k]) * 100 >= np.maximum(sizes, sizes[k]) * percent))
        near[k] = False
        keep |= near
        keep[k] = near.any()
    return group.select(["leader", "doc_id", "size"]).filter(pa.array(keep))


def _compare(group: pa.Table, words: int, percent: int):
    """Which members of a group are similar, by their full sets."""
    sizes, sets = group.column("size").to_numpy(), [shingle_set(t.as_py(), words) for t in group.column("text")]

    def similar(k: int, others: np.ndarray) -> np.ndarray:
        near = np.minimum(sizes[others], sizes[k]) * 100 >= np.maximum(sizes[others], sizes[k]) * percent
        near[near] = [are_similar(sets[k], sets[i], percent) for i in others[near]]
        return near

    return similar


def _in_blocks(members: DataFrame, entries: str) -> DataFrame:
    """``members`` of leaders' groups with the blocks (i, j) they go to; any two members meet in one.

    Groups of one member have nothing to compare and are left out.
    """
    groups = (members.groupBy("leader").agg(F.count(F.lit(1)).alias("n"),
                                            F.ceil(F.sum(entries) / BLOCK_ENTRIES).cast("int").alias("blocks"))
              .where("n > 1").drop("n"))
    return (members.join(groups, "leader").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .drop("blocks", "own", "other", entries))


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """Size and content key of every document's set and, in rows of their own, the shingle counts by cell."""
    def describe(batches):
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column(1)]
            for shingles in sets:
                np.add.at(counts, shingles >> np.uint64(46), 1)
            n = len(sets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64())], ["doc_id", "size", "content", "cell", "n"])
        cells = np.flatnonzero(counts)
        n = len(cells)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()),
             pa.array(cells, pa.int32()), pa.array(counts[cells])], ["doc_id", "size", "content", "cell", "n"])

    return docs.mapInArrow(describe, "doc_id long, size long, content binary, cell int, n long")


def _cell_weights(counts: DataFrame) -> np.ndarray:
    """How far each cell's count exceeds that of ordinary ones: 8 * log2 of the excess; one byte per cell."""
    table = counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(CELLS)
    total[table.column("cell").to_numpy()] = table.column("n").to_numpy()
    ordinary = np.median(total)
    return np.minimum(8 * np.log2(np.maximum(total - ordinary - 4 * np.sqrt(ordinary), 0) + 1), 255).astype(np.uint8)


def linked_documents(docs: DataFrame, work_dir: str, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Every document with the group of documents it is linked to: doc_id, n_shingles, component_id.

    component_id is the smallest doc_id that can be reached over links, the document's own included. Texts
    without words and null texts are linked with nothing. Rows that repeat a doc_id with another text may be
    linked through each other; a null doc_id has a null component_id unless an equal text has an id; other
    columns are left out.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = materialize(_describe(docs, words), f"{work_dir}/described")
    sets = described.where("cell is null").select("doc_id", "size", "content")
    weights = _cell_weights(described.where("cell is not null"))

    # Documents with equal sets are one group from the start; the smallest id stands for all.
    first = sets.where("content is not null and doc_id is not null").groupBy("content").agg(
        F.min("doc_id").alias("first_id"))
    copies = materialize(sets.join(first, "content").groupBy("doc_id")
                         .agg(F.min(F.col("doc_id") != F.col("first_id")).alias("copy")).where("copy").drop("copy"),
                         f"{work_dir}/copies")

    def look_up(batches):
        for batch in batches:
            rows = []
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = shingle_set(t.as_py(), words)
                if len(shingles):
                    chosen, matches = prefix(shingles, weights, percent)
                    rows.append((i, len(shingles), matches, chosen.view(np.int64)))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int32()),
                 pa.array(columns[3], pa.list_(pa.int64()))], ["doc_id", "size", "matches", "prefix"])

    # Copies are dropped from the short prefixes, so that no texts have to move for it.
    prefixes = materialize(docs.where("doc_id is not null").mapInArrow(
        look_up, "doc_id long, size long, matches int, prefix array<long>").join(copies, "doc_id", "left_anti"),
        f"{work_dir}/prefixes")
    postings = (prefixes.withColumn("band", F.explode(size_bands(F.col("size"), percent)))
                .select("doc_id", "size", "matches", "band", F.explode("prefix").alias("shingle")))
    leaders = (postings.groupBy("shingle", "band")
               .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"), F.min("matches").alias("asked"))
               .where("leader < last").drop("last"))
    # Only shingles that others have matter from here on. A document with fewer of them than anyone who has
    # them asks for can't be similar to any. Half of each hash is enough to compare prefixes: shingles that share
    # a half are counted as common, which only adds candidates.
    met = (postings.join(leaders, ["shingle", "band"]).groupBy("doc_id", "size", "matches")
           .agg(F.min("asked").alias("asked"), F.collect_set("leader").alias("leaders"),
                F.collect_set("shingle").alias("prefix")).where(F.size("prefix") >= F.col("asked")).drop("asked")
           .withColumn("prefix", F.transform("prefix", lambda s: F.shiftright(s, 32).cast("int")))
           .withColumn("leader", F.explode("leaders"))
           .withColumn("leaders", F.filter("leaders", lambda other: other <= F.col("leader"))))
    candidates = materialize(
        _in_blocks(met.withColumn("entries", F.size("prefix")), "entries").groupBy("leader", "i", "j")
        .applyInArrow(lambda g: _with_partner(g, percent), "leader long, doc_id long, size long").distinct(),
        f"{work_dir}/candidates")
    ids = materialize(candidates.select("doc_id").distinct(), f"{work_dir}/candidate_ids")

    links = linked_in_groups(candidates, docs.join(ids, "doc_id", "left_semi"),
                             lambda group: _compare(group, words, percent), work_dir)
    reached = connected_components(links, work_dir)
    groups = first.join(reached, F.col("first_id") == F.col("node"), "left").select(
        "content", F.coalesce("component", "first_id").alias("component_id"))
    return sets.join(groups, "content", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
