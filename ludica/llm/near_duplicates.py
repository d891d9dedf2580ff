"""Near-duplicate documents by MinHash, with candidates checked step by step.

A document's signature holds one byte for each of many random orders of all shingles: a digest of its first
shingle in that order. Two documents agree on a byte about as often as they share shingles. Documents that agree on
a whole band of bytes are candidates. Their signatures are compared batch by batch, and a pair is dropped as
soon as its matches so far make a sufficient similarity too improbable. What is left is checked on the full sets.

``miss`` bounds both chances of losing a pair: that it agrees on no band, and that it is dropped too early.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ludica.llm.components import connected_components
from ludica.llm.groups import linked_in_groups
from ludica.llm.shingle_join import are_similar, shingle_set
from ludica.sources.storage import materialize

# Signature bytes that are compared before the next decision to go on.
BATCH = 32
# Shingles hashed at a time, to bound memory on very long texts.
HASHED_AT_ONCE = 8192


def agreement(similarity: float) -> float:
    """Chance that two signatures agree on a byte; different shingles have equal bytes once in 256 times."""
    return similarity + (1 - similarity) / 256


def bands_needed(similarity: float, rows: int, miss: float) -> int:
    """Bands of ``rows`` bytes, so that a pair of this similarity agrees on none with a chance of ``miss`` at most."""
    return max(1, math.ceil(math.log(miss) / math.log1p(-min(agreement(similarity) ** rows, 1 - 1e-9))))


def least_matches(n: int, similarity: float, miss: float) -> int:
    """Matches among ``n`` bytes below which a pair has this similarity with a probability under ``miss``.

    With every likeness equally probable beforehand, that probability is the chance of at most as many successes
    in n + 1 trials that succeed as often as signatures of this similarity agree.
    """
    p, below = agreement(similarity), 0.0
    for matches in range(n + 1):
        below += math.comb(n + 1, matches) * p ** matches * (1 - p) ** (n + 1 - matches)
        if below >= miss:
            return matches
    return n


def random_orders(n: int, seed: int = 11) -> np.ndarray:
    """One odd multiplier for each order in which signatures look for the first shingle."""
    return np.random.default_rng(seed).integers(0, 2 ** 31, n, np.uint32) * np.uint32(2) + np.uint32(1)


def signature(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """One byte for each of ``orders``, of a set of 64-bit shingle hashes that is not empty."""
    first = np.full(len(orders), 2 ** 32 - 1, np.uint32)
    hashes = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(hashes), HASHED_AT_ONCE):
        first = np.minimum(first, (hashes[k:k + HASHED_AT_ONCE] * orders[:, None]).min(axis=1))
    return (first * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)


def _compare(group: pa.Table, words: int, percent: int, least: list[tuple[int, int]]):
    """Which members of a group are similar: signatures batch by batch, then the full sets of those left."""
    sizes = group.column("size").to_numpy()
    signatures = np.stack([np.frombuffer(s, np.uint8) for s in group.column("signature").to_pylist()])
    texts, sets = group.column("text"), {}

    def shingles(k: int) -> np.ndarray:
        if k not in sets:
            sets[k] = shingle_set(texts[k].as_py(), words)
        return sets[k]

    def similar(k: int, others: np.ndarray) -> np.ndarray:
        near = np.flatnonzero(np.minimum(sizes[others], sizes[k]) * 100 >= np.maximum(sizes[others], sizes[k]) * percent)
        matches, before = np.zeros(len(near), int), 0
        for upto, enough in least:
            matches += (signatures[others[near], before:upto] == signatures[k, before:upto]).sum(axis=1)
            near, matches, before = near[matches >= enough], matches[matches >= enough], upto
        linked, own = np.zeros(len(others), bool), shingles(int(k))
        for i in near.tolist():
            linked[i] = are_similar(own, shingles(int(others[i])), percent)
        return linked

    return similar


def near_duplicates(docs: DataFrame, work_dir: str, words: int = 5, percent: int = 80, rows: int = 6,
                    miss: float = 1e-6, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with the group of near duplicates it is in: doc_id, n_shingles, component_id, kept.

    Documents are linked if their sets of ``words``-word shingles (A-Z in lower case; a shorter text is one
    shingle) have a Jaccard similarity of ``percent`` or more. component_id is the smallest doc_id that links lead
    to; only that document is ``kept``. ``miss`` is the chance of overlooking a pair that is just similar enough;
    closer pairs are far safer, and no pair is linked without comparing its full sets. More ``rows`` in a band
    mean fewer false candidates on very large corpora, but more bands.

    Texts without words and null texts are linked with nothing. Equal rows are linked as copies. Rows that repeat an
    id with another text may be linked through each other; a null id has a null component unless an equal text
    has one. Other columns are left out; an empty table gives no rows.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    bands = bands_needed(percent / 100, rows, miss)
    orders = random_orders(bands * rows)
    least = [(n, least_matches(n, percent / 100, miss)) for n in [*range(BATCH, len(orders), BATCH), len(orders)]]

    def describe(batches):
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([signature(s, orders).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "size", "content", "signature"])

    described = materialize(docs.mapInArrow(describe, "doc_id long, size long, content binary, signature binary"),
                            f"{work_dir}/described")
    # Documents with equal sets are one group from the start; the smallest id stands for all.
    distinct = materialize(described.where("content is not null and doc_id is not null").groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("signature").alias("signature")),
        f"{work_dir}/distinct")

    keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                       lambda i: F.xxhash64(i, F.substring("signature", i * rows + 1, F.lit(rows))))
    postings = distinct.select("doc_id", "size", F.explode(keys).alias("band"))
    leaders = postings.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where(
        "leader < last").drop("last")
    # Spark takes postings for as small as the table they are exploded from, so it must not broadcast them.
    members = materialize(postings.join(leaders.hint("merge"), "band").select("leader", "doc_id", "size").distinct(), f"{work_dir}/members")
    # As a written table, the ids have a known size: Spark sends them to the texts if they are few enough.
    ids = materialize(members.select("doc_id").distinct(), f"{work_dir}/candidate_ids")
    texts = docs.join(ids, "doc_id", "left_semi")
    links = linked_in_groups(members, distinct.select("doc_id", "signature").join(texts, "doc_id"),
                             lambda group: _compare(group, words, percent, least), work_dir)

    reached = connected_components(links, work_dir)
    groups = distinct.join(reached, F.col("doc_id") == F.col("node"), "left").select(
        "content", F.coalesce("component", "doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return described.select("doc_id", "size", "content").join(groups, "content", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
