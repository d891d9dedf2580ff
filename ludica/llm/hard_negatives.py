"""Hard negatives for contrastive training: rows of another label that look almost as close as a positive.

Closeness is the inner product of integer vectors, so scores and ties are exact. Blocks of candidates keep, for
each dimension, a list of their rows sorted by that component. An anchor reads all lists at once, from the end
that adds most to its score, and scores every row it meets in full. The components it has reached bound the
score of all rows it has not met; once that bound is below what it still looks for, the rest is left unread.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludica.sources.storage import materialize

# Candidates whose lists are searched together, and anchors that search them in one task.
CANDIDATES = 16_384
ANCHORS = 2_048
# Rows first read from each list; each further step reads twice as many.
FIRST_READ = 16
# Products whose sums stay below this are exact in double precision.
EXACT = 2.0 ** 53


class SortedLists:
    """Candidate vectors (one row each) with a list of their rows per dimension, in ascending order."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple], k: int) -> list[tuple]:
        """For each window (lowest, highest score): rows and scores that hold its ``k`` best ``allowed`` rows.

        All rows that tie with the k-th best are among them, so ties can be settled by id.
        """
        n, dims = len(self.vectors), np.flatnonzero(anchor != 0)
        weights, down = anchor[dims], (anchor[dims] > 0)
        met, rows, scores = np.zeros(n, bool), [], []
        read, step = 0, FIRST_READ
        while True:
            upto = min(n, read + step) if len(dims) else n
            reached = np.zeros(n, bool)
            reached[self.order[n - upto:n - read, dims[down]]] = True
            reached[self.order[read:upto, dims[~down]]] = True
            new = np.flatnonzero((reached if len(dims) else ~reached) & ~met & allowed)
            met |= reached
            rows.append(new)
            scores.append(self.vectors[new] @ anchor)
            found = np.concatenate(scores)
            last = self.vectors[np.where(down, self.order[n - upto, dims], self.order[upto - 1, dims]), dims]
            bound = weights @ last
            inside = [found[(found >= low) & (found <= high)] for low, high in windows]
            if upto == n or all(bound < low or len(s) >= k and bound < np.partition(s, -k)[-k]
                                for s, (low, _) in zip(inside, windows)):
                break
            read, step = upto, step * 2
        met_rows, best = np.concatenate(rows), []
        for s, (low, high) in zip(inside, windows):
            least = max(low, np.partition(s, -k)[-k]) if len(s) > k else low
            chosen = (found >= least) & (found <= high)
            best.append((met_rows[chosen], found[chosen]))
        return best


def _matrix(vectors: pa.ChunkedArray, n: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(n, -1)


def _search(candidates: pa.Table, anchors: pa.Table, k: int, percent: tuple[int, int] | None) -> pa.Table:
    """The ``k`` best candidates of every anchor: anchor_id, positive_id, positive_score, vec_id, score.

    Without ``percent`` they have the anchor's label; with it, another one, and for each of the anchor's positives a
    score between these shares of the positive's.
    """
    out = []
    if len(candidates) and len(anchors):
        candidates = candidates.sort_by("vec_id")
        vectors, own = _matrix(candidates.column("vector"), len(candidates)), _matrix(anchors.column("vector"), len(anchors))
        longest = [np.sqrt(np.square(v.astype(float)).sum(axis=1).max()) for v in (vectors, own)]
        kind = np.float64 if longest[0] * longest[1] < EXACT else object
        lists, own = SortedLists(vectors.astype(kind)), own.astype(kind)
        ids, labels = candidates.column("vec_id").to_numpy(), candidates.column("label").to_numpy()
        for anchor, label, positives, vector in zip(anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(),
                                                  anchors.column("positives").to_pylist(), own):
            allowed = ((labels == label) == (percent is None)) & (ids != anchor)
            # The least and greatest whole scores inside the shares.
            bounds = [(-(-p["positive_score"] * percent[0] // 100), p["positive_score"] * percent[1] // 100)
                      for p in positives] if percent else [(-np.inf, np.inf)]
            for w, (rows, scores) in zip(positives or [{}], lists.best(vector, allowed, bounds, k)):
                kept = np.lexsort((ids[rows], -scores))[:k]
                out += [(anchor, w.get("positive_id"), w.get("positive_score"), int(ids[rows[i]]), int(scores[i]))
                        for i in kept]
    columns = zip(*out) if out else [[]] * 5
    return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(
        ("anchor_id", "positive_id", "positive_score", "vec_id", "score"), columns)})


def _search_all(candidates: DataFrame, anchors: DataFrame, k: int, percent: tuple[int, int] | None = None) -> DataFrame:
    """``_search`` over all candidates of an anchor's length, in pairs of blocks."""
    blocks = {"c": -(-candidates.count() // CANDIDATES) or 1, "a": -(-anchors.count() // ANCHORS) or 1}

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        # Both sides may come from one table; new names keep their columns apart.
        return rows.select(
            *[F.col(c).alias(c) for c in rows.columns], F.size("vector").alias("dims"),
            F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own])).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[other] - 1).cast("long"))).alias(other))

    keys = ["dims", "c", "a"]
    met = dealt(candidates, "c", "a").groupBy(*keys).cogroup(dealt(anchors, "a", "c").groupBy(*keys)).applyInArrow(
        lambda c, a: _search(c, a, k, percent),
        "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    best_first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchor: str, work_dir: str, positives: int = 5, negatives: int = 10,
                        least: int = 30, most: int = 90, scale: int = 256, vec_id: str = "vec_id",
                        vector: str = "embedding", label: str = "label") -> DataFrame:
    """The best hard negatives of every row that the SQL condition ``anchor`` selects, for each of its positives.

    Components are rounded down to 1 / ``scale``. An anchor's positives are the ``positives`` other rows of its
    label with the highest scores. For each, the ``negatives`` best rows of other labels are returned whose score
    is between ``least`` and ``most`` percent of the positive's; ties go to the smaller id.
    Output: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows take no part if id, label or vector are null or a component is null or not finite. Rows that repeat an id
    count once, with the smallest label and vector. Only vectors of equal length are compared; other columns are
    left out. An empty table gives no rows; scores beyond 64 bits raise an error.
    """
    values = F.col(vector).cast("array<double>")
    usable = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), values.alias(
        "vector"), F.coalesce(F.expr(anchor), F.lit(False)).alias("is_anchor")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    whole = F.transform("vector", lambda x: F.floor(x * scale))
    rows = materialize(usable.groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"), "is_anchor")).alias("row"))
                       .select("vec_id", "row.*"), f"{work_dir}/rows")
    candidates, anchors = rows.drop("is_anchor"), rows.where("is_anchor").drop("is_anchor")

    none = F.lit(None).cast("array<struct<positive_id: long, positive_score: long>>")
    near = _search_all(candidates, anchors.withColumn("positives", none), positives)
    found = near.groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))).alias("positives"))
    with_positives = materialize(anchors.join(found, F.col("anchor_id") == F.col("vec_id")).drop("anchor_id"),
                                 f"{work_dir}/anchors")
    return _search_all(candidates, with_positives, negatives, (least, most)).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
