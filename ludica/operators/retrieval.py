"""Exact inner-product retrieval by blocks.

Both sides are dealt into blocks by a hash of their ids, and every query block meets every candidate block in a
task of its own. There are at most ``MOST_BLOCKS`` blocks a side, so a row is sent a bounded number of times,
whatever the table sizes. Inside a task, blocks are compared slice by slice with NumPy matrix products, and only the
best ``k`` candidates of a query are kept. The final top ``k`` per query is a group-limited window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludica.operators.topk import top_k_per_group
from ludica.sources.storage import materialize, new_work_dir

BLOCK_ROWS = 2048
MOST_BLOCKS = 16
# Queries and candidates that are compared in one matrix product.
QUERY_SLICE, CANDIDATE_SLICE = 2048, 4096
# Documents on either side of one product of sparse vectors, which need a column for each term they share.
SPARSE_SLICE = 1024
# Inner products with the vectors behind items that are held at a time.
HELD_PRODUCTS = 1 << 21
# Candidates that show how good a query's best ones are at least.
FIRST_CANDIDATES = 1024
# Vector elements that are gathered at a time to compute exact inner products of single pairs.
GATHERED_ELEMENTS = 1 << 21
# All documents of a rare term are compared with each other. It is in at most this share of them, within these bounds.
RARE_SHARE, RARE_DOCUMENTS = 0.05, (1000, 50_000)

_HITS = "query_id long, neighbor_id long, score double"
_LEAST = np.finfo(float).min


def usable_vectors(df: DataFrame, vec_col: str) -> DataFrame:
    """Rows whose vector is non-null, non-empty and free of null or NaN elements."""
    v = F.col(vec_col)
    return df.filter(v.isNotNull() & (F.size(v) > 0)
                     & ~F.exists(v, lambda x: x.isNull() | F.isnan(x)))


def _n_blocks(df: DataFrame, block_rows: int) -> int:
    return max(1, math.ceil(df.count() / block_rows))


def _meet(queries: DataFrame, candidates: DataFrame, n_q: int, n_c: int, compare: Callable, schema: str,
          alike: tuple[str, ...] = ()) -> DataFrame:
    """``compare`` every block of queries with every block of candidates that equals it in the columns ``alike``."""
    def dealt(rows: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        # Columns are named anew, as Spark mixes up both sides when they come from one table.
        return rows.toDF(*rows.columns).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))

    keys = [*alike, "q_block", "c_block"]
    return dealt(queries, "q_block", n_q, "c_block", n_c).groupBy(*keys).cogroup(
        dealt(candidates, "c_block", n_c, "q_block", n_q).groupBy(*keys)).applyInArrow(compare, schema)


def _slices(table: pa.Table, rows: int) -> Iterator[pa.Table]:
    return (table.slice(start, rows) for start in range(0, len(table), rows))


def _ids(table: pa.Table) -> np.ndarray:
    return table["id"].to_numpy()


def _by_id(table: pa.Table) -> pa.Table:
    return table.combine_chunks().take(np.argsort(_ids(table), kind="stable"))


def _matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["v"]).to_numpy().astype(float).reshape(len(table), -1)


def _excluded(queries: pa.Table, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, candidate) of the ids that the queries exclude, among the ascending ``ids``."""
    rows, gone = (f(queries["exclude"]).to_numpy() for f in (pc.list_parent_indices, pc.list_flatten))
    first, last = np.searchsorted(ids, gone, "left"), np.searchsorted(ids, gone, "right")
    times = last - first
    within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return np.repeat(rows, times), np.repeat(first, times) + within


def _products(own: np.ndarray, others: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Inner products of single pairs; equal vectors get equal ones."""
    pairs = max(1, GATHERED_ELEMENTS // max(1, own.shape[1]))
    parts = (slice(i, i + pairs) for i in range(0, len(rows), pairs))
    return np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", own[rows[p]], others[cols[p]]) for p in parts)])


def _slack(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each own vector, more than what its single-precision inner products can be off."""
    lengths = [np.sqrt(np.einsum("ij,ij->i", v, v)) for v in (own, others)]
    return (own.shape[1] + 8) * 2.0 ** -23 * lengths[0] * lengths[1].max(initial=0)


class _Best:
    """The ``k`` best candidates of each query so far, ties to the smaller id. Candidates must come in ascending id order.

    ``least``: keys that a query's candidates must reach from the start.
    """

    def __init__(self, queries: np.ndarray, k: int, least: np.ndarray | None = None):
        self.queries, self.k = queries, k
        self.least = np.full(len(queries), _LEAST) if least is None else least.copy()
        self.rows, self.ids, self.keys, self.scores = (np.zeros(0, t) for t in (int, int, float, float))

    def add(self, ids: np.ndarray, rough: np.ndarray, exact: Callable, slack: np.ndarray | float = 0.0) -> None:
        """``exact`` gives keys, which rank the candidates, and scores, which are reported, for pairs of positions.

        It is only asked for pairs that may be among the best by their ``rough`` keys. These are off by at most
        ``slack``; -inf leaves a candidate out.
        """
        slack, lowest = np.broadcast_to(slack, self.least.shape), np.finfo(rough.dtype).min
        bar, open_rows = self.least - slack, np.flatnonzero(self.least == _LEAST)
        # The first candidates are enough for a start, unless too few of them count.
        for some in (FIRST_CANDIDATES, len(ids)):
            if len(open_rows) and min(some, len(ids)) > self.k:
                last = np.partition(rough[open_rows, :some], -self.k, axis=1)[:, -self.k].astype(float)
                bar[open_rows] = last - 2 * slack[open_rows]
                open_rows = open_rows[last == -np.inf]
        bar = np.maximum(bar, lowest).astype(rough.dtype)
        if slack.any():
            # Rounded down, so that no candidate is lost.
            bar = np.nextafter(bar, lowest)
        rows, cols = np.divmod(np.flatnonzero(rough >= bar[:, None]), len(ids))
        keys, scores = exact(rows, cols)
        good = keys >= self.least[rows]
        if not good.any():
            return
        new = (rows[good], ids[cols[good]], keys[good], scores[good])
        rows, ids, keys, scores = (np.concatenate(c) for c in zip((self.rows, self.ids, self.keys, self.scores), new))
        order = np.lexsort((ids, -keys, rows))
        place = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
        order, place = order[place < self.k], place[place < self.k]
        self.rows, self.ids, self.keys, self.scores = rows[order], ids[order], keys[order], scores[order]
        last = place == self.k - 1
        # Later candidates have larger ids, so they must be better than the last one.
        self.least[self.rows[last]] = np.nextafter(self.keys[last], np.inf)

    def table(self) -> pa.Table:
        return _hits(self.queries[self.rows], self.ids, self.scores)


def _hits(queries=(), ids=(), scores=()) -> pa.Table:
    return pa.table({"query_id": pa.array(queries, pa.int64()), "neighbor_id": pa.array(ids, pa.int64()),
                     "score": pa.array(scores, pa.float64())})


def _top_hits(k: int):
    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return _hits()
        candidates = _by_id(candidates)
        vectors = _matrix(candidates)
        # Beyond this, single precision may overflow.
        tame, found = np.abs(vectors).max() < 1e15, []
        for part in _slices(queries, QUERY_SLICE):
            own, best = _matrix(part), _Best(_ids(part), k)
            for start in range(0, len(vectors), CANDIDATE_SLICE):
                ids, others = _ids(candidates.slice(start, CANDIDATE_SLICE)), vectors[start:start + CANDIDATE_SLICE]
                if tame and np.abs(own).max() < 1e15:
                    keys, slack = own.astype(np.float32) @ others.astype(np.float32).T, _slack(own, others)

                    def exact(rows, cols):
                        return (_products(own, others, rows, cols),) * 2
                else:
                    scores, slack = own @ others.T, 0.0
                    # Spark takes NaN for larger than any number.
                    keys = np.nan_to_num(scores, nan=np.inf, posinf=np.inf)

                    def exact(rows, cols):
                        return keys[rows, cols], scores[rows, cols]
                keys[_excluded(part, ids)] = -np.inf
                best.add(ids, keys, exact, slack)
            found.append(best.table())
        return pa.concat_tables(found)
    return compare


def dot_product_top_k(queries: DataFrame, candidates: DataFrame, k: int, q_id: str = "id", c_id: str = "id",
                      vec_col: str = "vector", exclude_col: str | None = None, exclude_self: bool = False,
                      block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per query vector, the ``k`` candidates with the largest inner product (ties: smaller id).

    Vectors are only compared with vectors of the same length. ``exclude_col`` (an array of candidate
    ids on the query side) removes candidates per query; ``exclude_self`` removes the query's own id.
    Output: query_id, neighbor_id, score, rank.
    """
    none = F.array().cast("array<long>")
    exclude = F.concat(F.coalesce(F.col(exclude_col).cast("array<long>"), none) if exclude_col else none,
                       F.array(F.col(q_id).cast("long")) if exclude_self else none)
    vector = [F.size(vec_col).alias("dim"), F.col(vec_col).alias("v")]
    hits = _meet(queries.select(F.col(q_id).cast("long").alias("id"), *vector, exclude.alias("exclude")),
                 candidates.select(F.col(c_id).cast("long").alias("id"), *vector),
                 min(_n_blocks(queries, block_rows), MOST_BLOCKS), min(_n_blocks(candidates, block_rows), MOST_BLOCKS),
                 _top_hits(k), _HITS, alike=("dim",))
    return top_k_per_group(hits, ["query_id"], [F.desc("score"), F.asc("neighbor_id")], k)


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _in_nearest_cells(rows: DataFrame, vec_col: str, centres: np.ndarray, n: int) -> DataFrame:
    """``rows`` once for each of the ``n`` centres with the largest inner product, its number in ``cell``."""
    if len(centres) == 1:
        return rows.withColumn("cell", F.lit(0))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def cells(vectors: pd.Series) -> pd.Series:
        products = np.stack(vectors) @ centres.T if len(vectors) else np.zeros((0, len(centres)))
        return pd.Series(np.argpartition(-products, min(n, len(centres)) - 1, axis=1)[:, :n].astype(np.int32).tolist())

    return rows.withColumn("cell", F.explode(cells(vec_col)))


def _best_items(k: int):
    """A query's ``k`` best items in one group, an item as good as its best vector."""
    def compare(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(candidates) or not len(queries):
            return _hits()
        candidates = _by_id(candidates)
        items, starts = np.unique(_ids(candidates), return_index=True)
        vectors, found = _matrix(candidates), []
        for part in _slices(queries, max(1, HELD_PRODUCTS // len(vectors))):
            scores, best = np.maximum.reduceat(_matrix(part) @ vectors.T, starts, axis=1), _Best(_ids(part), k)
            scores[_excluded(part, items)] = -np.inf
            best.add(items, scores, lambda rows, cols: (scores[rows, cols],) * 2)
            found.append(best.table())
        return pa.concat_tables(found)
    return compare


def best_through_neighbours(queries: DataFrame, candidates: DataFrame, k: int, q_id: str, c_id: str, vec_col: str,
                            exclude_col: str, cell_rows: int = BLOCK_ROWS, probes: int = 8,
                            most_cells: int = 4096) -> DataFrame:
    """Per query vector, the ``k`` ids whose best candidate vector has the largest inner product with it.

    A candidate id may come with many vectors, such as an item with those of all users who like it. Candidates are
    dealt into cells of about ``cell_rows`` by direction, around up to ``most_cells`` of their own vectors. A query
    only meets the ``probes`` cells that point most nearly its way, so the search is approximate once there are more
    cells than that, and exact before. Crowded cells are compared in blocks. ``exclude_col`` (an array of ids on the
    query side, may be null) removes ids. Output: query_id, neighbor_id, score, rank; ties go to the smaller id.
    """
    n_cells = min(_n_blocks(candidates, cell_rows), most_cells)
    chosen = candidates.select(vec_col).orderBy(F.xxhash64(vec_col)).limit(n_cells).collect() if n_cells > 1 else [[[1.0]]]
    centres = _directions(np.array([r[0] for r in chosen], dtype=float))
    placed_q = _in_nearest_cells(queries.select(F.col(q_id).cast("long").alias("id"), F.col(vec_col).alias("v"),
                                                F.col(exclude_col).cast("array<long>").alias("exclude")), "v", centres, probes)
    placed_c = _in_nearest_cells(candidates.select(F.col(c_id).cast("long").alias("id"), F.col(vec_col).alias("v")),
                                 "v", centres, 1)
    # At most one row per cell: how many blocks either side is cut into.
    blocks = placed_c.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / (4 * cell_rows)).alias("c_blocks")).join(
        placed_q.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / (4 * cell_rows)).alias("q_blocks")), "cell")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.join(blocks, "cell").withColumn(own, F.pmod(F.xxhash64("id", "v"), own)).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))

    keys = ["cell", "q_blocks", "c_blocks"]
    hits = dealt(placed_c, "c_blocks", "q_blocks").groupBy(*keys).cogroup(
        dealt(placed_q, "q_blocks", "c_blocks").groupBy(*keys)).applyInArrow(_best_items(k), _HITS)
    best = hits.groupBy("query_id", "neighbor_id").agg(F.max("score").alias("score"))
    return top_k_per_group(best, ["query_id"], [F.desc("score"), F.asc("neighbor_id")], k)


def _count_above(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """How many candidates of a block rank above each query's target."""
    above = [np.zeros(0, np.int64)]
    candidates = _by_id(candidates)
    for part in _slices(queries, QUERY_SLICE):
        own, target, threshold = _matrix(part), part["target"].to_numpy(), part["threshold"].to_numpy()
        above.append(np.zeros(len(part), np.int64))
        for others in _slices(candidates, CANDIDATE_SLICE):
            ids, scores = _ids(others), own @ _matrix(others).T
            better = (scores > threshold[:, None]) | ((scores == threshold[:, None]) & (ids < target[:, None]))
            better &= ids != target[:, None]
            better[_excluded(part, ids)] = False
            above[-1] += np.count_nonzero(better, axis=1)
    return pa.table({"query_id": queries["id"], "above": np.concatenate(above)})


def rank_of_target(queries: DataFrame, candidates: DataFrame, q_id: str, c_id: str, vec_col: str,
                   target_col: str, exclude_col: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """1-based rank of each query's target candidate among all non-excluded candidates.

    A candidate ranks above the target when its score is higher, or equal with a smaller id.
    Output: query_id, rank (null when the target has no vector).
    """
    cand = candidates.select(F.col(c_id).alias("_tid"), F.col(vec_col).alias("_tv"))
    with_target = queries.join(cand, queries[target_col] == cand["_tid"], "left")
    threshold = F.aggregate(F.zip_with(F.col(vec_col), F.col("_tv"), lambda a, b: a.cast("double") * b),
                            F.lit(0.0), lambda acc, x: acc + x)
    known = with_target.filter(F.col("_tv").isNotNull()).select(
        F.col(q_id).cast("long").alias("id"), F.col(vec_col).alias("v"), F.col(target_col).cast("long").alias("target"),
        threshold.alias("threshold"), F.col(exclude_col).cast("array<long>").alias("exclude"))
    counts = _meet(known, candidates.select(F.col(c_id).cast("long").alias("id"), F.col(vec_col).alias("v")),
                   min(_n_blocks(known, block_rows), MOST_BLOCKS), min(_n_blocks(candidates, block_rows), MOST_BLOCKS),
                   _count_above, "query_id long, above long")
    ranks = counts.groupBy("query_id").agg((F.sum("above") + 1).alias("rank"))
    return queries.select(F.col(q_id).cast("long").alias("query_id")).join(ranks, "query_id", "left")


class _Sparse:
    """Documents as flat arrays: the terms (numbers), weights and key flags of document ``i`` start at ``starts[i]``."""

    def __init__(self, docs: pa.Table, terms: np.ndarray):
        self.ids, self.terms = _ids(docs), terms
        self.weights, self.keys = (pc.list_flatten(docs[c]).to_numpy(zero_copy_only=False) for c in ("weights", "keys"))
        self.starts = np.concatenate([[0], np.cumsum(pc.list_value_length(docs["terms"]).to_numpy())])

    def slices(self, rows: int) -> list[tuple[slice, np.ndarray]]:
        """Documents from one number to another, with their distinct terms."""
        cuts = [slice(i, min(i + rows, len(self.ids))) for i in range(0, len(self.ids), rows)]
        return [(cut, np.unique(self.terms[self.starts[cut.start]:self.starts[cut.stop]])) for cut in cuts]

    def matrix(self, cut: slice, shared: np.ndarray, values: np.ndarray) -> np.ndarray:
        """``values`` of the documents in ``cut``, with one column per shared term."""
        dense = np.zeros((cut.stop - cut.start, len(shared)))
        entries = slice(self.starts[cut.start], self.starts[cut.stop])
        rows = np.repeat(np.arange(len(dense)), np.diff(self.starts[cut.start:cut.stop + 1]))
        cols = np.searchsorted(shared, self.terms[entries])
        held = shared[np.minimum(cols, len(shared) - 1)] == self.terms[entries]
        dense[rows[held], cols[held]] = values[entries][held]
        return dense


def _sparse_hits(k: int | None, keyed: bool):
    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return _hits()
        candidates = _by_id(candidates)
        texts = [pc.list_flatten(t["terms"]) for t in (queries, candidates)]
        numbers = pa.chunked_array([c for t in texts for c in t.chunks], pa.string()).combine_chunks().dictionary_encode().indices
        q, c = _Sparse(queries, numbers[:len(texts[0])].to_numpy()), _Sparse(candidates, numbers[len(texts[0]):].to_numpy())
        found, others = [_hits()], c.slices(SPARSE_SLICE)
        least = queries["least"].to_numpy() if k else None
        for rows, terms in q.slices(SPARSE_SLICE):
            best = _Best(q.ids[rows], k, least[rows]) if k else None
            for cols, other_terms in others:
                shared = np.intersect1d(terms, other_terms, assume_unique=True)
                if not len(shared):
                    continue
                own, other = q.matrix(rows, shared, q.weights), c.matrix(cols, shared, c.weights)
                scores = own.astype(np.float32) @ other.astype(np.float32).T if k else own @ other.T
                linked = (q.matrix(rows, shared, q.keys).astype(scores.dtype) @ c.matrix(cols, shared, c.keys).astype(
                    scores.dtype).T if keyed else scores) > 0
                if k:
                    def exact(i, j):
                        products = _products(own, other, i, j)
                        return np.round(products, 6), products

                    scores[~linked] = -np.inf
                    best.add(c.ids[cols], scores, exact, _slack(own, other) + 1e-6)
                else:
                    i, j = np.nonzero(linked & (q.ids[rows, None] != c.ids[cols]))
                    found.append(_hits(q.ids[rows][i], c.ids[cols][j], scores[i, j]))
            if k:
                found.append(best.table())
        return pa.concat_tables(found)
    return compare


def _part(name: str, rare: bool) -> Column:
    """The rare or the other terms of a document."""
    return F.filter(name, lambda t: t["rare"] == F.lit(rare))


def _vector(terms: Column) -> list[Column]:
    return [F.transform(terms, lambda t: t[name]).alias(f"{name}s") for name in ("term", "weight", "key")]


def _best_partners(asked: DataFrame, docs: DataFrame, k: int, keyed: bool, block_rows: int, work: str) -> DataFrame:
    """query_id, neighbor_id, score: the ``k`` best partners of each document, and maybe more.

    Documents that share a rare term are compared in one group per term. Others only share frequent terms, so their
    score is at most the product of both lengths in these. Where that may still reach the ``k`` best, a document's
    frequent terms are compared with those of all documents.
    """
    def by_rare_term(rows: DataFrame) -> DataFrame:
        return rows.toDF(*rows.columns).select("id", *_vector(F.col("tw")), F.lit(_LEAST).alias("least"),
                                               F.explode(_part("tw", True)["term"]).alias("met")).groupBy("met")

    close = by_rare_term(asked).cogroup(by_rare_term(docs)).applyInArrow(_sparse_hits(k, keyed), _HITS)
    close = close.groupBy("query_id", "neighbor_id").agg(F.max("score").alias("score"))

    def frequent(rows: DataFrame) -> DataFrame:
        length = F.sqrt(F.aggregate("tw", F.lit(0.0), lambda total, t: total + t["weight"] * t["weight"]))
        return rows.select("id", _part("tw", False).alias("tw")).where(F.size("tw") > 0).withColumn("length", length)

    others = frequent(docs)
    longest = others.agg(F.max("length")).first()[0]
    if longest is None:
        return close
    order = [F.desc(F.round("score", 6)), F.asc("neighbor_id")]
    close = materialize(top_k_per_group(close, ["query_id"], order, k), f"{work}/close")
    last = close.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.round("score", 6).alias("last"))
    least = F.coalesce("last", F.lit(_LEAST)).alias("least")
    unsure = materialize(frequent(asked).join(last, "id", "left").where(F.col("length") * longest + 1e-5 >= least).select(
        "id", *_vector(F.col("tw")), least), f"{work}/unsure")
    far = _meet(unsure, others.select("id", *_vector(F.col("tw"))), min(_n_blocks(unsure, block_rows), MOST_BLOCKS),
                min(_n_blocks(others, block_rows), MOST_BLOCKS), _sparse_hits(k, keyed), _HITS)
    # A pair that shares rare terms too is scored too low in ``far``; it is in ``close`` if it is among the best.
    return close.drop("rank").unionByName(far).groupBy("query_id", "neighbor_id").agg(F.max("score").alias("score"))


def sparse_pair_scores(weights: DataFrame, k: int | None, id_col: str = "item_id", term_col: str = "term",
                       weight_col: str = "weight", key_col: str | None = None,
                       queries: DataFrame | None = None, block_rows: int = 1024,
                       rare_documents: int | None = None) -> DataFrame:
    """Inner products of sparse vectors of positive weights between documents that share a key term.

    With ``queries`` (a column ``id_col``), only those documents are compared with all others.
    A pair of different documents is scored when they share at least one term flagged in ``key_col``
    (every term when ``key_col`` is None); its score is the sum over all shared terms. With ``k`` set,
    each document keeps its ``k`` best partners (score rounded to 6 places, ties to the smaller id) and a
    ``rank``; with ``k`` None every scored pair is returned. Output: item_id, neighbor_id, score[, rank].

    Terms of at most ``rare_documents`` documents (by default, a share of all) lead to the best partners first; this
    changes how much is compared, not the result. Terms of a single document link nothing and are left out. Documents that have the same weights in all other
    terms have the same partners, so the best ones are sought once for all of them.
    """
    key = F.col(key_col) if key_col else F.lit(True)
    if k and rare_documents is None:
        n_docs = weights.select(F.approx_count_distinct(id_col)).first()[0]
        rare_documents = min(max(int(n_docs * RARE_SHARE), RARE_DOCUMENTS[0]), RARE_DOCUMENTS[1])
    shared = weights.groupBy(term_col).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        term_col, (F.col("_n") <= (rare_documents or 0)).alias("rare"))
    entries = weights.select(id_col, term_col, weight_col, key.cast("boolean").alias("key")).join(shared, term_col)
    docs = entries.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.sort_array(F.collect_list(F.struct(
        F.col(term_col).alias("term"), F.col(weight_col).alias("weight"), "key", "rare"))).alias("tw"))
    # Rounded, as equal weights may differ in their last digits.
    content = F.md5(F.to_json(F.transform("tw", lambda t: F.struct(t["term"], F.round(t["weight"], 12), t["key"]))))
    work = new_work_dir(weights.sparkSession, "similarity")
    docs = materialize(docs.withColumn("content", content), f"{work}/documents")
    asked = docs if queries is None else docs.join(queries.select(F.col(id_col).alias("id")), "id", "left_semi")
    if k is None:
        # Every pair is returned, so small blocks keep the results of one comparison small.
        vector = ["id", *_vector(F.col("tw"))]
        return _meet(asked.select(vector), docs.select(vector), _n_blocks(asked, block_rows), _n_blocks(docs, block_rows),
                     _sparse_hits(None, key_col is not None), _HITS).withColumnRenamed("query_id", "item_id")

    def distinct(rows: DataFrame) -> DataFrame:
        return rows.groupBy("content").agg(F.min_by(F.struct("id", "tw"), "id").alias("d")).select("content", "d.*")

    kinds, asked_kinds = distinct(docs), distinct(asked)
    hits = _best_partners(asked_kinds.select("id", "tw"), kinds.select("id", "tw"), k + 1, key_col is not None, block_rows, work)
    order = [F.desc(F.round("score", 6)), F.asc("neighbor_id")]
    # A document may be among its own partners until the end, so one more is kept.
    near = top_k_per_group(hits, ["query_id"], order, k + 1).drop("rank").withColumnRenamed("neighbor_id", "kind")
    first = top_k_per_group(docs.select("content", "id"), ["content"], [F.asc("id")], k + 1).select(
        F.min("id").over(Window.partitionBy("content")).alias("kind"), F.col("id").alias("neighbor_id"))
    partners = top_k_per_group(near.join(first, "kind"), ["query_id"], order, k + 1).groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "neighbor_id", "score"))).alias("partners"))
    others = F.slice(F.filter("partners", lambda p: p["neighbor_id"] != F.col("id")), 1, k)
    return asked.select("id", "content").join(asked_kinds.select("content", F.col("id").alias("query_id")), "content").join(
        partners, "query_id").select("id", F.posexplode(others).alias("place", "p")).select(
        F.col("id").alias("item_id"), "p.neighbor_id", "p.score", (F.col("place") + 1).alias("rank"))
