import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ludica.operators import retrieval
from ludica.operators.indexing import dense_index
from ludica.operators.retrieval import best_through_neighbours, dot_product_top_k, usable_vectors


def test_blocked_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = [(i, [float(x) for x in rng.normal(size=4)]) for i in range(60)]
    rows += [(100, [1.0, 0.0, 0.0, 0.0]), (101, [1.0, 0.0, 0.0, 0.0])]  # exact score ties
    odd = [(200, None), (201, []), (202, [1.0, float("nan"), 0.0, 0.0]), (203, [1.0, None, 0.0, 0.0]),
           (204, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    usable = usable_vectors(df, "embedding")
    got = {(r.query_id, r.rank): (r.neighbor_id, r.score) for r in dot_product_top_k(
        usable, usable, 3, q_id="vec_id", c_id="vec_id", vec_col="embedding", exclude_self=True,
        block_rows=16).collect()}
    vecs = {i: np.asarray(v, dtype=np.float32).astype(np.float64) for i, v in rows}
    for q, qv in vecs.items():
        scored = sorted(((-float(qv @ cv), c) for c, cv in vecs.items() if c != q))[:3]
        for rank, (neg, c) in enumerate(scored, 1):
            assert got[(q, rank)][0] == c and math.isclose(got[(q, rank)][1], -neg, rel_tol=1e-9)
    assert not any(q in (200, 201, 202, 203, 204) for q, _ in got)


def test_exclusions(spark):
    queries = spark.createDataFrame([(1, [1.0, 0.0], [10]), (2, [0.0, 1.0], None)],
                                    "qid bigint, v array<float>, ex array<bigint>")
    cands = spark.createDataFrame([(10, [2.0, 0.0]), (11, [1.0, 0.0]), (12, [0.0, 3.0])],
                                  "cid bigint, v array<float>")
    got = {(r.query_id, r.rank): r.neighbor_id for r in dot_product_top_k(
        queries, cands, 1, q_id="qid", c_id="cid", vec_col="v", exclude_col="ex").collect()}
    assert got == {(1, 1): 11, (2, 1): 12}


def test_dense_index_is_gap_free_per_kind(spark, work):
    values = [("user", f"u{i:03d}") for i in range(50)] + [("item", f"i{i}") for i in range(30)] + [
        ("item", "Zed"), ("item", "apple")]
    df = spark.createDataFrame(values, "kind string, value string").repartition(5)
    got = {(r.kind, r.value): r.idx for r in dense_index(df, "kind", ["value"], f"{work}/layout", 4).collect()}
    for kind in ("user", "item"):
        ordered = sorted(v for k, v in values if k == kind)
        assert [got[(kind, v)] for v in ordered] == list(range(1, len(ordered) + 1))


def test_best_through_neighbours(spark):
    random = np.random.default_rng(3)
    # Made-up users in forty taste groups; an item is liked by users of one group.
    tastes = random.standard_normal((40, 8))
    users = [(u, (tastes[u % 40] + 0.1 * random.standard_normal(8)).tolist()) for u in range(2000)]
    likes = [(int(u % 40 + 40 * random.integers(0, 5)), v) for u, v in users for _ in range(2)]
    queries = spark.createDataFrame([(u, v, [u % 40]) for u, v in users[:200]], "q long, v array<double>, own array<long>")
    candidates = spark.createDataFrame(likes, "item long, v array<double>")
    matrix, items = np.array([v for _, v in likes]), np.array([i for i, _ in likes])
    expected = {}
    for u, v in users[:200]:
        scores = matrix @ np.array(v)
        best = {i: scores[items == i].max() for i in np.unique(items) if i != u % 40}
        expected[u] = sorted(best, key=lambda i: (-best[i], i))[:3]

    def found(**options):
        got = {}
        for r in best_through_neighbours(queries, candidates, 3, "q", "item", "v", "own", **options).orderBy(
                "query_id", "rank").collect():
            got.setdefault(r.query_id, []).append(r.neighbor_id)
        return got

    assert found() == expected
    # With many cells, each query meets a fifth of them and still finds nearly all.
    few = found(cell_rows=100, probes=8)
    assert sum(len(set(few[u]) & set(expected[u])) for u in expected) >= 0.9 * 600


def test_many_blocks_and_equal_documents(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "MOST_BLOCKS", 3)
    monkeypatch.setattr(retrieval, "QUERY_SLICE", 7)
    monkeypatch.setattr(retrieval, "CANDIDATE_SLICE", 5)
    choose = random.Random(4)
    # Made-up documents; many have equal weights in all terms.
    docs = {i: {f"t{t}": 0.1 * (t + 1) for t in choose.sample(range(7), choose.choice([1, 2, 3]))} for i in range(90)}
    docs[90] = {"alone": 1.0}
    rows = [(i, t, w) for i, terms in docs.items() for t, w in terms.items()]
    weights = spark.createDataFrame(rows, "item_id long, term string, weight double")
    scores = {(a, b): sum(w * docs[b].get(t, 0) for t, w in docs[a].items()) for a in docs for b in docs if a != b}
    pairs = {(r.item_id, r.neighbor_id): r.score for r in retrieval.sparse_pair_scores(weights, None, block_rows=8).collect()}
    assert pairs.keys() == {p for p, s in scores.items() if s > 0} and all(math.isclose(s, scores[p]) for p, s in pairs.items())
    got = {(r.item_id, r["rank"]): r.neighbor_id for r in retrieval.sparse_pair_scores(weights, 4, block_rows=8).collect()}
    assert got == {(a, n): b for a in docs for n, b in enumerate(sorted(
        (b for b in docs if scores.get((a, b), 0) > 0), key=lambda b: (-round(scores[a, b], 6), b))[:4], 1)}


def test_documents_with_close_partners_are_not_compared_with_all_others(spark, monkeypatch):
    choose, sent = random.Random(8), []
    meet = retrieval._meet
    monkeypatch.setattr(retrieval, "_meet", lambda queries, *rest, **options: (
        sent.append({r.id for r in queries.collect()}), meet(queries, *rest, **options))[1])
    # Made-up documents: light frequent labels, and a heavy maker that six of them share; the last ten have none.
    docs = {i: {f"label{t}": 0.1 + 0.01 * t for t in choose.sample(range(12), 4)} | ({f"maker{i // 6}": 0.9} if i < 120 else {})
            for i in range(130)}
    weights = spark.createDataFrame([(i, t, w) for i, terms in docs.items() for t, w in terms.items()],
                                    "item_id long, term string, weight double").withColumn("key", F.col("term") != "label3")
    for key in (None, "key"):
        scores = {(a, b): sum(w * docs[b].get(t, 0) for t, w in docs[a].items()) for a in docs for b in docs
                  if a != b and any(t in docs[b] and not (key and t == "label3") for t in docs[a])}
        got = {(r.item_id, r["rank"]): (r.neighbor_id, round(r.score, 9)) for r in retrieval.sparse_pair_scores(
            weights, 3, key_col=key, block_rows=40, rare_documents=10).collect()}
        assert got == {(a, n): (b, round(scores[a, b], 9)) for a in docs for n, b in enumerate(sorted(
            (b for b in docs if (a, b) in scores), key=lambda b: (-round(scores[a, b], 6), b))[:3], 1)}
    assert sent == [set(range(120, 130))] * 2


def test_large_and_tied_products_keep_their_order(spark):
    # Made-up vectors: many copies, and values that single precision can't hold or tell apart.
    vectors = [(i, [1.0, float(i % 3)]) for i in range(30)] + [(i, [1e30, 1.0]) for i in (30, 31)] + [
        (40 + i, [5.0, 5.0 + i * 1e-9, 1.0]) for i in range(9)]
    df = spark.createDataFrame(vectors, "id long, vector array<double>")
    got = {(r.query_id, r["rank"]): r.neighbor_id for r in dot_product_top_k(df, df, 4, exclude_self=True).collect()}
    assert got == {(a, n): b for a, v in vectors for n, b in enumerate(sorted(
        (b for b, w in vectors if a != b and len(v) == len(w)),
        key=lambda b: (-sum(x * y for x, y in zip(v, dict(vectors)[b])), b))[:4], 1)}


def _peak_mb(compare, *groups) -> float:
    tracemalloc.start()
    try:
        compare(*groups)
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_documents_of_many_terms_are_compared_in_bounded_memory():
    choose = np.random.default_rng(1)
    terms = [sorted(f"w{t}" for t in {0, *choose.integers(0, 3000, 12).tolist()}) for _ in range(1200)]
    docs = pa.table({"id": np.arange(1200), "terms": terms, "weights": [[0.25] * len(t) for t in terms],
                     "keys": [[True] * len(t) for t in terms], "least": np.full(1200, retrieval._LEAST)})
    assert _peak_mb(retrieval._sparse_hits(5, False), docs, docs) < 300


def test_items_of_a_crowded_group_are_compared_in_bounded_memory():
    choose = np.random.default_rng(1)
    candidates, queries = (pa.table({
        "id": choose.integers(0, most, n), "v": pa.array(list(choose.normal(size=(n, 16)))),
        "exclude": pa.array([[1, 2]] * n, pa.list_(pa.int64()))}) for n, most in ((8192, 3000), (4096, 10**9)))
    assert _peak_mb(retrieval._best_items(5), candidates, queries) < 100
