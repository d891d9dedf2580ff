"""Manifest proofs and hard negatives against plain-Python versions, on small invented tables."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludica.llm import manifest
from ludica.llm.hard_negatives import SortedLists, mine_hard_negatives


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(digests):
    while len(digests) > 1:
        digests = [digest("".join(digests[k:k + 3])) for k in range(0, len(digests), 3)]
    return digests[0]


def rows_in_groups():
    rows = [(i, "hot" if i % 3 else f"s{i % 5}", "x", f"tëxt\n{i}") for i in range(200)]
    return rows + [(900, None, None, None), (901, "", "", ""), (902, "alone", "x", "long " * 20_000),
                   (None, "hot", "x", "no id"), (7, "hot", "x", "tëxt\n7"), (7, "hot", "x", "tëxt\n7")]


@pytest.fixture(params=[1, 8])
def levels(request, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", request.param)  # with 1, trees grow over many blocks


def test_proofs_lead_to_the_root(spark, work, levels):
    rows = rows_in_groups()
    docs = spark.createDataFrame(rows, "doc_id long, source string, tree string, text string").withColumn(
        "leaf", manifest.row_digest("doc_id", "source", "tree", "text"))
    made = manifest.build_manifest(docs.drop("text"), work)
    got = manifest.prove(made).select("row.*", "subroot", "root", "proof", manifest.fold(F.col("row.leaf"), F.col("proof")).alias(
        "folded"), manifest.fold(F.lit(digest("changed")), F.col("proof")).alias("changed")).collect()

    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r))):
        groups.setdefault(row[1], []).append(leaf(row))
    subroots = {s: root_of(groups[s]) for s in sorted(groups, key=lambda s: (s is not None, (s or "").encode()))}
    root = root_of(list(subroots.values()))
    assert sorted(r["leaf"] for r in got) == sorted(map(leaf, rows))
    assert all(r["root"] == root == r["folded"] != r["changed"] and r["subroot"] == subroots[r["source"]] for r in got)
    assert {r["tree"] for r in got} == {"x", "", None}

    # A few rows alone get the same proofs.
    every = {(r["doc_id"], r["source"]): r["proof"] for r in got}
    some = manifest.prove(made, F.col("row.doc_id") % 50 == 0).select("row.doc_id", "row.source", "proof").collect()
    assert len(some) == 5 and all(every[r[0], r[1]] == r[2] for r in some)


def test_fewest_nodes_are_fetched():
    assert [m.tolist() for m in manifest.missing_nodes(np.array([0, 1, 4]), 9)] == [[2, 3, 5], [2]]
    assert [m.tolist() for m in manifest.missing_nodes(np.arange(9), 10)] == [[], [], [1]][:3]
    assert manifest.missing_nodes(np.array([0]), 1) == []


def test_empty_table_has_no_root(spark, work):
    none = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert manifest.prove(manifest.build_manifest(none, work)).count() == 0


def negatives(rows, anchors):
    out = set()
    vectors = {i: np.floor(256 * np.array(v)).astype(int).tolist() for i, _, v in rows}
    labels = {i: label for i, label, _ in rows}
    for a in anchors:
        score = {i: sum(x * y for x, y in zip(v, vectors[a])) for i, v in vectors.items() if len(v) == len(vectors[a])}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            found = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(found[:10], 1)}
    return out


def test_hard_negatives_equal_brute_force(spark, work, monkeypatch):
    from ludica.llm import hard_negatives
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 100)  # several blocks
    monkeypatch.setattr(hard_negatives, "ANCHORS", 5)
    choose = random.Random(3)
    # Coarse values make many ties; a third of the rows are one repeated vector.
    rows = [(i, i % 4, [choose.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(6)] if i % 3 else [0.5] * 6) for i in range(400)]
    rows += [(1000, 1, [0.0] * 6), (1001, 1, [1.0, 2.0]), (1002, 2, [1.0, 1.0]), (1010, 0, [3e6, 4e6]), (1020, 0, [2e6, 5e6]),
             (1003, 1, [2e6, 1e6])]
    odd = [(2000, 1, None), (2010, None, [1.0] * 6), (2020, 1, [float("nan")] * 6), (2030, 1, [None] * 6), (None, 1, [1.0] * 6),
           (2040, 1, [float("inf")] * 6), (2050, 1, []), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").selectExpr("*", "1 as dims", "2 as rank")
    got = mine_hard_negatives(table, "vec_id % 10 = 0", work).collect()
    expected = negatives(rows, [i for i, _, _ in rows if i % 10 == 0])
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert mine_hard_negatives(table.where("false"), "true", f"{work}/none").count() == 0


def test_lists_are_not_read_to_the_end():
    random_vectors = np.random.default_rng(1).standard_normal((20_000, 3))
    lists = SortedLists(random_vectors)
    seen = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, np.ndarray) and at.ndim == 1:
                seen.append(len(at))
            return np.asarray(super().__getitem__(at))

    lists.vectors = random_vectors.view(Counted)
    anchor = np.array([1.0, -2.0, 0.5])
    (rows, scores), = lists.best(anchor, np.ones(20_000, bool), [(-np.inf, np.inf)], 10)
    best = np.sort(random_vectors @ anchor)[::-1][:10]
    assert np.allclose(np.sort(scores)[::-1], best) and sum(seen) < 10_000
