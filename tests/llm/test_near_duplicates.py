"""Near duplicates by signatures, and comparisons inside large groups, on invented texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ludica.llm import groups, near_duplicates, shingle_join
from tests.llm.test_documents import near_texts, shingles


def brute_force(texts, words, percent):
    sets = {i: shingles(text, words) for i, text in texts}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("words,percent,group_size", [(2, 80, 2_000_000), (5, 80, 300)])
def test_near_duplicates_equal_brute_force(spark, work, monkeypatch, words, percent, group_size):
    monkeypatch.setattr(groups, "GROUP_SIZE", group_size)  # small groups are split like huge ones
    texts = near_texts()
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'x' as size", "1 as band", "2 as leader")
    got = near_duplicates.near_duplicates(docs, work, words, percent).collect()
    assert len(got) == len(texts)
    assert {r[0]: tuple(r)[1:] for r in got} == brute_force(texts, words, percent)


def test_odd_rows(spark, work):
    rows = [(None, "a b c"), (3, "a b c"), (3, "a b c"), (None, "alone here"), (4, None), (5, "\n"), (6, "long " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates.near_duplicates(docs, work, 2).collect()), key=repr)
    assert got == sorted([(None, 2, 3, None), (3, 2, 3, True), (3, 2, 3, True), (None, 1, None, None), (4, 0, 4, True),
                          (5, 0, 5, True), (6, 1, 6, True)], key=repr)
    assert near_duplicates.near_duplicates(docs.where("false"), f"{work}/none").count() == 0


def test_a_pair_is_rarely_missed():
    assert near_duplicates.bands_needed(0.8, 6, 1e-6) < near_duplicates.bands_needed(0.8, 8, 1e-6)
    for n in (32, 96, 256):
        least = near_duplicates.least_matches(n, 0.8, 1e-6)
        matches = np.random.default_rng(n).binomial(n, near_duplicates.agreement(0.8), 200_000)
        assert 0.2 * n < least < 0.8 * n and (matches < least).mean() < 1e-4
    choose = random.Random(1)
    orders = near_duplicates.random_orders(2000)
    a = {choose.getrandbits(64) for _ in range(300)}
    b = set(list(a)[:200]) | {choose.getrandbits(64) for _ in range(100)}
    one, two = (near_duplicates.signature(np.array(sorted(s), np.uint64), orders) for s in (a, b))
    assert abs((one == two).mean() - near_duplicates.agreement(200 / 400)) < 0.05


def test_large_groups_take_few_comparisons():
    made = []

    def linked(k, others):
        made.append(len(others))
        return others % 3 == k % 3  # three clusters

    for n in (3_000, 30_000):
        made.clear()
        first = groups.reach(n, linked)
        assert (first == np.arange(n) % 3).all()
        # In proportion to the members: nobody is compared with those of a cluster that is already known.
        assert sum(made) <= n * n / 3 + 3 * n and len(made) <= n
        one = groups.reach(n, lambda k, others: made.append(len(others)) or np.ones(len(others), bool))
        assert (one == 0).all() and made[-1] == n - 1


def test_candidates_in_a_group_of_near_copies_are_found_in_one_pass(monkeypatch):
    passes = []
    overlaps = shingle_join._overlaps

    def counted(entries, starts, n_distinct):
        shared = overlaps(entries, starts, n_distinct)
        return lambda k: passes.append(k) or shared(k)

    monkeypatch.setattr(shingle_join, "_overlaps", counted)
    n = 2000
    group = pa.table({"leader": [1] * n, "doc_id": range(n), "size": [100] * n, "matches": [2] * n,
                      "prefix": [[1, 2, 3]] * n, "leaders": [[1]] * n})
    assert len(shingle_join._with_partner(group, 80)) == n and len(passes) == 2


def test_reaching_documents_of_other_parts(spark, work, monkeypatch):
    monkeypatch.setattr(groups, "GROUP_SIZE", 10)
    # A chain of neighbours beside the first document, which is linked with nothing: all parts have to meet.
    ids = [1, *range(10, 40)]
    spark.createDataFrame([(1, i, 1) for i in ids], "leader long, doc_id long, size long").write.parquet(f"{work}/members")
    rows = spark.createDataFrame([(i,) for i in ids], "doc_id long")

    def compare(group):
        own = group.column("doc_id").to_numpy()
        return lambda k, others: (np.abs(own[others] - own[k]) <= 1)

    links = groups.linked_in_groups(spark.read.parquet(f"{work}/members"), rows, compare, work).where(F.col("a") != F.col("b"))
    group = {i: i for i in ids}
    for a, b in links.collect():
        low, high = sorted((group[a], group[b]))
        group = {i: low if g == high else g for i, g in group.items()}
    assert group == {1: 1} | {i: 10 for i in range(10, 40)}
