import math
import re
from collections import Counter

import pytest

from ludica.plans import similarity

# Made-up item documents.
DOCS = [
    ("Alpha", 1, "Action, Indie Red Studio"),
    ("Beta", 2, "Action, RPG Blue Works"),
    ("Gamma", 3, "Puzzle, Indie Red Studio"),
    ("Delta", 4, "Racing, Sports X"),
    ("Eps", 5, "Action, Action, Co-op Blue Works"),
    ("Zeta", 6, "a"),
]


def brute_force_weights(docs, stop=()):
    terms = {i: [t for t in re.findall(r"[^\W]{2,}", text.lower()) if t not in stop] for _, i, text in docs}
    n = len(docs)
    df = Counter(t for ts in terms.values() for t in set(ts))
    out = {}
    for i, ts in terms.items():
        raw = {t: c * (math.log((1 + n) / (1 + df[t])) + 1) for t, c in Counter(ts).items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            out[(i, t)] = v / norm
    return out


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(DOCS, "title string, item_id bigint, items_data string")


def test_tfidf_matches_formula(spark, docs):
    got = {(r.item_id, r.term): r.weight for r in similarity.tfidf_weights(docs).collect()}
    expected = brute_force_weights(DOCS)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-12)


def test_stop_words_and_fixed_doc_count(spark, docs):
    got = {(r.item_id, r.term) for r in similarity.tfidf_weights(docs, ("action",), n_docs=6).collect()}
    assert not any(t == "action" for _, t in got)


def test_cosine_pairs_symmetric_and_bounded(spark, docs):
    pairs = {(r.item_id, r.neighbor_id): r.score
             for r in similarity.item_cosine_pairs(similarity.tfidf_weights(docs)).collect()}
    w = brute_force_weights(DOCS)
    for (a, b), s in pairs.items():
        assert a != b and 0 < s <= 1 + 1e-12 and pairs[(b, a)] == pytest.approx(s)
        expected = sum(v * w.get((b, t), 0.0) for (i, t), v in w.items() if i == a)
        assert s == pytest.approx(expected)
    assert (4, 1) not in pairs and all(6 not in p for p in pairs)


def test_neighbours_of_some_items_equal_those_of_all(spark, docs):
    weights = similarity.tfidf_weights(docs)
    everyone = similarity.build_item_similarity(weights, k=2).collect()
    assert {r.rank: r.neighbor_id for r in everyone if r.item_id == 1}[1] == 3
    asked = spark.createDataFrame([(1,), (5,), (5,), (99,), (None,)], "item_id bigint")
    some = similarity.build_item_similarity(weights, k=2, items=asked).collect()
    assert {(r.item_id, r.rank, r.neighbor_id) for r in some} == {
        (r.item_id, r.rank, r.neighbor_id) for r in everyone if r.item_id in (1, 5)} and len(some) == 4


def test_candidates_share_an_uncommon_term_and_get_their_whole_score(spark, docs):
    got = {(r.item_id, r.neighbor_id): r.score for r in similarity.approx_similar_items(
        similarity.tfidf_weights(docs), max_df=0.34, k=10, n_docs=6).collect()}
    w = brute_force_weights(DOCS)
    holders = {t: {i for i, u in w if u == t} for _, t in w}
    expected = {(a, b) for ids in holders.values() if len(ids) <= 2 for a in ids for b in ids if a != b}
    # Items 1 and 2 share nothing but "action", which three items have.
    assert got.keys() == expected and (1, 2) not in got and (2, 5) in got
    for (a, b), score in got.items():
        assert score == pytest.approx(sum(v * w.get((b, t), 0.0) for (i, t), v in w.items() if i == a))
