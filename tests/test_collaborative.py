import hashlib

import pytest

from ludica.plans import collaborative


@pytest.fixture()
def pairs(spark):
    # Made-up positive review pairs: two taste groups plus a popular item liked by many.
    rows = []
    line = 0
    for u in range(12):
        group = ["Alpha, Action", "Beta, Action"] if u % 2 == 0 else ["Gamma, RPG", "Delta, RPG"]
        for text in group + ["Pop, Casual"]:
            title = text.split(",")[0]
            item = {"Alpha": 1, "Beta": 2, "Gamma": 3, "Delta": 4, "Pop": 5}[title]
            rows.append((line, 0, f"user{u:02d}", item, title, text))
            line += 1
    return spark.createDataFrame(rows, "line_no bigint, review_pos int, user_id string, item_id bigint, "
                                       "title string, to_recommend string")


def test_training_sample_order(spark, pairs):
    got = collaborative.training_sample(pairs, n=5, seed=42).orderBy("position").collect()
    keys = sorted(hashlib.md5(f"42:{r.line_no}:{r.review_pos}".encode()).hexdigest() for r in pairs.collect())
    assert [hashlib.md5(f"42:{r.line_no}:{r.review_pos}".encode()).hexdigest() for r in got] == keys[:5]
    assert [r.position for r in got] == [1, 2, 3, 4, 5]


def test_popular_items(spark, pairs):
    got = [tuple(r) for r in collaborative.popular_items(pairs, 2).collect()]
    assert got == [(1, 5, "Pop", 12), (2, 1, "Alpha", 6)]


def test_recommendation_laws(spark, pairs, work):
    vocab = collaborative.build_vocabularies(pairs, f"{work}/vocab")
    factors = collaborative.train_user_factors(pairs, vocab)
    vectors = factors.collect()
    assert all(len(r.factors) == 16 and all(abs(x) < float("inf") for x in r.factors) for r in vectors)
    assert {r.kind for r in vectors} == {"user", "item"} and len(vectors) == 12 + 5
    users, items = ({r.id: r.factors for r in vectors if r.kind == kind} for kind in ("user", "item"))
    for user, vector in users.items():  # everyone's own taste group ranks above the other one
        score = {text: sum(a * b for a, b in zip(vector, v)) for text, v in items.items()}
        own_group, other = ("Action", "RPG") if int(user[4:]) % 2 == 0 else ("RPG", "Action")
        assert min(s for t, s in score.items() if own_group in t) > max(s for t, s in score.items() if other in t)
    asked = spark.createDataFrame([("user00",), ("stranger",)], "user_id string")
    recs = collaborative.recommend_for_users(pairs, factors, asked, k=5).collect()
    only_asked = collaborative.recommend_for_users(pairs, factors, asked, k=5, only_requested=True).collect()
    assert sorted(only_asked) == sorted(r for r in recs if r.user_id in ("user00", "stranger"))
    own = {(r.user_id, r.item_id) for r in pairs.collect()}
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    assert len(by_user) == 13
    for user, rows in by_user.items():
        ids = [r.item_id for r in sorted(rows, key=lambda r: r.rank)]
        assert len(ids) == len(set(ids)) and [r.rank for r in sorted(rows, key=lambda r: r.rank)] == list(
            range(1, len(ids) + 1))
        if user == "stranger":
            assert ids == [5, 1, 2, 3, 4] and not rows[0].known
        else:
            assert all((user, i) not in own for i in ids) and rows[0].known


def test_top_k_accuracy_shape(spark, pairs, work):
    got = {r.k: r for r in collaborative.top_k_accuracy(pairs, work, ks=(1, 5)).collect()}
    assert set(got) == {1, 5} and got[1].n == 12
    assert 0 <= got[1].accuracy <= got[5].accuracy <= 1


def test_held_out_ranks_read_written_vectors(spark, pairs, work):
    plan = collaborative.top_k_accuracy(pairs, work)._jdf.queryExecution().optimizedPlan().toString()
    assert "features" not in plan, "the fitted model's own blocks are not needed any more"


def test_items_of_near_users_come_first(spark):
    # Made-up vectors: ann is close to bob, far from cat and opposite to dan.
    vectors = {"ann": [1.0, 0.1], "bob": [0.9, 0.2], "cat": [0.1, 1.0], "dan": [-1.0, 0.0]}
    factors = spark.createDataFrame([("user", u, i, v) for i, (u, v) in enumerate(vectors.items(), 1)],
                                    "kind string, id string, idx bigint, factors array<float>")
    likes = [("ann", 1), ("bob", 1), ("bob", 5), ("cat", 4), ("cat", 5), ("cat", 1), ("dan", 2), ("dan", 4)]
    pairs = spark.createDataFrame([(n, 0, u, i, f"Game {i}", "x") for n, (u, i) in enumerate(likes)],
                                  "line_no bigint, review_pos int, user_id string, item_id bigint, title string, "
                                  "to_recommend string")
    asked = spark.createDataFrame([("ann",)], "user_id string")
    got = collaborative.recommend_for_users(pairs, factors, asked, k=5, only_requested=True).orderBy("rank").collect()
    assert [(r.item_id, r.title) for r in got] == [(5, "Game 5"), (4, "Game 4"), (2, "Game 2")]
