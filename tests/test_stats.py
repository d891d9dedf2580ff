import statistics

import pytest
from pyspark.sql import functions as F

from ludica.operators import stats
from ludica.plans import profiling


def test_describe_and_skewness(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "price double")
    d = df.agg(*stats.describe(F.col("price"))).first()
    assert (d["count"], d.q25, d.q50, d.q75, d["min"], d["max"]) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)
    assert d.std == pytest.approx(statistics.stdev([1.0, 2.0, 3.0, 10.0]))
    s = df.agg(stats.sample_skewness(F.col("price")).alias("s")).first().s
    assert s == pytest.approx(1.763633, abs=1e-6)
    two = spark.createDataFrame([(1.0,), (2.0,)], "price double")
    assert two.agg(stats.sample_skewness(F.col("price")).alias("s")).first().s is None
    flat = spark.createDataFrame([(3.0,)] * 5, "price double")
    assert flat.agg(stats.sample_skewness(F.col("price")).alias("s")).first().s is None


def test_profile_columns(spark):
    df = spark.createDataFrame([(1, None, [], 1.5), (2, "x", None, None)],
                               "id bigint, title string, tags array<string>, price double")
    got = [tuple(r) for r in stats.profile_columns(df).orderBy("position").collect()]
    assert got == [(1, "id", "bigint", 2, 2), (2, "title", "string", 1, 2), (3, "tags", "array<string>", 1, 2),
                   (4, "price", "double", 1, 2)]


@pytest.fixture()
def games(spark):
    return spark.createDataFrame([
        (1, ["Action", "Indie", "Action"], ["Co-op"], 10.0, "A"),
        (2, ["Action"], None, 20.0, "A"),
        (3, None, None, 0.0, "B"),
        (4, [" "], ["Indie"], 5.0, None),
    ], "id bigint, genres array<string>, tags array<string>, price double, developer string")


def test_medians_and_shares(spark, games):
    by_genre = {r.genre: (r.median_price, r.total_games) for r in profiling.median_price_by_genre(games).collect()}
    assert by_genre == {"Action": (15.0, 2), "Indie": (10.0, 1)}
    shares = {r.label: (r.games, r.share) for r in profiling.label_shares(games).collect()}
    assert shares == {"Action": (2, 0.5), "Indie": (2, 0.5), "Co-op": (1, 0.25)}
    pruned = {r.id: r.significant_labels for r in profiling.prune_rare_labels(games, 0.3).collect()}
    assert pruned == {1: ["Action", "Indie"], 2: ["Action"], 3: [], 4: ["Indie"]}


def test_top_lists_break_ties_by_key(spark, games):
    devs = [tuple(r) for r in profiling.top_developers(games, 5).collect()]
    assert devs == [(1, "A", 2), (2, "B", 1)]
    items = spark.createDataFrame([("u2", 1, "x", 60), ("u1", 2, "y", 60), ("u1", 3, "y ", 51), ("u3", 4, None, 99)],
                                  "user_id string, id bigint, item_name string, playtime_forever bigint")
    assert [tuple(r) for r in profiling.top_engaged_users(items, 50, 2).collect()] == [(1, "u1", 2), (2, "u2", 1)]
    assert [tuple(r) for r in profiling.top_items_by_playtime(items, 3).collect()] == [
        (1, "x", 60), (2, "y", 60), (3, "y ", 51)]


def test_approx_quantiles_within_bound(spark):
    values = list(range(1, 1001)) + [5] * 300
    df = spark.createDataFrame([(v,) for v in values], "playtime_forever bigint")
    got = profiling.approx_quantiles(df, "playtime_forever").collect()
    n = len(values)
    for r in got:
        below = sum(v < r.value for v in values)
        at_or_below = sum(v <= r.value for v in values)
        assert below <= r.p * n + 0.01 * n and at_or_below >= r.p * n - 0.01 * n


def test_review_words_and_pairs(spark):
    reviews = spark.createDataFrame([
        (0, 0, "Good game :) good GAME", False), (1, 0, "(good) a game", False), (2, 0, "", True)],
        "line_no bigint, review_pos int, review string, is_blank boolean")
    words = [tuple(r) for r in profiling.top_review_words(reviews, 3).collect()]
    assert words == [(1, "game", 3), (2, "good", 3)]
    pairs = [tuple(r) for r in profiling.top_review_word_pairs(reviews, 2).collect()]
    assert pairs == [(1, "good game", 3), (2, "game good", 1)]
