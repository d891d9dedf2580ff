import datetime

import pytest
from pyspark.sql import functions as F

from ludica.plans import reports
from ludica.plans.interactions import missing_catalog_items
from ludica.plans.lookups import lookup_peak_year
from ludica.sources.storage import materialize

D = datetime.date


@pytest.fixture()
def games(spark):
    return spark.createDataFrame([
        (10, "Alpha", ["Action", "Indie"], D(2012, 3, 1)),
        (20, "Beta", ["Action"], D(2015, 6, 1)),
        (30, "Gamma", ["RPG"], D(2012, 1, 1)),
        (40, "Delta", None, None),
    ], "id bigint, title string, genres array<string>, release_date date")


@pytest.fixture()
def user_items(spark):
    return spark.createDataFrame([
        ("u1", 10, "Alpha", 100), ("u1", 20, "Beta", 40), ("u2", 20, "Beta", 60), ("u2", 30, "Gamma", 70),
        ("u3", 30, "Gamma", 70), ("u3", 40, "Delta", 500), ("u3", 99, "Orphan", 5),
    ], "user_id string, id bigint, item_name string, playtime_forever bigint")


@pytest.fixture()
def labelled(spark):
    return spark.createDataFrame([
        ("u1", 10, D(2014, 1, 5), True, 2), ("u2", 10, D(2014, 2, 5), True, 2),
        ("u2", 20, D(2014, 3, 5), True, 1), ("u3", 99, D(2014, 4, 5), False, 0),
        ("u3", 30, D(2016, 7, 15), True, 2),
    ], "user_id string, item_id bigint, posted date, recommend boolean, sentiment int")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_peak_year_ties_go_to_earliest_year(spark, games, user_items):
    by_year = reports.playtime_by_genre_year(user_items, games)
    got = rows(reports.peak_year_by_genre(by_year), "genre", "release_year", "playtime_forever")
    assert got == [("Action", 2012, 100), ("Indie", 2012, 100), ("RPG", 2012, 140)]


def test_top_user_ties_go_to_smallest_id(spark, games, user_items):
    got = rows(reports.top_user_by_genre(reports.user_genre_year_playtime(user_items, games)),
               "user_id", "genre", "release_year", "playtime_forever")
    assert got == [("u1", "Action", 2012, 100), ("u1", "Action", 2015, 40), ("u1", "Indie", 2012, 100),
                   ("u2", "RPG", 2012, 70)]


def test_top_users_are_found_in_one_pass(spark, work, games, user_items):
    sums = materialize(reports.user_genre_year_playtime(user_items, games), work)
    plan = reports.top_user_by_genre(sums)._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() == 1


def test_large_libraries_are_summed_in_more_tasks(spark, games):
    items = spark.range(400).selectExpr("concat('u', id) user_id", "10 id", "'Alpha' item_name", "id playtime_forever")
    got = reports.user_genre_year_playtime(items, games, task_rows=10)
    assert got.select(F.spark_partition_id()).distinct().count() > 20
    assert got.count() == 800


def test_genre_shares_are_summed_in_more_tasks_for_large_libraries(spark, monkeypatch, games):
    monkeypatch.setattr(reports, "TASK_ROWS", 10)
    items = spark.range(400).selectExpr("concat('u', id) user_id", "10 id", "'Alpha' item_name", "id + 1 playtime_forever")
    got = reports.user_genre_affinity(items, games)
    assert "RepartitionByExpression [user_id" in (plan := got._jdf.queryExecution().optimizedPlan().toString()) and ", 40" in plan
    assert {r.share for r in got.collect()} == {0.5}


def test_genre_shares_are_taken_in_more_tasks_for_large_libraries(spark, monkeypatch, games):
    monkeypatch.setattr(reports, "TASK_ROWS", 10)
    items = spark.range(400).selectExpr("concat('u', id) user_id", "10 id", "'Alpha' item_name", "id + 1 playtime_forever")
    shares = reports.user_genre_affinity(items, games)
    assert shares.select("share", F.spark_partition_id().alias("task")).distinct().count() > 20


def test_facts_equal_their_pre_aggregated_sums(spark, games, user_items):
    facts = reports.genre_playtime_facts(user_items, games)
    direct = facts.groupBy("genre", "release_year").agg(F.sum("playtime_forever").alias("p"))
    assert rows(direct, "genre", "release_year", "p") == rows(
        reports.playtime_by_genre_year(user_items, games), "genre", "release_year", "playtime_forever")
    per_user = facts.groupBy("user_id", "genre").agg(F.sum("playtime_forever").alias("p"))
    assert rows(per_user, "user_id", "genre", "p") == rows(
        reports.playtime_by_user_genre(user_items, games), "user_id", "genre", "playtime_forever")


def test_repeated_rows_and_genres_repeat_facts(spark):
    games = spark.createDataFrame([(1, ["A", "A", " "], D(2010, 1, 1))],
                                  "id bigint, genres array<string>, release_date date")
    items = spark.createDataFrame([("u", 1, "x", 5), ("u", 1, "x", 5), ("u", 1, None, 7)],
                                  "user_id string, id bigint, item_name string, playtime_forever bigint")
    assert reports.genre_playtime_facts(items, games).count() == 4
    assert rows(reports.playtime_by_genre_year(items, games), "genre", "playtime_forever") == [("A", 20)]


def test_yearly_rankings_with_title_fallback(spark, games, user_items, labelled):
    top = reports.top_items_by_year(labelled, games, user_items, True)
    assert rows(top, "year", "position", "title") == [(2014, 1, "Alpha"), (2014, 2, "Beta"), (2016, 1, "Gamma")]
    bottom = reports.top_items_by_year(labelled, games, user_items, False)
    assert rows(bottom, "year", "position", "title") == [(2014, 1, "Orphan")]


def test_sentiment_by_year_has_no_zero_rows(spark, labelled):
    got = rows(reports.sentiment_by_year(labelled), "year", "sentiment", "count")
    assert got == [(2014, 0, 1), (2014, 1, 1), (2014, 2, 2), (2016, 2, 1)]


def test_missing_catalog_items(spark, games, labelled):
    got = rows(missing_catalog_items(labelled, games, "https://shop.example/app/"), "item_id", "url")
    assert got == [(99, "https://shop.example/app/99")]


def test_lookup_peak_year_matches_trimmed_lower_case(spark, games, user_items):
    peak = reports.peak_year_by_genre(reports.playtime_by_genre_year(user_items, games))
    requests = spark.createDataFrame([(1, "PlayTimeGenre", "rpg"), (2, "PlayTimeGenre", " RPG "),
                                      (3, "PlayTimeGenre", "Sports"), (4, "UserForGenre", "RPG")],
                                     "request_id bigint, endpoint string, arg string")
    got = rows(lookup_peak_year(requests, peak), "request_id", "found", "genre", "release_year")
    assert got == [(1, True, "RPG", 2012), (2, True, "RPG", 2012), (3, False, None, None)]


def test_user_genre_affinity_shares_sum_to_one(spark, games, user_items):
    got = reports.user_genre_affinity(user_items, games).collect()
    totals = {}
    for r in got:
        totals[r.user_id] = totals.get(r.user_id, 0) + r.share
    assert all(abs(v - 1) < 1e-12 for v in totals.values())
    assert {(r.user_id, r.genre): r.playtime_forever for r in got}[("u1", "Action")] == 140


def test_review_helpfulness(spark):
    from ludica.plans import reviews
    from ludica.sources.literal import parse_review_feed
    # Made-up feed lines with vote texts.
    feed = spark.createDataFrame([
        (0, "{'user_id': 'u1', 'reviews': [{'item_id': '10', 'helpful': '3 of 4 people (75%) found this review helpful', 'review': 'a'}, {'item_id': '10', 'helpful': 'No ratings yet', 'review': 'b'}]}"),
        (1, "{'user_id': 'u2', 'reviews': [{'item_id': '10', 'helpful': '1 of 4 people (25%) found this review helpful', 'review': 'c'}]}"),
    ], "line_no bigint, line string")
    records = reviews.parse_review_lines(parse_review_feed(feed))
    got = reviews.review_helpfulness(records, reviews.clean_reviews(feed)).first()
    assert (got.item_id, got.reviews, got.rated_reviews, got.helpful_votes, got.total_votes, got.helpful_share) == (
        10, 3, 2, 4, 8, 0.5)
