import json

from ludica.plans import lookups


def requests_df(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, endpoint string, arg string")


def test_year_ranking_and_sentiment(spark):
    ranking = spark.createDataFrame([(2014, 1, 10, "Alpha"), (2014, 2, 20, "Beta")],
                                    "year int, position int, item_id bigint, title string")
    empty = spark.createDataFrame([], "year int, position int, item_id bigint, title string")
    req = requests_df(spark, [(1, "UsersRecommend", " 2014 "), (2, "UsersRecommend", "20x4"),
                              (3, "UsersNotRecommend", "2014"), (4, "SentimentAnalysis", "2014"),
                              (5, "SentimentAnalysis", "1999")])
    got = sorted(tuple(r) for r in lookups.lookup_year_ranking(req, ranking, empty).collect())
    assert got == [(1, "UsersRecommend", True, 1, 10, "Alpha"), (1, "UsersRecommend", True, 2, 20, "Beta"),
                   (2, "UsersRecommend", False, None, None, None), (3, "UsersNotRecommend", False, None, None, None)]
    counts = spark.createDataFrame([(2014, 0, 3), (2014, 2, 5)], "year int, sentiment int, count bigint")
    sent = {r.request_id: (r.found, r.counts) for r in lookups.lookup_sentiment(req, counts).collect()}
    assert sent == {4: (True, {"Negative": 3, "Positive": 5}), 5: (False, None)}


def test_top_user_hours_sorted(spark):
    top = spark.createDataFrame([("u1", "Action", 2015, 40), ("u1", "Action", 2012, 100)],
                                "user_id string, genre string, release_year int, playtime_forever bigint")
    req = requests_df(spark, [(1, "UserForGenre", "action"), (2, "UserForGenre", "")])
    got = {r.request_id: r for r in lookups.lookup_top_user(req, top).collect()}
    assert got[1].found and got[1].user_id == "u1" and [tuple(h) for h in got[1].hours] == [(2012, 100), (2015, 40)]
    assert not got[2].found and got[2].hours is None


def test_similar_items_by_id_or_title(spark):
    docs = spark.createDataFrame([(" Alpha ", 10, "x"), ("Beta", 20, "y"), ("123", 30, "z")],
                                 "title string, item_id bigint, items_data string")
    neighbours = spark.createDataFrame([(10, 20, 0.5, 1)], "item_id bigint, neighbor_id bigint, score double, rank int")
    req = requests_df(spark, [(1, "ItemRecommendation", "10"), (2, "ItemRecommendation", "alpha"),
                              (3, "ItemRecommendation", "123"), (4, "ItemRecommendation", "nope"),
                              (5, "ItemRecommendation", "  ")])
    got = {r.request_id: tuple(r)[1:] for r in lookups.lookup_similar_items(req, docs, neighbours).collect()}
    assert got == {1: (True, 1, 20, "Beta"), 2: (True, 1, 20, "Beta"), 3: (True, None, None, None),
                   4: (False, None, None, None), 5: (False, None, None, None)}


def test_answers_gather_rows_per_request(spark):
    req = requests_df(spark, [(1, "PlayTimeGenre", "rpg"), (2, "PlayTimeGenre", "x"), (3, "Other", "?")])
    peak = spark.createDataFrame([(1, True, "RPG", 2012), (2, False, None, None)],
                                 "request_id bigint, found boolean, genre string, release_year int")
    got = {r.request_id: r for r in lookups.answer_api_requests(req, {"PlayTimeGenre": peak}).collect()}
    assert json.loads(got[1].answer) == [{"genre": "RPG", "release_year": 2012}]
    assert not got[2].found and got[2].answer is None and not got[3].found


def test_user_recommendations_match_user_ids_exactly(spark):
    recs = spark.createDataFrame([("Ann", 1, 10, "Alpha", True), ("Ann", 2, 20, "Beta", True),
                                  ("ann", 1, 30, "Gamma", False)],
                                 "user_id string, rank int, item_id bigint, title string, known boolean")
    req = requests_df(spark, [(1, "UserRecommendation", "Ann"), (2, "UserRecommendation", "ann"),
                              (3, "UserRecommendation", " Ann"), (4, "ItemRecommendation", "Ann")])
    got = sorted(tuple(r) for r in lookups.lookup_user_recommendations(req, recs).collect())
    assert got == [(1, 1, 10, "Alpha", True), (1, 2, 20, "Beta", True), (2, 1, 30, "Gamma", False)]
    asked = sorted(r.user_id for r in lookups.requested_users(req).collect())
    assert asked == [" Ann", "Ann", "ann"]
