import os

from pyspark.sql import functions as F

from ludica.sources.csv import read_games_csv, write_games_csv
from ludica.sources.literal import parse_review_feed, parse_review_record


def test_literal_record_shapes():
    good = "{'user_id': 'u1', 'user_url': 'x', 'reviews': [{'item_id': '10', 'recommend': True, 'review': 'a\\xa0b'}]}"
    user_id, url, reviews = parse_review_record(good)
    assert user_id == "u1" and url == "x"
    assert reviews[0]["recommend"] is True and reviews[0]["review"] == "a\xa0b"
    assert reviews[0]["posted"] is None
    # Made-up damaged lines: truncated, JSON literals, wrong types, junk.
    for bad in ["{'user_id': 'u2', 'reviews': [", '{"user_id": "u", "reviews": [], "x": true}', "NaN", "",
                "{'user_id': 5, 'reviews': []}", "{'user_id': 'u', 'reviews': ['text']}", "[1, 2]",
                "{'user_id': 'u'}"]:
        assert parse_review_record(bad) is None, bad


def test_literal_wrong_field_types_become_null():
    line = "{'user_id': 'u', 'reviews': [{'item_id': 10, 'recommend': 'yes', 'funny': None}]}"
    _, url, reviews = parse_review_record(line)
    assert url is None
    assert reviews == [{"funny": None, "posted": None, "last_edited": None, "item_id": None, "helpful": None,
                        "review": None, "recommend": None}]


def test_parse_review_feed_splits_lines(spark):
    feed = spark.createDataFrame([
        (0, "{'user_id': 'u1', 'reviews': [{'item_id': '10', 'recommend': True}]}"),
        (1, "{'user_id': 'u2', 'reviews': ["),
        (2, "{'user_id': 'u3', 'reviews': []}"),
    ], "line_no bigint, line string")
    rows = {r.line_no: r for r in parse_review_feed(feed).collect()}
    assert rows[0].accepted and rows[0].reviews[0].recommend is True and rows[0].line is None
    assert not rows[1].accepted and rows[1].line.startswith("{'user_id': 'u2'")
    assert rows[2].accepted and rows[2].reviews == []


def test_games_csv_round_trip(spark, work):
    import datetime
    # Made-up catalog rows with awkward text: quotes, commas, line breaks, edge spaces, empty vs null.
    rows = [
        (1, 'Say "hi", world', "u1", ["A, B", 'q"uote'], [], 9.99, datetime.date(2014, 7, 1), " Dev "),
        (2, "line\nbreak", None, None, ["Ünï"], 0.0, None, ""),
        (3, "", "u3", [""], None, 12.345, datetime.date(1999, 12, 31), None),
    ]
    games = spark.createDataFrame(rows, "id bigint, title string, url string, genres array<string>, "
                                        "tags array<string>, price double, release_date date, developer string")
    path = os.path.join(work, "games_csv")
    write_games_csv(games, path)
    back = read_games_csv(spark, path)
    assert sorted(back.collect()) == sorted(games.collect())
    header = spark.read.text(path).filter(F.col("value").startswith("id,")).first()
    assert header.value == "id,title,url,genres,tags,price,release_date,developer"


def test_json_lines_and_list_text(spark, work):
    from ludica.functions.labels import parse_list_column
    from ludica.sources.feeds import CATALOG_FEED, read_json_lines
    path = os.path.join(work, "catalog.jsonl")
    # Made-up catalog lines, one of them cut off.
    spark.createDataFrame([('{"line_no": 1, "id": "10", "genres": ["Action"]}',), ('{"line_no": 2, "id": "2',)],
                          "value string").coalesce(1).write.text(path)
    rows = read_json_lines(spark, path, CATALOG_FEED, min_partitions=2).collect()
    assert sorted((r.line_no, r.id, r.genres) for r in rows if r.line_no is not None) == [(1, "10", ["Action"])]
    lists = spark.createDataFrame([("['Action', 'Indie']",), ('["RPG"]',), ("not a list",)], "t string")
    assert [r.l for r in lists.select(parse_list_column(F.col("t")).alias("l")).collect()] == [
        ["Action", "Indie"], ["RPG"], None]
