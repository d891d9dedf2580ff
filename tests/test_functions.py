import datetime

import pytest
from pyspark.sql import functions as F

from ludica.functions.dates import parse_posted, parse_release_date
from ludica.functions.labels import clean_label_set, merge_labels, unescape_list
from ludica.functions.prices import clean_price
from ludica.functions.text import clean_review_text, is_blank, match_key, review_tokens


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text,expected", [
    ("¡Qué bueno!!! 10/10 :)", "Qué bueno 1010 :)"),
    ("!!!", ""),
    ("l'été : (très) bien", "l'été : (très) bien"),
    ("emoji 🙂 👍 gone", "emoji   gone"),
    ("snake_case\xa0kept", "snake_case\xa0kept"),
    ("Größe², ½ ok", "Größe² ½ ok"),
])
def test_clean_review_text(spark, text, expected):
    assert one(spark, clean_review_text, text) == expected


@pytest.mark.parametrize("text,blank", [("", True), ("   ", True), ("\xa0\t\n", True), (None, True),
                                        ("a", False), (" :) ", False)])
def test_is_blank(spark, text, blank):
    assert one(spark, is_blank, text) is blank


def test_review_tokens_split_on_unicode_space(spark):
    assert one(spark, review_tokens, "Great\xa0GAME!!  really fun :)") == ["great", "game", "really",
                                                                                 "fun", ":)"]


@pytest.mark.parametrize("text,expected", [
    ("Posted November 5, 2011.", datetime.date(2011, 11, 5)),
    ("Posted February 29.", datetime.date(2016, 2, 29)),
    ("Posted February 30, 2015.", None),
    ("junk", None),
    ("Posted Nov 5, 2011.", None),
    (None, None),
])
def test_parse_posted(spark, text, expected):
    assert one(spark, parse_posted, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2012-03-01", datetime.date(2012, 3, 1)),
    ("Mar 2012", datetime.date(2012, 3, 1)),
    ("Jul 15, 2014", datetime.date(2014, 7, 15)),
    ("15 Jul, 2014", datetime.date(2014, 7, 15)),
    ("July 15, 2014", datetime.date(2014, 7, 15)),
    ("July 2014", datetime.date(2014, 7, 1)),
    ("2014", datetime.date(2014, 1, 1)),
    ("Soon..", None),
    ("coming soon", None),
    ("TBA", None),
    ("Jul 15, 2014 ", None),
])
def test_parse_release_date(spark, text, expected):
    assert one(spark, parse_release_date, text) == expected


@pytest.mark.parametrize("text,expected", [("9.99", 9.99), ("Starting at $449.00", 449.0),
                                           ("Free To Play", 0.0), (None, 0.0), ("Starting soon", 0.0),
                                           ("0", 0.0)])
def test_clean_price(spark, text, expected):
    assert one(spark, clean_price, text) == expected


def test_merge_labels(spark):
    df = spark.createDataFrame([(["Indie", "Action"], ["Action", "Co-op"]), (None, ["RPG"]), (None, None),
                                ([], None)], "g array<string>, t array<string>")
    got = [r.m for r in df.select(merge_labels(F.col("g"), F.col("t")).alias("m")).collect()]
    assert got == [["Action", "Co-op", "Indie"], ["RPG"], None, []]


def test_clean_label_set_drops_blank_elements(spark):
    df = spark.createDataFrame([(["Indie", " ", ""], None), (None, None)], "g array<string>, t array<string>")
    got = [r.m for r in df.select(clean_label_set(F.col("g"), F.col("t")).alias("m")).collect()]
    assert got == [["Indie"], []]


def test_unescape_list(spark):
    df = spark.createDataFrame([(["Design &amp; Illustration", "&lt;b&gt;"],), (None,)], "g array<string>")
    got = [r.u for r in df.select(unescape_list(F.col("g")).alias("u")).collect()]
    assert got == [["Design & Illustration", "<b>"], None]


def test_match_key(spark):
    assert one(spark, match_key, "\xa0 RPG  ") == "rpg"


def test_hash_sample_is_reproducible_and_proportional(spark):
    from ludica.operators.topk import hash_sample
    df = spark.range(20000).withColumnRenamed("id", "k")
    first = {r.k for r in hash_sample(df, 0.25, F.col("k")).collect()}
    again = {r.k for r in hash_sample(df.repartition(7), 0.25, F.col("k")).collect()}
    assert first == again and 4500 < len(first) < 5500


def test_incomplete_rows_lists_missing_columns(spark):
    from ludica.plans.catalog import incomplete_rows
    df = spark.createDataFrame([(1, "a", None), (2, None, None), (3, "c", 1.0)], "id int, t string, p double")
    got = {r.id: r.missing for r in incomplete_rows(df, ["t", "p"]).collect()}
    assert got == {1: ["p"], 2: ["t", "p"]}
