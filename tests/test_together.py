"""Items in common and the trained sentiment scorer, on made-up users and reviews."""

import datetime
import itertools
import random

from pyspark.sql import functions as F
from ludica.plans import sentiment, trained_sentiment


def test_a_saved_scorer_labels_reviews(spark, work):
    choose = random.Random(5)
    def text(good):
        return " ".join(choose.choices(["great", "fun"] if good else ["broken", "refund"], k=2) + choose.choices("abcdefgh", k=4))
    rows = spark.createDataFrame([(text(i % 5 > 0), i % 5 > 0) for i in range(300)] + [(None, True), ("x", None)],
                                 "text string, recommend boolean")
    trained_sentiment.save_scorer(trained_sentiment.fit_sentiment_scorer(rows), f"{work}/scorer")
    scorer = trained_sentiment.load_scorer(f"{work}/scorer")
    reviews = spark.createDataFrame(
        [(1, 0, "u", 1, None, True, "Great FUN!", False), (1, 1, "u", 1, None, True, "broken, refund", False),
         (1, 2, "u", 1, None, True, "", True)],
        "line_no long, review_pos int, user_id string, item_id long, posted date, recommend boolean, raw_review string, is_blank boolean")
    none = spark.createDataFrame([], "lang string, text_sha2 string, text_en string")
    labels = sentiment.label_reviews(reviews, none, scorer).orderBy("review_pos").collect()
    assert [r.sentiment for r in labels] == [2, 0, 1]
    assert trained_sentiment.fit_sentiment_scorer(rows.where("recommend")) is None
    assert {r.score for r in trained_sentiment.score_texts(rows.where(F.col("text").isNull()), scorer).collect()} == {None}
