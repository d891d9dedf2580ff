import hashlib

import pytest
from pyspark.sql import functions as F

from ludica.plans import sentiment

LEXICON = [("good", 0.1, 0.2, 0.7), ("bad", 0.7, 0.2, 0.1), ("fine", 0.3, 0.2, 0.5)]


def reviews_df(spark, texts):
    from ludica.functions.text import clean_review_text, is_blank
    rows = [(i, 0, "u", 1, None, True, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "line_no bigint, review_pos int, user_id string, item_id bigint, "
                                     "posted date, recommend boolean, raw_review string")
    cleaned = clean_review_text(F.col("raw_review"))
    return df.withColumn("review", cleaned).withColumn("is_blank", is_blank(cleaned))


@pytest.fixture()
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "term string, neg double, neu double, pos double")


@pytest.fixture()
def no_translations(spark):
    return spark.createDataFrame([], "lang string, text_sha2 string, text_en string")


def test_chunks_reassemble_and_split_at_510(spark, no_translations):
    text = " ".join(f"w{i}" for i in range(1021))
    chunks = sentiment.chunk_review_tokens(sentiment.translate(reviews_df(spark, [text, "!!!"]), no_translations))
    got = sorted((r.chunk_no, r.n_tokens, r.tokens) for r in chunks.collect())
    assert [(c, n) for c, n, _ in got] == [(0, 510), (1, 510), (2, 1)]
    assert " ".join(" ".join(t) for _, _, t in got) == text


def test_label_averages_chunk_scores(spark, lexicon, no_translations):
    # Chunk one: 'good' -> (0.1, 0.2, 0.7); chunk two: 'fine' -> (0.3, 0.2, 0.5): mean positive wins.
    text = " ".join(["good"] + ["x"] * 509 + ["fine"])
    labels = sentiment.label_reviews(reviews_df(spark, [text]), no_translations, lexicon).collect()
    assert labels[0].sentiment == 2


def test_failed_chunks_add_neutral(spark, lexicon, no_translations):
    # One matched chunk ('bad') and two failed chunks: neg 0.7 vs neu (0.2 + 0.6 + 0.6) / 3 = 0.4667.
    text = " ".join(["bad"] + ["x"] * 1100)
    blank_and_plain = ["", "nothing known here", text]
    got = {r.line_no: r.sentiment for r in sentiment.label_reviews(
        reviews_df(spark, blank_and_plain), no_translations, lexicon).collect()}
    assert got == {0: 1, 1: 1, 2: 0}


def test_ties_go_to_lower_label(spark, no_translations):
    lex = spark.createDataFrame([("meh", 0.4, 0.4, 0.2)], "term string, neg double, neu double, pos double")
    got = sentiment.label_reviews(reviews_df(spark, ["meh"]), no_translations, lex).first()
    assert got.sentiment == 0


def test_chunk_scores_match_label_rule(spark, lexicon, no_translations):
    text = "good bad bad :) GOOD!!"
    translated = sentiment.translate(reviews_df(spark, [text]), no_translations)
    scores = sentiment.score_review_chunks(sentiment.chunk_review_tokens(translated), lexicon).first()
    assert scores.matched == 4
    assert scores.neg == pytest.approx((0.1 + 0.7 + 0.7 + 0.1) / 4)


def test_translations_use_smallest_lang_with_text(spark, lexicon):
    raw = "Très mauvais jeu"
    sha = hashlib.sha256(raw.encode("utf-8")).hexdigest()
    # Made-up supplied translations: a null text is ignored and the smallest language wins.
    tr = spark.createDataFrame([("fr", sha, "bad bad game"), ("de", sha, None), ("pt", sha, "good game")],
                               "lang string, text_sha2 string, text_en string")
    out = sentiment.apply_translations(reviews_df(spark, [raw, "plain"]), tr).orderBy("line_no").collect()
    assert (out[0].lang, out[0].translated, out[0].text) == ("fr", True, "bad bad game")
    assert (out[1].lang, out[1].translated, out[1].text) == (None, False, "plain")
    assert sentiment.label_reviews(reviews_df(spark, [raw]), tr, lexicon).first().sentiment == 0


def test_language_profiles(spark):
    # Made-up labelled sentences for two languages.
    samples = spark.createDataFrame(
        [(i, "en", "the game is really good and fun") for i in range(5)]
        + [(10 + i, "de", "das spiel ist wirklich gut und schön") for i in range(5)],
        "sample_id bigint, lang string, text string")
    model = sentiment.fit_language_profiles(samples)
    reviews = reviews_df(spark, ["THE GAME, really!", "Das Spiel ist GUT", "   "])
    got = {r.line_no: r.lang for r in sentiment.detect_review_language(reviews, model).collect()}
    assert got == {0: "en", 1: "de", 2: None}
