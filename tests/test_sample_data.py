"""The main jobs against plain-Python versions of their rules, on the smallest sample feeds."""

import os

import duckdb
import pytest

from ludica.plans.store import StoreTables
from tests import brute_force


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def tables(spark, folder):
    return StoreTables(spark, folder, job="test-sample")


def rows(sql):
    return duckdb.sql(sql).fetchall()


def test_reviews_and_labels_match_brute_force(tables, folder):
    feed = rows(f"select line_no, line from '{folder}/review_feed.parquet'")
    expected, rejected = brute_force.reviews(feed)
    got = {(r.line_no, r.review_pos): (r.user_id, r.item_id, r.posted, r.recommend, r.review, r.is_blank)
           for r in tables.reviews().collect()}
    assert got == {k: v[:6] for k, v in expected.items()}
    assert sorted(r.line_no for r in tables.rejected_review_lines().collect()) == rejected
    lexicon = {t: (n, u, p) for t, n, u, p in rows(
        f"select term, neg, neu, pos from '{folder}/sentiment_lexicon.parquet'")}
    translations = {}
    for _, sha, text in rows(f"select lang, text_sha2, text_en from '{folder}/translations.parquet' "
                             "where text_en is not null order by lang"):
        translations.setdefault(sha, text)
    labels = {(r.line_no, r.review_pos): r.sentiment for r in tables.labelled().collect()}
    assert labels == brute_force.labels(expected, lexicon, translations)


def test_games_match_brute_force(tables, folder):
    columns = ["id", "title", "url", "genres", "tags", "price", "release_date", "developer", "publisher",
               "app_name", "reviews_url", "specs", "early_access"]
    catalog = rows(f"select line_no, {', '.join(columns)} from '{folder}/catalog_feed.parquet'")
    pages = dict(rows(f"select url, html from '{folder}/store_pages.parquet'"))
    expected = brute_force.games(catalog, columns, pages)
    got = {r.id: (r.title, r.url, r.genres, r.tags, r.price, r.release_date, r.developer)
           for r in tables.games().collect()}
    assert got == expected


def test_interactions_match_brute_force(tables, folder):
    from ludica.plans.interactions import STORE_APP_URL
    review_rows, _ = brute_force.reviews(rows(f"select line_no, line from '{folder}/review_feed.parquet'"))
    lexicon = {t: (n, u, p) for t, n, u, p in rows(
        f"select term, neg, neu, pos from '{folder}/sentiment_lexicon.parquet'")}
    translations = {}
    for _, sha, text in rows(f"select lang, text_sha2, text_en from '{folder}/translations.parquet' "
                             "where text_en is not null order by lang"):
        translations.setdefault(sha, text)
    columns = ["id", "title", "url", "genres", "tags", "price", "release_date", "developer", "publisher",
               "app_name", "reviews_url", "specs", "early_access"]
    pages = dict(rows(f"select url, html from '{folder}/store_pages.parquet'"))
    games = brute_force.games(rows(f"select line_no, {', '.join(columns)} from '{folder}/catalog_feed.parquet'"),
                              columns, pages)
    expected = brute_force.interactions(review_rows, brute_force.labels(review_rows, lexicon, translations),
                                        games, pages, STORE_APP_URL)
    got = {(r.line_no, r.review_pos): (r.user_id, r.title, r.item_id, r.price, r.developer, r.labels, r.sentiment)
           for r in tables.interactions().collect()}
    assert got == expected


def test_user_items_keep_repeats(tables, folder):
    n = rows(f"select count(*) from '{folder}/library_export.parquet' where item_id is not null")[0][0]
    assert tables.user_items().count() == n


def test_interactions_laws(tables):
    inter = tables.interactions().collect()
    keys = [(r.line_no, r.review_pos) for r in inter]
    assert len(keys) == len(set(keys))
    assert all(r.title is not None and r.labels is not None and r.developer is not None for r in inter)
    assert all(r.labels == sorted(set(r.labels)) for r in inter)
    assert tables.reviews_with_titles().count() == tables.labelled().count()


def test_results_do_not_depend_on_layout(spark, folder):
    from pyspark.sql import functions as F

    from ludica.plans import catalog, reviews
    from ludica.sources.feeds import Feeds
    feeds = Feeds(spark, folder)
    feed = feeds.review_feed()
    shuffled = feed.repartition(7).orderBy(F.rand(3))
    assert sorted(reviews.clean_reviews(feed).collect()) == sorted(reviews.clean_reviews(shuffled).collect())
    games = catalog.clean_games(feeds.catalog_feed(), feeds.store_pages())
    games_shuffled = catalog.clean_games(feeds.catalog_feed().repartition(5).orderBy(F.rand(5)),
                                         feeds.store_pages().repartition(3))
    assert sorted(games.collect()) == sorted(games_shuffled.collect())


def test_dedupe_is_idempotent(tables):
    from ludica.plans import reviews
    raw = reviews.review_rows(tables.review_records())
    once = reviews.dedupe_reviews(raw)
    assert sorted(once.collect()) == sorted(reviews.dedupe_reviews(once).collect())
    assert once.count() <= raw.count()
