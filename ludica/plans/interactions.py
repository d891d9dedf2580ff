"""Reviews enriched with item attributes, filling items missing from the catalog from stored pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.functions.labels import merge_labels
from ludica.plans.catalog import extract_page_attributes

# Address of an item's store page when the catalog has no record of it.
STORE_APP_URL = "https://store.gamehub.example/app/"

INTERACTION_COLUMNS = ["line_no", "review_pos", "user_id", "title", "item_id", "price", "developer", "labels",
                       "sentiment"]
ATTRIBUTES = ["title", "genres", "tags", "price", "developer"]


def missing_catalog_items(reviews: DataFrame, games: DataFrame, url_prefix: str = STORE_APP_URL) -> DataFrame:
    """Distinct reviewed item ids absent from the catalog, with the page URL to fetch for each."""
    reviewed = reviews.filter(F.col("item_id").isNotNull()).select("item_id").distinct()
    absent = reviewed.join(games.select(F.col("id").alias("item_id")), "item_id", "left_anti")
    return absent.select("item_id", F.concat(F.lit(url_prefix), F.col("item_id").cast("string")).alias("url"))


def item_attributes(reviews: DataFrame, games: DataFrame, pages: DataFrame,
                    url_prefix: str = STORE_APP_URL) -> DataFrame:
    """(item_id, title, genres, tags, price, developer) for catalog items and reviewed items off-catalog.

    Only the pages of reviewed items missing from the catalog are parsed.
    """
    missing = missing_catalog_items(reviews, games, url_prefix)
    wanted_pages = pages.join(missing.select("url"), "url", "left_semi")
    from_pages = missing.join(extract_page_attributes(wanted_pages), "url", "left") \
        .select("item_id", *ATTRIBUTES)
    from_catalog = games.select(F.col("id").alias("item_id"), *ATTRIBUTES)
    return from_catalog.unionByName(from_pages)


def build_interactions(labelled: DataFrame, games: DataFrame, pages: DataFrame,
                       url_prefix: str = STORE_APP_URL) -> DataFrame:
    """Labelled reviews with title, labels, price and developer; rows without them are dropped.

    A few items draw a large share of all reviews. Spark broadcasts the per-item attributes while they are
    small, and else splits the partitions of hot items.
    """
    attributes = item_attributes(labelled, games, pages, url_prefix)
    joined = labelled.join(attributes, "item_id", "left")
    labels = merge_labels(F.col("genres"), F.col("tags"))
    return joined.filter(F.col("title").isNotNull()).select(
        "line_no", "review_pos", "user_id", "title", "item_id",
        F.coalesce(F.col("price"), F.lit(0.0)).alias("price"), "developer", labels.alias("labels"),
        "sentiment").filter(F.col("labels").isNotNull() & F.col("developer").isNotNull())


def reviews_with_titles(labelled: DataFrame, interactions: DataFrame) -> DataFrame:
    """Every labelled review with the smallest interaction title of its (user_id, item_id), if any."""
    titles = interactions.groupBy("user_id", "item_id").agg(F.min("title").alias("title"))
    return labelled.join(titles, ["user_id", "item_id"], "left").select(
        "line_no", "review_pos", "user_id", "posted", "item_id", "title", "recommend", "sentiment")
