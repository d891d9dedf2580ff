"""A games table that remembers which gaps are still waiting for a store page, and merges new pages in.

Each row carries ``pending``: the fields that had gaps and found no stored page when the row was built. A merge
parses only the new pages of pending rows, fills only pending fields (a known value never changes, and a price
that defaulted to 0 is replaced by the page's), and adds the filled rows to the table, where they take the place
of their pending versions. Nothing is rewritten: a merge that stops half-way has filled some of the rows, and the
next one fills the others. Merging the same pages twice changes nothing, because filled rows are not pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.functions.dates import parse_release_date
from ludica.functions.labels import unescape_list
from ludica.plans import catalog
from ludica.sources.storage import materialize, write_table

STORED_COLUMNS = [*catalog.GAME_COLUMNS, "pending"]


def build_games_table(feed: DataFrame, pages: DataFrame, path: str) -> None:
    """Clean the catalog with the pages stored so far and write it, noting the gaps still pending."""
    rows = catalog.catalog_rows(feed)
    attributes = catalog.pages_for(rows, pages)
    has_page = attributes.select("url", F.lit(True).alias("_has_page"))
    filled = catalog.backfill(rows.join(has_page, "url", "left"), attributes)
    pending = rows.select("id", catalog.missing_fields().alias("_missing")).join(
        rows.join(has_page, "url", "left").select("id", "_has_page"), "id")
    games = catalog.finish_games(filled).join(pending, "id").withColumn(
        "pending", F.when(F.col("_has_page").isNull(), F.col("_missing"))
        .otherwise(F.array().cast("array<string>")))
    write_table(games.select(*STORED_COLUMNS), path)


def _versions(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Complete rows of the table, and pending ones that no complete row has replaced."""
    table = spark.read.parquet(path)
    complete = table.where(F.size("pending") == 0)
    return complete, table.where(F.size("pending") > 0).join(complete.select("id"), "id", "left_anti")


def read_games_table(spark: SparkSession, path: str) -> DataFrame:
    complete, waiting = _versions(spark, path)
    return complete.unionByName(waiting).select(*catalog.GAME_COLUMNS)


def merge_page_backfill(spark: SparkSession, path: str, pages: DataFrame, staging_path: str) -> int:
    """Fill pending fields of the table at ``path`` from ``pages``; returns the number of rows changed."""
    _, waiting = _versions(spark, path)
    new_pages = pages.join(waiting.select("url").distinct(), "url", "left_semi")
    found = catalog.extract_page_attributes(new_pages)
    page = found.select("url", *[F.col(c).alias(f"page_{c}") for c in catalog.BACKFILL_FIELDS])
    joined = waiting.join(page, "url")

    def fill(c: str, value):
        return F.when(F.array_contains("pending", c), value).otherwise(F.col(c)).alias(c)

    updated = materialize(joined.select(
        "id", fill("title", F.col("page_title")), "url",
        fill("genres", unescape_list(F.col("page_genres"))), fill("tags", unescape_list(F.col("page_tags"))),
        fill("price", F.coalesce(F.col("page_price"), F.lit(0.0))),
        fill("release_date", parse_release_date(F.col("page_release_date"))),
        fill("developer", F.col("page_developer")),
        F.array().cast("array<string>").alias("pending")).select(*STORED_COLUMNS), staging_path)
    write_table(updated, path, mode="append")
    return updated.count()
