"""Catalog cleaning: repair ids and titles, dedupe, backfill gaps from stored store pages, type fields.

Order matters and follows the feed's history: ids are repaired before the dedupe, and gaps are filled from
pages before missing prices default to 0. Only rows with gaps look at pages, and each needed page is parsed
once, so the Python page parser runs on the work list rather than on the whole page store.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludica.functions.dates import parse_release_date
from ludica.functions.labels import unescape_list
from ludica.functions.pages import page_fields
from ludica.functions.prices import clean_price
from ludica.operators.joins import spread_for_python
from ludica.plans.reviews import digits_to_long

FEED_FIELDS = ["id", "title", "url", "genres", "tags", "price", "release_date", "developer", "publisher",
               "app_name", "reviews_url", "specs", "early_access"]
BACKFILL_FIELDS = ["title", "genres", "tags", "price", "release_date", "developer"]
GAME_COLUMNS = ["id", "title", "url", "genres", "tags", "price", "release_date", "developer"]
BLANK_VALUES = ("", " ", "  ")

PAGE_ATTRIBUTES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("developer", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("price", T.DoubleType()),
])


def _extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [page_fields(html) for html in batch["html"]]
        out = pd.DataFrame(rows, columns=["title", "release_date", "developer", "tags", "genres", "price"])
        yield pd.concat([out, batch.drop(columns="html")], axis=1)


def extract_page_attributes(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Title, release date, developer, tags, genres and price of every stored page, with its url and ``keep``."""
    kept = pages.select("url", "html", *keep)
    schema = T.StructType([*PAGE_ATTRIBUTES, *[kept.schema[c] for c in keep]])
    return spread_for_python(kept).mapInPandas(_extract_batches, schema)


def drop_sparse_rows(feed: DataFrame, fields: list[str] = FEED_FIELDS, min_non_null: int = 5) -> DataFrame:
    """Keep rows with at least ``min_non_null`` non-null fields among ``fields``."""
    filled = sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in fields)
    return feed.filter(filled >= min_non_null)


def repair_ids(feed: DataFrame) -> DataFrame:
    """Typed id: the given id when all digits, else the url's first digit run; rows without one drop."""
    url_id = digits_to_long(F.regexp_extract(F.col("url"), "([0-9]+)", 1))
    return feed.withColumn("id", F.coalesce(digits_to_long(F.col("id")), url_id)) \
        .filter(F.col("id").isNotNull())


def first_row_per_id(feed: DataFrame) -> DataFrame:
    """The record with the lowest line_no per id (a partial aggregate: copies collapse before the shuffle)."""
    rest = [c for c in ["line_no", *GAME_COLUMNS] if c != "id"]
    first = F.min_by(F.struct(*rest), F.col("line_no")).alias("first")
    return feed.groupBy("id").agg(first).select("id", *[F.col(f"first.{c}").alias(c) for c in rest])


def title_from_url(url: Column) -> Column:
    """Second-last '/' segment of the url, '_' as space, double spaces halved once left to right."""
    segment = F.try_element_at(F.split(url, "/"), F.lit(-2))
    return F.replace(F.replace(segment, F.lit("_"), F.lit(" ")), F.lit("  "), F.lit(" "))


def blank_to_null(value: Column) -> Column:
    return F.when(~value.isin(*BLANK_VALUES), value)


def catalog_rows(feed: DataFrame) -> DataFrame:
    """Catalog records just before backfill: one per id, titles repaired, blank texts null."""
    rows = first_row_per_id(repair_ids(drop_sparse_rows(feed)))
    rows = rows.withColumn("title", F.coalesce(F.col("title"), title_from_url(F.col("url"))))
    return rows.select("id", "line_no", *[blank_to_null(F.col(c)).alias(c) if c in
                                           ("title", "url", "price", "release_date", "developer")
                                           else F.col(c) for c in GAME_COLUMNS if c != "id"])


def _soon(release_date: Column) -> Column:
    return F.coalesce(release_date.startswith("Soon"), F.lit(False))


def missing_fields() -> Column:
    """Names of the fields a page should fill, in field order; a 'Soon...' date counts as missing."""
    flags = [F.when(F.col(c).isNull() | (_soon(F.col(c)) if c == "release_date" else F.lit(False)), F.lit(c))
             for c in BACKFILL_FIELDS]
    return F.filter(F.array(*flags), lambda name: name.isNotNull())


def incomplete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a null in any of ``cols``, with the names of those columns in ``missing``."""
    names = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda n: n.isNotNull())
    return df.withColumn("missing", names).filter(F.size("missing") > 0)


def incomplete_catalog_rows(feed: DataFrame) -> DataFrame:
    """The page-fetch work list: ids whose record still has gaps, with the fields missing."""
    rows = catalog_rows(feed).withColumn("missing", missing_fields())
    return rows.filter(F.size("missing") > 0).select("id", "url", "missing")


def backfill(rows: DataFrame, attributes: DataFrame) -> DataFrame:
    """Fill each missing field from the page attributes of the row's url; known values never change.

    ``attributes`` is keyed by url.
    """
    page = attributes.select("url", *[F.col(c).alias(f"page_{c}") for c in BACKFILL_FIELDS])
    return fill_gaps(rows.join(page, "url", "left"))


def fill_gaps(rows: DataFrame) -> DataFrame:
    """Fill missing fields from the ``page_`` columns beside them.

    Prices stay two columns here: the catalog text and the page amount.
    """
    joined = rows.withColumn("_needs", F.size(missing_fields()) > 0)

    def pick(c: str) -> Column:
        known = F.col(c)
        if c == "release_date":
            known = F.when(~_soon(known), known)
        return F.when(F.col("_needs"), F.coalesce(known, F.col(f"page_{c}"))).otherwise(F.col(c))

    return joined.select(
        "id", "line_no", pick("title").alias("title"), "url", pick("genres").alias("genres"),
        pick("tags").alias("tags"),
        F.col("price").alias("price_text"),
        F.when(F.col("_needs") & F.col("price").isNull(), F.col("page_price")).alias("page_price"),
        pick("release_date").alias("release_date"), pick("developer").alias("developer"))


def finish_games(filled: DataFrame) -> DataFrame:
    """Typed games: prices default to 0 after backfill, list entities decoded, dates parsed."""
    price = F.when(F.col("price_text").isNotNull(), clean_price(F.col("price_text"))) \
        .otherwise(F.coalesce(F.col("page_price"), F.lit(0.0)))
    return filled.select(
        "id", "title", "url",
        unescape_list(F.col("genres")).alias("genres"),
        unescape_list(F.col("tags")).alias("tags"),
        price.alias("price"),
        parse_release_date(F.col("release_date")).alias("release_date"),
        "developer")


def pages_for(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Attributes of the stored pages that rows with gaps point at (each page parsed once)."""
    wanted = rows.filter(F.size(missing_fields()) > 0).select("url").distinct()
    return extract_page_attributes(pages.join(wanted, "url", "left_semi"))


def clean_games(feed: DataFrame, pages: DataFrame) -> DataFrame:
    """One typed row per item id, gaps filled from stored pages."""
    rows = catalog_rows(feed)
    return finish_games(backfill(rows, pages_for(rows, pages)))
