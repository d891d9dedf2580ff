"""Store pages fetched again and again: their price history, and a games table that follows corrected pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludica.plans import catalog
from ludica.streaming.keyed_table import KeyedTable

# When and from where a page came; the larger one is the newer fetch.
FETCH = ["fetched_at", "refetched", "fetch_id"]


def all_fetches(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """url, html and order of the first fetches (``pages``) and the later ones."""
    first = pages.select("url", "html", "fetched_at", F.lit(False).alias("refetched"), F.lit(None).cast("long").alias("fetch_id"))
    return first.unionByName(fetches.select("url", "html", "fetched_at", F.lit(True).alias("refetched"), "fetch_id"))


def page_price_history(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """One row per page and period of one price: url, valid_from, valid_to, price, fetches.

    Fetches without a price are ignored. Of fetches of a page at the same time the later kind counts, then the
    larger fetch_id. ``valid_to`` is the start of the next period, null for the last one.
    """
    found = catalog.extract_page_attributes(all_fetches(pages, fetches), keep=FETCH).where("price is not null")
    counted = found.groupBy("url", "fetched_at").agg(F.max_by("price", F.struct("refetched", F.coalesce(
        "fetch_id", F.lit(0)))).alias("price"))
    in_time = Window.partitionBy("url").orderBy("fetched_at")
    changed = F.coalesce((F.lag("price").over(in_time) != F.col("price")).cast("int"), F.lit(1))
    periods = counted.withColumn("changed", changed).withColumn("period", F.sum("changed").over(in_time)).groupBy(
        "url", "period").agg(F.min("fetched_at").alias("valid_from"), F.first("price").alias("price"),
                             F.count(F.lit(1)).alias("fetches"))
    return periods.select("url", "valid_from", F.lead("valid_from").over(
        Window.partitionBy("url").orderBy("valid_from")).alias("valid_to"), "price", "fetches")


CATALOG_ROW = T.StructType([T.StructField("line_no", T.LongType()), *[
    T.StructField(c, T.ArrayType(T.StringType()) if c in ("genres", "tags") else T.StringType())
    for c in catalog.GAME_COLUMNS if c != "id"]])
PAGE_TYPES = {f.name: f.dataType for f in catalog.PAGE_ATTRIBUTES}
GAMES = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("known", CATALOG_ROW),
    *[T.StructField(c, T.StructType([
        T.StructField("fetched_at", T.TimestampType()), T.StructField("refetched", T.BooleanType()),
        T.StructField("fetch_id", T.LongType()), T.StructField("value", PAGE_TYPES[c])]))
      for c in catalog.BACKFILL_FIELDS]])


class RefreshedGames:
    """A games table whose gaps in the catalog hold what the newest store page says, field by field.

    Each row keeps the catalog's own values and, for every field, the newest page value with its fetch. Batches of
    fetches may come in any order and more than once.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.table = KeyedTable(spark, path, GAMES, ["id"], {c: F.max for c in GAMES.names if c != "id"}, buckets)

    def build(self, feed: DataFrame) -> None:
        """Start the table with the cleaned catalog records, before any page."""
        rows = catalog.catalog_rows(feed)
        none = [F.lit(None).cast(GAMES[c].dataType).alias(c) for c in catalog.BACKFILL_FIELDS]
        self.table.merge(rows.select("id", F.struct(*CATALOG_ROW.names).alias("known"), *none), 0)

    def merge(self, fetches: DataFrame, batch_id: int) -> None:
        """Merge a batch of fetches (see ``all_fetches``); ``batch_id`` counts from 1. Only pages of rows with gaps are parsed."""
        gaps = self.table.read().select("id", "known.*").where(F.size(catalog.missing_fields()) > 0).select("id", "url")
        pages = catalog.extract_page_attributes(fetches.join(gaps.select("url").distinct(), "url", "left_semi"), keep=FETCH)
        values = [F.when(F.col(c).isNotNull(), F.struct(*FETCH, F.col(c).alias("value"))).alias(c)
                  for c in catalog.BACKFILL_FIELDS]
        known = F.lit(None).cast(CATALOG_ROW).alias("known")
        self.table.merge(pages.join(gaps, "url").select("id", known, *values), batch_id)

    def read(self) -> DataFrame:
        """The games with the columns and types of ``clean_games``."""
        pages = [F.col(f"{c}.value").alias(f"page_{c}") for c in catalog.BACKFILL_FIELDS]
        return catalog.finish_games(catalog.fill_gaps(self.table.read().select("id", "known.*", *pages)))
