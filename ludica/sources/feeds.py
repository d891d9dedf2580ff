"""Declared schemas of the raw store feeds and a reader that loads them from one folder.

Every feed is read with its schema declared up front, so a dirty file can never change a column's type
and the Parquet scan only decodes the columns a plan actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LIBRARY_EXPORT = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("items_count", T.LongType()),
    T.StructField("account_no", T.StringType()),
    T.StructField("user_url", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("playtime_forever", T.LongType()),
    T.StructField("playtime_2weeks", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
])

REVIEW_FEED = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

_STRINGS = T.ArrayType(T.StringType())

CATALOG_FEED = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("genres", _STRINGS),
    T.StructField("tags", _STRINGS),
    T.StructField("price", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("developer", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("reviews_url", T.StringType()),
    T.StructField("specs", _STRINGS),
    T.StructField("early_access", T.BooleanType()),
])

STORE_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

TRANSLATIONS = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("text_sha2", T.StringType()),
    T.StructField("text_en", T.StringType()),
])

LANGUAGE_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("neg", T.DoubleType()),
    T.StructField("neu", T.DoubleType()),
    T.StructField("pos", T.DoubleType()),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("arg", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

PAGE_FETCHES = T.StructType([T.StructField("fetch_id", T.LongType()), *STORE_PAGES])

PLAY_SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("minutes", T.LongType()),
])

SCHEMAS = {
    "library_export": LIBRARY_EXPORT,
    "review_feed": REVIEW_FEED,
    "catalog_feed": CATALOG_FEED,
    "store_pages": STORE_PAGES,
    "translations": TRANSLATIONS,
    "language_samples": LANGUAGE_SAMPLES,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "api_requests": API_REQUESTS,
    "embeddings": EMBEDDINGS,
    "library_updates": LIBRARY_EXPORT,
    "page_fetches": PAGE_FETCHES,
    "play_sessions": PLAY_SESSIONS,
}


def read_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one feed stored as Parquet at ``path`` with the declared schema of feed ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Feeds:
    """The raw feeds of one store, stored as ``{folder}/{name}.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.path(name), name)

    def library_export(self) -> DataFrame:
        return self.read("library_export")

    def review_feed(self) -> DataFrame:
        return self.read("review_feed")

    def catalog_feed(self) -> DataFrame:
        return self.read("catalog_feed")

    def store_pages(self) -> DataFrame:
        return self.read("store_pages")

    def translations(self) -> DataFrame:
        return self.read("translations")

    def language_samples(self) -> DataFrame:
        return self.read("language_samples")

    def sentiment_lexicon(self) -> DataFrame:
        return self.read("sentiment_lexicon")

    def api_requests(self) -> DataFrame:
        return self.read("api_requests")

    def embeddings(self) -> DataFrame:
        return self.read("embeddings")

    def library_updates(self) -> DataFrame:
        return self.read("library_updates")

    def page_fetches(self) -> DataFrame:
        return self.read("page_fetches")

    def play_sessions(self) -> DataFrame:
        return self.read("play_sessions")


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType, min_partitions: int | None = None):
    """Read JSON Lines (plain or gzip) with a declared schema.

    Gzip files cannot be split, so a large compressed file arrives as one partition; ``min_partitions``
    spreads the rows afterwards so later stages use the whole cluster.
    """
    df = spark.read.schema(schema).json(path)
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df
