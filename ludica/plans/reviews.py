"""Review feed cleaning: parse literal lines, set bad lines aside, flatten, dedupe and clean text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.functions.dates import parse_posted
from ludica.functions.text import clean_review_text, is_blank
from ludica.operators.indexing import dense_index
from ludica.sources.literal import parse_review_feed

REVIEW_COLUMNS = ["line_no", "review_pos", "user_id", "item_id", "posted", "recommend", "review", "is_blank"]


def digits_to_long(text):
    """A decimal digit string as a 64-bit integer; anything else (or an overflow) is null."""
    return F.when(text.rlike("^[0-9]+\\z"), text.try_cast("bigint"))


def parse_review_lines(parsed: DataFrame) -> DataFrame:
    """Accepted lines as typed nested user records, keyed by ``line_no``."""
    return parsed.filter("accepted").select("line_no", "user_id", "user_url", "reviews")


def rejected_review_lines(parsed: DataFrame) -> DataFrame:
    """Lines that are not a user record, with their text, for inspection and replay."""
    return parsed.filter(~F.col("accepted")).select("line_no", "line")


def review_rows(records: DataFrame) -> DataFrame:
    """One row per review element with its list position and raw text (``raw_review``); no dedupe.

    Empty review lists give no row.
    """
    flat = records.select("line_no", "user_id", F.posexplode("reviews").alias("review_pos", "r"))
    return flat.select(
        "line_no",
        F.col("review_pos").cast("int").alias("review_pos"),
        "user_id",
        F.col("r.item_id").alias("raw_item_id"),
        F.col("r.posted").alias("raw_posted"),
        F.col("r.recommend").alias("recommend"),
        F.col("r.review").alias("raw_review"),
    )


def dedupe_reviews(rows: DataFrame) -> DataFrame:
    """Keep one row per (user_id, raw item id, raw text): the lowest (line_no, review_pos).

    A hash aggregate with map-side partial aggregation: copies are collapsed before the shuffle, and no
    key holds more than one row per task, so a user or item with many reviews cannot pin one task.
    """
    keys = ["user_id", "raw_item_id", "raw_review"]
    first = F.min(F.struct("line_no", "review_pos", "raw_posted", "recommend")).alias("first")
    return rows.groupBy(*keys).agg(first).select(
        F.col("first.line_no").alias("line_no"),
        F.col("first.review_pos").alias("review_pos"),
        "user_id", "raw_item_id", F.col("first.raw_posted").alias("raw_posted"),
        F.col("first.recommend").alias("recommend"), "raw_review")


def type_reviews(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed review rows and the columns ``keep``; ``raw_review`` is kept for hashing against supplied translations."""
    cleaned = clean_review_text(F.col("raw_review"))
    return rows.select(
        "line_no", "review_pos", "user_id",
        digits_to_long(F.col("raw_item_id")).alias("item_id"),
        parse_posted(F.col("raw_posted")).alias("posted"),
        "recommend",
        cleaned.alias("review"),
        is_blank(cleaned).alias("is_blank"),
        "raw_review",
        *keep,
    )


def clean_review_rows(feed: DataFrame) -> DataFrame:
    """The cleaned reviews with the raw text still attached."""
    records = parse_review_lines(parse_review_feed(feed))
    return type_reviews(dedupe_reviews(review_rows(records)))


def clean_reviews(feed: DataFrame) -> DataFrame:
    """One typed, deduplicated row per review, keyed by (line_no, review_pos)."""
    return clean_review_rows(feed).select(*REVIEW_COLUMNS)


_NUMBER = "([0-9]+(?:,[0-9]+)*)"
HELPFUL = f"^{_NUMBER} of {_NUMBER} people"


def review_votes(records: DataFrame) -> DataFrame:
    """line_no, review_pos, helpful and total of every review record, from 'X of Y people (Z%) found this review helpful'.

    Both numbers are null for other texts; '1,234' is 1234.
    """
    def number(group: int):
        return F.replace(F.regexp_extract(F.col("r.helpful"), HELPFUL, group), F.lit(",")).try_cast("bigint")

    return records.select("line_no", F.posexplode("reviews").alias("review_pos", "r")).select(
        "line_no", F.col("review_pos").cast("int").alias("review_pos"), number(1).alias("helpful"), number(2).alias("total"))


def review_helpfulness(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Helpful votes per reviewed item.

    Only kept reviews count (``reviews`` is the cleaned, deduplicated table keyed by line_no and
    review_pos); reviews without votes count in ``reviews`` but not in ``rated_reviews``.
    Output: item_id, reviews, rated_reviews, helpful_votes, total_votes, helpful_share.
    """
    kept = reviews.filter(F.col("item_id").isNotNull()).select("line_no", "review_pos", "item_id")
    joined = kept.join(review_votes(records), ["line_no", "review_pos"], "left")
    return joined.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("total").alias("rated_reviews"),
        F.coalesce(F.sum("helpful"), F.lit(0)).alias("helpful_votes"),
        F.coalesce(F.sum("total"), F.lit(0)).alias("total_votes")).withColumn(
        "helpful_share", F.when(F.col("total_votes") > 0, F.col("helpful_votes") / F.col("total_votes")))


def review_helpfulness_by_year(records: DataFrame, reviews: DataFrame, work_dir: str) -> DataFrame:
    """All rated reviews of each posted year, the one with the largest helpful share first.

    Rated are kept reviews with a date and at least one vote. Shares are compared as exact fractions; more votes
    go first among equal ones, then the place in the feed. Years are ranked in ranges, so no task holds a whole year.
    Output: year, rank, line_no, review_pos, user_id, item_id, helpful, votes, share.
    """
    votes = review_votes(records).where("total > 0 and helpful <= total").withColumnRenamed("total", "votes")
    rated = reviews.where("posted is not null").select(
        F.year("posted").alias("year"), "line_no", "review_pos", "user_id", "item_id").join(votes, ["line_no", "review_pos"])
    # The first 36 decimal places, in two whole numbers, tell any two different shares of up to 10^18 votes apart.
    places = "cast(1000000000000000000 as decimal(19, 0))"
    ordered = (rated.withColumn("scaled", F.expr(f"cast(helpful as decimal(19, 0)) * {places}"))
               .withColumn("high", F.expr("-(scaled div cast(votes as decimal(19, 0)))"))
               .withColumn("rest", F.expr("cast(scaled % cast(votes as decimal(19, 0)) as decimal(19, 0))"))
               .withColumn("low", F.expr(f"-((rest * {places}) div cast(votes as decimal(19, 0)))"))
               .withColumn("fewer", -F.col("votes")).drop("scaled", "rest"))
    ranked = dense_index(ordered, "year", ["high", "low", "fewer", "line_no", "review_pos"], f"{work_dir}/by_share")
    return ranked.select("year", F.col("idx").alias("rank"), "line_no", "review_pos", "user_id", "item_id", "helpful",
                         "votes", (F.col("helpful") / F.col("votes")).alias("share"))
