"""Batch answers to logged lookup requests, one join per endpoint, with a ``found`` flag.

Requests are matched by key against the precomputed serving tables: genres by trimmed, lower-cased text,
years by their digits, users by exact id, items by id or title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludica.functions.text import match_key, strip_white_space

ENDPOINTS = ("PlayTimeGenre", "UserForGenre", "UsersRecommend", "UsersNotRecommend", "SentimentAnalysis",
             "UserRecommendation", "ItemRecommendation")
SENTIMENT_NAMES = ("Negative", "Neutral", "Positive")


def _requests(requests: DataFrame, endpoint: str) -> DataFrame:
    return requests.filter(F.col("endpoint") == endpoint).select("request_id", "endpoint", "arg")


def _genre_index(table: DataFrame) -> DataFrame:
    """Stored genre per matching key (smallest stored spelling when several share a key)."""
    return table.select("genre").distinct().groupBy(match_key(F.col("genre")).alias("_key")) \
        .agg(F.min("genre").alias("genre"))


def lookup_peak_year(requests: DataFrame, peak_year: DataFrame) -> DataFrame:
    """PlayTimeGenre: the genre's peak release year."""
    asks = _requests(requests, "PlayTimeGenre").withColumn("_key", match_key(F.col("arg")))
    genres = _genre_index(peak_year).join(peak_year, "genre")
    joined = asks.join(genres, "_key", "left")
    return joined.select("request_id", F.col("genre").isNotNull().alias("found"), "genre", "release_year")


def lookup_top_user(requests: DataFrame, top_user_years: DataFrame) -> DataFrame:
    """UserForGenre: the genre's top player and their playtime per release year, sorted by year."""
    asks = _requests(requests, "UserForGenre").withColumn("_key", match_key(F.col("arg")))
    per_genre = top_user_years.groupBy("genre").agg(
        F.min("user_id").alias("user_id"),
        F.sort_array(F.collect_list(F.struct("release_year", "playtime_forever"))).alias("hours"))
    genres = _genre_index(top_user_years).join(per_genre, "genre")
    joined = asks.join(genres, "_key", "left")
    return joined.select("request_id", F.col("genre").isNotNull().alias("found"), "genre", "user_id", "hours")


def request_year(arg):
    """The year asked for: the trimmed arg when it is 1 to 4 ASCII digits, else null."""
    trimmed = strip_white_space(arg)
    return F.when(trimmed.rlike("^[0-9]{1,4}$"), trimmed.cast("int"))


def lookup_year_ranking(requests: DataFrame, recommended: DataFrame, not_recommended: DataFrame) -> DataFrame:
    """UsersRecommend / UsersNotRecommend: the year's ranking rows, or one not-found row."""
    rankings = recommended.withColumn("endpoint", F.lit("UsersRecommend")).unionByName(
        not_recommended.withColumn("endpoint", F.lit("UsersNotRecommend")))
    asks = requests.filter(F.col("endpoint").isin("UsersRecommend", "UsersNotRecommend")) \
        .select("request_id", "endpoint", request_year(F.col("arg")).alias("year"))
    joined = asks.join(rankings, ["endpoint", "year"], "left")
    return joined.select("request_id", "endpoint", F.col("position").isNotNull().alias("found"), "position",
                         "item_id", "title")


def lookup_sentiment(requests: DataFrame, by_year: DataFrame) -> DataFrame:
    """SentimentAnalysis: label name to review count for the year, holding only labels with a row."""
    names = F.array(*[F.lit(n) for n in SENTIMENT_NAMES])
    per_year = by_year.groupBy("year").agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct(
        F.element_at(names, F.col("sentiment") + 1), F.col("count"))))).alias("counts"))
    asks = _requests(requests, "SentimentAnalysis").select("request_id", request_year(F.col("arg")).alias("year"))
    joined = asks.join(per_year, "year", "left")
    return joined.select("request_id", F.col("counts").isNotNull().alias("found"), "counts")


def requested_items(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """The item that each ItemRecommendation request names by id (when all digits and known) or title."""
    asks = _requests(requests, "ItemRecommendation").withColumn("_arg", strip_white_space(F.col("arg")))
    ids = docs.select(F.col("item_id").alias("_by_id"))
    titles = docs.groupBy(F.lower(strip_white_space(F.col("title"))).alias("_title_key")) \
        .agg(F.min("item_id").alias("_by_title"))
    digits = F.when(F.col("_arg").rlike("^[0-9]+\\z"), F.col("_arg").try_cast("bigint"))
    return asks.withColumn("_digits", digits) \
        .join(ids, F.col("_digits") == F.col("_by_id"), "left") \
        .join(titles, F.lower(F.col("_arg")) == F.col("_title_key"), "left") \
        .select("request_id", F.coalesce("_by_id", "_by_title").alias("item_id"))


def lookup_similar_items(requests: DataFrame, docs: DataFrame, neighbours: DataFrame) -> DataFrame:
    """ItemRecommendation: the neighbours of the item asked for."""
    names =docs.select(F.col("item_id").alias("neighbor_id"), strip_white_space(F.col("title")).alias("title"))
    found = neighbours.join(names, "neighbor_id", "left").select("item_id", "rank", "neighbor_id", "title")
    joined = requested_items(requests, docs).join(found, "item_id", "left")
    return joined.select("request_id", F.col("item_id").isNotNull().alias("found"), "rank", "neighbor_id",
                         "title")


def lookup_user_recommendations(requests: DataFrame, recommendations: DataFrame) -> DataFrame:
    """UserRecommendation: the recommendation rows of the user named exactly by the arg."""
    asks = _requests(requests, "UserRecommendation").select("request_id", F.col("arg").alias("user_id"))
    return asks.join(recommendations, "user_id").select("request_id", "rank", "item_id", "title", "known")


def requested_users(requests: DataFrame) -> DataFrame:
    return _requests(requests, "UserRecommendation").select(F.col("arg").alias("user_id"))


def answer_api_requests(requests: DataFrame, answers: dict[str, DataFrame]) -> DataFrame:
    """Every logged request with its endpoint, found flag and answer as JSON text (null when none).

    ``answers`` maps each endpoint to the rows of its lookup keyed by request_id; several rows of one
    request are gathered into one JSON array in rank or position order.
    """
    parts = []
    for endpoint, rows in answers.items():
        payload = [c for c in rows.columns if c not in ("request_id", "found", "endpoint")]
        order = [c for c in ("rank", "position") if c in payload]
        position = F.col(order[0]) if order else F.lit(0)
        body = F.to_json(F.struct(*[F.col(c) for c in order + [c for c in payload if c not in order]]))
        found = F.col("found") if "found" in rows.columns else F.lit(True)
        per_request = rows.withColumn("_found", found).groupBy("request_id").agg(
            F.max("_found").alias("found"),
            F.sort_array(F.collect_list(F.when(F.col("_found"), F.struct(position.alias("p"),
                                                                         body.alias("j"))))).alias("_rows"))
        text = F.concat(F.lit("["), F.array_join(F.transform("_rows", lambda r: r["j"]), ","), F.lit("]"))
        parts.append(per_request.select("request_id", "found", F.when(F.col("found"), text).alias("answer")))
    answered = parts[0]
    for part in parts[1:]:
        answered = answered.unionByName(part)
    return requests.select("request_id", "endpoint", "arg").join(answered, "request_id", "left").select(
        "request_id", "endpoint", "arg", F.coalesce(F.col("found"), F.lit(False)).alias("found"), "answer")
