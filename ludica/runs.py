"""Runnable jobs: each takes a session and the folder holding the raw feeds, and returns its result table.

Jobs whose output is a serving table write it under a fresh work folder (inside ``spark.checkpoint.dir``)
and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.operators import retrieval, stats
from ludica.plans import catalog, collaborative, interactions, lookups, nightly, page_history, play, profiling
from ludica.plans import reports, reviews, sentiment, similarity, together, trained_sentiment
from ludica.plans.store import StoreTables
from ludica.sources import csv, truncated
from ludica.sources.storage import materialize, new_work_dir


def _tables(spark: SparkSession, folder: str, job: str) -> StoreTables:
    return StoreTables(spark, folder, job=job)


def _written(t: StoreTables, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Write a serving table and return it read back, with the columns in their original order and types."""
    written = materialize(df, f"{t.work_dir}/out_{name}", partition_by)
    return written.select(*[F.col(f.name).cast(f.dataType) for f in df.schema.fields])


# Cleaning ---------------------------------------------------------------------------------------------------
def parse_review_lines(spark, folder):
    return _tables(spark, folder, "parse_review_lines").review_records()


def rejected_review_lines(spark, folder):
    t = _tables(spark, folder, "rejected_review_lines")
    return _written(t, "quarantine", t.rejected_review_lines())


def salvage_truncated_reviews(spark, folder):
    return truncated.salvage_reviews(_tables(spark, folder, "salvage_truncated_reviews").rejected_review_lines())


def clean_reviews(spark, folder):
    t = _tables(spark, folder, "clean_reviews")
    t.share_parsed_lines()
    _written(t, "quarantine", t.rejected_review_lines())
    return _written(t, "reviews", t.cleaned_reviews().select(*reviews.REVIEW_COLUMNS))


def clean_user_items(spark, folder):
    t = _tables(spark, folder, "clean_user_items")
    return _written(t, "user_items", t.user_items())


def clean_games(spark, folder):
    return _tables(spark, folder, "clean_games").games()


def extract_page_attributes(spark, folder):
    return catalog.extract_page_attributes(_tables(spark, folder, "extract_page_attributes").feeds.store_pages())


def page_price_history(spark, folder):
    feeds = _tables(spark, folder, "page_price_history").feeds
    return page_history.page_price_history(feeds.store_pages(), feeds.page_fetches())


def incomplete_catalog_rows(spark, folder):
    return catalog.incomplete_catalog_rows(_tables(spark, folder, "incomplete_catalog_rows").feeds.catalog_feed())


def missing_catalog_items(spark, folder):
    t = _tables(spark, folder, "missing_catalog_items")
    return interactions.missing_catalog_items(t.reviews(), t.games())


# Reports ----------------------------------------------------------------------------------------------------
def genre_playtime_facts(spark, folder):
    return _tables(spark, folder, "genre_playtime_facts").facts()


def playtime_by_genre_year(spark, folder):
    return _tables(spark, folder, "playtime_by_genre_year").playtime_by_genre_year()


def playtime_by_user_genre(spark, folder):
    t = _tables(spark, folder, "playtime_by_user_genre")
    return reports.playtime_by_user_genre(t.user_items(), t.games())


def peak_year_by_genre(spark, folder):
    t = _tables(spark, folder, "peak_year_by_genre")
    return _written(t, "peak_year", t.peak_year())


def top_user_by_genre(spark, folder):
    t = _tables(spark, folder, "top_user_by_genre")
    return _written(t, "top_user_years", t.top_user_years())


def review_counts(spark, folder):
    return reports.review_counts(_tables(spark, folder, "review_counts").reviews())


def top_recommended_by_year(spark, folder):
    t = _tables(spark, folder, "top_recommended_by_year")
    return _written(t, "top_recommended", t.top_recommended(), ["year"])


def top_not_recommended_by_year(spark, folder):
    t = _tables(spark, folder, "top_not_recommended_by_year")
    return _written(t, "top_not_recommended", t.top_not_recommended(), ["year"])


def sentiment_by_year(spark, folder):
    t = _tables(spark, folder, "sentiment_by_year")
    return _written(t, "sentiment_by_year", t.sentiment_by_year())


# Sentiment --------------------------------------------------------------------------------------------------
def label_reviews(spark, folder):
    return _tables(spark, folder, "label_reviews").labelled()


def detect_review_language(spark, folder):
    t = _tables(spark, folder, "detect_review_language")
    model = sentiment.fit_language_profiles(t.feeds.language_samples())
    return sentiment.detect_review_language(t.review_rows(), model)


def apply_translations(spark, folder):
    t = _tables(spark, folder, "apply_translations")
    return sentiment.apply_translations(t.review_rows(), t.feeds.translations())


def chunk_review_tokens(spark, folder):
    chunks = _tables(spark, folder, "chunk_review_tokens").chunks()
    return chunks.select("line_no", "review_pos", "chunk_no", "n_tokens",
                         F.array_join("tokens", " ").alias("chunk"))


def score_review_chunks(spark, folder):
    t = _tables(spark, folder, "score_review_chunks")
    return sentiment.score_review_chunks(t.chunks(), t.feeds.sentiment_lexicon())


def train_sentiment_scorer(spark, folder):
    """Learn a scorer from four fifths of the feed lines, save it, and score every review with the saved one."""
    t = _tables(spark, folder, "train_sentiment_scorer")
    held_out = F.col("line_no") % 5 == 0
    texts = materialize(t.translated().select(
        "line_no", "review_pos", held_out.alias("held_out"), "recommend",
        F.when(~F.col("is_blank"), F.col("text")).alias("text")), f"{t.work_dir}/texts")
    scorer = trained_sentiment.fit_sentiment_scorer(texts.where("not held_out"))
    if scorer is not None:
        trained_sentiment.save_scorer(scorer, f"{t.work_dir}/sentiment_scorer")
        scorer = trained_sentiment.load_scorer(f"{t.work_dir}/sentiment_scorer")
    return trained_sentiment.score_texts(texts, scorer).select(
        "line_no", "review_pos", "held_out", "score", trained_sentiment.sentiment_of(F.col("score")).alias("sentiment"))


def recommend_counts(spark, folder):
    return profiling.value_counts(_tables(spark, folder, "recommend_counts").labelled(), "recommend")


def sentiment_counts(spark, folder):
    return profiling.value_counts(_tables(spark, folder, "sentiment_counts").labelled(), "sentiment")


def recommend_sentiment_crosstab(spark, folder):
    return profiling.recommend_sentiment_crosstab(
        _tables(spark, folder, "recommend_sentiment_crosstab").labelled())


def top_review_words(spark, folder):
    return profiling.top_review_words(_tables(spark, folder, "top_review_words").reviews())


def top_review_word_pairs(spark, folder):
    return profiling.top_review_word_pairs(_tables(spark, folder, "top_review_word_pairs").reviews())


# Catalog profiling ------------------------------------------------------------------------------------------
def profile_game_columns(spark, folder):
    return stats.profile_columns(_tables(spark, folder, "profile_game_columns").games())


def describe_prices(spark, folder):
    games = _tables(spark, folder, "describe_prices").games()
    return games.agg(*stats.describe(F.col("price")))


def price_skewness(spark, folder):
    games = _tables(spark, folder, "price_skewness").games()
    return games.agg(F.count("price").alias("n"), stats.sample_skewness(F.col("price")).alias("skewness"))


def median_price_by_genre(spark, folder):
    return profiling.median_price_by_genre(_tables(spark, folder, "median_price_by_genre").games())


def median_price_by_label(spark, folder):
    return profiling.median_price_by_label(_tables(spark, folder, "median_price_by_label").games())


def label_shares(spark, folder):
    return profiling.label_shares(_tables(spark, folder, "label_shares").games())


def prune_rare_labels(spark, folder):
    return profiling.prune_rare_labels(_tables(spark, folder, "prune_rare_labels").games())


def top_labels_by_priced_items(spark, folder):
    return profiling.top_labels_by_priced_items(_tables(spark, folder, "top_labels_by_priced_items").games())


def top_developers(spark, folder):
    return profiling.top_developers(_tables(spark, folder, "top_developers").games())


def approx_playtime_quantiles(spark, folder):
    return profiling.approx_quantiles(_tables(spark, folder, "approx_playtime_quantiles").user_items(),
                                      "playtime_forever")


# Library profiling ------------------------------------------------------------------------------------------
def top_items_by_playtime(spark, folder):
    return profiling.top_items_by_playtime(_tables(spark, folder, "top_items_by_playtime").user_items())


def top_collectors(spark, folder):
    return profiling.top_collectors(_tables(spark, folder, "top_collectors").user_items())


def top_engaged_users(spark, folder):
    return profiling.top_engaged_users(_tables(spark, folder, "top_engaged_users").user_items())


# Interactions -----------------------------------------------------------------------------------------------
def build_interactions(spark, folder):
    return _tables(spark, folder, "build_interactions").interactions()


def reviews_with_titles(spark, folder):
    return _tables(spark, folder, "reviews_with_titles").reviews_with_titles()


def profile_review_columns(spark, folder):
    return stats.profile_columns(_tables(spark, folder, "profile_review_columns").reviews_with_titles())


def top_title_votes(spark, folder):
    return profiling.top_title_votes(_tables(spark, folder, "top_title_votes").reviews_with_titles())


def top_positive_titles(spark, folder):
    return profiling.top_titles_by_sentiment(
        _tables(spark, folder, "top_positive_titles").reviews_with_titles(), 2)


def top_negative_titles(spark, folder):
    return profiling.top_titles_by_sentiment(
        _tables(spark, folder, "top_negative_titles").reviews_with_titles(), 0)


# Content-based similarity -----------------------------------------------------------------------------------
def item_documents(spark, folder):
    return _tables(spark, folder, "item_documents").item_docs()


def tfidf_weights(spark, folder):
    return _tables(spark, folder, "tfidf_weights").tfidf()


def item_cosine_pairs(spark, folder):
    return similarity.item_cosine_pairs(_tables(spark, folder, "item_cosine_pairs").tfidf())


def build_item_similarity(spark, folder):
    return _tables(spark, folder, "build_item_similarity").item_neighbors()


def approx_similar_items(spark, folder):
    t = _tables(spark, folder, "approx_similar_items")
    return similarity.approx_similar_items(t.tfidf(), n_docs=t.item_docs().count())


# Collaborative ----------------------------------------------------------------------------------------------
def positive_interactions(spark, folder):
    return _tables(spark, folder, "positive_interactions").pairs()


def build_vocabularies(spark, folder):
    return _tables(spark, folder, "build_vocabularies").vocab().select("kind", "value", "idx")


def training_sample(spark, folder):
    return collaborative.training_sample(_tables(spark, folder, "training_sample").pairs())


def popular_items(spark, folder):
    return collaborative.popular_items(_tables(spark, folder, "popular_items").pairs())


def train_user_factors(spark, folder):
    return _tables(spark, folder, "train_user_factors").factors().select("kind", "id", "factors")


def recommend_for_users(spark, folder):
    return _tables(spark, folder, "recommend_for_users").recommendations()


def top_k_accuracy(spark, folder):
    t = _tables(spark, folder, "top_k_accuracy")
    return collaborative.top_k_accuracy(t.pairs(), t.work_dir)


def dot_product_top_k(spark, folder):
    vectors = retrieval.usable_vectors(_tables(spark, folder, "dot_product_top_k").feeds.embeddings(),
                                       "embedding")
    return dot_product_top_k_vectors(vectors)


def dot_product_top_k_vectors(vectors: DataFrame, k: int = 5) -> DataFrame:
    """For every vector, the ``k`` other vectors with the largest inner product (exact)."""
    hits = retrieval.dot_product_top_k(vectors, vectors, k, q_id="vec_id", c_id="vec_id", vec_col="embedding",
                             exclude_self=True)
    return hits.select(F.col("query_id").alias("vec_id"), "rank", "neighbor_id", "score")


# Lookups ----------------------------------------------------------------------------------------------------
def lookup_peak_year(spark, folder):
    t = _tables(spark, folder, "lookup_peak_year")
    return lookups.lookup_peak_year(t.feeds.api_requests(), t.peak_year())


def lookup_top_user(spark, folder):
    t = _tables(spark, folder, "lookup_top_user")
    return lookups.lookup_top_user(t.feeds.api_requests(), t.top_user_years())


def lookup_year_ranking(spark, folder):
    t = _tables(spark, folder, "lookup_year_ranking")
    return lookups.lookup_year_ranking(t.feeds.api_requests(), t.top_recommended(), t.top_not_recommended())


def lookup_sentiment(spark, folder):
    t = _tables(spark, folder, "lookup_sentiment")
    return lookups.lookup_sentiment(t.feeds.api_requests(), t.sentiment_by_year())


def lookup_similar_items(spark, folder):
    t = _tables(spark, folder, "lookup_similar_items")
    return lookups.lookup_similar_items(t.feeds.api_requests(), t.item_docs(), t.requested_neighbors())


def lookup_user_recommendations(spark, folder):
    t = _tables(spark, folder, "lookup_user_recommendations")
    return lookups.lookup_user_recommendations(t.feeds.api_requests(), t.requested_recommendations())


def answer_api_requests(spark, folder):
    t = _tables(spark, folder, "answer_api_requests")
    return lookups.answer_api_requests(t.feeds.api_requests(), t.answers())


# Nightly ----------------------------------------------------------------------------------------------------
def build_result_tables(spark, folder):
    """Run the nightly build into a fresh folder and return one row per written table with its row count."""
    paths = nightly.build_result_tables(spark, folder, new_work_dir(spark, "build_result_tables"))
    counts = [spark.read.parquet(p).select(F.lit(name).alias("table"), F.lit(p).alias("path"),
                                           F.count(F.lit(1)).alias("rows"))
              for name, p in paths.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def export_games_csv(spark, folder):
    """Write the games table as CSV and return it read back from the files."""
    t = _tables(spark, folder, "export_games_csv")
    path = f"{t.work_dir}/games_csv"
    csv.write_games_csv(t.games(), path)
    return csv.read_games_csv(spark, path)


def review_helpfulness(spark, folder):
    t = _tables(spark, folder, "review_helpfulness")
    t.share_parsed_lines()
    return reviews.review_helpfulness(t.review_records(), t.reviews())


def review_helpfulness_by_year(spark, folder):
    t = _tables(spark, folder, "review_helpfulness_by_year")
    t.share_parsed_lines()
    return reviews.review_helpfulness_by_year(t.review_records(), t.reviews(), t.work_dir)


def translation_work_list(spark, folder):
    t = _tables(spark, folder, "translation_work_list")
    model = sentiment.fit_language_profiles(t.feeds.language_samples())
    return sentiment.translation_work_list(t.review_rows(), t.feeds.translations(), model)


def praise_and_complaints(spark, folder):
    t = _tables(spark, folder, "praise_and_complaints")
    return profiling.praise_and_complaints(t.translated())


def user_genre_affinity(spark, folder):
    t = _tables(spark, folder, "user_genre_affinity")
    return reports.user_genre_affinity(t.user_items(), t.games())


# Recommendations from common users -------------------------------------------------------------------------
def items_owned_together(spark, folder):
    t = _tables(spark, folder, "items_owned_together")
    return together.items_owned_together(t.user_items(), t.work_dir)


def recommend_from_play(spark, folder):
    t = _tables(spark, folder, "recommend_from_play")
    return together.recommend_from_play(t.feeds.play_sessions(), t.games(), t.work_dir)


# Play over time --------------------------------------------------------------------------------------------
def peak_concurrent_players(spark, folder):
    return play.peak_concurrent_players(_tables(spark, folder, "peak_concurrent_players").feeds.play_sessions())


def playtime_between_exports(spark, folder):
    feeds = _tables(spark, folder, "playtime_between_exports").feeds
    return play.playtime_between_exports(feeds.library_export().unionByName(feeds.library_updates()))
