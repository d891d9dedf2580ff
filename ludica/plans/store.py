"""The store's tables, built on demand from the raw feeds of one folder.

``StoreTables`` builds each derived table at most once per instance. Tables that are expensive (they run
Python parsers or long chains) or read by several later steps are written to the run's work folder under
``spark.checkpoint.dir`` and read back, which cuts their lineage: a lost executor recomputes from the last
written table, not from the raw feeds. Cheap single-use tables stay lazy so Catalyst can fuse them into
the plan that reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.plans import catalog, collaborative, interactions, library, lookups, reports, reviews, sentiment
from ludica.plans import similarity
from ludica.sources.feeds import Feeds
from ludica.sources.literal import parse_review_feed
from ludica.sources.storage import materialize, new_work_dir


class StoreTables:
    """Derived tables of one store; ``folder`` holds the raw feeds as ``{name}.parquet``."""

    def __init__(self, spark: SparkSession, folder: str, work_dir: str | None = None, job: str = "store"):
        self.spark = spark
        self.feeds = Feeds(spark, folder)
        self.work_dir = work_dir or new_work_dir(spark, job)
        self._built: dict[str, DataFrame] = {}

    def _once(self, name: str, build, write: bool = True) -> DataFrame:
        if name not in self._built:
            df = build()
            self._built[name] = materialize(df, f"{self.work_dir}/{name}") if write else df
        return self._built[name]

    # Cleaning -------------------------------------------------------------------------------------------
    def parsed_review_lines(self) -> DataFrame:
        """Every feed line parsed; lazy, so jobs that only need reviews parse once inside their plan."""
        return self._once("parsed_review_lines", lambda: parse_review_feed(self.feeds.review_feed()),
                          write=False)

    def share_parsed_lines(self) -> None:
        """Write the parsed lines once, for runs that need both the reviews and the quarantine."""
        self._built["parsed_review_lines"] = materialize(
            self.parsed_review_lines(), f"{self.work_dir}/parsed_review_lines")

    def review_records(self) -> DataFrame:
        return reviews.parse_review_lines(self.parsed_review_lines())

    def rejected_review_lines(self) -> DataFrame:
        return reviews.rejected_review_lines(self.parsed_review_lines())

    def cleaned_reviews(self) -> DataFrame:
        """Cleaned reviews still carrying the raw text; lazy, for jobs that write them themselves."""
        return reviews.type_reviews(reviews.dedupe_reviews(reviews.review_rows(self.review_records())))

    def review_rows(self) -> DataFrame:
        return self._once("review_rows", self.cleaned_reviews)

    def reviews(self) -> DataFrame:
        return self.review_rows().select(*reviews.REVIEW_COLUMNS)

    def user_items(self) -> DataFrame:
        return library.clean_user_items(self.feeds.library_export())

    def catalog_rows(self) -> DataFrame:
        return catalog.catalog_rows(self.feeds.catalog_feed())

    def games(self) -> DataFrame:
        return self._once("games", lambda: catalog.clean_games(self.feeds.catalog_feed(),
                                                               self.feeds.store_pages()))

    # Sentiment ------------------------------------------------------------------------------------------
    def labelled(self) -> DataFrame:
        return self._once("review_sentiment", lambda: sentiment.label_reviews(
            self.review_rows(), self.feeds.translations(), self.feeds.sentiment_lexicon()))

    def translated(self) -> DataFrame:
        return sentiment.translate(self.review_rows(), self.feeds.translations())

    def chunks(self) -> DataFrame:
        return sentiment.chunk_review_tokens(self.translated())

    # Reports --------------------------------------------------------------------------------------------
    def facts(self) -> DataFrame:
        return reports.genre_playtime_facts(self.user_items(), self.games())

    def playtime_by_genre_year(self) -> DataFrame:
        return reports.playtime_by_genre_year(self.user_items(), self.games())

    def peak_year(self) -> DataFrame:
        return reports.peak_year_by_genre(self.playtime_by_genre_year())

    def user_genre_year(self) -> DataFrame:
        return reports.user_genre_year_playtime(self.user_items(), self.games())

    def top_user_years(self) -> DataFrame:
        return reports.top_user_by_genre(self.user_genre_year())

    def top_recommended(self) -> DataFrame:
        return reports.top_items_by_year(self.reviews(), self.games(), self.user_items(), True)

    def top_not_recommended(self) -> DataFrame:
        return reports.top_items_by_year(self.reviews(), self.games(), self.user_items(), False)

    def sentiment_by_year(self) -> DataFrame:
        return reports.sentiment_by_year(self.labelled())

    # Interactions and recommendations -------------------------------------------------------------------
    def interactions(self) -> DataFrame:
        return self._once("interactions", lambda: interactions.build_interactions(
            self.labelled(), self.games(), self.feeds.store_pages()))

    def reviews_with_titles(self) -> DataFrame:
        return interactions.reviews_with_titles(self.labelled(), self.interactions())

    def item_docs(self) -> DataFrame:
        return self._once("item_docs", lambda: similarity.item_documents(self.interactions()))

    def tfidf(self) -> DataFrame:
        docs = self.item_docs()
        return self._once("tfidf", lambda: similarity.tfidf_weights(docs, n_docs=docs.count()))

    def item_neighbors(self) -> DataFrame:
        return self._once("item_neighbors", lambda: similarity.build_item_similarity(self.tfidf()))

    def pairs(self) -> DataFrame:
        return self._once("positive_interactions",
                          lambda: collaborative.positive_interactions(self.interactions()))

    def vocab(self) -> DataFrame:
        return self._once("vocab", lambda: collaborative.build_vocabularies(
            self.pairs(), f"{self.work_dir}/vocab_layout"))

    def factors(self) -> DataFrame:
        """User and item vectors, written as two tables (user_factors, item_factors) and read as one."""
        if "factors" not in self._built:
            fitted = collaborative.train_user_factors(self.pairs(), self.vocab())
            fitted = materialize(fitted, f"{self.work_dir}/fitted_factors")
            users = materialize(fitted.filter(F.col("kind") == "user"), f"{self.work_dir}/user_factors")
            items = materialize(fitted.filter(F.col("kind") == "item"), f"{self.work_dir}/item_factors")
            self._built["factors"] = users.unionByName(items)
        return self._built["factors"]

    def recommendations(self) -> DataFrame:
        return self._once("recommendations", lambda: collaborative.recommend_for_users(
            self.pairs(), self.factors(), lookups.requested_users(self.feeds.api_requests())))

    # Lookups --------------------------------------------------------------------------------------------
    def requested_recommendations(self) -> DataFrame:
        """Recommendations for the users in the request log only."""
        return self._once("requested_recommendations", lambda: collaborative.recommend_for_users(
            self.pairs(), self.factors(), lookups.requested_users(self.feeds.api_requests()),
            only_requested=True))

    def requested_neighbors(self) -> DataFrame:
        """Neighbours of the items in the request log only."""
        return self._once("requested_neighbors", lambda: similarity.build_item_similarity(
            self.tfidf(), items=lookups.requested_items(self.feeds.api_requests(), self.item_docs())))

    def answers(self) -> dict[str, DataFrame]:
        req = self.feeds.api_requests()
        year_ranking = lookups.lookup_year_ranking(req, self.top_recommended(), self.top_not_recommended())
        return {
            "PlayTimeGenre": lookups.lookup_peak_year(req, self.peak_year()),
            "UserForGenre": lookups.lookup_top_user(req, self.top_user_years()),
            "UsersRecommend": year_ranking.filter(F.col("endpoint") == "UsersRecommend"),
            "UsersNotRecommend": year_ranking.filter(F.col("endpoint") == "UsersNotRecommend"),
            "SentimentAnalysis": lookups.lookup_sentiment(req, self.sentiment_by_year()),
            "UserRecommendation": lookups.lookup_user_recommendations(req, self.requested_recommendations()),
            "ItemRecommendation": lookups.lookup_similar_items(req, self.item_docs(), self.requested_neighbors()),
        }
