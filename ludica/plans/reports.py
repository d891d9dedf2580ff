"""Historical reports: playtime by genre and release year, top players, yearly review rankings, counts.

Every report aggregates before it ranks. Reports without users sum library playtime per item before joining the
catalog, so the hot items that fill a large share of all libraries are collapsed by map-side partial aggregation
instead of being shuffled row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludica.functions.text import BLANK, strip_white_space
from ludica.operators.topk import top_k_per_group

# Library rows whose playtime one task sums by user and genre.
TASK_ROWS = 250_000
FACT_COLUMNS = ["user_id", "id", "genre", "release_year", "playtime_forever"]


def _complete_library_rows(user_items: DataFrame) -> DataFrame:
    return user_items.dropna(subset=["user_id", "id", "item_name", "playtime_forever"])


def _genre_years(games: DataFrame) -> DataFrame:
    """(id, genre, release_year): one row per usable genre element; repeated genres repeat."""
    dated = games.filter(F.col("genres").isNotNull() & F.col("release_date").isNotNull())
    exploded = dated.select("id", F.explode("genres").alias("genre"),
                            F.year("release_date").alias("release_year"))
    return exploded.filter(F.col("genre").isNotNull() & ~F.col("genre").rlike(BLANK))


def genre_playtime_facts(user_items: DataFrame, games: DataFrame) -> DataFrame:
    """One playtime fact per library row and genre of the owned item, with the item's release year.

    Library rows cannot be pre-aggregated here (every row is a fact), and a few items are owned by a
    large share of users. Spark broadcasts the catalog side while it is small, and else splits the
    partitions of hot items.
    """
    rows = _complete_library_rows(user_items).select("user_id", "id", "playtime_forever")
    return rows.join(_genre_years(games), "id").select(*FACT_COLUMNS)


def playtime_by_genre_year(user_items: DataFrame, games: DataFrame) -> DataFrame:
    """Total playtime per (genre, release_year) over all facts.

    Playtime is first summed per item (one row per item leaves the map side), then spread over the item's
    genres; the result equals summing the facts row by row.
    """
    per_item = _complete_library_rows(user_items).groupBy("id") \
        .agg(F.sum("playtime_forever").alias("playtime_forever"))
    return per_item.join(_genre_years(games), "id") \
        .groupBy("genre", "release_year").agg(F.sum("playtime_forever").alias("playtime_forever"))


def _summing_tasks(user_items: DataFrame, task_rows: int | None = None) -> int:
    partitions = int(user_items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, -(-user_items.count() // (task_rows or TASK_ROWS)))


def user_genre_year_playtime(user_items: DataFrame, games: DataFrame, task_rows: int | None = None) -> DataFrame:
    """Total playtime per (user_id, genre, release_year).

    Nearly every library row is a user's only one of its item, so summing before the shuffle would fill memory and
    save little. Facts are dealt out by user and genre instead, to so many tasks that each sums those of about
    ``task_rows`` library rows (``TASK_ROWS`` by default). Later sums per user and genre need no further shuffle.
    """
    tasks = _summing_tasks(user_items, task_rows)
    facts = genre_playtime_facts(user_items, games).select("user_id", "genre", "release_year", "playtime_forever")
    return facts.repartition(tasks, "user_id", "genre").groupBy("user_id", "genre", "release_year") \
        .agg(F.sum("playtime_forever").alias("playtime_forever"))


def playtime_by_user_genre(user_items: DataFrame, games: DataFrame) -> DataFrame:
    """Total playtime per (user_id, genre) over all release years."""
    return user_genre_year_playtime(user_items, games).groupBy("user_id", "genre") \
        .agg(F.sum("playtime_forever").alias("playtime_forever"))


def peak_year_by_genre(by_genre_year: DataFrame) -> DataFrame:
    """Per genre, the release year with the most playtime; ties go to the earliest year.

    An aggregate, not a window: ``min`` over (-playtime, year) picks the winner with partial aggregation.
    """
    best = F.min(F.struct((-F.col("playtime_forever")).alias("neg"), F.col("release_year"))).alias("best")
    return by_genre_year.groupBy("genre").agg(best).select(
        "genre", F.col("best.release_year").alias("release_year"),
        (-F.col("best.neg")).alias("playtime_forever"))


def top_user_by_genre(user_genre_year: DataFrame) -> DataFrame:
    """Per genre, the user with most playtime (ties: smallest user_id), with playtime per release year."""
    years = F.collect_list(F.struct("release_year", "playtime_forever")).alias("years")
    per_user = user_genre_year.groupBy("user_id", "genre").agg(F.sum("playtime_forever").alias("total"), years)
    best = F.min_by(F.struct("user_id", "years"), F.struct(-F.col("total"), "user_id")).alias("best")
    return per_user.groupBy("genre").agg(best).select("best.user_id", "genre", F.inline("best.years"))


def review_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per (posted year, recommend, item_id), over rows where all three are known."""
    usable = reviews.filter(F.col("posted").isNotNull() & F.col("recommend").isNotNull()
                            & F.col("item_id").isNotNull())
    return usable.groupBy(F.year("posted").alias("year"), "recommend", "item_id") \
        .agg(F.count(F.lit(1)).alias("reviews"))


def attach_titles(ranked: DataFrame, games: DataFrame, user_items: DataFrame) -> DataFrame:
    """``ranked`` (keyed by item_id, a few rows) with a display title: the catalog title, else the
    smallest library name of the item; leading and trailing white space removed.

    Titles are joined after ranking, so only the ranked items are looked up; the library is semi-joined
    to the ranked ids (at most k per year, broadcast) before its names are aggregated.
    """
    ids = F.broadcast(ranked.select(F.col("item_id").alias("id")).distinct())
    names = user_items.join(ids, "id", "left_semi").groupBy("id").agg(F.min("item_name").alias("library_title"))
    catalog = games.select(F.col("id"), F.col("title").alias("catalog_title"))
    joined = ranked.join(catalog, ranked.item_id == catalog.id, "left").drop("id") \
        .join(names, ranked.item_id == names.id, "left").drop("id")
    title = strip_white_space(F.coalesce(F.col("catalog_title"), F.col("library_title")))
    return joined.withColumn("title", title).drop("catalog_title", "library_title")


def top_items_by_year(reviews: DataFrame, games: DataFrame, user_items: DataFrame, recommend: bool,
                      k: int = 3) -> DataFrame:
    """Per posted year, the ``k`` items with most reviews with this recommend flag, with titles."""
    counts = review_counts(reviews).filter(F.col("recommend") == F.lit(recommend))
    ranked = top_k_per_group(counts, ["year"], [F.desc("reviews"), F.asc("item_id")], k, "position")
    return attach_titles(ranked.select("year", "position", "item_id"), games, user_items) \
        .select("year", "position", "item_id", "title")


def sentiment_by_year(labelled: DataFrame) -> DataFrame:
    """Labelled reviews per (posted year, sentiment); absent labels have no row."""
    return labelled.filter(F.col("posted").isNotNull()) \
        .groupBy(F.year("posted").alias("year"), "sentiment").agg(F.count(F.lit(1)).alias("count"))


def user_genre_affinity(user_items: DataFrame, games: DataFrame) -> DataFrame:
    """Each user's playtime per genre and its share of the user's total playtime over all genre facts.

    The per-user window only spans that user's genres, so no group grows with the data. Users are dealt out to as many
    tasks as the sums before, so that no task sorts more of them in a larger library.
    """
    per_genre = playtime_by_user_genre(user_items, games).repartition(_summing_tasks(user_items), "user_id")
    total = F.sum("playtime_forever").over(Window.partitionBy("user_id"))
    return per_genre.withColumn("share", F.when(total > 0, F.col("playtime_forever") / total))
