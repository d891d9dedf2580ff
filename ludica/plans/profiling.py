"""Catalog, library and review profiling: label statistics, counts and top-k lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.functions.labels import clean_label_set, drop_blank_elements
from ludica.functions.text import clean_review_text, split_white_space
from ludica.operators.topk import top_k, top_k_per_group

MIN_LABEL_SHARE = 0.01
EDGE_PUNCTUATION = "^[':()]+|[':()]+$"


def _median_by(games: DataFrame, values, name: str) -> DataFrame:
    exploded = games.select(F.explode(values).alias(name), "price")
    return exploded.groupBy(name).agg(F.median("price").alias("median_price"),
                                      F.count(F.lit(1)).alias("total_games"))


def median_price_by_genre(games: DataFrame) -> DataFrame:
    """Median price and game count per genre; a game counts once per distinct genre."""
    return _median_by(games, F.array_distinct(drop_blank_elements(F.col("genres"))), "genre")


def median_price_by_label(games: DataFrame) -> DataFrame:
    """Median price and game count per label (the merged genre and tag set)."""
    return _median_by(games, clean_label_set(F.col("genres"), F.col("tags")), "label")


def label_shares(games: DataFrame) -> DataFrame:
    """Games per label and their share of all games (games without labels count in the denominator)."""
    total = games.select(F.count(F.lit(1))).scalar()
    per_label = games.select(F.explode(clean_label_set(F.col("genres"), F.col("tags"))).alias("label")) \
        .groupBy("label").agg(F.count(F.lit(1)).alias("games"))
    return per_label.select("label", "games", (F.col("games") / total).alias("share"))


def prune_rare_labels(games: DataFrame, min_share: float = MIN_LABEL_SHARE) -> DataFrame:
    """Per game, its labels with a share strictly above ``min_share``, sorted; empty when none remain.

    At most (labels per game) / ``min_share`` labels can clear the bar, so the kept list is small by
    construction and is broadcast to the per-game label rows.
    """
    kept = label_shares(games).filter(F.col("share") > min_share).select("label", F.lit(True).alias("_kept"))
    labelled = games.select("id", F.explode_outer(clean_label_set(F.col("genres"), F.col("tags"))).alias("label"))
    joined = labelled.join(F.broadcast(kept), "label", "left")
    return joined.groupBy("id").agg(F.array_sort(F.collect_list(F.when(F.col("_kept"), F.col("label"))))
                                    .alias("significant_labels"))


def top_labels_by_priced_items(games: DataFrame, k: int = 20) -> DataFrame:
    ranked = top_k(median_price_by_label(games), [F.desc("total_games"), F.asc("label")], k)
    return ranked.select("rank", "label", "total_games", "median_price")


def top_developers(games: DataFrame, k: int = 10) -> DataFrame:
    counts = games.filter(F.col("developer").isNotNull()).groupBy("developer") \
        .agg(F.count(F.lit(1)).alias("games"))
    return top_k(counts, [F.desc("games"), F.asc("developer")], k).select("rank", "developer", "games")


def approx_quantiles(df: DataFrame, col: str, probabilities=(0.25, 0.5, 0.75, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles in one pass with a bounded-size sketch per task (rank error ~ 1/accuracy)."""
    q = F.percentile_approx(F.col(col), list(probabilities), accuracy)
    entries = F.arrays_zip(F.array(*[F.lit(p) for p in probabilities]).alias("p"), q.alias("value"))
    return df.filter(F.col(col).isNotNull()).agg(entries.alias("e")).select(F.inline("e")) \
        .select(F.col("p").cast("double").alias("p"), F.col("value").cast("bigint").alias("value"))


def top_items_by_playtime(user_items: DataFrame, k: int = 10) -> DataFrame:
    sums = user_items.filter(F.col("item_name").isNotNull()).groupBy("item_name") \
        .agg(F.sum("playtime_forever").alias("playtime_forever"))
    return top_k(sums, [F.desc_nulls_last("playtime_forever"), F.asc("item_name")], k) \
        .select("rank", "item_name", "playtime_forever")


def top_collectors(user_items: DataFrame, k: int = 10) -> DataFrame:
    counts = user_items.groupBy("user_id").agg(F.count(F.lit(1)).alias("items"))
    return top_k(counts, [F.desc("items"), F.asc("user_id")], k).select("rank", "user_id", "items")


def top_engaged_users(user_items: DataFrame, min_playtime: int = 50, k: int = 10) -> DataFrame:
    counts = user_items.filter(F.col("playtime_forever") > min_playtime).groupBy("user_id") \
        .agg(F.count(F.lit(1)).alias("items"))
    return top_k(counts, [F.desc("items"), F.asc("user_id")], k).select("rank", "user_id", "items")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def recommend_sentiment_crosstab(labelled: DataFrame) -> DataFrame:
    """Rows per recommend flag; counts of negative, neutral and positive labels (zero when none)."""
    counts = [F.sum(F.when(F.col("sentiment") == v, 1).otherwise(0)).cast("bigint").alias(name)
              for v, name in ((0, "negative"), (1, "neutral"), (2, "positive"))]
    return labelled.filter(F.col("recommend").isNotNull()).groupBy("recommend").agg(*counts)


def review_word_tokens(reviews: DataFrame, stop_words: tuple[str, ...] = (),
                       keep: tuple[str, ...] = ("line_no", "review_pos")) -> DataFrame:
    """The columns ``keep`` and tokens: lower-cased white-space pieces with edge punctuation stripped."""
    pieces = split_white_space(F.lower(F.col("review")))
    tokens = F.filter(F.transform(pieces, lambda p: F.regexp_replace(p, EDGE_PUNCTUATION, "")),
                      lambda t: F.length(t) >= 2)
    if stop_words:
        stop = F.array(*[F.lit(w) for w in stop_words])
        tokens = F.filter(tokens, lambda t: ~F.array_contains(stop, t))
    return reviews.filter(~F.col("is_blank")).select(*keep, tokens.alias("tokens"))


def top_review_words(reviews: DataFrame, k: int = 200, stop_words: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` most frequent review tokens (ties: code-point order)."""
    words = review_word_tokens(reviews, stop_words).select(F.explode("tokens").alias("token"))
    counts = words.groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.desc("count"), F.asc("token")], k).select("rank", "token", "count")


def top_review_word_pairs(reviews: DataFrame, k: int = 200, stop_words: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` most frequent adjacent token pairs, written 'first second'."""
    tokens = review_word_tokens(reviews, stop_words)
    adjacent = F.zip_with(F.slice("tokens", 1, F.greatest(F.size("tokens") - 1, F.lit(0))),
                          F.slice("tokens", 2, F.greatest(F.size("tokens") - 1, F.lit(0))),
                          lambda a, b: F.concat(a, F.lit(" "), b))
    pairs = tokens.filter(F.size("tokens") >= 2).select(F.explode(adjacent).alias("pair"))
    counts = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.desc("count"), F.asc("pair")], k).select("rank", "pair", "count")


def top_title_votes(with_titles: DataFrame, k: int = 10) -> DataFrame:
    counts = with_titles.filter(F.col("title").isNotNull() & F.col("recommend").isNotNull()) \
        .groupBy("title", "recommend").agg(F.count(F.lit(1)).alias("reviews"))
    return top_k(counts, [F.desc("reviews"), F.asc("title"), F.asc("recommend")], k) \
        .select("rank", "title", "recommend", "reviews")


def top_titles_by_sentiment(with_titles: DataFrame, label: int, k: int = 10) -> DataFrame:
    counts = with_titles.filter((F.col("sentiment") == label) & F.col("title").isNotNull()) \
        .groupBy("title").agg(F.count(F.lit(1)).alias("reviews"))
    return top_k(counts, [F.desc("reviews"), F.asc("title")], k).select("rank", "title", "reviews")


def praise_and_complaints(translated: DataFrame, min_reviews: int = 3, k: int = 5) -> DataFrame:
    """Per item, the words that recommending reviews use more than the others, and the other way round.

    ``translated`` are reviews with the text to read in ``text``. Items need ``min_reviews`` reviews of both kinds. A
    word counts once per review; the shares of reviews that hold it are compared as exact fractions.
    Output: item_id, kind ('praise' or 'complaint'), rank, token, recommended, rejected.
    """
    judged = translated.where("not is_blank and item_id is not null and recommend is not null")
    sides = [F.count_if("recommend"), F.count_if(~F.col("recommend"))]
    items = judged.groupBy("item_id").agg(sides[0].alias("likers"), sides[1].alias("others")).where(
        (F.col("likers") >= min_reviews) & (F.col("others") >= min_reviews))
    tokens = review_word_tokens(judged.withColumn("review", clean_review_text(F.col("text"))), keep=("item_id", "recommend"))
    counts = (tokens.select("item_id", "recommend", F.explode(F.array_distinct("tokens")).alias("token"))
              .groupBy("item_id", "token").agg(sides[0].alias("liked"), sides[1].alias("disliked")))
    # Both shares over the common denominator likers * others.
    difference = F.col("liked") * F.col("others") - F.col("disliked") * F.col("likers")
    compared = counts.join(items, "item_id").withColumn("difference", difference).where("difference != 0").withColumn(
        "kind", F.when(F.col("difference") > 0, "praise").otherwise("complaint"))
    best = top_k_per_group(compared, ["item_id", "kind"], [F.desc(F.abs("difference")), F.asc("token")], k)
    return best.select("item_id", "kind", "rank", "token", (F.col("liked") / F.col("likers")).alias("recommended"),
                       (F.col("disliked") / F.col("others")).alias("rejected"))
