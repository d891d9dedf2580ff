"""Collaborative recommendation: positive pairs, vocabularies, seeded sample, ALS factors, retrieval.

User and item vectors are learned with MLlib's implicit-feedback ALS (16 factors, seed 42) on the users'
positive reviews. Items are the ``to_recommend`` texts (title followed by labels). Recommendations are what the
users with the nearest vectors like and the user does not have yet; users without a vector get the most
popular items.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludica.operators.indexing import dense_index
from ludica.operators.retrieval import best_through_neighbours, rank_of_target
from ludica.operators.topk import top_k, top_k_per_group
from ludica.sources.storage import materialize

RANK = 16
SEED = 42
SAMPLE_SIZE = 40_000
ACCURACY_KS = (1, 5, 10, 50, 100)


def positive_interactions(interactions: DataFrame) -> DataFrame:
    """Pairs from positive reviews; ``to_recommend`` is the title, ', ', then the labels joined by ', '."""
    text = F.concat(F.col("title"), F.lit(", "), F.array_join(F.col("labels"), ", "))
    return interactions.filter(F.col("sentiment") == 2).select(
        "line_no", "review_pos", "user_id", "item_id", "title", text.alias("to_recommend"))


def build_vocabularies(pairs: DataFrame, work_path: str) -> DataFrame:
    """(kind, value, idx): users and item texts indexed 1, 2, ... in code-point order; 0 means unknown."""
    values = pairs.select(F.lit("user").alias("kind"), F.col("user_id").alias("value")) \
        .unionByName(pairs.select(F.lit("item").alias("kind"), F.col("to_recommend").alias("value"))) \
        .filter(F.col("value").isNotNull()).distinct()
    return dense_index(values, "kind", ["value"], work_path)


def training_sample(pairs: DataFrame, n: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """The first ``n`` pairs ordered by md5('{seed}:{line_no}:{review_pos}'), with 1-based positions."""
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("line_no").cast("string"), F.lit(":"),
                         F.col("review_pos").cast("string")))
    keyed = pairs.select("line_no", "review_pos", "user_id", "to_recommend", key.alias("_key"))
    return top_k(keyed, [F.asc("_key")], n, "position").drop("_key")


def popular_items(pairs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` items with most distinct positive reviewers (ties: smaller item_id), with a title."""
    per_item = pairs.groupBy("item_id").agg(F.count_distinct("user_id").alias("users"),
                                            F.min("title").alias("title"))
    return top_k(per_item, [F.desc("users"), F.asc("item_id")], k).select("rank", "item_id", "title", "users")


def _indexed(vocab: DataFrame, kind: str, name: str, idx_name: str) -> DataFrame:
    return vocab.filter(F.col("kind") == kind).select(F.col("value").alias(name),
                                                      F.col("idx").cast("int").alias(idx_name))


def fit_factors(pairs: DataFrame, vocab: DataFrame, rank: int = RANK, seed: int = SEED, max_iter: int = 10,
                reg: float = 0.01, alpha: float = 40.0, blocks: int = 10):
    """Fit user and item vectors on (user, item text) pairs; returns (user_factors, item_factors) by idx.

    Implicit ALS over all ``rank`` dimensions; only the pairs influence the vectors. Start values depend on
    ``blocks``, so it is a fixed parameter and vectors are the same on any cluster.
    """
    texts = _indexed(vocab, "item", "to_recommend", "i")
    ratings = pairs.join(_indexed(vocab, "user", "user_id", "u"), "user_id").join(texts, "to_recommend") \
        .groupBy("u", "i").agg(F.count(F.lit(1)).cast("float").alias("r"))
    model = ALS(rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, implicitPrefs=True, seed=seed, userCol="u",
                itemCol="i", ratingCol="r", numUserBlocks=blocks, numItemBlocks=blocks).fit(ratings)
    return model.userFactors, model.itemFactors


def factor_table(user_f: DataFrame, item_f: DataFrame, vocab: DataFrame) -> DataFrame:
    """(kind, id, idx, factors) from fitted factors and the vocabulary they were indexed with."""
    factors = user_f.select(F.lit("user").alias("kind"), F.col("id").alias("idx"), "features") \
        .unionByName(item_f.select(F.lit("item").alias("kind"), F.col("id").alias("idx"), "features"))
    return factors.join(vocab, ["kind", "idx"]).select(
        "kind", F.col("value").alias("id"), "idx", F.col("features").alias("factors"))


def train_user_factors(pairs: DataFrame, vocab: DataFrame, **params) -> DataFrame:
    """(kind, id, idx, factors): a 16-float vector per distinct user and per distinct item text."""
    user_f, item_f = fit_factors(pairs, vocab, **params)
    return factor_table(user_f, item_f, vocab)


def recommend_for_users(pairs: DataFrame, factors: DataFrame, requested_users: DataFrame, k: int = 5,
                        only_requested: bool = False) -> DataFrame:
    """Up to ``k`` distinct items per user; users without a vector get the ``k`` most popular items.

    Users: ``requested_users`` (column user_id) and, unless ``only_requested``, every user of ``pairs``. An item
    scores as the inner product of the user's vector with that of the nearest other user who likes it; items
    the user likes already are left out. ``factors`` is the output of ``train_user_factors``.
    """
    vectors = factors.filter(F.col("kind") == "user").select(F.col("id").alias("user_id"),
                                                             F.col("idx").cast("long").alias("qid"), "factors")
    users = vectors.join(requested_users, "user_id", "left_semi") if only_requested else vectors
    liked = pairs.select("user_id", "item_id").distinct()
    own = liked.groupBy("user_id").agg(F.collect_list("item_id").alias("exclude"))
    hits = best_through_neighbours(users.join(own, "user_id", "left"), liked.join(vectors, "user_id"), k, q_id="qid",
                                   c_id="item_id", vec_col="factors", exclude_col="exclude")
    ranked = hits.join(users.select("qid", "user_id"), hits.query_id == users.qid).select(
        "user_id", "rank", F.col("neighbor_id").alias("item_id"))
    titles = pairs.groupBy("item_id").agg(F.min("title").alias("title"))
    known = ranked.join(titles, "item_id").select("user_id", "rank", "item_id", "title",
                                                  F.lit(True).alias("known"))
    everyone = requested_users.select("user_id")
    if not only_requested:
        everyone = everyone.unionByName(pairs.select("user_id"))
    unknown = everyone.distinct().join(users.select("user_id"), "user_id", "left_anti")
    # The fallback list has at most k rows; it is attached to every unknown user as a scalar array.
    popular = popular_items(pairs, k).select(F.sort_array(F.collect_list(F.struct(
        "rank", "item_id", "title"))).alias("items")).scalar()
    fallback = unknown.select("user_id", F.inline(popular)) \
        .select("user_id", "rank", "item_id", "title", F.lit(False).alias("known"))
    return known.unionByName(fallback)


def holdout_split(pairs: DataFrame):
    """Split pairs into training and held-out pairs.

    For users with at least two distinct item texts, every pair whose text equals that of the user's
    latest pair (highest line_no, review_pos) is held out.
    """
    per_user = pairs.groupBy("user_id").agg(
        F.count_distinct("to_recommend").alias("_texts"),
        F.max_by("to_recommend", F.struct("line_no", "review_pos")).alias("_last"))
    flagged = pairs.join(per_user, "user_id").withColumn(
        "_held", (F.col("_texts") >= 2) & (F.col("to_recommend") == F.col("_last")))
    train = flagged.filter(~F.col("_held")).drop("_texts", "_last", "_held")
    held = flagged.filter(F.col("_held")).drop("_texts", "_last", "_held")
    return train, held


def top_k_accuracy(pairs: DataFrame, work_dir: str, ks: tuple[int, ...] = ACCURACY_KS, **params) -> DataFrame:
    """Held-out retrieval accuracy of user vectors at each k, next to a popularity baseline.

    Each held-out pair's item is ranked among all item texts seen in training by inner product with the
    user's vector (ties: smaller text), leaving out the user's training texts; the baseline ranks texts by
    distinct training users (ties: smaller text) with the same exclusion. Unseen items are misses.
    """
    train, held = holdout_split(pairs)
    vocab = build_vocabularies(train, f"{work_dir}/vocab_layout")
    # Written once: three later steps read the vectors, and none of them needs the fitted model's blocks any more.
    factors = materialize(train_user_factors(train, vocab, **params), f"{work_dir}/held_out_factors")
    items = _indexed(vocab, "item", "to_recommend", "cand")
    own = train.join(items, "to_recommend").groupBy("user_id").agg(F.collect_set("cand").alias("exclude"))

    held = held.withColumn("pair_id", F.col("line_no") * F.lit(1 << 20) + F.col("review_pos"))
    queries = held.join(items.withColumnRenamed("cand", "target"), "to_recommend", "left") \
        .join(factors.filter(F.col("kind") == "user").select(F.col("id").alias("user_id"), "factors"),
              "user_id", "left").join(own, "user_id", "left")
    texts = factors.filter(F.col("kind") == "item").select(F.col("idx").cast("long").alias("cand"), "factors")
    scorable = queries.filter(F.col("target").isNotNull() & F.col("factors").isNotNull())
    model_rank = rank_of_target(scorable.select("pair_id", "factors", "target", "exclude"), texts,
                                q_id="pair_id", c_id="cand", vec_col="factors", target_col="target",
                                exclude_col="exclude").withColumnRenamed("query_id", "pair_id")

    popularity = train.groupBy("to_recommend").agg(F.count_distinct("user_id").alias("pop")) \
        .withColumn("kind", F.lit("pop"))
    ordered = dense_index(popularity.select("kind", (-F.col("pop")).alias("neg_pop"), "to_recommend"),
                          "kind", ["neg_pop", "to_recommend"], f"{work_dir}/popularity_layout") \
        .select("to_recommend", F.col("idx").alias("pop_rank"))
    held_ranked = queries.select("pair_id", "user_id", "to_recommend", "target") \
        .join(ordered, "to_recommend", "left")
    own_ranked = train.select("user_id", "to_recommend").distinct().join(ordered, "to_recommend") \
        .select("user_id", F.col("pop_rank").alias("own_rank"))
    above_own = held_ranked.filter(F.col("pop_rank").isNotNull()).join(own_ranked, "user_id") \
        .filter(F.col("own_rank") < F.col("pop_rank")).groupBy("pair_id").agg(F.count(F.lit(1)).alias("n_own"))
    base_rank = held_ranked.join(above_own, "pair_id", "left").select(
        "pair_id", (F.col("pop_rank") - F.coalesce(F.col("n_own"), F.lit(0))).alias("base_rank"))

    ranks = held.select("pair_id").join(model_rank.withColumnRenamed("rank", "model_rank"), "pair_id", "left") \
        .join(base_rank, "pair_id", "left")
    rows = [F.struct(F.lit(k).alias("k"), F.count(F.lit(1)).alias("n"),
                     F.avg(F.coalesce(F.col("model_rank") <= k, F.lit(False)).cast("double")).alias("accuracy"),
                     F.avg(F.coalesce(F.col("base_rank") <= k, F.lit(False)).cast("double")).alias("baseline"))
            for k in ks]
    return ranks.agg(F.array(*rows).alias("r")).select(F.inline("r"))
