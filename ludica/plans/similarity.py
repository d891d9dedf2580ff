"""Content-based similarity: item documents, TF-IDF weights, cosine pairs and top-5 neighbours.

Weights live in a long (item_id, term, weight) table. Pair scores come from matrix products over groups of
documents, so a term shared by many documents never expands into a row per pair.
``approx_similar_items`` limits candidates to pairs sharing an uncommon term and scores each candidate
exactly over all shared terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludica.operators.retrieval import sparse_pair_scores

WORD_RUN = "[\\p{L}\\p{N}_]{2,}"
NEIGHBOURS = 5


def item_documents(interactions: DataFrame) -> DataFrame:
    """One document per distinct title: its first review's labels joined by ', ', a space, the developer."""
    first = F.min_by(F.struct("item_id", "labels", "developer"), F.struct("line_no", "review_pos"))
    docs = interactions.groupBy("title").agg(first.alias("d"))
    items_data = F.concat(F.array_join(F.col("d.labels"), ", "), F.lit(" "), F.col("d.developer"))
    return docs.select("title", F.col("d.item_id").alias("item_id"), items_data.alias("items_data"))


def _terms(text: Column, stop_words: tuple[str, ...]) -> Column:
    terms = F.regexp_extract_all(F.lower(text), F.lit(WORD_RUN), 0)
    if stop_words:
        stop = F.array(*[F.lit(w) for w in stop_words])
        terms = F.filter(terms, lambda t: ~F.array_contains(stop, t))
    return terms


def tfidf_weights(docs: DataFrame, stop_words: tuple[str, ...] = (), n_docs: int | None = None) -> DataFrame:
    """L2-normalised TF-IDF per (item_id, term): tf * (ln((1 + n) / (1 + df)) + 1), divided by the norm.

    Term counts are computed inside each document row (no shuffle); document frequencies are one partial
    aggregate; the document count is a scalar subquery unless given.
    """
    terms = _terms(F.col("items_data"), stop_words)
    counted = docs.select("item_id", terms.alias("terms")).select(
        "item_id", F.explode(F.transform(F.array_distinct("terms"), lambda t: F.struct(
            t.alias("term"), F.size(F.filter("terms", lambda x: x == t)).alias("tf")))).alias("e"))
    tf = counted.select("item_id", F.col("e.term").alias("term"), F.col("e.tf").alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n = F.lit(n_docs) if n_docs is not None else docs.select(F.count(F.lit(1))).scalar()
    raw = tf.join(df, "term").withColumn(
        "raw", F.col("tf") * (F.log((F.lit(1) + n) / (F.lit(1) + F.col("df"))) + F.lit(1.0)))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("item_id")))
    return raw.select("item_id", "term", (F.col("raw") / norm).alias("weight"))


def item_cosine_pairs(weights: DataFrame) -> DataFrame:
    """Cosine of every ordered pair of different documents sharing a term (sum of weight products)."""
    return sparse_pair_scores(weights, None)


def build_item_similarity(weights: DataFrame, k: int = NEIGHBOURS, items: DataFrame | None = None) -> DataFrame:
    """The ``k`` most similar other documents (exact) of every document, or only of those in ``items``."""
    return sparse_pair_scores(weights, k, queries=items)


def approx_similar_items(weights: DataFrame, max_df: float = 0.1, k: int = NEIGHBOURS,
                         n_docs: int | None = None) -> DataFrame:
    """Top-``k`` neighbours among documents sharing a term held by at most ``max_df`` of all documents.

    Candidates are found through uncommon terms only; every candidate is scored exactly over all of its
    shared terms, common ones included.
    """
    n = F.lit(n_docs) if n_docs is not None else weights.select(F.count_distinct("item_id")).scalar()
    df = weights.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    flagged = weights.join(df, "term").withColumn("uncommon", F.col("df") <= F.lit(max_df) * n)
    return sparse_pair_scores(flagged, k, key_col="uncommon")
