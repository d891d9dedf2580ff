"""Exact token counts of a corpus for every context limit, from the histogram of document lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Lengths are summed in ranges of this many first, so that no task has to sum over all of them.
RANGE = 1024


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """Documents per encoded length, with suffix sums: one row per distinct length, any order.

    For the limit ``n_tokens``: n_documents have exactly that length; documents_above and tokens_above are
    those of longer documents; truncated_tokens is what remains of the corpus when every document is cut
    at the limit; share_up_to is the share of documents that fit, so the smallest length with a share of
    q or more is the q-quantile. Rows without a length are not counted; an empty table gives no rows.
    """
    counts = (lengths.where(F.col(length).isNotNull()).groupBy(F.col(length).cast("long").alias("n_tokens"))
              .agg(F.count(F.lit(1)).alias("n_documents"))
              .withColumn("range", F.floor(F.col("n_tokens") / RANGE)))
    after = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = (counts.groupBy("range").agg(F.sum("n_documents").alias("d"),
                                          F.sum(F.col("n_documents") * F.col("n_tokens")).alias("t"))
              .select("range", F.coalesce(F.sum("d").over(after), F.lit(0)).alias("later_documents"),
                      F.coalesce(F.sum("t").over(after), F.lit(0)).alias("later_tokens"),
                      F.sum("d").over(everything).alias("all_documents"),
                      F.sum("t").over(everything).alias("all_tokens")))
    inside = (Window.partitionBy("range").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, -1))
    tokens = F.col("n_documents") * F.col("n_tokens")
    return (counts.join(ranges, "range")
            .withColumn("documents_above",
                        F.col("later_documents") + F.coalesce(F.sum("n_documents").over(inside), F.lit(0)))
            .withColumn("tokens_above", F.col("later_tokens") + F.coalesce(F.sum(tokens).over(inside), F.lit(0)))
            .select("n_tokens", "n_documents", "documents_above", "tokens_above",
                    (F.col("all_tokens") - F.col("tokens_above") + F.col("documents_above") * F.col("n_tokens"))
                    .alias("truncated_tokens"),
                    (1 - F.col("documents_above") / F.col("all_documents")).alias("share_up_to")))


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """One row with the tokens left when every document is cut at ``limit``, for limits of no document too."""
    return histogram.agg(F.coalesce(F.sum(F.col("n_documents") * F.least("n_tokens", F.lit(limit))), F.lit(0))
                         .alias("truncated_tokens"))


def length_quantiles(histogram: DataFrame, shares: list[float]) -> DataFrame:
    """The smallest length that at least each share of the documents keeps to; null for an empty corpus."""
    return histogram.agg(*[F.min(F.when(F.col("share_up_to") >= share - 1e-12, F.col("n_tokens"))).alias(f"q{share}")
                           for share in shares])
