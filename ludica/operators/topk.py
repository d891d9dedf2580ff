"""Top-k selections with total orders, so ties are broken the same way on every run and layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with 1-based ranks.

    Planned as TakeOrderedAndProject: each task keeps its own k best rows, so only k rows per task reach
    the final merge. The rank is numbered over those k rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` within each group of ``keys``, with 1-based ranks.

    Spark plans a partial WindowGroupLimit before the shuffle, so each task forwards at most k rows per
    group and a group with many rows does not travel whole to one task.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window).cast("int")).filter(F.col(rank_col) <= k)


def preview(df: DataFrame, order: list[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows under ``order`` (a deterministic head of a table)."""
    return df.orderBy(*order).limit(n)


def hash_sample(df: DataFrame, fraction: float, key: Column, seed: int = 42) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the rows, chosen by the MD5 of '{seed}:{key}'.

    Membership depends only on each row's key, so the sample is the same on every run and layout, and
    it is a narrow filter (no sort, no shuffle) whatever the table size.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    # The first 8 hex digits of the digest, read as a number in [0, 1).
    position = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(16 ** 8))
    return df.filter(position < F.lit(fraction))
