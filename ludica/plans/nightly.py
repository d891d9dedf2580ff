"""Nightly build: every serving table from the raw feeds in one run.

Writes, under ``out_dir``: reviews (and the quarantine of rejected lines), user_items, games,
review_sentiment, interactions, peak_year, top_user_years, top_recommended and top_not_recommended
(partitioned by year), sentiment_by_year, item_docs, item_neighbors and the user and item factors.
Shared inputs (cleaned reviews, games, labels, interactions) are built once and written before the tables
that read them, so no raw feed is parsed twice and each table survives executor loss on its own.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ludica.plans.store import StoreTables
from ludica.sources.storage import write_table


def build_result_tables(spark: SparkSession, feeds_folder: str, out_dir: str) -> dict[str, str]:
    """Build and write every serving table; returns table name to path."""
    tables = StoreTables(spark, feeds_folder, work_dir=f"{out_dir}/_work")
    tables.share_parsed_lines()
    outputs = {
        "reviews": (tables.reviews(), None),
        "rejected_review_lines": (tables.rejected_review_lines(), None),
        "user_items": (tables.user_items(), None),
        "games": (tables.games(), None),
        "review_sentiment": (tables.labelled(), None),
        "interactions": (tables.interactions(), None),
        "peak_year": (tables.peak_year(), None),
        "top_user_years": (tables.top_user_years(), None),
        "top_recommended": (tables.top_recommended(), ["year"]),
        "top_not_recommended": (tables.top_not_recommended(), ["year"]),
        "sentiment_by_year": (tables.sentiment_by_year(), None),
        "item_docs": (tables.item_docs(), None),
        "item_neighbors": (tables.item_neighbors(), None),
        "user_factors": (tables.factors().filter(F.col("kind") == "user").select("id", "factors"), None),
        "item_factors": (tables.factors().filter(F.col("kind") == "item").select("id", "factors"), None),
    }
    paths = {}
    for name, (df, partition_by) in outputs.items():
        path = f"{out_dir}/{name}"
        write_table(df, path, partition_by)
        paths[name] = path
    return paths
