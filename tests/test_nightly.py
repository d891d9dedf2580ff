import os

from ludica.plans.nightly import build_result_tables
from ludica.plans.store import StoreTables


def test_nightly_build_writes_every_table(spark, data_dir, work):
    folder = os.path.join(data_dir, "sf0.001")
    paths = build_result_tables(spark, folder, f"{work}/serving")
    assert set(paths) == {"reviews", "rejected_review_lines", "user_items", "games", "review_sentiment",
                          "interactions", "peak_year", "top_user_years", "top_recommended",
                          "top_not_recommended", "sentiment_by_year", "item_docs", "item_neighbors",
                          "user_factors", "item_factors"}
    fresh = StoreTables(spark, folder, job="test-nightly")
    peak = spark.read.parquet(paths["peak_year"])
    assert sorted(peak.collect()) == sorted(fresh.peak_year().collect())
    top = spark.read.parquet(paths["top_recommended"]).select("year", "position", "item_id", "title")
    assert sorted(top.collect()) == sorted(fresh.top_recommended().collect())
    assert spark.read.parquet(paths["reviews"]).count() == fresh.reviews().count()
