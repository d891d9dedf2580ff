"""Review lines cleaned, deduplicated, labelled and counted continuously.

A micro-batch of landed feed lines never changes what earlier batches wrote. Its rejected lines, its labelled
reviews and the counts as they stand after it go to partitions of their own. A batch that was stopped half-way
runs again and replaces those partitions only, so no stop loses or doubles a review.

Copies of a review may arrive in different batches. Readers keep the one with the lowest line and list position,
whatever the order of arrival. Now and then the reviews so far are merged into one table without copies, which
readers then use instead of the batches in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludica.plans import reviews as review_plans
from ludica.plans import sentiment
from ludica.sources.feeds import REVIEW_FEED
from ludica.sources.literal import parse_review_feed
from ludica.sources.storage import materialize, write_table

COPY_KEY = ["user_id", "raw_item_id", "raw_review"]
# What else a review carries; the first two decide which copy stays.
DETAILS = ["line_no", "review_pos", "raw_posted", "recommend", "posted", "sentiment"]
REVIEWS = ("user_id string, raw_item_id string, raw_review string, line_no bigint, review_pos int, "
           "raw_posted string, recommend boolean, posted date, sentiment int")


class ReviewStreamTables:
    """Folder layout of the streaming review tables."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.reviews = f"{self.root}/reviews"
        self.merged = f"{self.root}/merged_reviews"
        self.quarantine = f"{self.root}/quarantine"
        self.counts = f"{self.root}/sentiment_counts"
        self.lines = f"{self.root}/parsed_lines"
        self.checkpoint = f"{self.root}/_checkpoint"


def _newest(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Highest batch number (below ``before``) that has a completely written partition in ``path``."""
    written = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*/_SUCCESS")
    found = written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(written) or []
    numbers = [int(f.getPath().getParent().getName().partition("=")[2]) for f in found]
    return max((n for n in numbers if before is None or n < before), default=None)


def _first_copies(rows: DataFrame) -> DataFrame:
    """The copy with the lowest line and list position of each review."""
    return rows.groupBy(*COPY_KEY).agg(F.min(F.struct(*DETAILS)).alias("first")).select(*COPY_KEY, "first.*")


def _reviews_before(spark: SparkSession, tables: ReviewStreamTables, batch_id: int | None = None) -> DataFrame:
    """Reviews of all batches (before ``batch_id``); copies may be among them."""
    merged = _newest(spark, tables.merged, batch_id)
    batches = spark.read.schema(f"{REVIEWS}, batch bigint").parquet(tables.reviews)
    if batch_id is not None:
        batches = batches.where(F.col("batch") < batch_id)
    if merged is None:
        return batches.drop("batch")
    return batches.where(F.col("batch") > merged).drop("batch").unionByName(
        spark.read.schema(REVIEWS).parquet(f"{tables.merged}/batch={merged}"))


def _write_reviews(parsed: DataFrame, path: str, translations: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Write the reviews of parsed lines with their date and sentiment label."""
    rows = review_plans.review_rows(review_plans.parse_review_lines(parsed))
    # Labelled with all their columns, as joining the labels to the texts may send every text to the driver.
    typed = review_plans.type_reviews(rows, keep=["raw_item_id", "raw_posted"])
    labelled = sentiment.label_reviews(typed, translations, lexicon, keep=["raw_item_id", "raw_posted", "raw_review"])
    return materialize(_first_copies(labelled), path)


def _write_counts(new: DataFrame, batch_id: int, tables: ReviewStreamTables) -> None:
    """Write the counts after this batch: the last ones, plus reviews that are new or replace a kept copy.

    Earlier reviews are only scanned for copies of the new ones.
    """
    spark = new.sparkSession
    key = F.xxhash64(*COPY_KEY)
    earlier = _reviews_before(spark, tables, batch_id).withColumn("key", key).join(
        new.select(key.alias("key")).distinct(), "key", "left_semi").drop("key")
    changes = _first_copies(earlier.unionByName(new)).withColumn("n", F.lit(1)).unionByName(
        _first_copies(earlier).withColumn("n", F.lit(-1))).where("posted is not null")
    counts = changes.select(F.year("posted").alias("year"), "sentiment", F.col("n").cast("bigint").alias("count"))
    last = _newest(spark, tables.counts, batch_id)
    if last is not None:
        counts = counts.unionByName(spark.read.parquet(f"{tables.counts}/batch={last}"))
    write_table(counts.groupBy("year", "sentiment").agg(F.sum("count").alias("count")).where("count > 0"),
                f"{tables.counts}/batch={batch_id}")


def merge_batch(batch: DataFrame, batch_id: int, tables: ReviewStreamTables, translations: DataFrame,
                lexicon: DataFrame, merge_every: int) -> None:
    """Add one micro-batch of feed lines to the quarantine, the reviews and the counts."""
    spark = batch.sparkSession
    parsed = materialize(parse_review_feed(batch), f"{tables.lines}/batch={batch_id}")
    write_table(review_plans.rejected_review_lines(parsed), f"{tables.quarantine}/batch={batch_id}")
    new = _write_reviews(parsed, f"{tables.reviews}/batch={batch_id}", translations, lexicon)
    _write_counts(new, batch_id, tables)
    if batch_id and batch_id % merge_every == 0 and _newest(spark, tables.merged) != batch_id - 1:
        write_table(_first_copies(_reviews_before(spark, tables, batch_id)), f"{tables.merged}/batch={batch_id - 1}")


def start_review_stream(spark: SparkSession, landing_dir: str, root: str, translations: DataFrame,
                        lexicon: DataFrame, merge_every: int = 100, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Stream feed files from ``landing_dir`` into the review tables under ``root``.

    Every ``merge_every`` batches, the reviews so far are merged into one table for faster reading.
    """
    tables = ReviewStreamTables(root)
    reader = spark.readStream.schema(REVIEW_FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(landing_dir).select("line_no", "line")
    writer = lines.writeStream.option("checkpointLocation", tables.checkpoint).foreachBatch(
        lambda batch, batch_id: merge_batch(batch, batch_id, tables, translations, lexicon, merge_every))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def streamed_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The reviews table as the stream has built it (same rows and columns as the batch cleaning)."""
    rows = _first_copies(_reviews_before(spark, ReviewStreamTables(root)))
    return review_plans.type_reviews(rows).select(*review_plans.REVIEW_COLUMNS)


def streamed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("line_no bigint, line string").parquet(ReviewStreamTables(root).quarantine)


def streamed_sentiment_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Review counts per (posted year, sentiment) after the last finished batch."""
    counts = ReviewStreamTables(root).counts
    return spark.read.parquet(f"{counts}/batch={_newest(spark, counts)}")
