"""Runnable corpus jobs: each takes a session and the folder holding the tables, and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.llm import mixing, near_duplicates, neighbours, packing, quality, shingle_join, token_files, token_lengths
from ludica.llm import web_archive
from ludica.llm.tokens import encoded_lengths, tokenizer_file
from ludica.sources.storage import materialize, new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to compact binary files and list what reading them back gives."""
    files = token_files.write_token_files(_table(spark, folder, "documents"), new_work_dir(spark, "token_files"),
                                          tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place the token ids of all documents in sequences of 1024 tokens."""
    pieces = packing.cut_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    listed = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(materialize(listed, f"{new_work_dir(spark, 'packing')}/pieces"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token totals of all documents for every context limit."""
    lengths = encoded_lengths(_table(spark, folder, "documents").select("text"), tokenizer_file("byte_bpe_50k.json"))
    return token_lengths.length_histogram(materialize(lengths, f"{new_work_dir(spark, 'token_counts')}/lengths"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents so that the sources share the words 5 : 2 : 1, and list what the mix takes of each."""
    sized = _table(spark, folder, "documents").select("doc_id", "source", mixing.word_count().alias("size"))
    mixed = mixing.mix(materialize(sized, f"{new_work_dir(spark, 'mixing')}/sizes"), weights=[5, 2, 1])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0,
                                         new_work_dir(spark, "neighbours"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as compressed WARC files and list the records that reading them back gives."""
    files = web_archive.write_archives(_table(spark, folder, "pages"), new_work_dir(spark, "archives"))

    def page_of(record_id: str):
        return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return web_archive.read_archives(files).select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of("refers_to").alias("refers_to"), "problem")


def text_quality(spark: SparkSession, folder: str, least_score: float = 0.7) -> DataFrame:
    """Score every document's quality with a classifier that a quarter of the documents has no part in.

    Without any labelled document to learn from, score and prediction are null.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    measured = materialize(quality.add_statistics(docs), f"{new_work_dir(spark, 'quality')}/statistics")
    measured = measured.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    try:
        model = quality.fit(measured.where(~F.col("held_out")).join(labels, "doc_id"), "quality")
        scored = quality.score_quality(measured, model)
    except quality.NoLabelsError:
        scored = measured.withColumn("score", F.lit(None).cast("double"))
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= least_score).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_join.linked_documents(_table(spark, folder, "documents"), new_work_dir(spark, "near_copies"),
                                         words=3, percent=90)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one that stays of each."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), new_work_dir(spark, "near_duplicates"), words=2)
