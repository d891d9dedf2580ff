"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it has left and is written as a table before the next
one starts, so a lost executor repeats part of one stage at most. Every stage but the last returns the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.llm import mixing, packing, quality, shingle_join
from ludica.llm.tokens import tokenizer_file
from ludica.sources.storage import materialize, new_work_dir


def _numbered(docs: DataFrame) -> DataFrame:
    """Whole rows as one column, so that no column of theirs can clash with another, and a number for each."""
    return docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Learn from the labelled documents what good text is like and drop the others.

    Without any labelled document there is nothing to judge by, and all documents stay.
    """
    work = new_work_dir(spark, "quality")
    measured = materialize(quality.add_statistics(docs.select("doc_id", "text")), f"{work}/statistics")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    try:
        model = quality.fit(measured.join(labels, "doc_id"), "quality")
    except quality.NoLabelsError:
        return docs
    return quality.keep_good(docs, model, least_score=0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares most of its five-word shingles.

    Rows are compared one by one, so an id may be missing or stand for several texts; rows with an id go before
    those without. Documents without words are no copies of each other, unless they repeat both id and text.
    """
    work = new_work_dir(spark, "near_copies")
    documents = materialize(_numbered(docs), f"{work}/rows")
    rows = documents.select("row", "document.doc_id", "document.text")
    linked = shingle_join.linked_documents(rows, work, words=5, percent=80, doc_id="row")
    blank = F.when(~F.col("text").rlike(mixing.WORD), F.col("text")).alias("blank")
    members = rows.select("row", "doc_id", blank).join(linked.withColumnRenamed("doc_id", "row"), "row")
    has_words = F.col("n_shingles") > 0
    kept = (members.groupBy(F.when(has_words, F.col("component_id")), F.when(~has_words, F.col("doc_id")), "blank")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")))
    return documents.join(kept.select("first.row"), "row", "left_semi").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources share the words 5 : 2 : 1."""
    numbered = _numbered(docs).withColumn("size", mixing.word_count("document.text"))
    rows = materialize(numbered, f"{new_work_dir(spark, 'mixing')}/rows")
    # The mix is decided on narrow rows; the texts move once, to meet their number of copies.
    taken = mixing.mix(rows.select("row", "document.doc_id", "document.source", "size"), weights=[5, 2, 1])
    return (rows.join(taken.where("copies > 0").select("row", "copies"), "row")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("document.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, cut and placed in sequences of 1024 tokens."""
    pieces = packing.cut_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return packing.pack(materialize(pieces, f"{new_work_dir(spark, 'packing')}/pieces"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, over the documents in ``folder``."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"{work}/{name}")
    return docs
