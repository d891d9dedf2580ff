"""The corpus pipeline on a small invented corpus with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ludica.llm import runs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def corpus(spark, work):
    choose = random.Random(8)
    words = [f"{a}{b}" for a in "river house green light often walks under".split() for b in ("", "s", "ing", "ed")]
    rows, labels = [], []
    for i in range(300):
        good = i % 5 > 0
        text = " ".join(choose.choices(words, k=choose.randint(20, 80)))
        rows.append((i, text if good else text.upper().replace(" ", "!! | "), "en", choose.choice(["a", "b", None]), 1))
        labels.append((i, int(good)))
    rows += [(1000, rows[1][1], "en", "a", 1), rows[2], (1001, None, None, "a", None), (1002, "", "en", "c", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{work}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{work}/labels.parquet")
    return work


def test_each_stage_takes_effect(spark, corpus):
    docs = raw = spark.read.parquet(f"{corpus}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpus)
        docs.write.parquet(f"{corpus}/{name}")
        docs = left[name] = spark.read.parquet(f"{corpus}/{name}")
        assert name == "packing" or docs.columns == raw.columns
    kept = [r["doc_id"] for r in left["quality"].collect()]
    assert {i for i in kept if i < 300} == {i for i in range(300) if i % 5} and kept.count(2) == 2
    single = [r["doc_id"] for r in left["near_copies"].collect()]
    assert 1000 not in single and sorted(single) == sorted({*kept} - {1000})
    assert {r["doc_id"] for r in left["mixing"].collect()} <= set(single)
    packed = left["packing"].groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0]
    assert packed <= 1024


def test_near_copies_are_told_apart_without_ids(spark, work):
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, a), (5, a + " end"), (5, b), (None, a), (None, c), (None, c + " end"), (7, ""), (7, ""), (7, None), (8, "")]
    docs = spark.createDataFrame([(i, text, "en", "a", 1) for i, text in rows], SCHEMA)
    left = [(r["doc_id"], "-" if r["text"] is None else r["text"].removesuffix(" end"))
            for r in corpus_pipeline.drop_near_copies(spark, docs, work).collect()]
    assert sorted(left, key=str) == sorted([(1, a), (5, b), (None, c), (7, ""), (7, "-"), (8, "")], key=str)


def test_stages_keep_columns_of_any_name(spark, work):
    names = ["row", "size", "copy", "copies", "document", "_first", "_rank", "statistics"]
    docs = spark.createDataFrame([(i, f"text number {i} of its own", "en", "a", 1) for i in range(30)], SCHEMA)
    docs = docs.select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{work}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, work)
        assert left.columns == docs.columns and sorted(left.collect()) == sorted(docs.collect()), name
    assert corpus_pipeline.pack_sequences(spark, docs, work).select("doc_id").distinct().count() == 30


def test_pipeline_takes_an_empty_corpus(spark, work):
    docs = spark.createDataFrame([], SCHEMA)
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{work}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, work)
        assert docs.count() == 0


def test_documents_without_labels_are_kept_and_not_scored(spark, work):
    docs = spark.createDataFrame([(1, "some text", "en", "a", 9), (2, None, "en", "a", None)], SCHEMA)
    docs.write.parquet(f"{work}/documents.parquet")
    spark.createDataFrame([(3, 1)], "doc_id long, quality int").write.parquet(f"{work}/labels.parquet")
    assert sorted(corpus_pipeline.keep_good_documents(spark, docs, work).collect()) == sorted(docs.collect())
    assert {(r["doc_id"], r["score"], r["predicted"]) for r in runs.text_quality(spark, work).collect()} == {
        (1, None, None), (2, None, None)}
