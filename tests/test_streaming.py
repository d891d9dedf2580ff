import pytest
from pyspark.errors import StreamingQueryException

from ludica.plans.library import clean_user_items
from ludica.plans import reviews as review_plans
from ludica.plans import reports, sentiment
from ludica.streaming import reviews as review_stream
from ludica.streaming.user_items import start_user_items_stream


def land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


EXPORT = ("user_id string, items_count bigint, account_no string, user_url string, item_id string, "
          "item_name string, playtime_forever bigint, playtime_2weeks bigint, exported_at timestamp")


def test_user_items_stream_resumes_without_loss(spark, work):
    import datetime
    t = datetime.datetime(2017, 1, 1)
    first = [("u1", 2, "1", "x", "10", "A", 5, 0, t), ("u1", 2, "1", "x", "10", "A", 5, 0, t)]
    second = [("u2", 1, "2", "y", None, None, None, None, t), ("u3", 1, "3", "z", "7x", "B", 1, 0, t)]
    landing, table, ckpt = f"{work}/landing", f"{work}/table", f"{work}/ckpt"
    land(spark, first, EXPORT, f"{landing}/a")
    start_user_items_stream(spark, f"{landing}/*", table, ckpt).awaitTermination()
    land(spark, second, EXPORT, f"{landing}/b")
    start_user_items_stream(spark, f"{landing}/*", table, ckpt).awaitTermination()
    start_user_items_stream(spark, f"{landing}/*", table, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    expected = sorted(tuple(r) for r in clean_user_items(spark.createDataFrame(first + second, EXPORT)).collect())
    assert got == expected and len(got) == 3


FEED = "line_no bigint, received_at timestamp, line string"


def test_review_stream_converges_to_batch(spark, work, monkeypatch):
    import datetime
    t = datetime.datetime(2017, 1, 1)
    # Made-up feed lines: a copy that arrives late with a lower line number, a bad line, a blank review.
    r1 = "{'user_id': 'u1', 'reviews': [{'item_id': '10', 'posted': 'Posted May 1, 2014.', 'recommend': True, 'review': 'good fun'}]}"
    r2 = "{'user_id': 'u2', 'reviews': [{'item_id': '20', 'posted': 'Posted June 2.', 'recommend': False, 'review': 'bad!!'}, {'item_id': '20', 'posted': 'Posted June 3, 2015.', 'recommend': False, 'review': '!!!'}]}"
    early = [(5, t, r1), (6, t, "{'user_id': 'u9', 'reviews': [")]
    late = [(2, t, r1.replace("May 1, 2014", "May 9, 2013")), (7, t, r2)]
    lexicon = spark.createDataFrame([("good", 0.1, 0.2, 0.7), ("bad", 0.8, 0.1, 0.1)],
                                    "term string, neg double, neu double, pos double")
    translations = spark.createDataFrame([], "lang string, text_sha2 string, text_en string")
    landing = f"{work}/landing"
    land(spark, early, FEED, f"{landing}/a")
    review_stream.start_review_stream(spark, f"{landing}/*", work, translations, lexicon, merge_every=1).awaitTermination()
    land(spark, late, FEED, f"{landing}/b")
    with monkeypatch.context() as stop:  # after the batch's reviews are written, before its counts are
        stop.delattr(review_stream, "_write_counts")
        with pytest.raises(StreamingQueryException):
            review_stream.start_review_stream(spark, f"{landing}/*", work, translations, lexicon).awaitTermination()
    review_stream.start_review_stream(spark, f"{landing}/*", work, translations, lexicon, merge_every=1).awaitTermination()
    review_stream.start_review_stream(spark, f"{landing}/*", work, translations, lexicon, merge_every=1).awaitTermination()

    feed = spark.createDataFrame(early + late, FEED)
    batch_rows = review_plans.clean_review_rows(feed)
    batch = sorted(tuple(r) for r in batch_rows.select(*review_plans.REVIEW_COLUMNS).collect())
    streamed = sorted(tuple(r) for r in review_stream.streamed_reviews(spark, work).collect())
    assert streamed == batch and [r[0] for r in streamed] == [2, 7, 7]
    assert [r.line_no for r in review_stream.streamed_quarantine(spark, work).collect()] == [6]
    counts = reports.sentiment_by_year(sentiment.label_reviews(batch_rows, translations, lexicon))
    assert sorted(tuple(r) for r in review_stream.streamed_sentiment_by_year(spark, work).collect()) == sorted(
        tuple(r) for r in counts.select("year", "sentiment", "count").collect())


def test_streamed_texts_are_labelled_without_a_second_join(spark, monkeypatch):
    monkeypatch.setattr(review_stream, "materialize", lambda df, path: df)
    parsed = spark.createDataFrame([], "line_no bigint, user_id string, user_url string, accepted boolean, reviews array<struct<"
                                   "item_id string, posted string, recommend boolean, review string>>").repartition(2)
    lexicon = spark.createDataFrame([], "term string, neg double, neu double, pos double")
    translations = spark.createDataFrame([], "lang string, text_sha2 string, text_en string")
    written = review_stream._write_reviews(parsed, "", translations, lexicon)
    # The reviews are read once with their texts and once for the words in them.
    assert written._jdf.queryExecution().analyzed().toString().count("posexplode(reviews") == 2
