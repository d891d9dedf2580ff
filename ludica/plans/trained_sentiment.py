"""A sentiment scorer learned from reviewers' own recommend flags, to use in place of the lexicon.

The scorer is an MLlib naive Bayes pipeline over hashed words, learned in one pass; it can be saved, loaded and
applied to any table of texts. Recommending and other reviews weigh the same in training, however rare one of them is, so a score
of one half means that a text says as much for as against an item.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludica.functions.text import review_tokens

# Scores up to the first value are negative, from the second on positive, and neutral between.
NEUTRAL_SCORES = (0.4, 0.6)


def fit_sentiment_scorer(reviews: DataFrame, text: str = "text", recommend: str = "recommend", n_features: int = 1 << 16) -> PipelineModel | None:
    """Learn to tell recommending reviews from others by their texts; None if only one kind is given.

    Rows without text or flag are left out.
    """
    rows = reviews.select(review_tokens(F.col(text)).alias("tokens"), F.col(recommend).cast("double").alias("label")).where(
        "tokens is not null and label is not null")
    n, positive = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if positive in (0, n):
        return None
    weight = F.when(F.col("label") == 1, n / (2 * positive)).otherwise(n / (2 * (n - positive)))
    stages = [HashingTF(inputCol="tokens", outputCol="features", numFeatures=n_features, binary=True),
              NaiveBayes(weightCol="weight")]
    return Pipeline(stages=stages).fit(rows.withColumn("weight", weight))


def save_scorer(scorer: PipelineModel, path: str) -> None:
    scorer.write().overwrite().save(path)


def load_scorer(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score_texts(rows: DataFrame, scorer: PipelineModel | None, text: str = "text") -> DataFrame:
    """``rows`` with ``score``, 0 to 1, higher for more positive texts; it depends on the text alone.

    Null texts get null. Without a scorer nothing is known for or against any text, and all get one half.
    """
    if scorer is None:
        return rows.withColumn("score", F.when(F.col(text).isNotNull(), 0.5))
    given = rows.select(F.struct(*rows.columns).alias("row"), F.coalesce(review_tokens(F.col(text)), F.array().cast(
        "array<string>")).alias("tokens"))
    logs = vector_to_array("rawPrediction")
    # Words are not independent: taken as such, the odds of a long text would always be extreme.
    odds = (logs[1] - logs[0]) / F.sqrt(1 + F.size(F.array_distinct("tokens")))
    return scorer.transform(given).select("row.*", (1 / (1 + F.exp(-odds))).alias("score")).withColumn(
        "score", F.when(F.col(text).isNotNull(), F.col("score")))


def sentiment_of(score: Column) -> Column:
    """0 negative, 1 neutral, 2 positive; a missing score is neutral."""
    low, high = NEUTRAL_SCORES
    return F.when(score <= low, 0).when(score >= high, 2).otherwise(1)
