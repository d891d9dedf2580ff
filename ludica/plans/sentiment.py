"""Review language, supplied translations, token chunks, lexicon scores and sentiment labels.

Scoring is a join, not a per-row model call: tokens are exploded with their position, matched against the
lexicon with a join, and only matched tokens travel on, aggregated per
chunk on the map side. Labels are 0 negative, 1 neutral, 2 positive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludica.functions.text import review_tokens
from ludica.plans.trained_sentiment import score_texts, sentiment_of

KEY = ["line_no", "review_pos"]
CHUNK_SIZE = 510
FAILED_CHUNK_NEUTRAL = 0.6
LABEL_DIGITS = 9


def best_translations(translations: DataFrame) -> DataFrame:
    """One usable translation per text hash: rows with English text, smallest lang first."""
    usable = translations.filter(F.col("text_en").isNotNull())
    best = F.min(F.struct("lang", "text_en")).alias("best")
    return usable.groupBy("text_sha2").agg(best) \
        .select("text_sha2", F.col("best.lang").alias("lang"), F.col("best.text_en").alias("text_en"))


def translate(reviews: DataFrame, translations: DataFrame) -> DataFrame:
    """``reviews`` plus lang, translated and text: English text matched by the SHA-256 of the raw review.

    Blank reviews are never translated. ``reviews`` must carry ``raw_review`` and ``is_blank``.
    """
    hashed = reviews.withColumn("_sha2", F.when(~F.col("is_blank"), F.sha2(F.col("raw_review"), 256)))
    best = best_translations(translations).withColumnRenamed("lang", "_lang")
    joined = hashed.join(best, hashed._sha2 == best.text_sha2, "left")
    matched = F.col("text_en").isNotNull()
    return joined.select(*reviews.columns, F.when(matched, F.col("_lang")).alias("lang"),
                         matched.alias("translated"),
                         F.when(matched, F.col("text_en")).otherwise(F.col("raw_review")).alias("text"))


def apply_translations(reviews: DataFrame, translations: DataFrame) -> DataFrame:
    """Key, lang, translated and text (supplied English text, else the raw review) per review."""
    return translate(reviews, translations).select(*KEY, "lang", "translated", "text")


def _chunk_arrays(tokens: Column, size: int) -> Column:
    n = F.size(tokens)
    starts = F.sequence(F.lit(0), F.ceil(n / F.lit(size)).cast("int") - 1)
    return F.when(n > 0, F.transform(starts, lambda k: F.slice(tokens, k * size + 1, size)))


def chunk_review_tokens(translated: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Consecutive, non-overlapping chunks of ``size`` tokens per non-blank review (narrow, no shuffle)."""
    tokens = review_tokens(F.col("text"))
    chunks = translated.filter(~F.col("is_blank")) \
        .select(*KEY, F.posexplode(_chunk_arrays(tokens, size)).alias("chunk_no", "tokens"))
    return chunks.select(*KEY, F.col("chunk_no").cast("int").alias("chunk_no"),
                         F.size("tokens").alias("n_tokens"), "tokens")


def _matched_token_scores(chunks: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per chunk with at least one lexicon token: matched count and summed class weights."""
    tokens = chunks.select(*KEY, "chunk_no", F.explode("tokens").alias("term"))
    lex = lexicon.select("term", "neg", "neu", "pos")
    return tokens.join(lex, "term").groupBy(*KEY, "chunk_no").agg(
        F.count(F.lit(1)).alias("matched"), F.sum("neg").alias("neg_sum"),
        F.sum("neu").alias("neu_sum"), F.sum("pos").alias("pos_sum"))


def score_review_chunks(chunks: DataFrame, lexicon: DataFrame) -> DataFrame:
    """neg, neu, pos per chunk: means over matched tokens; a chunk without one has neu 0.6 only."""
    sums = _matched_token_scores(chunks, lexicon)
    joined = chunks.select(*KEY, "chunk_no").join(sums, [*KEY, "chunk_no"], "left")
    matched = F.coalesce(F.col("matched"), F.lit(0)).cast("int")
    return joined.select(
        *KEY, "chunk_no", matched.alias("matched"),
        (F.col("neg_sum") / F.col("matched")).alias("neg"),
        F.coalesce(F.col("neu_sum") / F.col("matched"), F.lit(FAILED_CHUNK_NEUTRAL)).alias("neu"),
        (F.col("pos_sum") / F.col("matched")).alias("pos"))


def label_from_scores(neg: Column, neu: Column, pos: Column) -> Column:
    """Class with the highest score rounded to 9 places; ties go to the lower label; null never wins."""
    scores = [F.round(c, LABEL_DIGITS) for c in (neg, neu, pos)]
    best = F.greatest(*scores)
    return (F.when(best.isNull(), F.lit(1))
            .when(scores[0] == best, F.lit(0))
            .when(scores[1] == best, F.lit(1))
            .otherwise(F.lit(2)))


def label_reviews(reviews: DataFrame, translations: DataFrame, scorer: DataFrame | PipelineModel,
                  size: int = CHUNK_SIZE, keep: Sequence[str] = ()) -> DataFrame:
    """One sentiment label per cleaned review (blank reviews are neutral); the text is only kept if ``keep`` names it.

    ``scorer`` is a lexicon (term, neg, neu, pos) or a pipeline from ``trained_sentiment``, which reads whole texts.
    """
    translated = translate(reviews, translations)
    if isinstance(scorer, PipelineModel):
        texts = translated.withColumn("text", F.when(~F.col("is_blank"), F.col("text")))
        return score_texts(texts, scorer).select(*KEY, "user_id", "item_id", "posted", "recommend", *keep,
                                                 sentiment_of(F.col("score")).alias("sentiment"))
    return _label_by_lexicon(translated, scorer, size, keep)


def _label_by_lexicon(translated: DataFrame, lexicon: DataFrame, size: int, keep: Sequence[str]) -> DataFrame:
    """Labels from the mean scores of each review's chunks.

    ``reviews`` are cleaned review rows still carrying ``raw_review``. Only matched chunks are aggregated:
    a review's chunk count follows from its token count, and each chunk without a lexicon token adds 0.6 to
    the neutral mean. Token positions come from one ``posexplode`` of the whole token list (chunk = position
    div ``size``), so no chunk arrays are built.
    """
    tokens = review_tokens(F.col("text"))
    n_chunks = F.when(F.col("is_blank"), F.lit(0)).otherwise(F.ceil(F.size(tokens) / F.lit(size)))
    base = translated.select(*KEY, "user_id", "item_id", "posted", "recommend", *keep, "is_blank",
                             n_chunks.cast("int").alias("n_chunks"))
    exploded = translated.filter(~F.col("is_blank")) \
        .select(*KEY, F.posexplode(tokens).alias("pos_in_review", "term")) \
        .select(*KEY, (F.col("pos_in_review") / size).cast("int").alias("chunk_no"), "term")
    lex = lexicon.select("term", "neg", "neu", "pos")
    per_chunk = exploded.join(lex, "term").groupBy(*KEY, "chunk_no").agg(
        (F.sum("neg") / F.count(F.lit(1))).alias("neg"), (F.sum("neu") / F.count(F.lit(1))).alias("neu"),
        (F.sum("pos") / F.count(F.lit(1))).alias("pos"))
    per_review = per_chunk.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_matched"), F.sum("neg").alias("neg_sum"),
        F.sum("neu").alias("neu_sum"), F.sum("pos").alias("pos_sum"))
    joined = base.join(per_review, KEY, "left")
    n_matched = F.coalesce(F.col("n_matched"), F.lit(0))
    neu = (F.coalesce(F.col("neu_sum"), F.lit(0.0))
           + F.lit(FAILED_CHUNK_NEUTRAL) * (F.col("n_chunks") - n_matched)) / F.col("n_chunks")
    neg = F.col("neg_sum") / F.col("n_matched")
    pos = F.col("pos_sum") / F.col("n_matched")
    sentiment = F.when(F.col("is_blank") | (F.col("n_chunks") == 0), F.lit(1)) \
        .otherwise(label_from_scores(neg, neu, pos))
    return joined.select(*KEY, "user_id", "item_id", "posted", "recommend", *keep,
                         sentiment.cast("int").alias("sentiment"))


def fit_language_profiles(samples: DataFrame, text_col: str = "text", lang_col: str = "lang") -> PipelineModel:
    """Word profiles per language: lower-cased letter runs, counted, and a multinomial naive Bayes model.

    Punctuation and case never reach the model. The model is small (one weight per word and language)
    and is applied on the executors as a narrow map.
    """
    stages = [
        StringIndexer(inputCol=lang_col, outputCol="_label"),
        RegexTokenizer(inputCol=text_col, outputCol="_words", pattern="\\p{L}+", gaps=False,
                       toLowercase=True),
        CountVectorizer(inputCol="_words", outputCol="_features", minDF=1.0),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                   modelType="multinomial", smoothing=1.0),
    ]
    model = Pipeline(stages=stages).fit(samples.select(text_col, lang_col))
    labels = model.stages[0].labels
    return PipelineModel(stages=[*model.stages[1:], IndexToString(inputCol="_prediction",
                                                                   outputCol="_lang", labels=labels)])


def detect_review_language(reviews: DataFrame, model: PipelineModel, text_col: str = "review") -> DataFrame:
    """Language of each review (null for blank ones), keyed by (line_no, review_pos)."""
    usable = reviews.filter(~F.col("is_blank")).select(*KEY, F.col(text_col).alias("text"))
    tagged = model.transform(usable).select(*KEY, F.col("_lang").alias("lang"))
    return reviews.select(*KEY).join(tagged, KEY, "left")


def translation_work_list(reviews: DataFrame, translations: DataFrame, model: PipelineModel) -> DataFrame:
    """Every non-English review text without an English version, once: text_sha2, lang, text, reviews.

    Only texts that lack a translation are looked at, each once however many ``reviews`` have it. A translation
    supplied under any language takes its text off the list; one without English text does not.
    """
    texts = (reviews.where(~F.col("is_blank")).groupBy("raw_review")
             .agg(F.first("review").alias("text"), F.count(F.lit(1)).alias("reviews"))
             .withColumn("text_sha2", F.sha2("raw_review", 256)))
    done = translations.where("text_en is not null").select("text_sha2")
    tagged = model.transform(texts.join(done, "text_sha2", "left_anti"))
    return tagged.where(F.col("_lang") != "en").select(
        "text_sha2", F.col("_lang").alias("lang"), F.col("raw_review").alias("text"), "reviews")
