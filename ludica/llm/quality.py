"""Text quality from document statistics, by regularised quadratic discriminant analysis."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATISTICS = ["word_length", "repeated_words", "upper_case", "symbols", "bare_symbols", "digits"]

# Ordinary words that every text is taken to have besides its own.
PRIOR_WORDS = 10

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_SPACE = b" \t\n\r\x0b\x0c"
# Marks that prose is full of; other ASCII marks count as symbols.
_PROSE_MARKS = b".,;:'\"-()?"
_SYMBOLS = bytes(b for b in range(33, 127) if b not in _UPPER + _LOWER + _DIGITS + _PROSE_MARKS)


def text_statistics(text: str | None) -> list[float]:
    """The STATISTICS of a whole text, transformed so that those of similar texts are close to normal.

    Rates are counted as if PRIOR_WORDS words without anything special came with the text, so a short text,
    an empty one or null is judged by what it holds and not by how little that is.
    """
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n, size = len(words) + PRIOR_WORDS, len(raw)

    def count(kind: bytes) -> int:
        return size - len(raw.translate(None, kind))

    def rate(part: float, whole: float) -> float:
        return math.log(part / whole + 0.01)

    letters = count(_UPPER) + count(_LOWER) + 5 * PRIOR_WORDS
    repeated = sum(map(eq, words, islice(words, 1, None)))
    return [math.log((size - count(_SPACE) + 5 * PRIOR_WORDS) / n), rate(repeated, n), rate(count(_UPPER), letters),
            rate(count(_SYMBOLS), n), rate(words.count(b"|") + words.count(b"-") + words.count(b"*"), n),
            rate(count(_DIGITS), n)]


def add_statistics(docs: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """``docs`` with the statistics of each whole text instead of the text."""
    kept = [c for c in docs.columns if c not in (text, name)]
    schema = T.StructType([*docs.select(*[F.col(f"`{c}`") for c in kept]).schema.fields,
                           T.StructField(name, T.ArrayType(T.DoubleType()))])

    def measure(batches):
        for batch in batches:
            texts = batch.column(len(kept))
            values = pa.array([text_statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], values], [*kept, name])

    return docs.select(*[F.col(f"`{c}`") for c in [*kept, text]]).mapInArrow(measure, schema)


class NoLabelsError(ValueError):
    """There is no labelled row to learn from."""


@dataclass
class QuadraticDiscriminant:
    """Two normal densities, for class 0 and class 1, with their weights' log odds."""

    means: np.ndarray
    inverse_factors: np.ndarray
    log_scales: np.ndarray
    log_odds: float

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of statistics: difference of log densities plus prior odds."""
        density = []
        for mean, factor, scale in zip(self.means, self.inverse_factors, self.log_scales):
            density.append(-0.5 * np.square((statistics - mean) @ factor.T).sum(axis=1) - scale)
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0] + self.log_odds, -500, 500)))


def fit(labelled: DataFrame, label: str, shrinkage: float = 0.05, floor: float = 1e-3) -> QuadraticDiscriminant:
    """Fit on all rows whose label is 0 or 1, from sums that Spark adds up: one row per class reaches here.

    Each class covariance is drawn towards its own diagonal by ``shrinkage`` and to the covariance of both
    classes together by as much, and ``floor`` is added to its diagonal, so it can be inverted however few or
    alike the rows are. The Cholesky factors are inverted once and kept. A class without rows takes the mean
    and covariance of the other, so that scores then only say how common each class is.
    """
    width = len(STATISTICS)
    columns = [F.get("statistics", F.lit(i)) for i in range(width)]
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    rows = {r["label"]: r for r in labelled.where(F.col(label).isin(0, 1)).groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(c) for c in columns]).alias("sums"),
        F.array(*[F.sum(columns[i] * columns[j]) for i, j in pairs]).alias("products")).collect()}
    if not rows:
        raise NoLabelsError("no row is labelled 0 or 1")
    n, means, covariances = np.zeros(2), np.zeros((2, width)), np.zeros((2, width, width))
    for k, row in rows.items():
        n[k], means[k] = row["n"], np.array(row["sums"]) / row["n"]
        for (i, j), product in zip(pairs, row["products"]):
            covariances[k, i, j] = covariances[k, j, i] = product / row["n"] - means[k, i] * means[k, j]
    for k in (0, 1):
        if not n[k]:
            means[k], covariances[k] = means[1 - k], covariances[1 - k]
    pooled = np.tensordot(n / n.sum(), covariances, axes=1)
    factors, scales = [], []
    for covariance in covariances:
        regular = ((1 - 2 * shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance)) + shrinkage * pooled
                   + floor * np.eye(width))
        cholesky = np.linalg.cholesky(regular)
        factors.append(np.linalg.inv(cholesky))
        scales.append(np.log(np.diag(cholesky)).sum())
    return QuadraticDiscriminant(means, np.stack(factors), np.array(scales), float(np.log((n[1] + 1) / (n[0] + 1))))


def score_quality(measured: DataFrame, model: QuadraticDiscriminant, name: str = "score") -> DataFrame:
    """``measured`` with the probability of good quality instead of the statistics."""
    def score(batches):
        for batch in batches:
            at = batch.schema.get_field_index("statistics")
            values = batch.column(at).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield batch.set_column(at, name, pa.array(model.score(values), pa.float64()))

    schema = T.StructType([T.StructField(name, T.DoubleType()) if f.name == "statistics" else f
                           for f in measured.schema.fields])
    return measured.mapInArrow(score, schema)


def keep_good(docs: DataFrame, model: QuadraticDiscriminant, least_score: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose whole text scores at least ``least_score``, unchanged."""
    def keep(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            if batch.num_rows:
                scores = model.score(np.array([text_statistics(t.as_py()) for t in texts]))
                yield batch.filter(pa.array(scores >= least_score))

    return docs.mapInArrow(keep, docs.schema)
