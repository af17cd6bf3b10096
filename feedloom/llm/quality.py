"""Text quality learned from trusted good documents and unlabelled web text."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm.text import id_remainder

#: Trusted positives and unlabelled documents that the classifier is fitted on, at most.
SAMPLE = 20_000
THRESHOLD = 0.3
_ALL = bytes(range(256))
_LETTERS = bytes(c for c in _ALL if c >= 128 or chr(c).isalpha())
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PLAIN = _LETTERS + b" \t\r\n.,;:'\"-()?0123456789"
FEATURES = ("symbols", "capitals", "digits", "doubled words", "repeated words", "one-sign words", "word length",
            "repeated lines", "words")


def features(text: str | None) -> list[float]:
    """What the shape of a text tells of its quality; shares lie in 0 to 1, and an empty text has zeros."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    size, n, lines = len(raw), len(words), [line for line in raw.split(b"\n") if line]
    letters = size - len(raw.translate(None, _LETTERS))
    return [
        len(raw.translate(None, _PLAIN)) / size,
        (size - len(raw.translate(None, _UPPER))) / max(letters, 1),
        (size - len(raw.translate(None, b"0123456789"))) / size,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(words)) / n,
        sum(len(word) == 1 and not word.isalnum() for word in words) / n,
        min(letters / n / 20, 1.0),
        1 - len(set(lines)) / max(len(lines), 1),
        min(np.log1p(n) / 12, 1.0),
    ]


class Scorer:
    """A logistic model over the features and their square roots, which tell small shares apart."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray):
        self.mean, self.scale, self.weights = mean, scale, weights

    @staticmethod
    def _wide(rows: np.ndarray) -> np.ndarray:
        return np.hstack([rows, np.sqrt(rows)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        z = (self._wide(rows) - self.mean) / self.scale @ self.weights[1:] + self.weights[0]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    @classmethod
    def fit(cls, positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.03) -> Scorer:
        """Minimise the non-negative unbiased risk of positive and unlabelled rows.

        The risk of calling negatives positive is that of the unlabelled rows less ``prior`` times that of the
        positives. Where sampling makes it negative, the step goes the other way for that part, so the
        model can't gain by overfitting.
        """
        p, u = cls._wide(positive), cls._wide(unlabelled)
        mean, scale = u.mean(axis=0), u.std(axis=0) + 1e-3
        p, u = (np.hstack([np.ones((len(x), 1)), (x - mean) / scale]) for x in (p, u))
        weights, first, second = np.zeros(p.shape[1]), 0.0, 0.0
        for step in range(1, steps + 1):
            at_p, at_u = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (p, u))
            negative_risk = -np.log1p(-np.minimum(at_u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(at_p, 1 - 1e-12)).mean()
            of_negatives = u.T @ at_u / len(u) - prior * p.T @ at_p / len(p)
            of_positives = prior * p.T @ (at_p - 1) / len(p)
            slope = (of_positives + of_negatives if negative_risk >= 0 else -of_negatives) + 1e-4 * weights
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            weights = weights - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        return cls(mean, scale, weights)


def _sampled_features(docs: DataFrame, ids: DataFrame, most: int) -> np.ndarray:
    """Features of up to ``most`` documents of ``ids``, chosen by the hash of the id."""
    chosen = ids.filter(F.col("doc_id").isNotNull()).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = (docs.join(F.broadcast(chosen), "doc_id", "left_semi").select(_features(F.col("text")).alias("x")).collect())
    return np.array([row.x for row in rows], dtype=float).reshape(-1, len(FEATURES))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _features(texts: pd.Series) -> pd.Series:
    return texts.map(features, na_action=None)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Scorer | None:
    """Fit on up to ``sample`` trusted positives and as many unlabelled documents.

    Positives are documents that ``labels`` marks with quality 1; the class prior is estimated as
    their share of all marks. The unlabelled rows are drawn from the whole of ``docs``, whatever their
    marks. Without a positive or a document there is nothing to learn and the result is None.
    """
    prior = labels.agg(F.avg("quality")).first()[0]
    positive = _sampled_features(docs, labels.filter("quality = 1").select("doc_id"), sample)
    unlabelled = _sampled_features(docs, docs.select("doc_id"), sample)
    if prior is None or not len(positive) or not len(unlabelled):
        return None
    return Scorer.fit(positive, unlabelled, min(prior, 0.99))


def quality_score(text: Column, scorer: Scorer | None) -> Column:
    """Likelihood (0 to 1) that a text is good; 0.5 for all where nothing was learned."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([features(text) for text in texts], dtype=float).reshape(-1, len(FEATURES))
            yield pd.Series(scorer.score(rows) if scorer else np.full(len(rows), 0.5))

    return score(text)


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels that may be learned from: ids whose crc32 isn't divisible by 5."""
    return labels.filter(id_remainder("doc_id", 5) != 0)


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id, held_out, score, and predicted (1 where the score is 0.3 or more) of every row of ``docs``.

    NULL and empty texts get the score of a text with all features at zero.
    """
    scorer = fit_quality(docs, training_labels(labels), sample)
    return (docs.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), quality_score(F.col("text"), scorer).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier doesn't reject, all columns kept."""
    scorer = fit_quality(docs, training_labels(labels))
    return docs.filter(quality_score(F.col("text"), scorer) >= THRESHOLD)


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document with a classifier learned from positive labels and web text."""
    read = spark.read.parquet
    return score_quality(read(f"{tables_dir}/documents.parquet"), read(f"{tables_dir}/labels.parquet"))
