"""Bradley-Terry quality ranking of documents.

Labelled documents give preference pairs: a good document beats a bad one. A
linear score is learned by logistic loss on the pairs' feature differences, as
in the Bradley-Terry model, and cut at the quantile that the share of bad
labels gives. Features describe form only: symbols, capitals, repetition,
word lengths. All of them are shares, so texts of any length compare.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.common import held_out, read_documents
from tidelog.session import ship_package

# Labelled documents the model is fitted on at most, and the pairs drawn from them.
SAMPLE_SIZE = 20_000
PAIRS = 60_000

# A document is accepted from this score on; the learned quantile is mapped to it.
ACCEPT = 0.7

_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>@^~=+_\\\\{}[]/"
_STOPS = b".,;:?"


def features(text: str | None) -> list[float]:
    """Form features of a whole text, each between 0 and about 1; all zero without words."""
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    if not n:
        return [0.0] * FEATURES
    share = lambda chars: (len(data) - len(data.translate(None, chars)))
    letters = max(1, share(_LETTERS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    runs = Counter(zip(words, words[1:], words[2:]))
    shares = [
        share(_SYMBOLS) / n,
        share(b"!") / n,
        share(b"|") / n,
        share(_CAPITALS) / letters,
        share(_DIGITS) / len(data),
        share(_STOPS) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        1 - len(runs) / max(1, n - 2),
        1 - len(set(lines)) / max(1, len(lines)),
        sum(map((4).__gt__, map(len, words))) / n,
    ]
    shares = [min(1.0, x) for x in shares]
    # The square roots tell small shares from none.
    return [*shares, *(x ** 0.5 for x in shares), min(1.0, letters / n / 20), min(1.0, np.log1p(n) / 10)]


FEATURES = 22


@dataclass(frozen=True)
class Ranking:
    """A fitted score: weights of the features, and the score where acceptance begins."""

    weights: np.ndarray
    cut: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; ``ACCEPT`` lies at the learned quantile."""
        edge = np.log(ACCEPT / (1 - ACCEPT))
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights - self.cut + edge, -40, 40)))


def fit_ranking(rows: np.ndarray, good: np.ndarray, pairs: int = PAIRS, penalty: float = 1e-4, seed: int = 0) -> Ranking:
    """Fit on feature rows and their 0/1 labels. With one kind of label only, all documents score alike."""
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return Ranking(np.zeros(FEATURES), -3.0 if len(better) or not len(worse) else 3.0)
    rng = np.random.default_rng(seed)
    # Each document takes part about equally often in the pairs of its side.
    n = max(pairs, len(better), len(worse))
    deal = lambda side: rng.permutation(np.resize(side, n))
    gaps = rows[deal(better)] - rows[deal(worse)]
    weights = np.zeros(FEATURES)
    for _ in range(25):  # Newton steps on the mean logistic loss
        lost = 1 / (1 + np.exp(np.clip(gaps @ weights, -40, 40)))
        slope = penalty * weights - gaps.T @ lost / n
        curve = (gaps * (lost * (1 - lost))[:, None]).T @ gaps / n + penalty * np.eye(FEATURES)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    scores = np.sort(rows @ weights)
    at = len(worse)
    return Ranking(weights, float(scores[at - 1:at + 1].mean()))


def train(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE) -> Ranking:
    """Fit on at most ``sample_size`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and quality (1 good, 0 bad; null is no label).
    Only the sample's features reach the driver.
    """
    ship_package(docs.sparkSession)
    sample = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)

    def describe(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id") \
        .select("quality", F.arrow_udf(describe, "array<double>")("text").alias("x")).toArrow()
    x = np.array(rows.column("x").to_pylist(), float).reshape(-1, FEATURES)
    return fit_ranking(x, rows.column("quality").to_numpy() > 0)


def quality_score(ranking: Ranking, text: Column) -> Column:
    """Score (0 to 1) of whole texts; null texts count as empty."""
    def score(texts: pa.Array) -> pa.Array:
        rows = np.array([features(t.as_py()) for t in texts], float).reshape(-1, FEATURES)
        return pa.array(ranking.scores(rows))

    # Marked non-deterministic only so that the optimizer never runs it twice for one row.
    return F.arrow_udf(score, "double").asNondeterministic()(text)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose learned score is at least ``ACCEPT``, with their columns.

    Null texts count as empty. Rows are judged by their text alone, so repeated
    rows stay or go together.
    """
    ranking = train(docs, labels)
    return docs.filter(quality_score(ranking, F.col("text")) >= ACCEPT)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The quality labels of a folder outside the held-out quarter."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return labels.filter(~held_out(F.col("doc_id"), 4, 2)).select("doc_id", "quality")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned outside the held-out quarter of the ids."""
    docs = read_documents(spark, folder)
    ranking = train(docs, training_labels(spark, folder))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"),
                         quality_score(ranking, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
