"""Quality classifier: ordinal cumulative-link regression on graded documents."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import documents
from hackney.sources.tables import read_table

# Features are hashed to so many weights.
WEIGHTS = 1 << 18
# Graded documents that the model is fitted on at most, chosen by a hash of their id.
SAMPLE = 12_000
# A feature must occur in so many of them to get a weight.
LEAST_DOCUMENTS = 4
# Words whose features one worker remembers; a full memory starts anew.
REMEMBERED = 400_000


class WordFeatures(dict):
    """The hashed features of a word: its letters, its first letters, and its case and marks."""

    def __missing__(self, word: str) -> bytes:
        from xxhash import xxh3_64_intdigest

        letters = word.strip("!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~")
        lower = letters.lower()
        shape = ("U" if letters.isupper() and len(letters) > 1 else "l") + word[len(letters):][-3:]
        names = [f"w {lower}", f"p4 {lower[:4]}", f"p5 {lower[:5]}", f"s {shape}"]
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = np.array([xxh3_64_intdigest(n) % WEIGHTS for n in names], "<u4").tobytes()
        return found


@lru_cache(maxsize=1)
def word_features() -> WordFeatures:
    return WordFeatures()


def features(text: str) -> np.ndarray:
    """The distinct features of a whole text, with how much of it repeats and how long it is."""
    words = text.split()
    if not words:
        return np.zeros(1, np.uint32)
    different = set(words)
    repeats = int(10 * sum(map(eq, words, words[1:])) / len(words))
    variety = int(10 * len(different) / len(words))
    extra = np.array([1 + repeats, 21 + variety, 41 + len(words).bit_length()], np.uint32)
    known = word_features()
    return np.unique(np.concatenate([extra, np.frombuffer(b"".join(map(known.__getitem__, different)), np.uint32)]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Shared weights and rising thresholds: P(grade > k) = sigmoid(score - threshold k)."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the probabilities of a grade above 0, above 1 and so on."""
        return _sigmoid(scores[:, None] - self.thresholds)


def fit(rows: list[np.ndarray], grades: np.ndarray, steps: int = 150, rate: float = 0.05, decay: float = 2e-4) -> OrdinalModel:
    """Maximise the likelihood of ``grades`` (0, 1, ...) by gradient steps over all rows."""
    top = max(1, int(grades.max(initial=1)))
    weights, thresholds = np.zeros(WEIGHTS), np.linspace(-1, 1, top) if top > 1 else np.zeros(1)
    if not len(rows):
        return OrdinalModel(weights, thresholds - 40)  # nothing is known against any document
    sizes = np.array([len(r) for r in rows])
    where, starts = np.concatenate(rows).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)[:-1]])
    usual = np.bincount(where, minlength=WEIGHTS) >= LEAST_DOCUMENTS
    above, n = np.arange(top), len(rows)
    state = [np.zeros(WEIGHTS + top), np.zeros(WEIGHTS + top)]
    for step in range(1, steps + 1):
        scores = np.add.reduceat(weights[where], starts)
        tails = np.column_stack([np.ones(n), _sigmoid(scores[:, None] - thresholds), np.zeros(n)])
        # P(grade = k) = tail(k) - tail(k + 1); its log's slope in the score and in each threshold
        high, low = tails[np.arange(n), grades], tails[np.arange(n), grades + 1]
        chance = np.maximum(high - low, 1e-12)
        up, down = high * (1 - high) / chance, low * (1 - low) / chance
        by_score = (up - down) / n
        by_threshold = [(down[grades == k].sum() - up[grades == k + 1].sum()) / n for k in above]
        slope = np.concatenate([np.bincount(where, np.repeat(by_score, sizes), WEIGHTS) * usual - decay * weights, by_threshold])
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope**2
        move = rate * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights += move[:WEIGHTS]
        thresholds = np.sort(thresholds + move[WEIGHTS:])
    return OrdinalModel(weights, thresholds)


def train(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """Fit on graded documents, at most ``sample`` of them.

    ``ratings`` has ``doc_id`` and ``grade`` (0 is worst); rows with nulls are left out, and of
    several grades of one document the lowest counts.
    """
    chosen = (ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy("doc_id").agg(F.min("grade").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def run(batches):
        for batch in batches:
            found = [features(t or "").tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(found, pa.binary())], ["grade", "features"])

    graded = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", F.col("grade").cast("int").alias("grade"))
    rows = graded.mapInArrow(run, "grade int, features binary").toArrow()
    # The order of the sums, and so the last digits of the weights, must not depend on the run.
    rows = sorted(zip(rows["features"].to_pylist(), rows["grade"].to_pylist()))
    return fit([np.frombuffer(f, np.uint32) for f, _ in rows], np.array([g for _, g in rows], np.int64))


def rating(spark: SparkSession, model: OrdinalModel, text: Column) -> Column:
    """A column ``struct<expected_grade, top_probability>`` for whole texts; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, top_probability double")
    def rate(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        tails = model.tails(np.array([model.weights[features(t or "")].sum() for t in texts]))
        return pd.DataFrame({"expected_grade": tails.sum(axis=1), "top_probability": tails[:, -1]})

    return rate(text)


def judgement_grades(labels: DataFrame) -> DataFrame:
    """Grade a labelled document by the judgements it passes: good quality, and not toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def rate_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Rate every document and keep those that probably get the best grade.

    Returns the struct ``document`` (the row as it came), ``expected_grade``, ``top_probability``
    and ``kept`` (the probability is at least ``least``), one row per input row. Null and empty
    texts are rated as empty ones. Without any labelled document, all are kept.
    """
    model = train(docs, judgement_grades(labels))
    rated = docs.select(F.struct("*").alias("document"), rating(docs.sparkSession, model, F.col("text")).alias("rating"))
    return rated.select("document", "rating.*", (F.col("rating.top_probability") >= least).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to train on?"""
    rated = rate_documents(documents(spark, folder), read_table(spark, folder, "labels"))
    return rated.select("document.doc_id", "expected_grade", "top_probability", "kept")
