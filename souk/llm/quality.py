"""Text quality by supervised subword embeddings.

Every word and every character n-gram of it owns a learned vector, found by hashing. A
document is the average of the vectors of all its words and n-grams, and a softmax layer
turns that average into class probabilities. The vectors are trained with stochastic
gradient descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.models import is_held_out, labelled_texts, score_column
from souk.llm.words import BoundedCache

REPEATED = "<again>"


@dataclass(frozen=True)
class QualitySettings:
    """``sample`` bounds the labelled documents to learn from; memory follows it, not the corpus."""

    sample: int = 2000
    buckets: int = 1 << 17
    dimensions: int = 8
    shortest: int = 3
    longest: int = 4
    epochs: int = 5
    batch: int = 16
    rate: float = 0.5
    seed: int = 11
    threshold: float = 0.7


def subwords(word: str, settings: QualitySettings) -> list[str]:
    """A word and its character n-grams, its ends marked."""
    marked = f"<{word}>"
    found = [word]
    for size in range(settings.shortest, settings.longest + 1):
        found += [marked[i : i + size] for i in range(len(marked) - size + 1)]
    return found


def bucket_of(subword: str, settings: QualitySettings) -> int:
    return xxhash.xxh32_intdigest(subword) % settings.buckets


def tokens(text: str) -> list[str]:
    """Words as written, with case and punctuation; a word that repeats its predecessor is marked."""
    words = text.split()
    return [REPEATED if word == before else word for before, word in zip([None, *words], words)]


class QualityModel:
    """Scores a text from 0 to 1. Holds, besides its vectors, a bounded cache of word sums."""

    def __init__(self, vectors: np.ndarray, output: np.ndarray, settings: QualitySettings):
        self.vectors, self.output, self.settings = vectors, output, settings
        self._prepare()

    def _prepare(self):
        # The output layer is linear, so it may be applied to each vector before averaging.
        logits = (self.vectors @ (self.output[:, 1] - self.output[:, 0])).tolist()
        logit = BoundedCache(lambda subword: logits[bucket_of(subword, self.settings)]).__getitem__

        def word_sum(word: str) -> complex:
            """Sum of the logits (real part) and their number (imaginary part), added up in one go."""
            found = subwords(word, self.settings)
            return complex(sum(map(logit, found)), len(found))

        self._sums = BoundedCache(word_sum)

    def __getstate__(self):
        return self.vectors, self.output, self.settings

    def __setstate__(self, state):
        self.vectors, self.output, self.settings = state
        self._prepare()

    def __call__(self, text: str) -> float:
        total = sum(map(self._sums.__getitem__, tokens(text)), 0j)
        if not total.imag:
            return 0.0  # nothing to read is of no quality
        return float(1.0 / (1.0 + np.exp(-total.real / total.imag)))


def train_quality(texts: list[str], labels: np.ndarray, settings: QualitySettings = QualitySettings()) -> QualityModel:
    """Fits word and n-gram vectors with a softmax output by mini-batch gradient descent.

    Without texts of both classes there is nothing to tell apart and every text scores 0.5.
    """
    rng = np.random.default_rng(settings.seed)
    vectors = rng.uniform(-1, 1, (settings.buckets, settings.dimensions)) / settings.dimensions
    output = np.zeros((settings.dimensions, 2))
    bucket = BoundedCache(lambda subword: bucket_of(subword, settings)).__getitem__
    documents, classes = [], []
    for text, label in zip(texts, labels):
        found = [bucket(subword) for word in tokens(text) for subword in subwords(word, settings)]
        if found:
            buckets, counts = np.unique(np.array(found, np.int32), return_counts=True)
            documents.append((buckets, (counts / len(found)).astype(np.float32)))
            classes.append(int(label))
    classes = np.array(classes)
    if len(set(classes.tolist())) == 2:
        steps, done = settings.epochs * len(documents) / settings.batch, 0
        for _ in range(settings.epochs):
            order = rng.permutation(len(documents))
            for start in range(0, len(order), settings.batch):
                chosen = order[start : start + settings.batch]
                rate = settings.rate * (1 - done / (steps + 1))
                done += 1
                gradient = np.zeros_like(output)
                for i in chosen:
                    buckets, share = documents[i]
                    average = share @ vectors[buckets]
                    logits = average @ output
                    error = np.exp(logits - logits.max())
                    error /= error.sum()
                    error[classes[i]] -= 1.0
                    gradient += np.outer(average, error)
                    # A bucket's step is scaled by its share of the text, as in averaging.
                    vectors[buckets] -= (rate * len(buckets) ** 0.5) * share[:, None] * (output @ error)
                output -= rate * gradient
    return QualityModel(vectors.astype(np.float32), output, settings)


def fit_quality(documents: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()) -> QualityModel:
    """A model of ``labels.quality`` learnt from the training part of a bounded sample."""
    return train_quality(*labelled_texts(documents, labels, "quality", settings.sample), settings)


def score_quality(documents: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for the whole text of every document.

    ``score`` is the probability of good quality; a NULL, empty or blank text scores 0.
    ``predicted`` is 1 from ``settings.threshold`` on. Every row gives one row, repeated ones
    and those without an id too; other columns are ignored.
    """
    model = fit_quality(documents, labels, settings)
    scored = documents.select(
        "doc_id",
        is_held_out().alias("held_out"),
        score_column(F.col("text"), model, documents.sparkSession).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= settings.threshold).cast("int"))
