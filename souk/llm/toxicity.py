"""Toxicity by a factorization machine over hashed terms.

Besides a weight per term the model learns a short vector per term; the products of these
vectors score every pair of terms in a text. So two terms that are harmless alone, or an
insult next to a mention of a group, can raise the score together, which a sum of separate
weights cannot express. Pairs cost no more than single terms, by the usual identity
``2 * sum_{i<j} vi.vj = |sum vi|^2 - sum |vi|^2``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.models import is_held_out, labelled_texts, score_column, sigmoid
from souk.llm.words import BoundedCache, words_of


@dataclass(frozen=True)
class ToxicitySettings:
    """``sample`` bounds the labelled documents to learn from; memory follows it, not the corpus."""

    sample: int = 8000
    buckets: int = 1 << 18
    factors: int = 4
    stems: tuple[int, ...] = (4, 5, 6, 7)
    fewest: int = 4
    terms: int = 3000
    epochs: int = 6
    rate: float = 0.05
    decay: float = 1e-4
    seed: int = 7
    threshold: float = 0.3


def term_buckets(word: str, settings: ToxicitySettings) -> list[int]:
    """Buckets of a word and of its stems, the first few letters that inflected forms share."""
    terms = [word] + [f"{word[:n]}*" for n in settings.stems if len(word) >= n]
    return [xxhash.xxh32_intdigest(t) % settings.buckets for t in terms]


class ToxicityModel:
    """Scores a text from 0 to 1. Terms that training left out have no say."""

    def __init__(self, bias: float, weights: np.ndarray, factors: np.ndarray, settings: ToxicitySettings):
        self.bias, self.weights, self.factors, self.settings = bias, weights, factors, settings
        self._prepare()

    def _prepare(self):
        known = self.weights != 0

        def known_terms(word: str) -> tuple[int, ...]:
            return tuple(b for b in term_buckets(word, self.settings) if known[b])

        self._terms = BoundedCache(known_terms)

    def __getstate__(self):
        return self.bias, self.weights, self.factors, self.settings

    def __setstate__(self, state):
        self.bias, self.weights, self.factors, self.settings = state
        self._prepare()

    def __call__(self, text: str) -> float:
        terms = list(set().union(*map(self._terms.__getitem__, set(words_of(text)))))
        return float(sigmoid(self.bias + pair_score(self.weights[terms], self.factors[terms])))


def pair_score(weights: np.ndarray, factors: np.ndarray) -> float:
    """Sum of the terms' weights and of the products of all pairs of their vectors."""
    total = factors.sum(axis=0)
    return float(weights.sum() + 0.5 * (total @ total - np.einsum("ij,ij->", factors, factors)))


def telling_terms(documents: list[np.ndarray], labels: np.ndarray, settings: ToxicitySettings) -> np.ndarray:
    """Which buckets to learn: of those frequent enough, the ones most dependent on the label.

    Dependence is the chi-square statistic of a term's presence against the label.
    """
    found = np.zeros(settings.buckets)
    toxic = np.zeros(settings.buckets)
    for terms, label in zip(documents, labels):
        found[terms] += 1
        toxic[terms] += label
    share = np.mean(labels) if len(labels) else 0.0
    expected = found * share
    score = np.where(found >= settings.fewest, (toxic - expected) ** 2 / np.maximum(expected, 1e-9), -1.0)
    best = np.argsort(-score, kind="stable")[: settings.terms]
    used = np.zeros(settings.buckets, bool)
    used[best[score[best] > 0]] = True
    return used


def train_toxicity(
    texts: list[str], labels: np.ndarray, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fits bias, weights and vectors by stochastic gradient descent with adaptive steps.

    Without a text of either class the model keeps its bias, the share of toxic texts.
    """
    rng = np.random.default_rng(settings.seed)
    term = BoundedCache(lambda word: term_buckets(word, settings)).__getitem__
    documents = [np.array(sorted(set().union(*map(term, set(words_of(t))))), np.int32) for t in texts]
    used = telling_terms(documents, np.asarray(labels, float), settings)
    documents = [terms[used[terms]] for terms in documents]
    share = float(np.clip(np.mean(labels), 0.001, 0.999)) if len(texts) else 0.001
    bias = np.log(share / (1 - share))
    weights = np.zeros(settings.buckets, np.float32)
    factors = np.zeros((settings.buckets, settings.factors), np.float32)
    factors[used] = rng.normal(0, 0.01, (int(used.sum()), settings.factors))
    seen_w, seen_v = np.full(settings.buckets, 1e-2, np.float32), np.full_like(factors, 1e-2)
    for _ in range(settings.epochs if len(set(np.asarray(labels).tolist())) == 2 else 0):
        for i in rng.permutation(len(documents)):
            terms = documents[i]
            w, v = weights[terms], factors[terms]
            error = sigmoid(bias + pair_score(w, v)) - labels[i]
            step_w = error + settings.decay * w
            step_v = error * (v.sum(axis=0) - v) + settings.decay * v
            seen_w[terms] += step_w**2
            seen_v[terms] += step_v**2
            weights[terms] = w - settings.rate * step_w / np.sqrt(seen_w[terms])
            factors[terms] = v - settings.rate * step_v / np.sqrt(seen_v[terms])
            bias -= 0.01 * error
    return ToxicityModel(float(bias), weights, factors, settings)


def score_toxicity(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for the whole text of every document.

    ``score`` is the probability that a text is toxic; NULL and empty texts get the model's
    bias alone. ``predicted`` is 1 from ``settings.threshold`` on. Every row gives one row,
    repeated ones and those without an id too; other columns are ignored.
    """
    model = train_toxicity(*labelled_texts(documents, labels, "toxic", settings.sample), settings)
    scored = documents.select(
        "doc_id",
        is_held_out().alias("held_out"),
        score_column(F.col("text"), model, documents.sparkSession).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= settings.threshold).cast("int"))
