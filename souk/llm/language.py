"""Language identification by words first, then shorter and shorter character n-grams.

A word seen in training is scored by its logarithmic frequency in each language. An unseen
word backs off to its longest character n-grams that were seen, down to single characters.
The scores of all words of a text add up, and the likeliest language wins.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.models import is_held_out
from souk.llm.words import BoundedCache

UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")
WORD_TIER = 0


@dataclass(frozen=True)
class LanguageSettings:
    """Bounds of what is learnt: ``sample`` documents and ``terms`` entries per tier for each language.

    Of more than ``languages`` languages the commonest are learnt.
    """

    sample: int = 2000
    terms: int = 20_000
    languages: int = 500
    longest: int = 5
    smoothing: float = 0.5


def words_of_letters(text: str) -> list[str]:
    """Unbroken runs of letters in lower case; numerals such as a half or a raised 2 are none."""
    words = _WORD.findall(text.lower())
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def grams(word: str, size: int) -> list[str]:
    marked = f"<{word}>"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def count_terms(documents: DataFrame, settings: LanguageSettings) -> DataFrame:
    """``lang, tier, term, n``: words (tier 0) and n-grams (tier n) of the training sample."""
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out())
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("size")).orderBy(F.desc("size"), "lang")
    # A document's place in the draw depends on its id alone, so retried tasks draw the same ones.
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) * F.col("size")
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(sizes.limit(settings.languages)), "lang").where(
        draw < 1_000_000 * settings.sample
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words: dict[str, Counter] = {}
            for lang, text in zip(batch["lang"], batch["text"]):
                words.setdefault(lang, Counter()).update(words_of_letters(text))
            for lang, found in words.items():
                for tier in range(settings.longest + 1):
                    terms = Counter() if tier else found
                    for word, n in found.items() if tier else ():
                        for gram in grams(word, tier):
                            terms[gram] += n
                    yield pd.DataFrame({"lang": lang, "tier": tier, "term": list(terms), "n": list(terms.values())})

    counts = sample.select("lang", "text").mapInPandas(count, "lang string, tier int, term string, n long")
    return counts.groupBy("lang", "tier", "term").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Predicts ``(language, probability)`` of a text."""

    def __init__(self, languages: list[str], scores: list[dict[str, tuple[float, ...]]]):
        self.languages, self.scores = languages, scores
        self._prepare()

    def _prepare(self):
        tiers = [(size, self.scores[size]) for size in range(len(self.scores) - 1, WORD_TIER, -1)]
        nothing = (0.0,) * len(self.languages)

        def back_off(word: str) -> tuple[float, ...]:
            known = self.scores[WORD_TIER].get(word)
            if known is not None:
                return known
            for size, table in tiers:
                found = [table[g] for g in grams(word, size) if g in table]
                if found:
                    return tuple(sum(column) / len(found) for column in zip(*found))
            return nothing

        self._word = BoundedCache(back_off)

    def __getstate__(self):
        return self.languages, self.scores

    def __setstate__(self, state):
        self.languages, self.scores = state
        self._prepare()

    def __call__(self, text: str | None) -> tuple[str, float]:
        words = words_of_letters(text) if text else []
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        flat = np.fromiter(chain.from_iterable(map(self._word.__getitem__, words)), np.float64)
        total = flat.reshape(len(words), -1).sum(axis=0)
        best = int(np.argmax(total))  # of equal languages the first by name
        return self.languages[best], float(1.0 / np.exp(np.maximum(total - total[best], -700)).sum())


def fit_language(documents: DataFrame, settings: LanguageSettings = LanguageSettings()) -> LanguageModel:
    """Learns from the training part of a bounded sample; each language's commonest terms are kept."""
    commonest = Window.partitionBy("tier", "lang").orderBy(F.desc("n"), "term")
    counts = count_terms(documents, settings).withColumn("place", F.row_number().over(commonest))
    per_term = counts.groupBy("tier", "term").agg(
        F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"), F.min("place").alias("place")
    )
    kept = per_term.where(F.col("place") <= settings.terms)
    rows = [(r["tier"], r["term"], r["by_lang"]) for r in kept.select("tier", "term", "by_lang").collect()]
    languages = sorted({lang for _, _, by_lang in rows for lang in by_lang})
    scores: list[dict] = [{} for _ in range(settings.longest + 1)]
    for tier in range(settings.longest + 1):
        terms = [(term, by_lang) for t, term, by_lang in rows if t == tier]
        table = np.array([[by_lang.get(x, 0) for x in languages] for _, by_lang in terms], float)
        table = table.reshape(len(terms), len(languages))
        table += settings.smoothing
        table = np.log(table / table.sum(axis=0)) if len(table) else table
        scores[tier] = {term: tuple(row) for (term, _), row in zip(terms, table.tolist())}
    return LanguageModel(languages, scores)


def predict_language(documents: DataFrame, settings: LanguageSettings = LanguageSettings()) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for the whole text of every document.

    ``lang_pred`` is a language seen in training, or ``und`` (score 0) where the text is NULL
    or has no letter, or where nothing could be learnt. ``score`` is its probability. Every
    row gives one row, repeated ones and those without an id too; ``lang`` is only read from
    training rows, other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit_language(documents, settings))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            yield pd.DataFrame([model(t) for t in texts], columns=["lang", "score"])

    return documents.select(
        "doc_id", is_held_out().alias("held_out"), predict("text").alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
