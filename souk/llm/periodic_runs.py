"""Periodic runs: stretches of words that repeat themselves, such as a sentence said five times over.

Seed and extend on the diagonals of a text compared with itself. A run of period q makes a long
match between the text and its copy shifted by q words, that is, on diagonal q. How long it must
be at least decides the seeds: diagonals up to 10 share an index of 3-word seeds, diagonals 11 to
22 one of 6-word seeds, and so on, doubling. A seed of k words is looked up from every k-th word
only, which still meets each match, so that a text of n words gives at most about 2n pairs of
occurrences for each seed length, however often it repeats itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST_RUN = 12
FIRST_SEED = 3
BLOCK_WORDS = 500_000

Run = tuple[int, int, int]  # first word, words, period


def _name_words(texts: list[list[bytes]]) -> np.ndarray:
    """All texts' words as numbers; equal numbers mean equal words of one and the same text."""
    next_name = count()
    names = np.empty(sum(map(len, texts)), np.int64)
    at = 0
    for words in texts:
        known = defaultdict(next_name.__next__)
        names[at : at + len(words)] = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        at += len(words)
    return names


class SeedIndex:
    """Where each seed that occurs more than once in a text occurs; seeds start with single words."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.at, self.name = np.arange(self.size), words
        self._keep_repeated(words)

    def _keep_repeated(self, keys: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        fresh = np.ones(len(keys), bool)
        fresh[1:] = keys[1:] != keys[:-1]
        group = np.cumsum(fresh) - 1
        repeated = np.bincount(group, minlength=1)[group] > 1 if len(group) else fresh
        self.name, self.at = group[repeated], self.at[order[repeated]]

    def joined(self, other: SeedIndex, shift: int) -> SeedIndex:
        """Index of seeds made of one of this index and, ``shift`` words later, one of ``other``."""
        later = np.full(self.size + shift, -1)
        later[other.at] = other.name
        second = later[self.at + shift]
        longer = SeedIndex.__new__(SeedIndex)
        longer.size = self.size
        both = np.flatnonzero(second >= 0)
        both = both[np.argsort(self.at[both])]
        longer.at = self.at[both]
        longer._keep_repeated(self.name[both] * (self.size + 1) + second[both])
        return longer

    def pairs(self, step: int, nearest: int, furthest: int) -> tuple[np.ndarray, np.ndarray]:
        """Words at multiples of ``step`` and the distances at which their seed occurs again."""
        keys = self.name * (self.size + 1) + self.at
        first = np.flatnonzero(self.at % step == 0)
        row_end = self.name[first] * (self.size + 1) + np.minimum(self.at[first] + furthest, self.size)
        low = np.searchsorted(keys, keys[first] + nearest)
        found = np.maximum(np.searchsorted(keys, row_end, "right") - low, 0)
        starts = np.repeat(self.at[first], found)
        within = np.arange(len(starts)) - np.repeat(np.cumsum(found) - found, found)
        return starts, self.at[np.repeat(low, found) + within] - starts


def _agreeing(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading elements agree."""
    length, done, chunk = min(len(one), len(other)), 0, 32
    while done < length:
        differ = one[done : min(done + chunk, length)] != other[done : min(done + chunk, length)]
        if differ.any():
            return done + int(differ.argmax())
        done, chunk = done + chunk, chunk * 4
    return length


def _runs_in(words: np.ndarray, longest_text: int) -> list[Run]:
    """Runs of all texts laid end to end, by first word and then period."""
    periods: dict[tuple[int, int], int] = {}
    single = SeedIndex(words)
    index, seed = single.joined(single, 1).joined(single, 2), FIRST_SEED
    nearest = 1
    while len(index.at) and 2 * nearest <= longest_text:
        furthest = 4 * seed - 2
        starts, lags = index.pairs(seed, nearest, furthest)
        order = np.argsort(starts, kind="stable")
        starts, lags = starts[order], lags[order]
        # Inside a run, its period's multiples say nothing new.
        known = np.zeros(len(starts), bool)
        for (start, length), period in periods.items():
            if length >= nearest + seed:
                part = slice(*np.searchsorted(starts, [start, start + length - nearest - seed + 1]))
                inside = starts[part] + lags[part] + seed <= start + length
                known[part] |= inside & (lags[part] % period == 0)
        starts, lags = starts[~known], lags[~known]
        order = np.lexsort((starts, lags))
        starts, lags = starts[order], lags[order]
        edges = np.flatnonzero(np.diff(lags, prepend=0, append=furthest + 1))
        for low, high in zip(edges[:-1], edges[1:]):
            lag, on_diagonal, at = int(lags[low]), starts[low:high], 0
            while at < len(on_diagonal):
                middle = int(on_diagonal[at])
                end = middle + _agreeing(words[middle:], words[middle + lag :])
                begin = middle - _agreeing(words[:middle][::-1], words[lag : middle + lag][::-1])
                length = end - begin + lag
                if length >= max(SHORTEST_RUN, 2 * lag):
                    # The same stretch on a further diagonal has a multiple of its smallest period.
                    periods.setdefault((begin, length), lag)
                # Seeds up to the furthest word covered on this diagonal belong to the same match.
                at = int(np.searchsorted(on_diagonal, end))
        index, nearest, seed = index.joined(index, seed), furthest + 1, seed * 2
    return sorted((start, length, period) for (start, length), period in periods.items())


def find_runs(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each text, given as its words, by first word and then by period."""
    ends = np.cumsum([len(words) for words in texts])
    found: list[list[Run]] = [[] for _ in texts]
    for start, length, period in _runs_in(_name_words(texts), max(map(len, texts), default=0)):
        text = int(np.searchsorted(ends, start, "right"))
        found[text].append((start - int(ends[text]) + len(texts[text]), length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that no run repeats: of each run only the first period stays."""
    if not runs:
        return words
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period : start + length] = True
    return [words[i] for i in np.flatnonzero(~dropped)]


def _blocks(texts: Iterator[bytes | None]) -> Iterator[list[list[bytes]]]:
    """Words of consecutive texts, about ``BLOCK_WORDS`` at a time; a longer text comes whole."""
    block, words = [], 0
    for text in texts:
        block.append((text or b"").split())  # splits at the blank and at \x09 to \x0D
        words += len(block[-1])
        if words >= BLOCK_WORDS:
            yield block
            block, words = [], 0
    if block:
        yield block


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Every document's periodic runs, and its text with each run cut down to one period.

    One row per row of ``documents``: ``doc_id``; ``runs``, an array of ``start, length, period``
    in words counted from 0, by start and then period; ``n_words``; and ``collapsed``, the
    remaining words joined by one blank. Words are what blanks, tabs and line ends separate,
    and compare exactly. A run has at least 12 words and two periods, its period is the smallest
    it has, and neither neighbour continues it. NULL, empty and blank texts have no words and no
    runs. Repeated rows and rows without an id are reported like any other; other columns are
    ignored; an empty table gives an empty result. No document is compared with another.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _blocks(value.as_py() for value in batch.column(1)):
                runs = find_runs(texts)
                rows = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
                kept = [b" ".join(without_repeats(*pair)) for pair in zip(texts, runs)]
                yield pa.record_batch(
                    [
                        batch.column(0).slice(done, len(texts)),
                        pa.array(map(len, texts), pa.int64()),
                        pa.array(rows, run_type),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )
                done += len(texts)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        search,
        "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )
