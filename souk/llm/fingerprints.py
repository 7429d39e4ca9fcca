"""Fingerprints of texts as homomorphic hashes of their multiset of paragraphs.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum of its paragraphs'
vectors, modulo a power of two in every place. So the order of paragraphs does not matter, and a
fingerprint follows an edit by adding and subtracting the paragraphs that came and went, without
reading the rest of the text.

A vector has two parts. 16 places modulo 2**64 hold a digest of the paragraph; they tell
different texts apart. 128 places modulo 2**32 hold its pairs of neighbouring words, each adding
or subtracting one at a place chosen by its hash; two such sums are the more alike, the more pairs
the texts share.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from souk.llm.words import hash_words, mix

DIGEST_PLACES = 16
PAIR_PLACES = 128
_PAIR = np.uint64(0x9E3779B97F4A7C15)


class Fingerprint:
    """The summed vectors of a multiset of paragraphs."""

    def __init__(self, digest: np.ndarray, pairs: np.ndarray):
        self.digest = digest
        self.pairs = pairs

    @classmethod
    def of(cls, text: str) -> Fingerprint:
        """Sum over the paragraphs of ``text``, which line feeds separate; '' is one empty paragraph."""
        paragraphs = text.split("\n")
        digests = b"".join(
            hashlib.shake_128(p.encode("utf-8", "surrogatepass")).digest(8 * DIGEST_PLACES) for p in paragraphs
        )
        digest = np.frombuffer(digests, "<u8").reshape(-1, DIGEST_PLACES).sum(axis=0, dtype=np.uint64)
        words = [p.split() for p in paragraphs]
        hashes = hash_words([w for paragraph in words for w in paragraph])
        before = np.zeros_like(hashes)
        before[1:] = hashes[:-1]
        starts = np.cumsum([0] + [len(w) for w in words[:-1]])
        before[starts[starts < len(hashes)]] = 0  # pairs never reach across paragraphs
        pair = mix(before * _PAIR + hashes)
        place = (pair % np.uint64(PAIR_PLACES)).astype(np.int64)
        sign = np.where(pair >> np.uint64(63), 1.0, -1.0)
        sums = np.bincount(place, sign, PAIR_PLACES).astype(np.int64)
        return cls(digest, sums.astype(np.uint32))

    @classmethod
    def parse(cls, written: str) -> Fingerprint:
        raw = base64.b64decode(written)
        return cls(np.frombuffer(raw, "<u8", DIGEST_PLACES), np.frombuffer(raw, "<u4", offset=8 * DIGEST_PLACES))

    def __str__(self) -> str:
        return base64.b64encode(self.digest.astype("<u8").tobytes() + self.pairs.astype("<u4").tobytes()).decode()

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.digest + other.digest, self.pairs + other.pairs)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.digest - other.digest, self.pairs - other.pairs)


@F.arrow_udf(StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array((str(Fingerprint.of(t.as_py() or "")) for t in texts), pa.string())


@F.pandas_udf(StringType())
def _after_edits(old: pd.Series, removed: pd.Series, added: pd.Series) -> pd.Series:
    def edited(fingerprint, out, into):
        if fingerprint is None:
            return None
        result = Fingerprint.parse(fingerprint)
        result = result if out is None else result - Fingerprint.of(out)
        return str(result if into is None else result + Fingerprint.of(into))

    return pd.Series([edited(*row) for row in zip(old, removed, added)], dtype=object)


@F.pandas_udf(DoubleType())
def _likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    known = (one.notna() & other.notna()).to_numpy()
    result = np.full(len(one), np.nan)
    if known.any():
        a, b = (
            np.stack([Fingerprint.parse(f).pairs for f in side[known]]).astype(np.int32).astype(np.float64)
            for side in (one, other)
        )
        shared, total = (a * b).sum(axis=1), (a * a + b * b).sum(axis=1)
        alike = np.clip(2 * shared / np.maximum(total, 1), 0, 1)
        result[known] = np.where((one[known] == other[known]).to_numpy(), 1.0, alike)
    return pd.Series(result).astype(object).where(known, None)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text, as base64 of 640 bytes; NULL counts as the empty text.

    Texts with the same paragraphs, in any order and each as often, have equal fingerprints;
    others differ but for a chance of about 2**-1024, unless someone sets out to make them equal.
    """
    return _fingerprints(text)


def fingerprint_after_edit(old: Column, removed: Column, added: Column) -> Column:
    """``old`` once the paragraphs of ``removed`` are gone and those of ``added`` are in.

    Paragraphs are separated by line feeds. NULL stands for no paragraph at all, '' for one empty
    paragraph. A NULL fingerprint stays NULL. Removing what was never in gives a fingerprint that
    adding the same later puts right.
    """
    return _after_edits(old, removed, added)


def likeness(one: Column, other: Column) -> Column:
    """About what share of neighbouring word pairs two fingerprinted texts have in common, 0 to 1.

    Equal fingerprints give 1. Unrelated texts give 0 to about 0.2, since pairs share places. NULL
    for a NULL fingerprint.
    """
    return _likeness(one, other)
