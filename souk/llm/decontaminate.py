"""Benchmark items inside documents, by MinHash containment search over item sizes.

A short item and a long document have next to no overlap as whole sets, so signatures of
equal length cannot find one in the other. Instead items are partitioned by size, and each
size has its own sketch: the smallest shingle hashes of an item, one more than a document may
lack while it still holds the asked share. Every document that holds that share therefore has
at least one hash of the sketch. What the sketches find is verified by exact containment of
the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.words import SHINGLE_WORDS, shingle_hashes, words_of

BLOCK_CHARACTERS = 32_000_000
_SLOT_BITS = 20


@dataclass(frozen=True)
class Leak:
    item_id: int
    containment: float


class ItemIndex:
    """Finds the items of one block in a text."""

    def __init__(self, items: list[tuple[int, str]], share: float):
        self.share = share
        self.ids, self.shingles, hashes, owners = [], [], [], []
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            found = np.unique(shingle_hashes(words))
            size_class = 1 << (len(found) - 1).bit_length()  # sizes up to this power of two
            sketch = found[: int((1 - share) * size_class + 1e-9) + 1]
            hashes.append(sketch)
            owners.append(np.full(len(sketch), len(self.ids)))
            self.ids.append(item_id)
            self.shingles.append(_shingles(words, range(len(words))))
        order = np.argsort(np.concatenate(hashes), kind="stable") if hashes else []
        self.hashes = np.concatenate(hashes)[order] if hashes else np.empty(0, np.uint64)
        self.owners = np.concatenate(owners)[order] if hashes else np.empty(0, np.int64)
        # Most hashes of a text are in no sketch; a bitmap over their upper bits says so at once.
        self.slots = np.zeros(1 << _SLOT_BITS, bool)
        self.slots[self.hashes >> np.uint64(64 - _SLOT_BITS)] = True

    def find(self, text: str | None) -> list[Leak]:
        words = words_of(text)
        hashes = shingle_hashes(words)
        maybe = np.unique(hashes[self.slots[hashes >> np.uint64(64 - _SLOT_BITS)]])
        low = np.searchsorted(self.hashes, maybe, "left")
        high = np.searchsorted(self.hashes, maybe, "right")
        candidates = {int(o) for a, b in zip(low, high) for o in self.owners[a:b]}
        if not candidates:
            return []
        present = _shingles(words, range(len(words)))
        leaks = []
        for owner in sorted(candidates):
            item = self.shingles[owner]
            containment = len(item & present) / len(item)
            if containment >= self.share:
                leaks.append(Leak(self.ids[owner], containment))
        return leaks


def _shingles(words: list[str], starts) -> set[str]:
    size = min(SHINGLE_WORDS, len(words))
    return {" ".join(words[i : i + size]) for i in starts if i + size <= len(words)}


def item_blocks(benchmark: DataFrame, share: float) -> Iterator:
    """Broadcast indexes over all items, each over a bounded amount of item text."""
    spark = benchmark.sparkSession
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield spark.sparkContext.broadcast(ItemIndex([(r["item_id"], r["text"]) for r in rows], share))


def find_leaks(documents: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """``doc_id, item_id, containment`` for every document that holds a benchmark item.

    An item is held when at least ``share`` of its five-word shingles are in the document, case
    and punctuation aside, in any place. An item of fewer words only matches a text of exactly
    these words. NULL, empty and wordless texts and items match nothing. Repeated rows, on
    either side, give repeated results; an empty table gives an empty one.
    """

    def search(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (doc_id, leak.item_id, leak.containment)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for leak in index.value.find(text.as_py())
                ]
                ids, items, shares = list(zip(*rows)) or [(), (), ()]
                yield pa.record_batch(
                    [pa.array(ids, pa.int64()), pa.array(items, pa.int64()), pa.array(shares, pa.float64())],
                    names=["doc_id", "item_id", "containment"],
                )

        return run

    texts, found = documents.select(F.col("doc_id").cast("long"), "text"), None
    for index in item_blocks(benchmark, share):
        block = texts.mapInArrow(search(index), "doc_id long, item_id long, containment double")
        found = block if found is None else found.unionByName(block)
    return found


def holds_item(text: Column, benchmark: DataFrame, share: float = 0.8) -> Column:
    """Whether a text holds any benchmark item, as ``find_leaks`` defines it; never NULL."""
    result = F.lit(False)
    for index in item_blocks(benchmark, share):
        result = result | _holds(index)(text)
    return result


def _holds(index):
    @F.pandas_udf("boolean")
    def holds(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(index.value.find(t)) for t in texts], dtype=bool)

    return holds
