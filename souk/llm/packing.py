"""Packing tokenised documents into training sequences, shortest pack first.

Documents longer than a sequence are cut into full pieces and a rest. Only the histogram of
piece lengths is packed: lengths are placed longest first, each into the emptiest packs that
still have room for it, and all packs alike are handled at once as one pattern with a count.
The patterns are joined back to the pieces by a piece's rank among those of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.staging import Stages
from souk.llm.words import BoundedCache

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
RANK_BITS = 44
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
# White space that a blank-by-blank reading would split differently from the whole text.
_LONG_BLANKS = re.compile(r"\s\s\s|\s\s\Z")


class Encoder:
    """Token ids of whole texts as little-endian 32-bit bytes, for byte-level BPE files.

    Such a vocabulary never merges across the blank before a word, so words are encoded one
    by one and remembered. Texts where that does not hold are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._after_blank = BoundedCache(lambda word: self.whole(" " + word), 800_000)

    def whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __call__(self, text: str) -> bytes:
        if _LONG_BLANKS.search(text) or any(s in text for s in self._special):
            return self.whole(text)
        first, *words = text.split(" ")
        return self.whole(first) + b"".join(map(self._after_blank.__getitem__, words))


_encoders: dict[str, Encoder] = {}


def _encoder(tokenizer_file: str) -> Encoder:
    """One encoder per Python worker, so that its remembered words serve all its tasks."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = Encoder(tokenizer_file)
    return _encoders[tokenizer_file]


def token_pieces(documents: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids, with the end mark, cut every ``size`` tokens; see ``pack_documents``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(tokenizer_file), array("I", [END_OF_DOCUMENT]).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text or "") + end
                tokens = len(ids) // 4
                for start in range(0, tokens, size):
                    piece = ids[4 * start : 4 * (start + size)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), tokens))
            columns = list(zip(*rows)) or [()] * 5
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def pack_histogram(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns with their counts: ``((lengths in a sequence), how many sequences)``.

    Every step handles all pieces of one length that fit equal packs, so the work depends on
    ``size``, not on the number of pieces.
    """
    open_packs: dict[int, list[list]] = {}  # free tokens -> [[pattern, count], ...]
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left > 0:
            free = max(open_packs, default=0)
            if free < length:
                open_packs.setdefault(size - length, []).append([(length,), left])
                break
            pattern, count = open_packs[free][-1]
            taken = min(left, count)
            if taken == count:
                open_packs[free].pop()
                if not open_packs[free]:
                    del open_packs[free]
            else:
                open_packs[free][-1][1] = count - taken
            open_packs.setdefault(free - length, []).append([pattern + (length,), taken])
            left -= taken
    return [(pattern, count) for free in sorted(open_packs) for pattern, count in open_packs[free]]


def slots(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows ``(length and first rank as one key, first sequence, offset)`` sorted by key.

    A slot of a pattern takes as many pieces of its length, in order of rank, as there are
    sequences with that pattern.
    """
    rows, used, sequence = [], {}, 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rank = used.get(length, 0)
            rows.append(((length << RANK_BITS) + rank, sequence, offset))
            used[length] = rank + count
            offset += length
        sequence += count
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)


def rank_in_length(pieces: DataFrame) -> DataFrame:
    """Adds ``rank``, from 0 without gaps among pieces of equal length.

    Pieces of one length are numbered within salted buckets and shifted by what the buckets
    before hold, so no task sorts a whole length, however common it is.
    """
    buckets = 16 + pieces.count() // 1_000_000
    salted = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    counts = salted.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "start", "ids_crc32")
    return (
        salted.withColumn("place", F.row_number().over(within) - 1)
        .join(shifts, ["length", "bucket"])
        .select(*pieces.columns, (F.col("shift") + F.col("place")).alias("rank"))
    )


def pack_documents(documents: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every token of every document goes; one row per piece of a document.

    Returns ``doc_id, start`` (the document's tokens before the piece), ``length, ids_crc32``
    (of the piece's ids as little-endian 32-bit numbers), ``doc_tokens, sequence_id`` and
    ``offset`` (in the sequence, without gaps from 0). A document is its ids and an end mark;
    a NULL or empty text is the end mark alone. Repeated rows are packed as often as they
    occur; rows without an id too. An empty table gives no sequences.
    """
    stages = Stages(documents.sparkSession, "packing")
    pieces = stages.write(token_pieces(documents, tokenizer_file, size))
    # At most `size` rows: one per length.
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    table = documents.sparkSession.sparkContext.broadcast(slots(pack_histogram(histogram, size)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, first_sequence, offset = table.value.T
        wanted = (length.to_numpy(np.int64) << RANK_BITS) + rank.to_numpy(np.int64)
        slot = np.searchsorted(keys, wanted, side="right") - 1
        return pd.DataFrame({"sequence_id": first_sequence[slot] + wanted - keys[slot], "offset": offset[slot]})

    placed = rank_in_length(pieces).withColumn("place", place("length", "rank"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")
