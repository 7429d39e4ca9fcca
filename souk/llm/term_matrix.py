"""Sparse document-term matrix of a corpus, stored as shards of compressed rows.

Tasks first encode their documents with numbers of their own, so that each distinct word leaves a
shard once however often it occurs there. All shards' words together make the global dictionary,
whose columns then replace those numbers. Words and entries travel packed, many to a row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, LongType, StructField, StructType

from souk.llm.staging import Stages

SHARD_ENTRIES = 500_000
PARTS_PER_PARTITION = 32


def packed(numbers) -> bytes:
    """64-bit integers, compressed, since a shard has many small and repeated ones."""
    return zstandard.compress(np.asarray(numbers, "<i8").tobytes(), 1)


def unpacked(numbers) -> np.ndarray:
    """Integers of a ``row_ends``, ``columns`` or ``counts`` field."""
    return np.frombuffer(zstandard.decompress(numbers), "<i8")


def _shard(texts: list[Counter], documents: pa.StructArray, parts: int) -> pa.RecordBatch:
    """Entries of some texts. Words are numbered part after part, in which they leave the shard."""
    met: dict[bytes, int] = {}
    entries = sum(map(len, texts))
    terms = np.fromiter((met.setdefault(word, len(met)) for text in texts for word in text), np.int64, entries)
    counts = np.fromiter((count for text in texts for count in text.values()), np.int64, entries)
    words = list(met)
    part = np.fromiter((crc32(word) % parts for word in words), np.int64, len(words))
    order = np.argsort(part, kind="stable")
    number = np.empty(len(words), np.int64)
    number[order] = np.arange(len(words))
    starts = np.flatnonzero(np.diff(part[order], prepend=-1))
    dealt = [
        {"part": int(part[order[a]]), "words": b" ".join(words[i] for i in order[a:b])}
        for a, b in zip(starts, [*starts[1:], len(words)])
    ]
    return pa.record_batch(
        [
            pa.ListArray.from_arrays(pa.array([0, len(documents)], pa.int32()), documents),
            pa.array([packed(np.cumsum([0, *map(len, texts)]))]),
            pa.array([packed(number[terms])]),
            pa.array([packed(counts)]),
            pa.array([dealt], pa.list_(pa.struct([("part", pa.int32()), ("words", pa.binary())]))),
        ],
        names=["documents", "row_ends", "terms", "counts", "words"],
    )


def _sharder(parts: int):
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, entries, done = [], 0, 0
            for i, text in enumerate(batch.column(0)):
                texts.append(Counter((text.as_py() or b"").split()))  # splits at the blank and at \x09 to \x0D
                entries += len(texts[-1])
                if entries >= SHARD_ENTRIES or i == batch.num_rows - 1:
                    yield _shard(texts, batch.column(1).slice(done, len(texts)), parts)
                    texts, entries, done = [], 0, i + 1

    return shards


def _dictionary(parts: int):
    """Global columns of one part's words, as they came from each shard.

    Words are ranked within their part, so the same words always get the same columns. Parts are
    about equally large, so few columns between the lowest and the highest stand for no word.
    """

    def number(rows: pa.Table) -> pa.Table:
        part = rows["part"][0].as_py()
        words = [blob.as_py().split() for blob in rows["words"]]
        column = {word: place * parts + part for place, word in enumerate(sorted(set().union(*words)))}
        columns = [packed([column[word] for word in shard]) for shard in words]
        return pa.table({"shard": rows["shard"], "part": rows["part"], "columns": pa.array(columns, pa.binary())})

    return number


def _with_columns(shard: pa.Table, words: pa.Table) -> pa.Table:
    """One shard with its own numbers replaced by the global columns of its words."""
    parts = [unpacked(blob.as_py()) for blob in words.sort_by("part")["columns"]]
    columns = np.concatenate([np.empty(0, np.int64), *parts])
    entries = [packed(columns[unpacked(terms.as_py())]) for terms in shard["terms"]]
    return pa.table({
        "documents": shard["documents"], "row_ends": shard["row_ends"],
        "columns": pa.array(entries, pa.binary()), "counts": shard["counts"],
    })


def term_matrix(texts: DataFrame, stages: Stages) -> DataFrame:
    """How often each word occurs in each text, as shards in compressed sparse rows.

    ``texts`` has a ``text`` and a struct ``document`` that names each row; both may repeat. One
    row per shard: ``documents``, those structs; ``row_ends``, where each document's entries start
    and, last, where they end; ``columns`` and ``counts``, the entries (see ``unpacked``). Words are
    what blanks, tabs and line ends separate, and compare exactly. NULL and empty texts are rows
    without entries. A text is never split over shards. The matrix is a table written by ``stages``.

    The dictionary is built in parts, 32 for each shuffle partition, each by one task.
    """

    def shard_of(documents: DataType, *entries: str) -> StructType:
        packed_fields = (StructField(name, BinaryType()) for name in ("row_ends", *entries))
        return StructType([StructField("documents", documents), *packed_fields])

    parts = PARTS_PER_PARTITION * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = ArrayType(StructType().add("part", IntegerType()).add("words", BinaryType()))
    documents = ArrayType(texts.schema["document"].dataType)
    local = stages.write(
        texts.select(F.col("text").cast("binary"), "document")
        .mapInArrow(_sharder(parts), shard_of(documents, "terms", "counts").add("words", dealt))
        .withColumn("shard", F.monotonically_increasing_id())
    )
    columns = (
        local.select("shard", F.inline("words"))
        .groupBy("part")
        .applyInArrow(_dictionary(parts), "shard long, part int, columns binary")
    )
    result = stages.write(
        local.drop("words")
        .groupBy("shard")
        .cogroup(columns.groupBy("shard"))
        .applyInArrow(_with_columns, shard_of(local.schema["documents"].dataType, "columns", "counts"))
    )
    stages.drop(local)
    return result


def row_totals(matrix: DataFrame) -> DataFrame:
    """``document, words, distinct_words``: the sum and the number of entries of each row."""

    def total(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards:
            for i in range(shard.num_rows):
                ends, counts = (unpacked(shard.column(name)[i].as_py()) for name in ("row_ends", "counts"))
                words = np.diff(np.concatenate([[0], np.cumsum(counts)])[ends])
                yield pa.record_batch(
                    [shard.column("documents").slice(i, 1).flatten(), pa.array(words), pa.array(np.diff(ends))],
                    names=["document", "words", "distinct_words"],
                )

    document = matrix.schema["documents"].dataType.elementType
    totals = StructType().add("document", document).add("words", LongType()).add("distinct_words", LongType())
    return matrix.select("documents", "row_ends", "counts").mapInArrow(total, totals)
