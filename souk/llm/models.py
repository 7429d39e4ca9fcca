"""What the text classifiers share: splitting labelled rows, bounded samples, scoring in batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

HELD_OUT_REMAINDER = 2


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept away from training: a quarter of them, by checksum of the id."""
    remainder = F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4
    return F.coalesce(remainder == HELD_OUT_REMAINDER, F.lit(False))


def bounded_sample(rows: DataFrame, limit: int, key: str = "doc_id") -> DataFrame:
    """About ``limit`` rows at most, chosen evenly by a hash of ``key``; all if there are fewer.

    The choice depends on the keys alone, so a retried task or another partitioning selects
    the same rows, and nothing is shuffled.
    """
    total = rows.count()
    if total <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < int(1e6 * limit / total))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> tuple[list[str], np.ndarray]:
    """At most about ``limit`` training texts with their 0/1 label, in order of their ids.

    Only rows outside the held-out quarter are used; rows without a label or id are skipped.
    """
    known = labels.where(F.col(label).isNotNull() & ~is_held_out()).select("doc_id", F.col(label).alias("label"))
    chosen = bounded_sample(known.where("doc_id IS NOT NULL"), limit)
    rows = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")  # at most about `limit` narrow rows
        .select("doc_id", "label", "text")
        .toPandas()
        .sort_values(["doc_id", "label", "text"], kind="stable")
    )
    return rows["text"].tolist(), rows["label"].to_numpy(dtype=np.float64)


def score_column(text: Column, score: Callable[[str], float], spark) -> Column:
    """``score`` applied to whole texts in Arrow batches; its state is sent to each worker once."""
    shared = spark.sparkContext.broadcast(score)

    @F.pandas_udf(DoubleType())
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = shared.value
        for texts in batches:
            yield pd.Series([one(t or "") for t in texts], dtype="float64")

    return scores(text)


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))
