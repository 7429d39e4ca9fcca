"""Keep one current row per key.

The survivor of a key is the row with the latest ``_ingestion_timestamp``, then the greatest
``_source_file``, then the greatest remaining columns compared in table order as text, NULL
lowest. This is a total order, so the choice does not depend on partitioning or row order.

It is computed as ``max(struct(...))`` per key rather than ``row_number()`` over a window:
the aggregate is combined map-side before the shuffle, so a hot key holding a third of all
rows reaches the reducer as one partial row per map task instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAD_TIME = "_ingestion_timestamp"
SOURCE_FILE = "_source_file"


def survivor_order(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    """Columns in comparison order: load time, source file, then the rest in table order."""
    rest = [c for c in columns if c not in keys and c not in (LOAD_TIME, SOURCE_FILE)]
    lead = [c for c in (LOAD_TIME, SOURCE_FILE) if c in columns and c not in keys]
    return lead + rest


def keep_latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (NULL is a key value), chosen by the survivor rule.

    Output columns keep the input order. Columns not in ``keys`` are compared with their
    own type, so callers compare raw text by deduplicating before casting.
    """
    keys = list(keys)
    order = survivor_order(df.columns, keys)
    if not order:
        return df.select(*keys).distinct()
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns]
    )
