"""Change history of keyed rows from repeated loads: change logs and type 2 history.

A key's rows are put in load order (load time, source file, then the delivered columns as
text, NULL lowest). A row opens a new version when its tracked values differ (NULLs equal)
from the last kept row. Because every skipped row equals the last kept one, comparing with
the previous row (``lag``) is the same test, so one window pass on the key does it; the
version number, end time and current flag are further window functions over the same
partitioning and ordering, so no extra shuffle is planned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.dedup import LOAD_TIME, SOURCE_FILE


def load_order(columns: Sequence[str], keys: Sequence[str]) -> list:
    rest = [c for c in columns if c not in keys and c not in (LOAD_TIME, SOURCE_FILE)]
    return [F.col(LOAD_TIME).asc(), F.col(SOURCE_FILE).asc()] + [
        F.col(c).asc_nulls_first() for c in rest
    ]


def versions(
    df: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    order_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Rows that change the tracked values of their key, with ``_version`` and ``_next_start``.

    ``order_columns`` lists the columns whose text breaks ties in load order (defaults to
    all columns of ``df``). ``_next_start`` is the load time of the key's next version.
    """
    keys = list(keys)
    order = load_order(order_columns or df.columns, keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    current = F.struct(*[F.col(c) for c in tracked])
    prev = F.lag(current).over(w)
    kept = df.withColumn(
        "_changed", prev.isNull() | ~prev.eqNullSafe(current)
    ).where("_changed").drop("_changed")
    return kept.withColumn("_version", F.row_number().over(w)).withColumn(
        "_next_start", F.lead(F.col(LOAD_TIME)).over(w)
    )


def type2_history(
    df: DataFrame, keys: Sequence[str], tracked: Sequence[str], order_columns: Sequence[str] | None = None
) -> DataFrame:
    """Versions with ``effective_start_date``, ``effective_end_date`` and ``is_current``."""
    v = versions(df, keys, tracked, order_columns)
    return (
        v.withColumn("effective_start_date", F.col(LOAD_TIME))
        .withColumn("effective_end_date", F.col("_next_start"))
        .withColumn("is_current", F.col("_next_start").isNull())
    )


HISTORY_COLUMNS = ("effective_start_date", "effective_end_date", "is_current")


def extend_type2(
    history: DataFrame, batch: DataFrame, keys: Sequence[str], tracked: Sequence[str], delivered: str
) -> DataFrame:
    """Apply a later load to a type 2 history: close changed current rows, add new versions.

    ``batch`` holds the history's value columns plus ``_ingestion_timestamp``,
    ``_source_file`` and, in the column named by ``delivered``, a struct of the columns as
    delivered, which orders rows of one file. Its rows were loaded after every version in ``history``. Each key's current row is
    put first (as the seed of its key) and the batch rows follow in load order; a batch row
    opens a version only when its tracked values differ from the previous one, and the
    current row's end moves to the start of the first new version. Closed rows pass
    through untouched, so only current rows and the batch are shuffled.
    """
    values = [c for c in history.columns if c not in HISTORY_COLUMNS]
    seeds = history.where(F.col("is_current")).select(
        *values,
        F.col("effective_start_date").alias(LOAD_TIME),
        F.lit(None).cast("string").alias(SOURCE_FILE),
    )
    rows = batch.select(*values, LOAD_TIME, SOURCE_FILE, delivered)
    replayed = type2_history(
        seeds.unionByName(rows, allowMissingColumns=True), keys, tracked, [LOAD_TIME, SOURCE_FILE, delivered]
    )
    closed = history.where(~F.col("is_current"))
    return closed.unionByName(replayed.select(*history.columns))
