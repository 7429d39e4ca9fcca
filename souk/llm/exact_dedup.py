"""Exact deduplication by distributed most-significant-digit radix partitioning.

Texts are split into groups by their length and first bytes, then each group that still
holds several documents is split again by its next bytes, until it is a single document or
its texts have ended. Texts that end in one group are equal byte for byte, so no digest
decides about equality. A digit is a run of bytes that widens every round, so a text of n
bytes needs about log16(n) rounds, and only documents that still share all bytes so far are
carried into the next one.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.staging import Stages

FIRST_DIGIT = 64
WIDEN = 16
WIDEST_DIGIT = 1 << 20


def fold_ascii_case(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; NULL becomes ''."""
    text = F.coalesce(text, F.lit(""))
    # Lower-casing a pure ASCII text touches A-Z only, and is several times faster.
    return F.when(
        text.rlike(r"[^\x00-\x7F]"),
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
    ).otherwise(F.lower(text))


def mark_exact_copies(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of documents with equal texts (ASCII case aside) the one with the largest ``doc_id``
    stays. NULL counts as the empty text, empty texts equal each other, and a NULL ``doc_id``
    ranks lowest. Rows that repeat both id and text count separately in ``group_size`` and are
    kept or dropped together. ``text_sha256`` is the digest of the normalised text, returned
    for reference only. An empty table gives an empty result.

    Every split counts its groups before the shuffle, so a text repeated by a third of all
    documents is one row per task there; attaching groups to rows is a plain join, which
    adaptive execution splits where one key is hot. Texts are shuffled once; from the second
    round on only documents that still share their bytes move.
    """
    stages = Stages(documents.sparkSession, "radix")
    text = documents.select("doc_id", fold_ascii_case(F.col("text")).alias("text"))
    rows = text.select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.octet_length("text").cast("long").alias("part"),
        F.col("text").cast("binary").alias("rest"),
    )
    settled, previous, width = [], None, FIRST_DIGIT
    while True:
        digit = F.substring("rest", 1, width)
        groups = stages.write(
            rows.groupBy("part", digit.alias("digit"))
            .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .where("group_size > 1")
            .withColumn("next_part", F.monotonically_increasing_id())
        )
        split = stages.write(
            rows.withColumn("digit", digit)
            # Groups grow with the documents, so they are merged in, not broadcast, at every size.
            .join(groups.hint("merge"), ["part", "digit"], "left")
            .select(
                "doc_id", "text_sha256", "keep_id", "group_size", F.col("next_part").alias("part"),
                # A document alone in its group is settled: its text travels no further.
                F.when(F.col("group_size") > 1, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
            )
        )
        stages.drop(groups)
        still_open = F.coalesce(F.octet_length("rest"), F.lit(0)) > 0
        rows = split.where(still_open).select("doc_id", "text_sha256", "part", "rest")
        settled.append(
            split.where(~still_open).select("doc_id", "text_sha256", "keep_id", "group_size")
        )
        if previous is not None:
            stages.drop(previous)
        if rows.isEmpty():
            break
        settled[-1] = stages.write(settled[-1])
        previous, width = split, min(width * WIDEN, WIDEST_DIGIT)
    result = reduce(DataFrame.unionByName, settled)
    alone = F.col("group_size").isNull()
    return result.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
