"""Repeated runs of lines across documents, by winnowing over line hashes.

From every window of two neighbouring lines the line with the smaller hash is a fingerprint,
so any two lines in a row that occur again share at least one. Each fingerprint is extended to
the line before and the line after it; where the extended match has occurred earlier, in the
order of document and line, the later lines are marked. Neighbouring marked lines form a run,
and runs of enough words are deleted. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.staging import Stages

RUN_WORDS = 50


def _lines(text: Column) -> Column:
    """Lines that hold a word: place in the text, digest without case and outer blanks, words."""
    described = F.transform(
        F.split(text, "\n"),
        lambda line, i: F.struct(
            i.alias("place"),
            F.unhex(F.md5(F.lower(F.trim(line)).cast("binary"))).alias("digest"),
            F.size(F.split(F.trim(line), r"\s+")).alias("words"),
            (F.length(F.trim(line)) > 0).alias("filled"),
        ),
    )
    return F.filter(described, lambda line: line["filled"])


def fingerprints(documents: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``key, doc_id, start, lines``: extended fingerprints and what they cover.

    A line long enough to be deleted by itself is a key of its own besides.
    """
    lines = documents.select("doc_id", _lines(F.col("text")).alias("all"))
    # Neighbours are looked up inside the array, so that it isn't copied to each of its lines.
    with_near = F.transform(
        "all",
        lambda line, i: F.struct(
            i.alias("i"), line.alias("line"), F.get("all", i - 1).alias("before"), F.get("all", i + 1).alias("after")
        ),
    )
    near = lines.select("doc_id", F.explode(with_near).alias("near")).select("doc_id", "near.*")
    digest = F.col("line.digest")
    with_after = F.when(digest <= F.col("after.digest"), F.struct(
        F.concat(digest, "after.digest").alias("key"), F.col("i").alias("start"), F.array("line", "after").alias("lines")))
    with_before = F.when(digest < F.col("before.digest"), F.struct(
        F.concat("before.digest", digest).alias("key"), (F.col("i") - 1).alias("start"), F.array("before", "line").alias("lines")))
    alone = F.when(F.col("line.words") >= run_words, F.struct(
        digest.alias("key"), F.col("i").alias("start"), F.array("line").alias("lines")))
    found = near.select("doc_id", F.explode(F.array_compact(F.array(with_after, with_before, alone))).alias("f"))
    covered = F.transform("f.lines", lambda line: F.struct(line["place"].alias("place"), line["words"].alias("words")))
    return found.select("f.key", "doc_id", "f.start", covered.alias("lines"))


def repeated_lines(documents: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``doc_id, places``: the lines of each document (from 0) that belong to a later repeat."""
    stages = Stages(documents.sparkSession, "lines")
    marks = stages.write(fingerprints(documents.where("doc_id IS NOT NULL"), run_words))
    first = (
        marks.groupBy("key").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    later = marks.join(first.hint("merge"), "key").where(F.struct("doc_id", "start") > F.col("first"))
    covered = later.select("doc_id", F.posexplode("lines").alias("step", "line"), "start").select(
        "doc_id", (F.col("start") + F.col("step")).alias("i"), "line.place", "line.words"
    ).distinct()
    in_order = Window.partitionBy("doc_id").orderBy("i")
    runs = covered.withColumn("run", F.col("i") - F.row_number().over(in_order))
    enough = F.sum("words").over(Window.partitionBy("doc_id", "run")) >= run_words
    return (
        runs.withColumn("enough", enough).where("enough")
        .groupBy("doc_id").agg(F.array_sort(F.collect_set("place")).alias("places"))
    )


def drop_repeated_lines(documents: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``doc_id, text, lines, removed``: texts without runs of lines that occurred before.

    A run is deleted when its lines, two or more in a row or a long one alone, occurred earlier
    (a smaller ``doc_id``, or further up) and hold ``run_words`` words or more; its first
    occurrence stays. Lines are compared without case and outer blanks; blank lines are kept
    and do not interrupt a run. ``removed`` counts deleted lines. NULL texts stay NULL, with no
    lines; rows without an id stay as they are. Rows that repeat an id are treated as one
    document. An empty table gives an empty result.
    """
    places = repeated_lines(documents, run_words)
    texts = documents.select("doc_id", "text").join(places.hint("merge"), "doc_id", "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line, i: ~F.array_contains("places", i))
    return texts.select(
        "doc_id",
        F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("lines"),
        F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).alias("removed"),
    )
