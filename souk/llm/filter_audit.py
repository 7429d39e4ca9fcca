"""What corpus filters remove, alone and after one another, for every order they could run in.

Five filters reject a document: A, if it has few words; B, if few of its words are distinct; C, if
many of its characters are capital letters; D, if it holds a symbol rare in prose; E, if a document
with a smaller id has the same text. Word counts come from a sparse document-term matrix: a row's
sum is the number of words, its number of entries that of distinct ones.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.staging import Stages
from souk.llm.term_matrix import row_totals, term_matrix

FILTERS = "ABCDE"
FEWEST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITAL_PERCENT = 2
SYMBOLS = "[#$%&*|]"


def failed_filters(documents: DataFrame, stages: Stages) -> DataFrame:
    """``doc_id, part, fails``: one row per document; ``fails`` has the letters of all filters it fails."""
    text = F.coalesce("text", F.lit(""))
    capitals = F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    described = documents.select(
        text.alias("text"),
        F.struct(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            _letter("C", 100 * capitals.cast("long") > MOST_CAPITAL_PERCENT * F.char_length(text)).alias("c"),
            _letter("D", text.rlike(SYMBOLS)).alias("d"),
        ).alias("document"),
    )
    matrix = term_matrix(described, stages)
    rows = row_totals(matrix).select("document.*", "words", "distinct_words")
    # Joined by id as well as text, so that many copies of one text do not meet in one task.
    texts = matrix.select(F.explode("documents").alias("document")).select("document.digest", "document.doc_id")
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    repeats = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["digest", "doc_id"], "left").select(
        "doc_id",
        "part",
        F.concat(
            _letter("A", F.col("words") < FEWEST_WORDS),
            _letter("B", 100 * F.col("distinct_words") < LEAST_DISTINCT_PERCENT * F.col("words")),
            "c", "d",
            _letter("E", repeats),
        ).alias("fails"),
    )


def _letter(name: str, fails: Column) -> Column:
    return F.when(fails, F.lit(name)).otherwise(F.lit(""))


def interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Effect of each step of each order of ``filters``, from numbers of documents per failed set.

    ``counts`` has ``part, fails, documents, good, toxic``, at most one row for each part and set.
    """
    orders = F.lit(["".join(order) for order in permutations(filters)])
    here, before = F.col("fails").contains(F.col("letter")), F.col("passed_before") != F.col("earlier")

    def total(condition: Column, what: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(what)).otherwise(0))

    return (
        counts.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
        .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
        .withColumn("earlier", F.expr("left(filter_order, step - 1)"))
        .withColumn("passed_before", F.expr("translate(earlier, fails, '')"))
        .groupBy("part", "filter_order", "step", "letter")
        .agg(
            total(~here & ~before).alias("kept"),
            total(here & ~before).alias("removed"),
            total(here & before).alias("redundant"),
            total(F.col("fails") == F.col("letter")).alias("unique_fails"),
            total(here & ~before, "good").alias("good_lost"),
            total(here & ~before, "toxic").alias("toxic_lost"),
        )
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter")))
        .drop("letter")
    )


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source, order of the five filters and step, with what that step does.

    ``part`` (the source, '' if NULL), ``filter_order``, ``step`` from 1; and numbers of documents:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail it but are gone already),
    ``unique_fails`` (fail only this filter), ``good_lost`` and ``toxic_lost`` (removed here though
    labelled good, or as toxic), and ``shapley``, what the filter removes summed over all orders.

    A NULL text counts as empty. Rows that repeat both id and text do not make each other fail E;
    rows without an id never fail it and never make others fail. They have no labels. Of repeated
    labels the highest counts. Other columns are ignored; an empty table gives an empty result.
    """
    stages = Stages(documents.sparkSession, "filters")
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    counts = (
        failed_filters(documents, stages)
        .join(known, "doc_id", "left")
        .groupBy("part", "fails")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
            F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
        )
    )
    return interactions(counts)
