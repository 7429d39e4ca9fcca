"""Connected components of narrow link tables, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.staging import Stages


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links neighbours of each node to its smallest one: the larger or the smaller neighbours.

    The smallest neighbour is aggregated before the shuffle, and attached by a join that
    adaptive execution splits, so a node linked with a third of all others is no bottleneck.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    near = both.where("b > a") if larger else both
    linked = near.join(least.hint("merge"), "a")
    new = linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        new = new.unionByName(least.select("a", F.col("least").alias("b")))
    return new.where("a <> b").distinct()


def connected_components(links: DataFrame, stages: Stages) -> DataFrame:
    """``a, b`` links between ids -> one row per linked id but the smallest: ``a``, class ``b``.

    ``b`` becomes the smallest id of the component. Each round at least halves long chains,
    and never holds more links than it was given.
    """

    def state(table: DataFrame) -> tuple:
        row = table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        return tuple(row)

    current = stages.write(links.where("a <> b").select("a", "b").distinct())
    before = state(current)
    while before[0]:
        new = stages.write(_star(_star(current, larger=True), larger=False))
        stages.drop(current)
        current, after = new, state(new)
        if after == before:
            break
        before = after
    return current
