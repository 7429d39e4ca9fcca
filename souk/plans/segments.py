"""Customers scored by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.plans.marts import delivered_orders

SCORES = 5
REVENUE_STEP = 100


def persons_below(persons: DataFrame, measure: str, step: Column) -> DataFrame:
    """For each value of ``measure`` how many persons have a smaller one: ``measure, below``.

    Values are counted first and ranked within their ``step``, a coarser value of the same order;
    only the steps themselves, one number each, are ever added up in one place.
    """
    values = persons.groupBy(measure).agg(F.count(F.lit(1)).alias("persons")).withColumn("step", step)
    earlier = (Window.unboundedPreceding, -1)
    steps = values.groupBy("step").agg(F.sum("persons").alias("persons")).select(
        "step", F.sum("persons").over(Window.orderBy("step").rowsBetween(*earlier)).alias("in_steps")
    )
    within = F.sum("persons").over(Window.partitionBy("step").orderBy(measure).rowsBetween(*earlier))
    below = F.coalesce("in_steps", F.lit(0)) + F.coalesce("in_step", F.lit(0))
    return values.withColumn("in_step", within).join(steps, "step").select(measure, below.alias("below"))


def customer_value_segments(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """One row per person with a delivered order: last order, orders, revenue and three scores.

    ``recency_score, frequency_score, spend_score`` run from 1 to 5: the share of all persons who
    bought last on an earlier day, placed fewer orders or spent less, in fifths. Equal values score
    the same. Revenue is the price of all items, 0 without a known price.
    """
    bought = (
        delivered_orders(orders)
        .where("order_purchase_timestamp IS NOT NULL")
        .select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("day"))
        .join(customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id"), "customer_id")
    )
    paid = items.groupBy("order_id").agg(F.sum("price").alias("price"))
    persons = (
        bought.join(paid, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.max("day").alias("last_order_date"),
            F.count(F.lit(1)).alias("orders"),
            F.round(F.coalesce(F.sum("price"), F.lit(0.0)), 2).alias("revenue"),
        )
    )
    everyone = persons.select(F.count(F.lit(1))).scalar()
    steps = {
        "recency_score": ("last_order_date", F.col("last_order_date")),
        "frequency_score": ("orders", F.col("orders")),
        "spend_score": ("revenue", F.floor(F.col("revenue") / REVENUE_STEP)),
    }
    scored = persons
    for score, (measure, step) in steps.items():
        place = F.floor(SCORES * F.col("below") / everyone).cast("int")
        scored = scored.join(persons_below(persons, measure, step), measure).withColumn(score, place + 1).drop("below")
    return scored.select("customer_unique_id", "last_order_date", "orders", "revenue", *steps)
