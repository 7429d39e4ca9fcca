"""Monthly cohorts of first-time buyers and how many of them come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.plans.marts import delivered_orders


def customer_cohort_retention(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Buyers, orders and revenue per month of a person's first delivered order and months since.

    Items are summed per order and orders per person and month before anything is compared
    over time, so the windows only see a person's active months and a cohort's later months.
    """
    bought = (
        delivered_orders(orders)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", "customer_id", F.trunc("order_purchase_timestamp", "month").alias("month"))
        .join(customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id"), "customer_id")
    )
    paid = items.groupBy("order_id").agg(F.sum("price").alias("price"))
    by_person = (
        bought.join(paid, "order_id", "left")
        .groupBy("customer_unique_id", "month")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("price").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_unique_id")))
    )
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = by_person.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_persons"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    # Everyone in a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_persons"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month", "months_since", size.alias("cohort_size"), "active_persons", "orders", "revenue",
        (F.col("active_persons") / size).alias("retention"),
    )
