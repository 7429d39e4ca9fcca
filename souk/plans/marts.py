"""Silver to gold: the five daily marts.

Every mart groups by the purchase day (``sale_date``) and one or two dimensions; NULL is a
group of its own; counts are bigint and money is double. Inputs are silver DataFrames.

Scale notes. Aggregates are pushed below dimension joins where the grouping allows it:
items are first reduced per (day, state, product) or (day, seller) with a map-side partial
aggregate, and only then joined to products or sellers. The popular product and the busy
seller (a tenth of all items) therefore collapse to a few rows per map task before any
shuffle on their key, and the dimension joins see aggregated rows instead of item rows.
No broadcast is forced: products, sellers and customers grow with the data, and adaptive
execution switches a join to broadcast only after measuring the small side at run time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.values import calendar_days, decimal_or_null
from souk.plans.cleaning import stamp

DELIVERED = "delivered"


def _gold(df: DataFrame, run_time: datetime | None) -> DataFrame:
    return df.withColumn("_gold_timestamp", stamp(run_time))


def _sale_date() -> F.Column:
    return F.to_date("order_purchase_timestamp").alias("sale_date")


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'delivered' (case and blanks matter)."""
    return orders.where(F.col("order_status") == DELIVERED)


def sales_by_product(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Delivered items reduced to (sale_date, customer_state, product_id) partial measures."""
    placed = delivered_orders(orders).select("order_id", "customer_id", _sale_date())
    located = placed.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    sold = items.select("order_id", "product_id", "order_item_id", "price", "freight_value").join(
        located.select("order_id", "sale_date", "customer_state"), "order_id", "inner"
    )
    return sold.groupBy("sale_date", "customer_state", "product_id").agg(
        F.count("order_item_id").alias("items"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )


def mart_sales_performance(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    run_time: datetime | None = None,
) -> DataFrame:
    """Daily items sold, revenue (price only) and freight of delivered orders.

    Keys: sale_date, product_category_name, customer_state. An item whose product is
    unknown gets a NULL category; a product without category already reads 'Unknown'.
    """
    partial = sales_by_product(orders, items, customers)
    categorised = partial.join(
        products.select("product_id", "product_category_name"), "product_id", "left"
    )
    mart = categorised.groupBy("sale_date", "product_category_name", "customer_state").agg(
        F.sum("items").cast("bigint").alias("total_items_sold"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("freight").alias("total_freight"),
    )
    return _gold(mart, run_time)


def mart_logistics_performance(
    orders: DataFrame, customers: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Daily delivered orders, mean delivery days and late orders per customer state."""
    placed = delivered_orders(orders).select(
        "customer_id",
        _sale_date(),
        calendar_days("order_delivered_customer_date", "order_purchase_timestamp").alias(
            "delivery_days"
        ),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias(
            "late"
        ),
    )
    joined = placed.join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
    mart = joined.groupBy("sale_date", "customer_state").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.count_if(F.coalesce(F.col("late"), F.lit(False))).alias("total_delayed_orders"),
    )
    return _gold(mart, run_time)


def mart_payment_behavior(
    payments: DataFrame, orders: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Daily payment rows, volume and mean installments per payment type, any status."""
    placed = orders.select("order_id", _sale_date())
    joined = payments.select(
        "order_id",
        "payment_type",
        "payment_value",
        decimal_or_null("payment_installments").alias("installments"),
    ).join(placed, "order_id", "inner")
    mart = joined.groupBy("sale_date", "payment_type").agg(
        F.count("order_id").alias("total_transactions"),
        F.sum("payment_value").alias("total_volume"),
        F.avg("installments").alias("avg_installments"),
    )
    return _gold(mart, run_time)


def mart_customer_satisfaction(
    reviews: DataFrame, orders: DataFrame, customers: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Daily reviews, mean numeric score and negative reviews per customer state."""
    placed = orders.select("order_id", "customer_id", _sale_date()).join(
        customers.select("customer_id", "customer_state"), "customer_id", "inner"
    )
    scored = reviews.select(
        "review_id", "order_id", decimal_or_null("review_score").alias("score")
    ).join(placed.select("order_id", "sale_date", "customer_state"), "order_id", "inner")
    mart = scored.groupBy("sale_date", "customer_state").agg(
        F.count("review_id").alias("total_reviews"),
        F.avg("score").alias("avg_review_score"),
        F.count_if(F.col("score") <= 2).alias("negative_reviews"),
    )
    return _gold(mart, run_time)


def mart_seller_performance(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Daily items dispatched, revenue and freight per seller over delivered orders.

    Items are reduced to (sale_date, seller_id) before the seller join; since seller_id is
    unique in silver sellers, the join keeps that key unique and no second aggregate or
    shuffle is needed.
    """
    placed = delivered_orders(orders).select("order_id", _sale_date())
    per_seller = (
        items.select("order_id", "seller_id", "order_item_id", "price", "freight_value")
        .join(placed, "order_id", "inner")
        .groupBy("sale_date", "seller_id")
        .agg(
            F.count("order_item_id").alias("items_dispatched"),
            F.sum("price").alias("total_revenue"),
            F.sum("freight_value").alias("total_freight_managed"),
        )
    )
    mart = per_seller.join(
        sellers.select("seller_id", "seller_state"), "seller_id", "inner"
    ).select(
        "sale_date",
        "seller_id",
        "seller_state",
        "items_dispatched",
        "total_revenue",
        "total_freight_managed",
    )
    return _gold(mart, run_time)


MART_NAMES = (
    "mart_sales_performance",
    "mart_logistics_performance",
    "mart_payment_behavior",
    "mart_customer_satisfaction",
    "mart_seller_performance",
)


def build_marts(silver: dict[str, DataFrame], run_time: datetime | None = None) -> dict[str, DataFrame]:
    """All five marts from a dict of silver tables keyed by dataset name."""
    s = silver
    return {
        "mart_sales_performance": mart_sales_performance(
            s["orders"], s["order_items"], s["products"], s["customers"], run_time
        ),
        "mart_logistics_performance": mart_logistics_performance(
            s["orders"], s["customers"], run_time
        ),
        "mart_payment_behavior": mart_payment_behavior(s["order_payments"], s["orders"], run_time),
        "mart_customer_satisfaction": mart_customer_satisfaction(
            s["order_reviews"], s["orders"], s["customers"], run_time
        ),
        "mart_seller_performance": mart_seller_performance(
            s["sellers"], s["order_items"], s["orders"], run_time
        ),
    }
