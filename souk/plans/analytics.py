"""Approximate statistics, revenue forecast, stock levels and turnover.

Approximations use Spark's sketches: HyperLogLog++ (``approx_count_distinct``) for distinct
buyers and the Greenwald-Khanna summary (``percentile_approx``) for delivery-day quantiles.
Both merge partial sketches map-side, so a busy day or state never gathers its raw values
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.values import calendar_days, decimal_or_null
from souk.operators.dedup import keep_latest
from souk.plans.marts import delivered_orders


def approx_daily_unique_buyers(orders: DataFrame, customers: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Orders and estimated distinct persons per purchase day and customer state."""
    joined = orders.select(
        "customer_id", F.to_date("order_purchase_timestamp").alias("sale_date")
    ).join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "inner")
    return joined.groupBy("sale_date", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("bigint").alias("unique_buyers_est"),
    )


def approx_delivery_days_quantiles(
    orders: DataFrame, customers: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Per customer state: delivered orders with a delivery time, median and p90 days."""
    days = (
        delivered_orders(orders)
        .where(F.col("order_delivered_customer_date").isNotNull())
        .select(
            "customer_id",
            calendar_days("order_delivered_customer_date", "order_purchase_timestamp").alias("d"),
        )
        .join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
    )
    q = days.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("d", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "customer_state",
        "orders",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def daily_category_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered revenue per sale date and product category; items are summed per product first."""
    sold = delivered_orders(orders).select("order_id", F.to_date("order_purchase_timestamp").alias("sale_date"))
    per_product = (
        items.select("order_id", "product_id", "price")
        .join(sold.where("sale_date IS NOT NULL"), "order_id")
        .groupBy("product_id", "sale_date")
        .agg(F.sum("price").alias("revenue"))
    )
    return (
        per_product.join(products.select("product_id", "product_category_name"), "product_id", "left")
        .groupBy("product_category_name", "sale_date")
        .agg(F.sum("revenue").alias("revenue"))
    )


def forecast_daily_revenue(daily: DataFrame, half_life_weeks: float = 8.0, horizon_days: int = 28) -> DataFrame:
    """Forecast daily revenue of every category for ``horizon_days`` after the last sale date.

    A line is fitted to the weekly revenue of all history, where a week counts half as much as
    one ``half_life_weeks`` later and weeks without sales count as 0. Each forecast day takes
    the line's value for the week around it times its weekday's share of the revenue.
    """
    dated = daily.where("sale_date IS NOT NULL")
    # A range of dates known to the plan: a scalar subquery over the rows that are read anyway.
    span = dated.agg(F.struct(F.min("sale_date").alias("first"), F.max("sale_date").alias("last")).alias("span")).scalar()
    weeks_ago = F.floor(F.datediff("span.last", "sale_date") / 7)
    weight = F.pow(F.lit(2.0), -F.col("ago") / half_life_weeks)
    revenue = F.col("weight") * F.coalesce("revenue", F.lit(0.0))
    fit = (
        dated.withColumn("span", span)
        .withColumn("ago", weeks_ago)
        .withColumn("weight", weight)
        .groupBy("product_category_name", "span")
        .agg(
            F.sum(revenue).alias("wy"),
            F.sum(-F.col("ago") * revenue).alias("wxy"),
            F.array(*[F.sum(F.when(F.weekday("sale_date") == d, revenue).otherwise(0.0)) for d in range(7)]).alias("by_weekday"),
        )
    )
    weeks = F.sequence(F.lit(0), F.floor(F.datediff("span.last", "span.first") / 7).cast("int"))

    def moment(power: int):
        """Weighted sum of the week numbers (0 for the last week, then -1, -2, ...) to a power."""
        return F.aggregate(
            weeks, F.lit(0.0), lambda total, ago: total + F.pow(F.lit(2.0), -ago / half_life_weeks) * F.pow(-ago, F.lit(power))
        )

    w, wx, wxx = F.col("w"), F.col("wx"), F.col("wxx")
    spread = w * wxx - wx * wx
    model = (
        fit.withColumns({"w": moment(0), "wx": moment(1), "wxx": moment(2)})
        .withColumn("slope", F.when(spread > 0, (w * F.col("wxy") - wx * F.col("wy")) / spread).otherwise(0.0))
        .withColumn("level", (F.col("wy") - F.col("slope") * wx) / w)
    )
    # The last week's revenue stands for its middle day, three days before the last one.
    weekly = F.greatest(F.col("level") + F.col("slope") * (F.col("horizon_day") + 3) / 7, F.lit(0.0))
    share = F.when(F.col("wy") > 0, F.get("by_weekday", F.weekday("forecast_date")) / F.col("wy")).otherwise(1.0 / 7)
    return (
        model.withColumn("horizon_day", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
        .withColumn("forecast_date", F.date_add("span.last", F.col("horizon_day")))
        .select(
            "product_category_name",
            "forecast_date",
            "horizon_day",
            (weekly * share).alias("forecast_revenue"),
            F.col("slope").alias("weekly_trend"),
            (F.col("wy") / w / 7).alias("recent_daily_mean"),
        )
    )


def stock_levels(snapshots: DataFrame) -> DataFrame:
    """Latest and mean units on hand per product and seller, from raw stock counts.

    A recount replaces the earlier count of its date. Counts that are no number or negative,
    and counts without a date, are left out of the figures but not of ``unreadable_counts``.
    """
    counts = keep_latest(snapshots, ["product_id", "seller_id", "as_of_date"])
    units = decimal_or_null("on_hand")
    read = counts.select(
        "product_id", "seller_id", F.col("as_of_date").try_cast("date").alias("as_of"), F.when(units >= 0, units).alias("units")
    )
    usable = F.col("as_of").isNotNull() & F.col("units").isNotNull()
    return read.groupBy("product_id", "seller_id").agg(
        F.max(F.when(usable, F.struct("as_of", "units"))).alias("latest"),
        F.avg(F.when(usable, F.col("units"))).alias("mean_on_hand"),
        F.count_if(~usable).alias("unreadable_counts"),
    )


def inventory_analytics(items: DataFrame, products: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Stock, sales and turnover of every product and seller that sells or is counted.

    Items without a product or seller are kept under NULL. Ages are relative to the last
    shipping date of all sales; ``yearly_turnover`` is the units sold a year over the mean
    stock, ``weeks_of_stock`` the latest stock over the units sold a week.
    """
    sold = (
        items.select("product_id", "seller_id", "price", F.to_date("shipping_limit_date").alias("d"))
        .groupBy("product_id", "seller_id")
        .agg(
            F.count(F.lit(1)).alias("units_sold"),
            F.sum("price").alias("revenue"),
            F.min("d").alias("first_sale_date"),
            F.max("d").alias("last_sale_date"),
        )
    )
    data_end = sold.agg(F.max("last_sale_date").alias("end")).scalar()
    weekly = F.col("units_sold") * 7.0 / (F.datediff("last_sale_date", "first_sale_date") + 1)
    return (
        sold.withColumns({"units_per_week": weekly, "days_since_last_sale": F.datediff(data_end, "last_sale_date")})
        .join(stock_levels(snapshots), ["product_id", "seller_id"], "full")
        .join(products.select("product_id", "product_category_name"), "product_id", "left")
        .select(
            "product_id",
            "seller_id",
            "product_category_name",
            F.coalesce("units_sold", F.lit(0)).alias("units_sold"),
            "revenue",
            "first_sale_date",
            "last_sale_date",
            "units_per_week",
            "days_since_last_sale",
            F.col("latest.as_of").alias("counted_on"),
            F.col("latest.units").alias("on_hand"),
            "mean_on_hand",
            F.coalesce("unreadable_counts", F.lit(0)).alias("unreadable_counts"),
            F.try_divide(F.col("units_per_week") * 52, "mean_on_hand").alias("yearly_turnover"),
            F.try_divide("latest.units", "units_per_week").alias("weeks_of_stock"),
        )
    )
