"""Shipping routes between seller and customer states: distance, cost, time and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.text import normal_zip_prefix
from souk.functions.values import calendar_days
from souk.plans.marts import delivered_orders

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance between two points given in degrees, on a sphere; NULL if any coordinate is."""
    half_lat, half_lng = F.radians(lat_b - lat_a) / 2, F.radians(lng_b - lng_a) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lng), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def prefix_points(geolocation: DataFrame) -> DataFrame:
    """``zip_prefix, lat, lng``: the mean position of each prefix; prefixes without any are missing."""
    located = geolocation.where("geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL")
    return located.groupBy(normal_zip_prefix("geolocation_zip_code_prefix").alias("zip_prefix")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")
    )


def shipping_route_performance(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """One row per seller state and customer state with items of delivered orders between them.

    ``items``; ``avg_distance_km`` over items with both ends located; ``avg_freight``, rounded to
    nine places so that the order of adding does not show; ``avg_delivery_days``; ``late_items``.
    An unknown seller or customer counts under a NULL state. Items are summed per seller and
    customer prefix before sellers and positions are looked up, so neither the busy seller nor the
    busy prefix is joined item by item.
    """
    sent = (
        delivered_orders(orders)
        .select(
            "order_id",
            "customer_id",
            calendar_days("order_delivered_customer_date", "order_purchase_timestamp").alias("days"),
            F.expr("order_delivered_customer_date > order_estimated_delivery_date").alias("late"),
        )
        .join(customers.select("customer_id", "customer_state", "customer_zip_code_prefix"), "customer_id", "left")
        .withColumn("customer_prefix", normal_zip_prefix("customer_zip_code_prefix"))
    )
    flows = (
        items.select("order_id", "seller_id", "freight_value")
        .join(sent, "order_id")
        .groupBy("seller_id", "customer_state", "customer_prefix")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("freight_value").alias("freight"),
            F.count("freight_value").alias("with_freight"),
            F.sum("days").alias("days"),
            F.count("days").alias("with_days"),
            F.count_if(F.coalesce("late", F.lit(False))).alias("late_items"),
        )
    )
    points = prefix_points(geolocation)
    seller_prefix = normal_zip_prefix("seller_zip_code_prefix").alias("seller_prefix")
    measured = (
        flows.join(sellers.select("seller_id", "seller_state", seller_prefix), "seller_id", "left")
        .join(points.toDF("seller_prefix", "seller_lat", "seller_lng"), "seller_prefix", "left")
        .join(points.toDF("customer_prefix", "customer_lat", "customer_lng"), "customer_prefix", "left")
        .withColumn("km", great_circle_km(*map(F.col, ("seller_lat", "seller_lng", "customer_lat", "customer_lng"))))
    )
    return measured.groupBy("seller_state", "customer_state").agg(
        F.sum("items").alias("items"),
        F.try_divide(F.sum(F.col("km") * F.col("items")), F.sum(F.when(F.col("km").isNotNull(), F.col("items")))).alias(
            "avg_distance_km"
        ),
        F.round(F.try_divide(F.sum("freight"), F.sum("with_freight")), 9).alias("avg_freight"),
        F.try_divide(F.sum("days"), F.sum("with_days")).alias("avg_delivery_days"),
        F.sum("late_items").alias("late_items"),
    )
