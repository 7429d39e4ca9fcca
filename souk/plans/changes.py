"""Order change log, status funnel and type 2 dimension history from raw loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.values import decimal_or_null
from souk.operators.history import extend_type2, type2_history, versions
from souk.sources.raw import LINEAGE


def _source(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in LINEAGE]


def order_change_log(raw_orders: DataFrame) -> DataFrame:
    """Each real change of an order's delivered content, as insert or update, in load order."""
    v = versions(raw_orders, ["order_id"], _source(raw_orders))
    return v.select(
        "order_id",
        F.col("_version").cast("int").alias("version"),
        F.when(F.col("_version") == 1, F.lit("insert")).otherwise(F.lit("update")).alias("change_type"),
        "order_status",
        "order_delivered_customer_date",
        F.col("_ingestion_timestamp").alias("changed_at"),
        "_source_file",
    )


def order_status_transitions(raw_orders: DataFrame) -> DataFrame:
    """Status moves between consecutive versions of an order (NULL is a status)."""
    log = order_change_log(raw_orders.where(F.col("order_id").isNotNull()))
    w = Window.partitionBy("order_id").orderBy("version")
    moves = log.select(
        "order_id",
        F.lag("order_status").over(w).alias("from_status"),
        F.col("order_status").alias("to_status"),
        F.col("version"),
    ).where((F.col("version") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    per_order = moves.groupBy("from_status", "to_status", "order_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_order.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_n").cast("bigint").alias("transitions")
    )


def _history(df: DataFrame, key: str, tracked: list[str], out: list) -> DataFrame:
    h = type2_history(df.where(F.col(key).isNotNull()), [key], tracked, df.columns)
    return h.select(*out, "effective_start_date", "effective_end_date", "is_current")


CUSTOMER_TRACKED = ["customer_zip_code_prefix", "customer_city", "customer_state"]
SELLER_TRACKED = ["seller_zip_code_prefix", "seller_city", "seller_state"]
PRODUCT_MEASURES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]


def scd2_customers(raw_customers: DataFrame) -> DataFrame:
    """Address history per customer id: validity period and current flag per version."""
    return _history(
        raw_customers, "customer_id", CUSTOMER_TRACKED, ["customer_id", "customer_unique_id", *CUSTOMER_TRACKED]
    )


def scd2_sellers(raw_sellers: DataFrame) -> DataFrame:
    """Location history per seller id."""
    return _history(raw_sellers, "seller_id", SELLER_TRACKED, ["seller_id", *SELLER_TRACKED])


def scd2_products(raw_products: DataFrame) -> DataFrame:
    """Category and measure history per product id (measures compared as numbers)."""
    typed = raw_products.withColumns(
        {
            "_category": F.coalesce("product_category_name", F.lit("Unknown")),
            **{f"_{m}": decimal_or_null(m) for m in PRODUCT_MEASURES},
        }
    )
    tracked = ["_category", *[f"_{m}" for m in PRODUCT_MEASURES]]
    h = type2_history(
        typed.where(F.col("product_id").isNotNull()), ["product_id"], tracked, raw_products.columns
    )
    return h.select(
        "product_id",
        F.col("_category").alias("product_category_name"),
        *[F.col(f"_{m}").alias(m) for m in PRODUCT_MEASURES],
        "effective_start_date",
        "effective_end_date",
        "is_current",
    )


def extend_history(history: DataFrame, later_raw: DataFrame, dataset: str) -> DataFrame:
    """Apply a later raw load of customers, sellers or products to their type 2 history."""
    batch = later_raw.withColumn("_delivered", F.struct(*_source(later_raw)))
    if dataset == "customers":
        key, tracked = "customer_id", CUSTOMER_TRACKED
    elif dataset == "sellers":
        key, tracked = "seller_id", SELLER_TRACKED
    else:
        key, tracked = "product_id", ["product_category_name", *PRODUCT_MEASURES]
        batch = batch.withColumns(
            {
                "product_category_name": F.coalesce("product_category_name", F.lit("Unknown")),
                **{m: decimal_or_null(m) for m in PRODUCT_MEASURES},
            }
        )
    return extend_type2(history, batch.where(F.col(key).isNotNull()), [key], tracked, "_delivered")
