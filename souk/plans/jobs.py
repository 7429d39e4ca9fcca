"""Runnable jobs over a folder of raw tables: ``job(spark, folder) -> DataFrame``.

Each job reads the raw Parquet tables under ``folder``. Reports and analyses return their
result lazily; jobs whose purpose is a table (silver and gold tables, merges, refreshes,
histories, quarantine splits) first write it to a fresh store under the session's shared
checkpoint folder and return it as read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.text import normal_city, normal_state, normal_zip_prefix, record_hash
from souk.plans import (
    analytics, baskets, changes, complaints, flows, late_risk, load_volumes, marts, profiling, quality, retention, routes,
    segments, warehouse,
)
from souk.plans.cleaning import clean_dataset
from souk.sources.raw import DATASETS, raw_name, raw_table, raw_tables, silver_tables, source_columns
from souk.sources.tables import TableStore, new_scratch_folder


def _written(spark: SparkSession, df: DataFrame, layer: str, name: str) -> DataFrame:
    """Overwrite ``name`` in a fresh store under the shared checkpoint folder; read it back."""
    store = _store(spark, f"{layer}-{name}")
    store.overwrite(df, layer, name)
    return store.read(layer, name)


def _cleaner(dataset: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        cleaned = clean_dataset(raw_table(spark, folder, dataset), dataset, flows.now_utc())
        return _written(spark, cleaned, "silver", dataset)

    job.__name__ = f"clean_{dataset}"
    job.__doc__ = (
        f"Silver {dataset}: typed, one current row per key, stamped with the run time; the "
        "table is overwritten in full and returned as read back."
    )
    return job


clean_orders = _cleaner("orders")
clean_order_items = _cleaner("order_items")
clean_order_payments = _cleaner("order_payments")
clean_order_reviews = _cleaner("order_reviews")
clean_customers = _cleaner("customers")
clean_products = _cleaner("products")
clean_sellers = _cleaner("sellers")
clean_geolocation = _cleaner("geolocation")
clean_category_translation = _cleaner("category_translation")


def mart_sales_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales of delivered orders by category and state; gold table overwritten."""
    s = silver_tables(spark, folder, ["orders", "order_items", "products", "customers"])
    mart = marts.mart_sales_performance(
        s["orders"], s["order_items"], s["products"], s["customers"], flows.now_utc()
    )
    return _written(spark, mart, "gold", "mart_sales_performance")


def mart_logistics_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily delivery performance by customer state; gold table overwritten."""
    s = silver_tables(spark, folder, ["orders", "customers"])
    mart = marts.mart_logistics_performance(s["orders"], s["customers"], flows.now_utc())
    return _written(spark, mart, "gold", "mart_logistics_performance")


def mart_payment_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Daily payment behaviour by payment type; gold table overwritten."""
    s = silver_tables(spark, folder, ["order_payments", "orders"])
    mart = marts.mart_payment_behavior(s["order_payments"], s["orders"], flows.now_utc())
    return _written(spark, mart, "gold", "mart_payment_behavior")


def mart_customer_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Daily review satisfaction by customer state; gold table overwritten."""
    s = silver_tables(spark, folder, ["order_reviews", "orders", "customers"])
    mart = marts.mart_customer_satisfaction(
        s["order_reviews"], s["orders"], s["customers"], flows.now_utc()
    )
    return _written(spark, mart, "gold", "mart_customer_satisfaction")


def mart_seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily performance per seller over delivered orders; gold table overwritten."""
    s = silver_tables(spark, folder, ["sellers", "order_items", "orders"])
    mart = marts.mart_seller_performance(s["sellers"], s["order_items"], s["orders"], flows.now_utc())
    return _written(spark, mart, "gold", "mart_seller_performance")


# ---------------------------------------------------------------- profiling



def _raw_by_name(spark: SparkSession, folder: str, datasets=DATASETS) -> dict[str, DataFrame]:
    return {raw_name(d): df for d, df in raw_tables(spark, folder, datasets).items()}


def profile_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_row_count(_raw_by_name(spark, folder))


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_duplicates(_raw_by_name(spark, folder))


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_nulls(_raw_by_name(spark, folder))


def profile_datasets(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_datasets(_raw_by_name(spark, folder))


def profile_schema(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_schema(_raw_by_name(spark, folder))


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_column_cardinality(_raw_by_name(spark, folder))


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.sample_rows(raw_table(spark, folder, "orders"))


# ---------------------------------------------------------------- quality


def key_conflict_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_conflict_report(raw_tables(spark, folder))


def value_validity_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.value_validity_report(raw_tables(spark, folder, list(quality.TYPED_COLUMNS)))


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    needed = sorted({r[0] for r in quality.RELATIONS} | {r[2] for r in quality.RELATIONS})
    return quality.referential_integrity_report(silver_tables(spark, folder, needed))


def quarantine_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Kept order items with their failed rules; trusted rows are written to silver and the
    rest to the quarantine table of a fresh store."""
    raw = raw_table(spark, folder, "order_items")
    quality.write_quarantine_split(_store(spark, "quarantine-items"), raw, "order_items", flows.now_utc())
    return quality.quarantine_order_items(raw)


def quarantine_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Kept reviews with their failed rules; trusted rows are written to silver and the rest
    to the quarantine table of a fresh store."""
    raw = raw_table(spark, folder, "order_reviews")
    quality.write_quarantine_split(_store(spark, "quarantine-reviews"), raw, "order_reviews", flows.now_utc())
    return quality.quarantine_order_reviews(raw)


def data_quality_results(spark: SparkSession, folder: str) -> DataFrame:
    """Rule failures per dataset and rule, appended to the quality history of a fresh store."""
    results = quality.data_quality_results(
        raw_table(spark, folder, "order_items"), raw_table(spark, folder, "order_reviews")
    )
    store = _store(spark, "quality")
    quality.append_quality_results(store, results, flows.now_utc())
    return store.read("quality", "data_quality_results").drop("checked_at")


def standardize_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    customers = clean_dataset(raw_table(spark, folder, "customers"), "customers")
    return customers.select(
        "customer_id",
        normal_zip_prefix("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        normal_city("customer_city").alias("customer_city"),
        normal_state("customer_state").alias("customer_state"),
    )


def record_hash_orders(spark: SparkSession, folder: str) -> DataFrame:
    orders = raw_table(spark, folder, "orders")
    cols = source_columns(orders)
    return orders.select(*cols, record_hash(cols).alias("_record_hash"))


# ---------------------------------------------------------------- history


def order_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return changes.order_change_log(raw_table(spark, folder, "orders"))


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return changes.order_status_transitions(raw_table(spark, folder, "orders"))


HISTORY_CUTOFF = datetime(2022, 7, 1, tzinfo=timezone.utc)


def _scd2(spark: SparkSession, folder: str, dataset: str, build) -> DataFrame:
    """History built from loads before the cutoff and written; then the later loads are
    applied to it (closing changed versions, adding new ones) and the table is rewritten."""
    raw = raw_table(spark, folder, dataset)
    store = _store(spark, f"history-{dataset}")
    name = f"{dataset}_history"
    store.overwrite(build(raw.where(F.col("_ingestion_timestamp") < HISTORY_CUTOFF)), "silver", name)
    later = raw.where(F.col("_ingestion_timestamp") >= HISTORY_CUTOFF)
    extended = changes.extend_history(store.read("silver", name), later, dataset)
    store.overwrite(extended, "silver", name)
    return store.read("silver", name)


def scd2_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _scd2(spark, folder, "customers", changes.scd2_customers)


def scd2_products(spark: SparkSession, folder: str) -> DataFrame:
    return _scd2(spark, folder, "products", changes.scd2_products)


def scd2_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return _scd2(spark, folder, "sellers", changes.scd2_sellers)


# ---------------------------------------------------------------- star schema


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.dim_date(silver_tables(spark, folder, ["orders"])["orders"])


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.dim_customer(silver_tables(spark, folder, ["customers"])["customers"])


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ["products", "category_translation"])
    return warehouse.dim_product(s["products"], s["category_translation"])


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ["sellers", "order_items", "orders"])
    return warehouse.dim_seller(s["sellers"], s["order_items"], s["orders"])


def dim_geography(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.dim_geography(silver_tables(spark, folder, ["geolocation"])["geolocation"])


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ["orders", "order_items", "order_payments"])
    return warehouse.fact_orders(s["orders"], s["order_items"], s["order_payments"])


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ["order_items", "orders"])
    return warehouse.fact_order_items(s["order_items"], s["orders"])


def fact_payments(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ["order_payments", "orders"])
    return warehouse.fact_payments(s["order_payments"], s["orders"])


def fact_reviews(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ["order_reviews", "orders"])
    return warehouse.fact_reviews(s["order_reviews"], s["orders"])


# ---------------------------------------------------------------- analytics


def approx_daily_unique_buyers(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ["orders", "customers"])
    return analytics.approx_daily_unique_buyers(s["orders"], s["customers"])


def approx_delivery_days_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ["orders", "customers"])
    return analytics.approx_delivery_days_quantiles(s["orders"], s["customers"])


def forecast_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ["orders", "order_items", "products"])
    daily = analytics.daily_category_revenue(s["orders"], s["order_items"], s["products"])
    return analytics.forecast_daily_revenue(daily)


def inventory_analytics(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ["order_items", "products"])
    return analytics.inventory_analytics(
        s["order_items"], s["products"], raw_table(spark, folder, "inventory_snapshots")
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many first-time buyers of each month come back in later months."""
    s = silver_tables(spark, folder, ["orders", "customers", "order_items"])
    return retention.customer_cohort_retention(s["orders"], s["customers"], s["order_items"])


def monitor_load_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a raw table got no files or unusually few or many rows."""
    return load_volumes.monitor_load_volumes(raw_tables(spark, folder))


def customer_value_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and spend scores of every person with a delivered order."""
    s = silver_tables(spark, folder, ["orders", "customers", "order_items"])
    return segments.customer_value_segments(s["orders"], s["customers"], s["order_items"])


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in the same delivered orders, and how far beyond chance."""
    s = silver_tables(spark, folder, ["orders", "order_items"])
    return baskets.products_bought_together(s["orders"], s["order_items"])


def shipping_route_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance, freight, delivery time and late items between seller and customer states."""
    s = silver_tables(spark, folder, ["orders", "order_items", "sellers", "customers", "geolocation"])
    return routes.shipping_route_performance(
        s["orders"], s["order_items"], s["sellers"], s["customers"], s["geolocation"]
    )


def review_complaint_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Words of negative reviews per product category, against all of its reviews."""
    s = silver_tables(spark, folder, ["order_reviews", "order_items", "products"])
    return complaints.review_complaint_terms(s["order_reviews"], s["order_items"], s["products"])


PREDICT_FROM = datetime(2023, 7, 1, tzinfo=timezone.utc)


def predict_late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Risk of late arrival of orders placed from July 2023 on, learnt from what was loaded before."""
    raw = raw_tables(spark, folder, late_risk.INPUTS)
    return late_risk.predict_late_deliveries(raw, PREDICT_FROM, _store(spark, "late-risk"))


# ---------------------------------------------------------------- layer rebuilds and merges

UPSERT_CUTOFF = datetime(2022, 7, 1, tzinfo=timezone.utc)
REFRESH_CUTOFF = datetime(2023, 1, 1, tzinfo=timezone.utc)


def _store(spark: SparkSession, purpose: str, env: str = "dev") -> TableStore:
    return TableStore(spark, new_scratch_folder(spark, purpose), env)


def silver_rebuild_all(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the nine silver tables into a fresh store; rows written per table."""
    store = _store(spark, "silver-rebuild")
    written = flows.rebuild_silver(raw_tables(spark, folder), store)
    return flows.counts_frame(spark, "table_name", written)


def gold_rebuild_all(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver for the mart inputs, then the five marts; rows written per mart."""
    store = _store(spark, "gold-rebuild")
    inputs = ["orders", "order_items", "order_payments", "order_reviews", "customers", "products", "sellers"]
    flows.rebuild_silver(raw_tables(spark, folder, inputs), store)
    written = flows.rebuild_gold(store)
    return flows.counts_frame(spark, "mart_name", written)


def silver_overwrite_merge_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite silver products from input lacking a column, keeping that column as NULL."""
    store = _store(spark, "merge-schema")
    raw = raw_table(spark, folder, "products")
    store.overwrite(clean_dataset(raw, "products"), "silver", "products")
    narrower = clean_dataset(raw.drop("product_photos_qty"), "products")
    return flows.overwrite_with_schema_merge(store, narrower, "silver", "products")


def silver_orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders built from early loads, then maintained by merging later loads, a week at a time."""
    store = _store(spark, "orders-upsert")
    return flows.upsert_by_load_period(store, raw_table(spark, folder, "orders"), "orders", UPSERT_CUTOFF, "week")


def incremental_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Sales mart built from early loads, then refreshed only on the sale dates later loads touch."""
    store = _store(spark, "mart-refresh")
    raw = raw_tables(spark, folder, ["orders", "order_items", "products", "customers"])
    mart = flows.refresh_sales_mart(store, raw, REFRESH_CUTOFF)
    return mart.select(
        "sale_date", "product_category_name", "customer_state", "total_items_sold", "total_revenue",
        "total_freight", "_gold_timestamp",
    )


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase day: orders whose payments match their items' price plus freight."""
    s = silver_tables(spark, folder, ["orders", "order_items", "order_payments"])
    return warehouse.payment_reconciliation(s["orders"], s["order_items"], s["order_payments"])


def seller_shipping_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller and purchase month: late carrier handoffs against item shipping limits."""
    s = silver_tables(spark, folder, ["order_items", "orders"])
    return warehouse.seller_shipping_compliance(s["order_items"], s["orders"])
