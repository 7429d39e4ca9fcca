from datetime import datetime

import pytest

from souk.plans import duckdb_sql, jobs
from tests.conftest import assert_same_as_sql, duck_rows, rows_of

SQL_BACKED = [
    "profile_row_count", "profile_duplicates", "profile_nulls", "profile_datasets", "profile_schema",
    "key_conflict_report", "value_validity_report", "referential_integrity_report",
    "quarantine_order_items", "quarantine_order_reviews", "data_quality_results",
    "standardize_text_columns", "order_change_log", "order_status_transitions",
    "scd2_customers", "scd2_products", "scd2_sellers", "dim_date", "dim_customer", "dim_product",
    "dim_seller", "dim_geography", "fact_orders", "fact_order_items", "fact_payments", "fact_reviews",
    "payment_reconciliation", "seller_shipping_compliance", "customer_cohort_retention", "monitor_load_volumes",
    "products_bought_together", "review_complaint_terms", "customer_value_segments",
]


@pytest.mark.parametrize("name", SQL_BACKED)
def test_matches_sql(spark, small, name):
    assert_same_as_sql(getattr(jobs, name)(spark, small), small, getattr(duckdb_sql, name.upper() + "_SQL"))


def test_routes_match_sql(spark, small):
    got, columns = rows_of(jobs.shipping_route_performance(spark, small))
    want = duck_rows(small, duckdb_sql.SHIPPING_ROUTE_PERFORMANCE_SQL, columns)
    # Means of money end in exact halves, which rounding would tear apart.
    assert got == [tuple(pytest.approx(v, abs=1e-5) if isinstance(v, float) else v for v in row) for row in want]


def test_record_hash_matches_sql(spark, small):
    assert_same_as_sql(jobs.record_hash_orders(spark, small), small, duckdb_sql.RECORD_HASH_SQL)


def test_approximations_within_tolerance(spark, small):
    from pyspark.sql import functions as F

    from souk.plans import analytics
    from souk.sources.raw import silver_tables

    s = silver_tables(spark, small, ["orders", "customers"])
    est = analytics.approx_daily_unique_buyers(s["orders"], s["customers"])
    exact = (
        s["orders"].select("customer_id", F.to_date("order_purchase_timestamp").alias("sale_date"))
        .join(s["customers"], "customer_id")
        .groupBy("sale_date", "customer_state")
        .agg(F.count_distinct("customer_unique_id").alias("exact"))
    )
    joined = est.join(exact, ["sale_date", "customer_state"], "left")
    for r in joined.collect():
        exact_n = r.exact or 0
        assert abs(r.unique_buyers_est - exact_n) <= max(2, 0.1 * exact_n)


def test_delivery_quantiles_are_close_to_exact_positions(spark, small):
    import math

    from pyspark.sql import functions as F

    from souk.functions.values import calendar_days
    from souk.plans import analytics
    from souk.sources.raw import silver_tables

    s = silver_tables(spark, small, ["orders", "customers"])
    got = {r.customer_state: r for r in analytics.approx_delivery_days_quantiles(s["orders"], s["customers"]).collect()}
    days = (
        s["orders"].where((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
        .select("customer_id", calendar_days("order_delivered_customer_date", "order_purchase_timestamp").alias("d"))
        .join(s["customers"], "customer_id")
        .groupBy("customer_state").agg(F.sort_array(F.collect_list("d")).alias("v"))
    )
    for r in days.collect():
        values, n = r.v, len(r.v)
        g = got[r.customer_state]
        assert g.orders == n
        for q, value in ((0.5, g.p50_days), (0.9, g.p90_days)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == value]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_quarantine_split_adds_up_to_clean_rows(spark, small, scratch):
    from souk.plans import quality
    from souk.plans.cleaning import clean_dataset
    from souk.sources.raw import raw_table
    from souk.sources.tables import TableStore

    store = TableStore(spark, scratch, "dev")
    raw = raw_table(spark, small, "order_items")
    written = quality.write_quarantine_split(store, raw, "order_items")
    assert written["silver"] + written["quarantine"] == clean_dataset(raw, "order_items").count()
    assert store.read("quarantine", "quarantine_order_items").where("size(failed_rules) = 0").count() == 0


def test_orders_without_id_are_counted(spark):
    from datetime import datetime

    from souk.plans.analytics import approx_daily_unique_buyers
    from souk.plans.marts import mart_logistics_performance

    day = datetime(2022, 3, 1, 12)
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", day, day, day), (None, "c1", "delivered", day, day, day)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp,"
        "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp",
    )
    customers = spark.createDataFrame([("c1", "p1", "SP")], "customer_id string, customer_unique_id string, customer_state string")
    assert mart_logistics_performance(orders, customers).first().total_orders == 2
    assert approx_daily_unique_buyers(orders, customers).first().orders == 2


def test_stock_levels_use_recounts_and_turnover_covers_uncounted_sellers(spark):
    from datetime import date, datetime

    from souk.plans.analytics import inventory_analytics

    early, late = datetime(2023, 2, 1), datetime(2023, 3, 1)
    # Made-up counts: a recount of January, an unreadable February, a pair that never sold.
    counts = spark.createDataFrame(
        [("p", "s", "2023-01-31", "9", early, "a"), ("p", "s", "2023-01-31", " 7", late, "b"), ("p", "s", "2023-02-28", "?", late, "b"),
         ("p", "t", "2023-01-31", "0", early, "a"), (None, "s", None, "-2", early, "a")],
        "product_id string, seller_id string, as_of_date string, on_hand string, _ingestion_timestamp timestamp, _source_file string",
    )
    items = spark.createDataFrame(
        [("p", "s", 10.0, datetime(2023, 1, 1)), ("p", "s", 10.0, datetime(2023, 1, 7)), (None, "s", 5.0, datetime(2023, 1, 10))],
        "product_id string, seller_id string, price double, shipping_limit_date timestamp",
    )
    products = spark.createDataFrame([("p", "toys")], "product_id string, product_category_name string")
    got = inventory_analytics(items, products, counts).collect()
    assert len(got) == 4 and sum(r.units_sold for r in got) == 3
    sold = next(r for r in got if r.product_id == "p" and r.seller_id == "s")
    assert (sold.on_hand, sold.counted_on, sold.mean_on_hand, sold.unreadable_counts) == (7.0, date(2023, 1, 31), 7.0, 1)
    assert (sold.units_per_week, sold.days_since_last_sale, sold.weeks_of_stock) == (2.0, 3, 3.5)
    idle = next(r for r in got if r.seller_id == "t")
    assert (idle.units_sold, idle.on_hand, idle.yearly_turnover) == (0, 0.0, None)
