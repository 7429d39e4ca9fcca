from datetime import datetime

import pytest

from souk.plans import duckdb_sql, jobs, marts

T = datetime(2022, 1, 1)

ORDERS = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
    "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp"
)


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


def test_delivery_days_and_lateness(spark):
    est = datetime(2022, 1, 10)
    rows = [
        ("a", "c", "delivered", datetime(2022, 1, 1, 23, 59), datetime(2022, 1, 2, 0, 1), est),  # 1 day
        ("b", "c", "delivered", datetime(2022, 1, 1, 10), datetime(2022, 1, 10, 12), est),  # late
        ("c", "c", "delivered", datetime(2022, 1, 1, 10), datetime(2022, 1, 10, 0), est),  # on time
        ("d", "c", "delivered", datetime(2022, 1, 1, 10), None, est),  # counted, not in mean
        ("e", "c", "canceled", datetime(2022, 1, 1, 10), None, est),
        ("f", "zz", "delivered", datetime(2022, 1, 1, 10), None, est),  # unknown customer
    ]
    customers = spark.createDataFrame([("c", "SP")], "customer_id string, customer_state string")
    r = marts.mart_logistics_performance(_orders(spark, rows), customers).collect()
    assert len(r) == 1
    r = r[0]
    assert r.total_orders == 4
    assert r.avg_delivery_days == pytest.approx((1 + 9 + 9) / 3)
    assert r.total_delayed_orders == 1


def test_text_scores(spark):
    # Made-up review scores for the test, including an unreadable one.
    orders = _orders(spark, [("o", "c", "canceled", T, None, None)])
    customers = spark.createDataFrame([("c", "SP")], "customer_id string, customer_state string")
    reviews = spark.createDataFrame(
        [(f"r{i}", "o", s) for i, s in enumerate(["1", "2", "3", None, "x"])],
        "review_id string, order_id string, review_score string",
    )
    r = marts.mart_customer_satisfaction(reviews, orders, customers).first()
    assert (r.total_reviews, r.avg_review_score, r.negative_reviews) == (5, 2.0, 2)


def test_orphans_and_null_money(spark):
    orders = _orders(spark, [("o", "c", "delivered", T, None, None), ("o2", "zz", "delivered", T, None, None)])
    items = spark.createDataFrame(
        [("o", "1", "p1", "s", 1.0, 0.5), ("o", "2", "p2", "s", 2.0, 0.5), ("o", "3", "nope", "s", None, None),
         ("o2", "1", "p1", "s", None, None)],
        "order_id string, order_item_id string, product_id string, seller_id string, price double, freight_value double",
    )
    products = spark.createDataFrame([("p1", "cat"), ("p2", "Unknown")], "product_id string, product_category_name string")
    customers = spark.createDataFrame([("c", "SP")], "customer_id string, customer_state string")
    out = {(r.product_category_name, r.customer_state): r for r in
           marts.mart_sales_performance(orders, items, products, customers).collect()}
    assert out[(None, "SP")].total_revenue is None and out[(None, "SP")].total_items_sold == 1
    assert out[("Unknown", "SP")].total_revenue == 2.0
    assert out[("cat", None)].total_items_sold == 1


@pytest.mark.parametrize("name", list(marts.MART_NAMES))
def test_marts_match_sql(spark, small, name):
    from tests.conftest import assert_same_as_sql

    assert_same_as_sql(getattr(jobs, name)(spark, small), small, getattr(duckdb_sql, name.upper() + "_SQL"))


def test_sales_and_seller_revenue_agree_without_unknown_sellers(spark, small):
    from pyspark.sql import functions as F

    sales = jobs.mart_sales_performance(spark, small).agg(F.sum("total_items_sold")).first()[0]
    sellers = jobs.mart_seller_performance(spark, small).agg(F.sum("items_dispatched")).first()[0]
    assert sellers <= sales


def test_plan_has_no_python_udf_or_cartesian_product(spark, small):
    from souk.sources.raw import silver_tables

    s = silver_tables(spark, small, ["orders", "order_items", "products", "customers"])
    mart = marts.mart_sales_performance(s["orders"], s["order_items"], s["products"], s["customers"])
    plan = mart._jdf.queryExecution().executedPlan().toString()
    assert "order_status" in plan and "PythonUDF" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
