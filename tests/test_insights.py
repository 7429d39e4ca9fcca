"""Baskets, shipping routes and complaint terms over a few hand-written rows."""

from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from souk.plans.baskets import product_pairs, products_bought_together
from souk.plans.complaints import review_complaint_terms
from souk.plans.routes import shipping_route_performance

DAY = datetime(2022, 3, 1)


def test_pairs_of_hand_written_baskets(spark):
    orders = spark.createDataFrame(
        [("1", "delivered"), ("2", "delivered"), ("3", "shipped"), ("4", "delivered"), (None, "delivered")],
        "order_id string, order_status string",
    )
    items = spark.createDataFrame(
        [("1", "b"), ("1", "a"), ("1", "a"), ("2", "a"), ("2", "b"), ("2", "C"), ("2", None), ("3", "a"), ("3", "C"),
         ("4", "b"), (None, "a"), (None, "b"), ("9", "a")],
        "order_id string, product_id string",
    )
    got = sorted(map(tuple, products_bought_together(orders, items).collect()))
    assert got == [("C", "a", 1, 1, 2, 1.5), ("C", "b", 1, 1, 3, 1.0), ("a", "b", 2, 2, 3, 1.0)]
    assert products_bought_together(orders.limit(0), items).count() == 0


@pytest.mark.parametrize("block", [1, 3, 7, 100])
def test_large_baskets_give_each_pair_once(spark, block):
    baskets = {"x": [f"p{i:02}" for i in range(30)], "y": ["p01", "p02"], "z": ["p05"]}
    rows = [(order, product) for order, products in baskets.items() for product in products]
    pairs = product_pairs(spark.createDataFrame(rows, "order_id string, product_id string"), block)
    assert sorted(map(tuple, pairs.collect())) == sorted(p for products in baskets.values() for p in combinations(products, 2))


def test_routes_count_unlocated_items_too(spark):
    def table(schema, *rows):
        return spark.createDataFrame(list(rows), schema)

    late, early = datetime(2022, 3, 9), datetime(2022, 3, 3)
    orders = table(
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
        "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp",
        ("1", "c1", "delivered", DAY, late, early), ("2", "c2", "delivered", DAY, None, early),
        ("3", "c1", "canceled", DAY, late, early), ("4", None, "delivered", DAY, early, late),
    )
    items = table(
        "order_id string, seller_id string, freight_value double",
        ("1", "s1", 4.0), ("1", "s1", None), ("1", "s2", 8.0), ("2", "s1", 1.0), ("3", "s1", 9.0), ("4", "s9", None),
    )
    sellers = table("seller_id string, seller_state string, seller_zip_code_prefix string", ("s1", "SP", " 100"), ("s2", "SP", "9"))
    customers = table(
        "customer_id string, customer_state string, customer_zip_code_prefix string", ("c1", "RJ", "00200"), ("c2", "SP", "100"),
    )
    points = table(
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double",
        ("100", -1.0, 0.0), ("00100", 1.0, 0.0), ("200", 0.0, 90.0), ("200", 5.0, None), ("9", None, 1.0),
    )
    got = {r[:2]: r[2:] for r in map(tuple, shipping_route_performance(orders, items, sellers, customers, points).collect())}
    quarter = 6371 * 3.141592653589793 / 2
    assert got["SP", "RJ"] == (3, pytest.approx(quarter), 6.0, 8.0, 3)
    assert got["SP", "SP"] == (1, 0.0, 1.0, None, 0)
    assert got[None, None] == (1, None, None, 2.0, 0)
    assert sum(r[0] for r in got.values()) == 5


def test_complaint_terms_ignore_case_accents_and_punctuation(spark):
    # Made-up review texts.
    reviews = spark.createDataFrame(
        [("1", "1", "Não chegou! NAO..."), ("2", " 5.0", "chegou2dias"), ("3", "x", "ruim"), ("4", "2", None), ("5", "2", "ruim")],
        "order_id string, review_score string, review_comment_message string",
    )
    items = spark.createDataFrame(
        [("1", "a"), ("1", "b"), ("1", "c"), ("2", "a"), ("5", "zz"), (None, "a")], "order_id string, product_id string"
    )
    products = spark.createDataFrame([("a", "toys"), ("b", "toys"), ("c", "art")], "product_id string, product_category_name string")
    got = sorted(map(tuple, review_complaint_terms(reviews, items, products).collect()))
    assert got == [
        ("art", "chegou", 1, 1, 1, 1, 1.0), ("art", "nao", 1, 1, 1, 1, 1.0),
        ("toys", "chegou", 1, 2, 1, 2, 1.0), ("toys", "nao", 1, 1, 1, 2, 2.0),
    ]
    assert review_complaint_terms(reviews.where(F.lit(False)), items, products).count() == 0
