from datetime import datetime

import pytest
from pyspark.sql import functions as F

from souk.plans import duckdb_sql
from souk.plans.cleaning import clean_dataset
from souk.sources.raw import DATASETS, raw_table
from tests.conftest import assert_same_as_sql

T1 = datetime(2022, 1, 1, 2, 0, 0)
T2 = datetime(2022, 1, 2, 2, 0, 0)

ORDER_SCHEMA = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
    "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
    "order_estimated_delivery_date string, _ingestion_timestamp timestamp, _source_file string"
)


def _order(oid, status, ts, f="f1", purchase="2021-12-30 10:00:00"):
    return (oid, "c1", status, purchase, None, None, None, "2022-01-10 00:00:00", ts, f)


def test_newer_load_wins_and_null_keys_collapse(spark):
    rows = [
        _order("a", "approved", T1), _order("a", "delivered", T2), _order("a", "approved", T1),
        _order(None, "created", T1), _order(None, "shipped", T1, "f2"),
    ]
    out = clean_dataset(spark.createDataFrame(rows, ORDER_SCHEMA), "orders").collect()
    by_id = {r.order_id: r for r in out}
    assert len(out) == 2
    assert by_id["a"].order_status == "delivered"
    assert by_id[None].order_status == "shipped"  # same load time: greater source file wins
    assert isinstance(by_id["a"].order_purchase_timestamp, datetime)


def test_strict_cast_fails_the_job(spark):
    rows = [_order("a", "approved", T1, purchase="x")]
    with pytest.raises(Exception):
        clean_dataset(spark.createDataFrame(rows, ORDER_SCHEMA), "orders").collect()


def test_tolerant_cast_keeps_the_row(spark):
    # Made-up corrupted values for the test: a price with currency and comma, a zero date.
    schema = (
        "order_id string, order_item_id string, product_id string, seller_id string, "
        "shipping_limit_date string, price string, freight_value string, "
        "_ingestion_timestamp timestamp, _source_file string"
    )
    rows = [("o", "1", "p", "s", "0000-00-00 00:00:00", "R$ 45,90", " 3.5", T1, "f")]
    r = clean_dataset(spark.createDataFrame(rows, schema), "order_items").first()
    assert r.price is None and r.shipping_limit_date is None and r.freight_value == 3.5


def test_coordinates_compare_as_numbers(spark):
    schema = (
        "geolocation_zip_code_prefix string, geolocation_lat string, geolocation_lng string, "
        "geolocation_city string, geolocation_state string, _ingestion_timestamp timestamp, _source_file string"
    )
    rows = [("01234", "1.50", "-9.426750", "x", "SP", T1, "f"), ("01234", "1.5", "-9.42675", "x", "SP", T1, "f"),
            ("01234", "n/a", "2", "x", "SP", T1, "f")]
    out = clean_dataset(spark.createDataFrame(rows, schema), "geolocation").collect()
    assert len(out) == 2


def test_products_default_category(spark):
    schema = (
        "product_id string, product_category_name string, product_photos_qty string, product_weight_g string, "
        "product_length_cm string, product_height_cm string, product_width_cm string, "
        "_ingestion_timestamp timestamp, _source_file string"
    )
    rows = [("p1", None, "1", "10", "1", "2", "3", T1, "f"), ("p2", " ", "1", None, None, None, None, T1, "f")]
    out = {r.product_id: r for r in clean_dataset(spark.createDataFrame(rows, schema), "products").collect()}
    assert out["p1"].product_category_name == "Unknown"
    assert out["p2"].product_category_name == " "


@pytest.mark.parametrize("dataset", DATASETS)
def test_cleaners_match_sql(spark, small, dataset):
    df = clean_dataset(raw_table(spark, small, dataset), dataset)
    assert_same_as_sql(df, small, duckdb_sql.CLEAN_SQL[f"clean_{dataset}"])


def test_cleaning_is_idempotent_on_keys(spark, small):
    df = clean_dataset(raw_table(spark, small, "orders"), "orders")
    assert df.count() == df.select("order_id").distinct().count()
    assert df.agg(F.count_if(F.col("order_id").isNull())).first()[0] <= 1


def test_survivor_ignores_row_order_and_partitioning(spark, small):
    raw = raw_table(spark, small, "orders")
    shuffled = raw.repartition(7).orderBy(F.rand(seed=3)).repartition(5)
    cols = [c for c in raw.columns]
    a = clean_dataset(raw, "orders").select(cols)
    b = clean_dataset(shuffled, "orders").select(cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
