"""Late delivery risk over made-up orders: short promises are late, long ones are not."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from souk.plans.cleaning import clean_dataset
from souk.plans.late_risk import (
    INPUTS,
    features_at_purchase,
    late_probabilities,
    load_late_risk,
    predict_late_deliveries,
    train_late_risk,
)
from souk.sources.tables import TableStore

SINCE = datetime(2023, 7, 1, tzinfo=timezone.utc)
LINEAGE = "_ingestion_timestamp timestamp, _source_file string"
SCHEMAS = {
    "orders": "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
              "order_delivered_customer_date string, order_estimated_delivery_date string",
    "order_items": "order_id string, order_item_id string, product_id string, seller_id string, freight_value string",
    "customers": "customer_id string, customer_state string, customer_zip_code_prefix string",
    "products": "product_id string, product_weight_g string",
    "sellers": "seller_id string, seller_state string, seller_zip_code_prefix string",
    "geolocation": "geolocation_zip_code_prefix string, geolocation_lat string, geolocation_lng string",
}


def raw_rows(spark, days_taken):
    """Orders before and after the date; each is promised 5 to 34 days and takes ``days_taken(i)``."""
    orders, items = [(None, "c", "delivered", "2023-08-01 00:00:00", None, None, SINCE, "f")], []
    for i in range(240):
        bought = datetime(2023, 1 if i % 2 else 8, 1 + i % 28, 12)
        moments = [bought, bought + timedelta(days=days_taken(i)), bought + timedelta(days=5 + i // 2 % 30)]
        orders.append((f"o{i}", "c", "delivered", *map(str, moments), bought + timedelta(days=60), "f"))
        items.append((f"o{i}", "1", "p", "s", "9.5", bought, "f"))
    early = datetime(2022, 1, 1)
    rows = {
        "orders": orders, "order_items": items[3:], "customers": [("c", "SP", "1", early, "f")],
        "products": [("p", "500", early, "f")], "sellers": [("s", "RJ", "00002", early, "f")],
        "geolocation": [("1", "0", "0", early, "f"), ("2", "0", "1", early, "f")],
    }
    return {d: spark.createDataFrame(rows[d], f"{schema}, {LINEAGE}") for d, schema in SCHEMAS.items()}


def test_late_orders_rank_above_punctual_ones_without_later_data(spark, scratch):
    store = TableStore(spark, scratch)
    raw = raw_rows(spark, lambda i: 14 + i % 7)
    store.overwrite(raw["sellers"], "silver", "sellers")  # a session that has counted written rows can still predict
    scored = {r.order_id: r for r in predict_late_deliveries(raw, SINCE, store).collect()}
    assert len(scored) == 120 and all(int(o[1:]) % 2 == 0 for o in scored)
    late = [r.late_probability for r in scored.values() if r.was_late]
    punctual = [r.late_probability for r in scored.values() if not r.was_late]
    assert sum(a > b for a in late for b in punctual) > 0.9 * len(late) * len(punctual)

    # Other outcomes of the orders to predict change no prediction.
    other = raw_rows(spark, lambda i: 14 + i % 7 if i % 2 else 1)
    again = {r.order_id: r.late_probability for r in predict_late_deliveries(other, SINCE, store).collect()}
    assert again == pytest.approx({o: r.late_probability for o, r in scored.items()})

    features = features_at_purchase({d: clean_dataset(raw[d], d) for d in INPUTS})
    stored = late_probabilities(features, load_late_risk(store))
    assert {r.order_id: r.late_probability for r in stored.collect()}["o4"] == pytest.approx(scored["o4"].late_probability)


def test_nothing_to_learn_from(spark, scratch):
    raw = raw_rows(spark, lambda i: 20)
    raw["orders"] = raw["orders"].where("_ingestion_timestamp >= '2023-07-01'")
    values = {r.late_probability for r in predict_late_deliveries(raw, SINCE, TableStore(spark, scratch)).collect()}
    assert len(values) == 1 and None not in values


def test_learning_reads_each_table_once(spark, scratch):
    raw = raw_rows(spark, lambda i: 14 + i % 7)
    reads = spark.sparkContext.accumulator(0)

    def read(state):
        reads.add(1)
        return state

    raw["sellers"] = raw["sellers"].withColumn("seller_state", F.udf(read)("seller_state"))
    assert train_late_risk(raw, SINCE, TableStore(spark, scratch)) is not None
    assert reads.value == 1
