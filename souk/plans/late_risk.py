"""How likely an order is to arrive after its estimated date, judged when it is placed."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.text import normal_zip_prefix
from souk.functions.values import hours_between
from souk.plans.cleaning import clean_dataset
from souk.plans.marts import delivered_orders
from souk.plans.routes import great_circle_km, prefix_points
from souk.sources.tables import TableStore

INPUTS = ("orders", "order_items", "customers", "products", "sellers", "geolocation")
FEATURES = ("promised_days", "weekday", "items", "freight", "weight_kg", "located", "distance_km", "same_state")
WITHOUT_HISTORY = 0.5
MODEL = "late_deliveries"


def features_at_purchase(silver: Mapping[str, DataFrame]) -> DataFrame:
    """``order_id`` and the ``FEATURES`` of every order: what is known when it is placed.

    The order's status and its approval, carrier and delivery times are not read. Values that are
    missing count as 0; ``located`` tells whether the distance is one.
    """
    points = prefix_points(silver["geolocation"])

    def located(dataset: str, side: str) -> DataFrame:
        prefix = normal_zip_prefix(f"{side}_zip_code_prefix").alias("zip_prefix")
        rows = silver[dataset].select(f"{side}_id", f"{side}_state", prefix)
        return rows.join(points.toDF("zip_prefix", f"{side}_lat", f"{side}_lng"), "zip_prefix", "left").drop("zip_prefix")

    placed = silver["orders"].where("order_id IS NOT NULL").select(
        "order_id",
        "customer_id",
        (hours_between("order_estimated_delivery_date", "order_purchase_timestamp") / 24).alias("promised_days"),
        F.weekday("order_purchase_timestamp").alias("weekday"),
    ).join(located("customers", "customer"), "customer_id", "left")
    parcels = (
        silver["order_items"].select("order_id", "seller_id", "product_id", "freight_value")
        .join(silver["products"].select("product_id", "product_weight_g"), "product_id", "left")
        .join(located("sellers", "seller"), "seller_id", "left")
    )
    km = great_circle_km(*map(F.col, ("seller_lat", "seller_lng", "customer_lat", "customer_lng")))
    known = placed.join(parcels, "order_id", "left").groupBy("order_id").agg(
        F.first("promised_days").alias("promised_days"),
        F.first("weekday").alias("weekday"),
        F.count("seller_id").alias("items"),
        F.sum("freight_value").alias("freight"),
        (F.sum("product_weight_g") / 1000).alias("weight_kg"),
        F.count(km).alias("located"),
        F.max(km).alias("distance_km"),
        F.max((F.col("seller_state") == F.col("customer_state")).cast("int")).alias("same_state"),
    )
    return known.select("order_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def arrivals(orders: DataFrame) -> DataFrame:
    """``order_id, purchased, was_late`` of delivered orders with known delivery and estimated times."""
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return (
        delivered_orders(orders)
        .select("order_id", F.col("order_purchase_timestamp").alias("purchased"), late.alias("was_late"))
        .where("order_id IS NOT NULL AND purchased IS NOT NULL AND was_late IS NOT NULL")
    )


def train_late_risk(raw: Mapping[str, DataFrame], until: datetime, store: TableStore) -> PipelineModel | None:
    """Learn from all rows loaded before ``until`` and store the model; None if no order has arrived by then."""
    known = {d: clean_dataset(raw[d].where(F.col("_ingestion_timestamp") < F.lit(until)), d) for d in INPUTS}
    examples = arrivals(known["orders"]).join(features_at_purchase(known), "order_id")
    examples = examples.withColumn("label", F.col("was_late").cast("double")).select("label", *FEATURES)
    # Fitting reads the examples several times; without this each reading would clean and join all tables again.
    examples = examples.persist()
    if examples.isEmpty():
        examples.unpersist()
        return None
    steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), LogisticRegression(regParam=0.001)]
    Pipeline(stages=steps).fit(examples).write().overwrite().save(store.state_path("models", MODEL))
    examples.unpersist()
    # Unlike the fitted model, the stored one holds no training summary, which tied to the session cannot go to tasks.
    return load_late_risk(store)


def load_late_risk(store: TableStore) -> PipelineModel:
    return PipelineModel.load(store.state_path("models", MODEL))


def late_probabilities(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``order_id, late_probability`` for new orders; the same for all without a model."""
    if model is None:
        return features.select("order_id", F.lit(WITHOUT_HISTORY).alias("late_probability"))
    scored = model.transform(features)
    return scored.select("order_id", vector_to_array("probability")[1].alias("late_probability"))


def predict_late_deliveries(raw: Mapping[str, DataFrame], since: datetime, store: TableStore) -> DataFrame:
    """Prediction and outcome of every delivered order placed from ``since`` on.

    ``order_id, was_late, late_probability``. The model knows only what was loaded before ``since``.
    """
    model = train_late_risk(raw, since, store)
    silver = {d: clean_dataset(raw[d], d) for d in INPUTS}
    outcomes = arrivals(silver["orders"]).where(F.col("purchased") >= F.lit(since)).select("order_id", "was_late")
    return outcomes.join(late_probabilities(features_at_purchase(silver), model), "order_id")
