"""Access to the raw (bronze) marketplace tables stored as Parquet.

A folder holds one ``raw_<dataset>.parquet`` per dataset: the delivered CSV columns as
nullable text, plus ``_ingestion_timestamp`` and ``_source_file`` lineage.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

# The nine datasets of the marketplace, in the order of the ingestion manifest.
DATASETS = (
    "customers",
    "orders",
    "products",
    "geolocation",
    "order_items",
    "order_payments",
    "order_reviews",
    "sellers",
    "category_translation",
)

LINEAGE = ("_ingestion_timestamp", "_source_file")


def raw_name(dataset: str) -> str:
    return f"raw_{dataset}"


def use_utc(spark: SparkSession) -> None:
    """Delivered times are UTC wall clock: parse, truncate to dates and compare them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def raw_table(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """The raw table of ``dataset`` under ``folder`` (the session is switched to UTC)."""
    use_utc(spark)
    return spark.read.parquet(os.path.join(folder, f"{raw_name(dataset)}.parquet"))


def raw_tables(
    spark: SparkSession, folder: str, datasets: Iterable[str] = DATASETS
) -> dict[str, DataFrame]:
    return {d: raw_table(spark, folder, d) for d in datasets}


def source_columns(df: DataFrame) -> list[str]:
    """The delivered columns of a raw table: everything but the lineage columns."""
    return [c for c in df.columns if c not in LINEAGE]


def silver_tables(
    spark: SparkSession,
    folder: str,
    datasets: Iterable[str] = DATASETS,
    run_time: datetime | None = None,
) -> dict[str, DataFrame]:
    """Silver DataFrames computed from the raw tables (lazy; nothing is written)."""
    from souk.plans.cleaning import clean_dataset

    return {d: clean_dataset(raw_table(spark, folder, d), d, run_time) for d in datasets}
