"""Bronze to silver: one rule set per marketplace dataset.

Each raw table holds text exactly as delivered. Cleaning fills defaults, types the listed
columns (strictly for orders and products, where a bad value fails the job; tolerantly
elsewhere, where it becomes NULL), keeps one current row per key by the survivor rule, and
stamps the run time. Unlisted columns pass through untouched.

Plan shape per table: one scan, one projection, one partial + final aggregate on the key
(a single shuffle), one projection. Nothing is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.values import strict_text_check, typed
from souk.operators.dedup import keep_latest


@dataclass(frozen=True)
class CleaningRule:
    """How to turn one raw dataset into its silver table."""

    dataset: str
    keys: tuple[str, ...]
    timestamps: tuple[str, ...] = ()
    doubles: tuple[str, ...] = ()
    strict: bool = False
    defaults: dict[str, str] = field(default_factory=dict)

    @property
    def raw_table(self) -> str:
        return f"raw_{self.dataset}"

    @property
    def typed_columns(self) -> dict[str, str]:
        out = {c: "timestamp" for c in self.timestamps}
        out.update({c: "double" for c in self.doubles})
        return out


RULES: dict[str, CleaningRule] = {
    "orders": CleaningRule(
        "orders",
        keys=("order_id",),
        timestamps=(
            "order_purchase_timestamp",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        ),
        strict=True,
    ),
    "order_items": CleaningRule(
        "order_items",
        keys=("order_id", "order_item_id"),
        timestamps=("shipping_limit_date",),
        doubles=("price", "freight_value"),
    ),
    "order_payments": CleaningRule(
        "order_payments", keys=("order_id", "payment_sequential"), doubles=("payment_value",)
    ),
    "order_reviews": CleaningRule(
        "order_reviews",
        keys=("review_id",),
        timestamps=("review_creation_date", "review_answer_timestamp"),
    ),
    "customers": CleaningRule("customers", keys=("customer_id",)),
    "products": CleaningRule(
        "products",
        keys=("product_id",),
        doubles=("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"),
        strict=True,
        defaults={"product_category_name": "Unknown"},
    ),
    "sellers": CleaningRule("sellers", keys=("seller_id",)),
    "geolocation": CleaningRule(
        "geolocation",
        keys=("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
        doubles=("geolocation_lat", "geolocation_lng"),
    ),
    "category_translation": CleaningRule("category_translation", keys=("product_category_name",)),
}


def stamp(run_time: datetime | None) -> Column:
    """The run time of a job: a fixed value when given, else the query's start time."""
    return F.lit(run_time).cast("timestamp") if run_time is not None else F.current_timestamp()


def clean(raw: DataFrame, rule: CleaningRule, run_time: datetime | None = None) -> DataFrame:
    """Apply ``rule`` to a raw table: fill, type, keep the survivor per key, stamp.

    The survivor is chosen on the delivered text of non-key columns, and typing of those
    columns happens after deduplication (cheaper, and equal because typing is per value).
    Strict columns are validated on every input row first, so a bad value anywhere fails
    the job. Typed key columns (geolocation coordinates) are converted before grouping so
    ``-9.42675`` and ``-9.426750`` are the same key.
    """
    df = raw
    present = set(df.columns)
    fills = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in rule.defaults.items() if c in present}
    if fills:
        df = df.withColumns(fills)
    typed_cols = {c: t for c, t in rule.typed_columns.items() if c in present}
    before = {}
    for c, t in typed_cols.items():
        if c in rule.keys:
            before[c] = typed(c, t)
        elif rule.strict:
            before[c] = strict_text_check(c, t, c)
    if before:
        df = df.withColumns(before)
    df = keep_latest(df, [k for k in rule.keys if k in present])
    after = {c: typed(c, t) for c, t in typed_cols.items() if c not in rule.keys}
    if after:
        df = df.withColumns(after)
    return df.withColumn("_silver_timestamp", stamp(run_time))


def clean_dataset(raw: DataFrame, dataset: str, run_time: datetime | None = None) -> DataFrame:
    """Clean ``raw`` with the rule of ``dataset`` (e.g. ``'orders'``)."""
    return clean(raw, RULES[dataset], run_time)
