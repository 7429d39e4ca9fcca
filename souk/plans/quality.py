"""Data quality: key conflicts, unreadable values, broken references, quarantine rules.

All checks are aggregates over the raw or silver DataFrames. Hot keys (a busy seller or
product) are pre-aggregated map-side before any join or shuffle on that key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.values import decimal_or_null, is_decimal_text, is_invalid, is_timestamp_text
from souk.operators.dedup import keep_latest
from souk.plans.cleaning import RULES
from souk.plans.profiling import percent
from souk.sources.raw import LINEAGE


def _stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


# ---------------------------------------------------------------- key conflicts


def key_conflicts(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that repeat, and keys whose repeated rows differ in content (lineage ignored).

    Two grouped passes: distinct delivered rows with multiplicity, then per key the number
    of rows and of distinct variants. Both aggregate map-side, so a hot key is reduced
    before it is shuffled.
    """
    keys = list(keys)
    content = [c for c in df.columns if c not in LINEAGE]
    variants = df.groupBy(*content).agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy(*keys).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants")
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        F.count_if(F.col("_variants") > 1).alias("conflicting_keys"),
    )
    return totals.select(F.lit(name).alias("table_name"), *totals.columns)


def key_conflict_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table (keyed by dataset name): rows, keys, repeated and conflicting keys."""
    return _stack(
        [key_conflicts(f"raw_{d}", df, RULES[d].keys) for d, df in tables.items()]
    )


# ---------------------------------------------------------------- value validity

# Columns each cleaner types, with their target type.
TYPED_COLUMNS = {d: r.typed_columns for d, r in RULES.items() if r.typed_columns}


def value_validity(name: str, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Per typed column: present values, unreadable values and the smallest unreadable text."""
    aggs = []
    for c, t in columns.items():
        bad = is_invalid(c, t)
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.count_if(bad).alias(f"{c}__bad"),
            F.min(F.when(bad, F.col(c))).alias(f"{c}__ex"),
        ]
    counts = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(t).alias("target_type"),
            F.col(f"{c}__n").cast("bigint").alias("non_null_values"),
            F.col(f"{c}__bad").cast("bigint").alias("invalid_values"),
            F.col(f"{c}__ex").alias("example_invalid"),
        )
        for c, t in columns.items()
    ]
    return counts.select(F.inline(F.array(*rows))).select(
        F.lit(name).alias("table_name"), "column_name", "target_type", "non_null_values",
        "invalid_values", "example_invalid",
    )


def value_validity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unreadable values per typed column over all raw rows (before deduplication)."""
    return _stack(
        [value_validity(f"raw_{d}", df, TYPED_COLUMNS[d]) for d, df in tables.items() if d in TYPED_COLUMNS]
    )


# ---------------------------------------------------------------- references

# child dataset, reference column, parent dataset, parent key
RELATIONS = (
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "orders", "order_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
    ("orders", "customer_id", "customers", "customer_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
)


def orphans(child: DataFrame, ref: str, parent: DataFrame, key: str, relation: str) -> DataFrame:
    """Child rows, NULL references and references with no parent row.

    Child references are counted per value first, so a popular product or busy seller is
    one row when it meets the parent keys.
    """
    refs = child.groupBy(F.col(ref).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(key).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    parents = parents.withColumn("_found", F.lit(True))
    joined = refs.join(parents, "_ref", "left")
    out = joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("null_refs"),
        F.coalesce(
            F.sum(F.when(F.col("_ref").isNotNull() & F.col("_found").isNull(), F.col("_n"))),
            F.lit(0),
        )
        .cast("bigint")
        .alias("orphan_rows"),
    )
    return out.select(F.lit(relation).alias("relation"), *out.columns)


def referential_integrity_report(silver: Mapping[str, DataFrame]) -> DataFrame:
    """One row per relation between silver tables: rows, NULL references, orphans."""
    return _stack(
        [
            orphans(silver[c], ref, silver[p], key, f"{c}.{ref} -> {p}.{key}")
            for c, ref, p, key in RELATIONS
        ]
    )


# ---------------------------------------------------------------- quarantine


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the rules whose condition holds, in the order given (empty when none)."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.filter(flagged, lambda x: x.isNotNull())


ORDER_ITEM_RULES = ("null_key", "bad_price", "bad_freight", "bad_shipping_limit")
ORDER_REVIEW_RULES = ("null_key", "bad_score", "bad_creation_date", "bad_answer_date")


def order_item_rules() -> list[tuple[str, Column]]:
    return [
        ("null_key", F.col("order_id").isNull() | F.col("order_item_id").isNull()),
        ("bad_price", is_invalid("price", "double")),
        ("bad_freight", is_invalid("freight_value", "double")),
        ("bad_shipping_limit", is_invalid("shipping_limit_date", "timestamp")),
    ]


def order_review_rules() -> list[tuple[str, Column]]:
    score = decimal_or_null("review_score")
    return [
        ("null_key", F.col("review_id").isNull() | F.col("order_id").isNull()),
        (
            "bad_score",
            F.col("review_score").isNull()
            | ~F.coalesce(is_decimal_text("review_score") & score.between(1, 5), F.lit(False)),
        ),
        (
            "bad_creation_date",
            F.col("review_creation_date").isNull() | ~is_timestamp_text("review_creation_date"),
        ),
        ("bad_answer_date", is_invalid("review_answer_timestamp", "timestamp")),
    ]


def flag_rows(kept_raw: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Add ``failed_rules`` and ``quarantined`` to rows still holding their raw text."""
    return kept_raw.withColumn("failed_rules", failed_rules(rules)).withColumn(
        "quarantined", F.size("failed_rules") > 0
    )


def quarantine_order_items(raw_items: DataFrame) -> DataFrame:
    """Per kept item (one per key, raw text): the quality rules it fails."""
    kept = keep_latest(raw_items, RULES["order_items"].keys)
    return flag_rows(kept, order_item_rules()).select(
        "order_id", "order_item_id", "failed_rules", "quarantined", F.col("price").alias("raw_price")
    )


def quarantine_order_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Per kept review (one per review id, raw text): the quality rules it fails."""
    kept = keep_latest(raw_reviews, RULES["order_reviews"].keys)
    return flag_rows(kept, order_review_rules()).select(
        "review_id", "failed_rules", "quarantined", F.col("review_score").alias("raw_score")
    )


def split_quarantine(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(trusted rows, quarantined rows) of a flagged DataFrame."""
    return flagged.where(~F.col("quarantined")), flagged.where(F.col("quarantined"))


def write_quarantine_split(store, raw: DataFrame, dataset: str, run_time=None) -> dict[str, int]:
    """Write a dataset's trusted rows to silver and the rest to ``quarantine_<dataset>``.

    Rows are the survivors of the cleaning rule (one per key). Trusted rows are typed as
    the cleaner types them; quarantined rows keep their raw text and the rules they
    failed. Returns the rows written to each table.
    """
    from souk.plans.cleaning import stamp, typed

    rule = RULES[dataset]
    rules = order_item_rules() if dataset == "order_items" else order_review_rules()
    flagged = flag_rows(keep_latest(raw, rule.keys), rules).withColumn("_checked_at", stamp(run_time))
    trusted, held = split_quarantine(flagged)
    typed_cols = {c: typed(c, t) for c, t in rule.typed_columns.items() if c in raw.columns}
    silver = trusted.withColumns(typed_cols).drop("failed_rules", "quarantined", "_checked_at")
    return {
        "silver": store.overwrite(silver.withColumn("_silver_timestamp", stamp(run_time)), "silver", dataset),
        "quarantine": store.overwrite(held, "quarantine", f"quarantine_{dataset}"),
    }


def append_quality_results(store, results: DataFrame, run_time=None) -> DataFrame:
    """Append one run's rule results, stamped with the run time, to the quality history."""
    from souk.plans.cleaning import stamp

    stamped = results.withColumn("checked_at", stamp(run_time))
    store.append(stamped, "quality", "data_quality_results")
    return stamped


def rule_results(name: str, flagged: DataFrame, rule_names: Sequence[str]) -> DataFrame:
    """Rows checked and failed per rule, from one pass over flagged rows."""
    counts = flagged.agg(
        F.count(F.lit(1)).alias("checked_rows"),
        *[F.count_if(F.array_contains("failed_rules", r)).alias(r) for r in rule_names],
    )
    long = counts.unpivot("checked_rows", list(rule_names), "rule_name", "failed_rows")
    return long.select(
        F.lit(name).alias("table_name"),
        "rule_name",
        F.col("checked_rows").cast("bigint"),
        F.col("failed_rows").cast("bigint"),
        percent(F.col("failed_rows"), F.col("checked_rows")).alias("failed_pct"),
    )


def data_quality_results(raw_items: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Failures per dataset and rule, every rule listed even without failures."""
    return rule_results(
        "order_items", quarantine_order_items(raw_items), ORDER_ITEM_RULES
    ).unionByName(rule_results("order_reviews", quarantine_order_reviews(raw_reviews), ORDER_REVIEW_RULES))
