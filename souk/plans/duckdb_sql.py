"""DuckDB statements that state what the batch jobs return.

They run over the raw tables registered as views under their names (``raw_orders``, ...),
and tests compare each Spark job with its statement. They are written independently of
the Spark plans: deduplication uses ``row_number()`` where Spark uses a struct maximum,
and marts aggregate item rows directly where Spark pre-aggregates before joins.
"""

from __future__ import annotations

from souk.plans.cleaning import RULES

# Regular expressions equal to those used by the Spark jobs (RE2 syntax).
DECIMAL_RE = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"
WHOLE_RE = r"^\s*([+-]?\d+)\s*$"
TS_FORMAT = "%Y-%m-%d %H:%M:%S"

RAW_COLUMNS = {
    "orders": [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ],
    "order_items": [
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
        "freight_value",
    ],
    "order_payments": [
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
    ],
    "order_reviews": [
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date", "review_answer_timestamp",
    ],
    "customers": [
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
        "customer_state",
    ],
    "products": [
        "product_id", "product_category_name", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    ],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "geolocation": [
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
        "geolocation_state",
    ],
    "category_translation": ["product_category_name", "product_category_name_english"],
}


def decimal_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, '{DECIMAL_RE}') "
        f"THEN TRY_CAST(regexp_extract({expr}, '{DECIMAL_RE}', 1) AS DOUBLE) END"
    )


def timestamp_sql(expr: str) -> str:
    return f"try_strptime({expr}, '{TS_FORMAT}')"


def typed_sql(expr: str, target: str) -> str:
    return timestamp_sql(expr) if target == "timestamp" else decimal_sql(expr)


def silver_sql(dataset: str) -> str:
    """SELECT producing the silver table of ``dataset`` from its raw view."""
    rule = RULES[dataset]
    cols = RAW_COLUMNS[dataset]
    types = rule.typed_columns
    filled = []
    for c in cols:
        expr = c
        if c in rule.defaults:
            expr = f"coalesce({c}, '{rule.defaults[c]}')"
        if c in rule.keys and c in types:
            expr = typed_sql(expr, types[c])
        filled.append(f"{expr} AS {c}")
    rest = [c for c in cols if c not in rule.keys]
    order = ["_ingestion_timestamp DESC", "_source_file DESC"] + [
        f"{c} DESC NULLS LAST" for c in rest
    ]
    out = []
    for c in cols:
        if c in types and c not in rule.keys:
            out.append(f"{typed_sql(c, types[c])} AS {c}")
        else:
            out.append(c)
    return (
        f"SELECT {', '.join(out)}, _ingestion_timestamp, _source_file, "
        f"current_timestamp::TIMESTAMP AS _silver_timestamp FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {', '.join(rule.keys)} "
        f"ORDER BY {', '.join(order)}) AS _rn FROM ("
        f"SELECT {', '.join(filled)}, _ingestion_timestamp, _source_file "
        f"FROM raw_{dataset})) WHERE _rn = 1"
    )


def with_silver(body: str, datasets: list[str]) -> str:
    """``body`` with one CTE ``s_<dataset>`` per silver input."""
    ctes = ",\n".join(f"s_{d} AS ({silver_sql(d)})" for d in datasets)
    return f"WITH {ctes}\n{body}"


MART_SALES_PERFORMANCE_SQL = with_silver(
    """
SELECT CAST(o.order_purchase_timestamp AS DATE) AS sale_date, p.product_category_name,
       c.customer_state, CAST(count(i.order_item_id) AS BIGINT) AS total_items_sold,
       sum(i.price) AS total_revenue, sum(i.freight_value) AS total_freight,
       current_timestamp::TIMESTAMP AS _gold_timestamp
FROM s_orders o
JOIN s_order_items i ON i.order_id = o.order_id
LEFT JOIN s_products p ON p.product_id = i.product_id
LEFT JOIN s_customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered'
GROUP BY ALL
""",
    ["orders", "order_items", "products", "customers"],
)

MART_LOGISTICS_PERFORMANCE_SQL = with_silver(
    """
SELECT CAST(o.order_purchase_timestamp AS DATE) AS sale_date, c.customer_state,
       CAST(count(*) AS BIGINT) AS total_orders,
       avg(date_diff('day', CAST(o.order_purchase_timestamp AS DATE),
                     CAST(o.order_delivered_customer_date AS DATE))) AS avg_delivery_days,
       CAST(count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date)
            AS BIGINT) AS total_delayed_orders,
       current_timestamp::TIMESTAMP AS _gold_timestamp
FROM s_orders o JOIN s_customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered'
GROUP BY ALL
""",
    ["orders", "customers"],
)

MART_PAYMENT_BEHAVIOR_SQL = with_silver(
    f"""
SELECT CAST(o.order_purchase_timestamp AS DATE) AS sale_date, p.payment_type,
       CAST(count(p.order_id) AS BIGINT) AS total_transactions,
       sum(p.payment_value) AS total_volume,
       avg({decimal_sql('p.payment_installments')}) AS avg_installments,
       current_timestamp::TIMESTAMP AS _gold_timestamp
FROM s_order_payments p JOIN s_orders o ON o.order_id = p.order_id
GROUP BY ALL
""",
    ["order_payments", "orders"],
)

MART_CUSTOMER_SATISFACTION_SQL = with_silver(
    f"""
SELECT CAST(o.order_purchase_timestamp AS DATE) AS sale_date, c.customer_state,
       CAST(count(r.review_id) AS BIGINT) AS total_reviews,
       avg({decimal_sql('r.review_score')}) AS avg_review_score,
       CAST(count(*) FILTER (WHERE {decimal_sql('r.review_score')} <= 2) AS BIGINT)
           AS negative_reviews,
       current_timestamp::TIMESTAMP AS _gold_timestamp
FROM s_order_reviews r
JOIN s_orders o ON o.order_id = r.order_id
JOIN s_customers c ON c.customer_id = o.customer_id
GROUP BY ALL
""",
    ["order_reviews", "orders", "customers"],
)

MART_SELLER_PERFORMANCE_SQL = with_silver(
    """
SELECT CAST(o.order_purchase_timestamp AS DATE) AS sale_date, s.seller_id, s.seller_state,
       CAST(count(i.order_item_id) AS BIGINT) AS items_dispatched,
       sum(i.price) AS total_revenue, sum(i.freight_value) AS total_freight_managed,
       current_timestamp::TIMESTAMP AS _gold_timestamp
FROM s_sellers s
JOIN s_order_items i ON i.seller_id = s.seller_id
JOIN s_orders o ON o.order_id = i.order_id
WHERE o.order_status = 'delivered'
GROUP BY ALL
""",
    ["sellers", "order_items", "orders"],
)

CLEAN_SQL = {f"clean_{d}": with_silver(f"SELECT * FROM s_{d}", [d]) for d in RULES}


# ---------------------------------------------------------------- profiling

RAW_DATASETS = list(RAW_COLUMNS)
LINEAGE_COLUMNS = ["_ingestion_timestamp", "_source_file"]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


PROFILE_ROW_COUNT_SQL = _union(
    [f"SELECT 'raw_{d}' AS table_name, CAST(count(*) AS BIGINT) AS total_rows FROM raw_{d}" for d in RAW_DATASETS]
)

PROFILE_DUPLICATES_SQL = _union(
    [
        f"""SELECT 'raw_{d}' AS table_name, CAST(t.n AS BIGINT) AS total_rows,
       CAST(u.n AS BIGINT) AS distinct_rows, CAST(t.n - u.n AS BIGINT) AS duplicate_rows
FROM (SELECT count(*) AS n FROM raw_{d}) t,
     (SELECT count(*) AS n FROM (SELECT DISTINCT {', '.join(RAW_COLUMNS[d])} FROM raw_{d})) u"""
        for d in RAW_DATASETS
    ]
)


def _pct(part: str, whole: str) -> str:
    return (
        f"CAST(CASE WHEN {whole} = 0 THEN 0 ELSE "
        f"round(CAST({part} AS DECIMAL(38,6)) * 100 / {whole}, 2) END AS DOUBLE)"
    )


PROFILE_NULLS_SQL = "SELECT * FROM (" + _union(
    [
        f"SELECT 'raw_{d}' AS table_name, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
        f"{_pct(f'count(*) FILTER (WHERE {c} IS NULL)', 'count(*)')} AS null_pct FROM raw_{d}"
        for d in RAW_DATASETS
        for c in RAW_COLUMNS[d] + LINEAGE_COLUMNS
    ]
) + ") WHERE null_count > 0"


def _dataset_summary(d: str) -> str:
    cols = RAW_COLUMNS[d] + LINEAGE_COLUMNS
    nulls = [f"count(*) FILTER (WHERE {c} IS NULL)" for c in cols]
    return f"""SELECT 'raw_{d}' AS table_name, CAST(t.n AS BIGINT) AS total_rows,
       CAST(u.n AS BIGINT) AS distinct_rows, CAST(t.n - u.n AS BIGINT) AS duplicate_rows,
       CAST({len(RAW_COLUMNS[d])} AS INTEGER) AS column_count,
       CAST(t.null_columns AS INTEGER) AS null_columns, CAST(t.null_cells AS BIGINT) AS null_cells
FROM (SELECT count(*) AS n,
             {' + '.join(f'CAST({x} > 0 AS INTEGER)' for x in nulls)} AS null_columns,
             {' + '.join(nulls)} AS null_cells
      FROM raw_{d}) t,
     (SELECT count(*) AS n FROM (SELECT DISTINCT {', '.join(RAW_COLUMNS[d])} FROM raw_{d})) u"""


PROFILE_DATASETS_SQL = _union([_dataset_summary(d) for d in RAW_DATASETS])


def _inferred(d: str) -> str:
    parts = []
    for pos, c in enumerate(RAW_COLUMNS[d], start=1):
        v = f"NULLIF({c}, '')"
        parts.append(
            f"""SELECT 'raw_{d}' AS table_name, CAST({pos} AS INTEGER) AS position, '{c}' AS column_name,
  CASE WHEN count({v}) = 0 THEN 'string'
       WHEN count({v}) = count(*) FILTER (WHERE regexp_matches({v}, '^[+-]?\\d+$') AND TRY_CAST({v} AS INTEGER) IS NOT NULL) THEN 'int'
       WHEN count({v}) = count(*) FILTER (WHERE regexp_matches({v}, '^[+-]?\\d+$') AND TRY_CAST({v} AS BIGINT) IS NOT NULL) THEN 'bigint'
       WHEN count({v}) = count(*) FILTER (WHERE regexp_matches({v}, '{DECIMAL_RE}')) THEN 'double'
       WHEN count({v}) = count(*) FILTER (WHERE {timestamp_sql(v)} IS NOT NULL) THEN 'timestamp'
       ELSE 'string' END AS data_type
FROM raw_{d}"""
        )
    return _union(parts)


PROFILE_SCHEMA_SQL = _union([_inferred(d) for d in RAW_DATASETS])

# ---------------------------------------------------------------- quality

KEY_CONFLICT_REPORT_SQL = _union(
    [
        f"""SELECT 'raw_{d}' AS table_name, CAST(coalesce(sum(rows_), 0) AS BIGINT) AS total_rows,
       CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE rows_ > 1) AS BIGINT) AS repeated_keys,
       CAST(count(*) FILTER (WHERE variants > 1) AS BIGINT) AS conflicting_keys
FROM (SELECT {', '.join(RULES[d].keys)}, count(*) AS rows_,
             count(DISTINCT ({', '.join(RAW_COLUMNS[d])},)) AS variants
      FROM raw_{d} GROUP BY {', '.join(RULES[d].keys)})"""
        for d in RAW_DATASETS
    ]
)


def _invalid(c: str, t: str) -> str:
    ok = f"{timestamp_sql(c)} IS NOT NULL" if t == "timestamp" else f"regexp_matches({c}, '{DECIMAL_RE}')"
    return f"({c} IS NOT NULL AND NOT ({ok}))"


VALUE_VALIDITY_REPORT_SQL = _union(
    [
        f"""SELECT 'raw_{d}' AS table_name, '{c}' AS column_name, '{t}' AS target_type,
       CAST(count({c}) AS BIGINT) AS non_null_values,
       CAST(count(*) FILTER (WHERE {_invalid(c, t)}) AS BIGINT) AS invalid_values,
       min({c}) FILTER (WHERE {_invalid(c, t)}) AS example_invalid
FROM raw_{d}"""
        for d in RAW_DATASETS
        for c, t in RULES[d].typed_columns.items()
    ]
)

_RELATIONS = [
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "orders", "order_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
    ("orders", "customer_id", "customers", "customer_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
]

REFERENTIAL_INTEGRITY_REPORT_SQL = with_silver(
    _union(
        [
            f"""SELECT '{c}.{ref} -> {p}.{key}' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE x.{ref} IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE x.{ref} IS NOT NULL AND NOT EXISTS
            (SELECT 1 FROM s_{p} y WHERE y.{key} = x.{ref})) AS BIGINT) AS orphan_rows
FROM s_{c} x"""
            for c, ref, p, key in _RELATIONS
        ]
    ),
    sorted({r[0] for r in _RELATIONS} | {r[2] for r in _RELATIONS}),
)


def _kept_raw(d: str) -> str:
    rule = RULES[d]
    rest = [c for c in RAW_COLUMNS[d] if c not in rule.keys]
    order = ["_ingestion_timestamp DESC", "_source_file DESC"] + [f"{c} DESC NULLS LAST" for c in rest]
    return (
        f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(rule.keys)} "
        f"ORDER BY {', '.join(order)}) AS _rn FROM raw_{d}) WHERE _rn = 1)"
    )


def _rules_array(rules: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in rules)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


_ITEM_RULES = [
    ("null_key", "(order_id IS NULL OR order_item_id IS NULL)"),
    ("bad_price", _invalid("price", "double")),
    ("bad_freight", _invalid("freight_value", "double")),
    ("bad_shipping_limit", _invalid("shipping_limit_date", "timestamp")),
]
_REVIEW_RULES = [
    ("null_key", "(review_id IS NULL OR order_id IS NULL)"),
    (
        "bad_score",
        f"(review_score IS NULL OR NOT coalesce(regexp_matches(review_score, '{DECIMAL_RE}') "
        f"AND {decimal_sql('review_score')} BETWEEN 1 AND 5, false))",
    ),
    ("bad_creation_date", f"(review_creation_date IS NULL OR {timestamp_sql('review_creation_date')} IS NULL)"),
    ("bad_answer_date", _invalid("review_answer_timestamp", "timestamp")),
]

QUARANTINE_ORDER_ITEMS_SQL = f"""
SELECT order_id, order_item_id, {_rules_array(_ITEM_RULES)} AS failed_rules,
       len({_rules_array(_ITEM_RULES)}) > 0 AS quarantined, price AS raw_price
FROM {_kept_raw('order_items')}
"""

QUARANTINE_ORDER_REVIEWS_SQL = f"""
SELECT review_id, {_rules_array(_REVIEW_RULES)} AS failed_rules,
       len({_rules_array(_REVIEW_RULES)}) > 0 AS quarantined, review_score AS raw_score
FROM {_kept_raw('order_reviews')}
"""

DATA_QUALITY_RESULTS_SQL = _union(
    [
        f"""SELECT '{d}' AS table_name, '{name}' AS rule_name, CAST(count(*) AS BIGINT) AS checked_rows,
       CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS failed_rows,
       {_pct(f'count(*) FILTER (WHERE {cond})', 'count(*)')} AS failed_pct
FROM {_kept_raw(d)}"""
        for d, rules in (("order_items", _ITEM_RULES), ("order_reviews", _REVIEW_RULES))
        for name, cond in rules
    ]
)

STANDARDIZE_TEXT_COLUMNS_SQL = with_silver(
    r"""
SELECT customer_id,
       CASE WHEN regexp_matches(trim(customer_zip_code_prefix, E' \t\n\r\f\x0B'), '^\d+$')
                 AND length(trim(customer_zip_code_prefix, E' \t\n\r\f\x0B')) < 5
            THEN lpad(trim(customer_zip_code_prefix, E' \t\n\r\f\x0B'), 5, '0')
            ELSE trim(customer_zip_code_prefix, E' \t\n\r\f\x0B') END AS customer_zip_code_prefix,
       strip_accents(lower(regexp_replace(trim(customer_city, E' \t\n\r\f\x0B'), '\s+', ' ', 'g')))
           AS customer_city,
       upper(trim(customer_state, E' \t\n\r\f\x0B')) AS customer_state
FROM s_customers
""",
    ["customers"],
)

_ORDER_COLS = RAW_COLUMNS["orders"]
RECORD_HASH_SQL = f"""
SELECT {', '.join(_ORDER_COLS)},
       sha256(concat_ws('|', {', '.join(f"CASE WHEN {c} IS NULL THEN 'N' ELSE 'V' || length({c}) || ':' || {c} END" for c in _ORDER_COLS)}))
           AS _record_hash
FROM raw_orders
"""

# ---------------------------------------------------------------- history


def _ordered(d: str, key: str) -> str:
    rest = [c for c in RAW_COLUMNS[d] if c != key]
    return ", ".join(["_ingestion_timestamp", "_source_file"] + [f"{c} ASC NULLS FIRST" for c in rest])


def _changes(d: str, key: str, tracked: list[str], where: str = "TRUE", src: str | None = None) -> str:
    src = src or f"raw_{d}"
    tup = f"({', '.join(tracked)},)"
    return f"""(SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {_ordered(d, key)}) AS version,
        lead(_ingestion_timestamp) OVER (PARTITION BY {key} ORDER BY {_ordered(d, key)}) AS next_start
 FROM (SELECT *, lag({tup}) OVER (PARTITION BY {key} ORDER BY {_ordered(d, key)}) AS prev_
       FROM {src} WHERE {where})
 WHERE prev_ IS NULL OR prev_ IS DISTINCT FROM {tup})"""


ORDER_CHANGE_LOG_SQL = f"""
SELECT order_id, CAST(version AS INTEGER) AS version,
       CASE WHEN version = 1 THEN 'insert' ELSE 'update' END AS change_type,
       order_status, order_delivered_customer_date, _ingestion_timestamp AS changed_at, _source_file
FROM {_changes('orders', 'order_id', _ORDER_COLS)}
"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
SELECT from_status, to_status, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS transitions
FROM (SELECT order_id, version, order_status AS to_status,
             lag(order_status) OVER (PARTITION BY order_id ORDER BY version) AS from_status
      FROM {_changes('orders', 'order_id', _ORDER_COLS, 'order_id IS NOT NULL')})
WHERE version > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
"""


def _scd2(d: str, key: str, tracked: list[str], out: list[str], src: str | None = None) -> str:
    return f"""
SELECT {', '.join(out)}, _ingestion_timestamp AS effective_start_date,
       next_start AS effective_end_date, next_start IS NULL AS is_current
FROM {_changes(d, key, tracked, f'{key} IS NOT NULL', src)}
"""


_CUST = ["customer_zip_code_prefix", "customer_city", "customer_state"]
_SELL = ["seller_zip_code_prefix", "seller_city", "seller_state"]
_MEAS = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]
SCD2_CUSTOMERS_SQL = _scd2("customers", "customer_id", _CUST, ["customer_id", "customer_unique_id", *_CUST])
SCD2_SELLERS_SQL = _scd2("sellers", "seller_id", _SELL, ["seller_id", *_SELL])
_PRODUCTS_TYPED = (
    "(SELECT *, coalesce(product_category_name, 'Unknown') AS cat_, "
    + ", ".join(f"{decimal_sql(m)} AS {m}_d" for m in _MEAS)
    + " FROM raw_products)"
)
SCD2_PRODUCTS_SQL = _scd2(
    "products",
    "product_id",
    ["cat_", *[f"{m}_d" for m in _MEAS]],
    ["product_id", "cat_ AS product_category_name", *[f"{m}_d AS {m}" for m in _MEAS]],
    _PRODUCTS_TYPED,
)

# ---------------------------------------------------------------- star schema

_DATE_KEY = "CAST(strftime(CAST(o.order_purchase_timestamp AS DATE), '%Y%m%d') AS INTEGER)"

DIM_DATE_SQL = with_silver(
    """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(isodow(d) AS INTEGER) AS day_of_week, isodow(d) >= 6 AS is_weekend,
       monthname(d) AS month_name
FROM (SELECT unnest(generate_series(min(CAST(order_purchase_timestamp AS DATE)),
                                    max(CAST(order_purchase_timestamp AS DATE)),
                                    INTERVAL 1 DAY)) AS d
      FROM s_orders HAVING min(order_purchase_timestamp) IS NOT NULL)
""",
    ["orders"],
)

DIM_CUSTOMER_SQL = with_silver(
    """
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city,
       c.customer_state,
       CASE WHEN c.customer_unique_id IS NOT NULL THEN CAST(
         (SELECT count(DISTINCT customer_id) FROM s_customers x
          WHERE x.customer_unique_id = c.customer_unique_id) AS BIGINT) END AS orders_of_person
FROM s_customers c WHERE c.customer_id IS NOT NULL
""",
    ["customers"],
)

DIM_PRODUCT_SQL = with_silver(
    """
SELECT p.product_id, p.product_category_name, t.product_category_name_english AS category_name_english,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
       p.product_length_cm * p.product_height_cm * p.product_width_cm AS product_volume_cm3
FROM s_products p LEFT JOIN s_category_translation t ON t.product_category_name = p.product_category_name
WHERE p.product_id IS NOT NULL
""",
    ["products", "category_translation"],
)

DIM_SELLER_SQL = with_silver(
    """
SELECT s.seller_id, s.seller_zip_code_prefix, s.seller_city, s.seller_state,
       (SELECT min(CAST(o.order_purchase_timestamp AS DATE)) FROM s_order_items i
        JOIN s_orders o ON o.order_id = i.order_id WHERE i.seller_id = s.seller_id) AS first_sale_date
FROM s_sellers s WHERE s.seller_id IS NOT NULL
""",
    ["sellers", "order_items", "orders"],
)

DIM_GEOGRAPHY_SQL = with_silver(
    """
SELECT g.geolocation_zip_code_prefix, CAST(count(*) AS BIGINT) AS points,
       avg(geolocation_lat) AS latitude, avg(geolocation_lng) AS longitude,
       (SELECT geolocation_city FROM s_geolocation x
        WHERE x.geolocation_zip_code_prefix = g.geolocation_zip_code_prefix AND geolocation_city IS NOT NULL
        GROUP BY geolocation_city ORDER BY count(*) DESC, geolocation_city ASC LIMIT 1) AS city,
       (SELECT geolocation_state FROM s_geolocation x
        WHERE x.geolocation_zip_code_prefix = g.geolocation_zip_code_prefix AND geolocation_state IS NOT NULL
        GROUP BY geolocation_state ORDER BY count(*) DESC, geolocation_state ASC LIMIT 1) AS state
FROM s_geolocation g WHERE g.geolocation_zip_code_prefix IS NOT NULL
GROUP BY g.geolocation_zip_code_prefix
""",
    ["geolocation"],
)

FACT_ORDERS_SQL = with_silver(
    f"""
SELECT o.order_id, o.customer_id, o.order_status, {_DATE_KEY} AS purchase_date_key,
       CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE),
                      CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
       coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) AS is_delayed,
       CAST((SELECT count(*) FROM s_order_items i WHERE i.order_id = o.order_id) AS BIGINT) AS item_count,
       (SELECT sum(price) FROM s_order_items i WHERE i.order_id = o.order_id) AS items_value,
       (SELECT sum(freight_value) FROM s_order_items i WHERE i.order_id = o.order_id) AS freight_value,
       (SELECT sum(payment_value) FROM s_order_payments p WHERE p.order_id = o.order_id) AS payment_value
FROM s_orders o WHERE o.order_id IS NOT NULL
""",
    ["orders", "order_items", "order_payments"],
)

FACT_ORDER_ITEMS_SQL = with_silver(
    f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.order_status,
       {_DATE_KEY} AS purchase_date_key, i.price, i.freight_value, i.shipping_limit_date
FROM s_order_items i LEFT JOIN s_orders o ON o.order_id = i.order_id
""",
    ["order_items", "orders"],
)

FACT_PAYMENTS_SQL = with_silver(
    f"""
SELECT p.order_id, p.payment_sequential, p.payment_type,
       CASE WHEN regexp_matches(p.payment_installments, '{WHOLE_RE}')
            THEN TRY_CAST(regexp_extract(p.payment_installments, '{WHOLE_RE}', 1) AS INTEGER) END AS installments,
       p.payment_value, {_DATE_KEY} AS purchase_date_key
FROM s_order_payments p LEFT JOIN s_orders o ON o.order_id = p.order_id
""",
    ["order_payments", "orders"],
)

FACT_REVIEWS_SQL = with_silver(
    f"""
SELECT r.review_id, r.order_id, {decimal_sql('r.review_score')} AS score,
       coalesce(regexp_matches(r.review_comment_message, '[^\\s]'), false) AS has_comment,
       r.review_creation_date, r.review_answer_timestamp,
       (epoch_us(r.review_answer_timestamp) - epoch_us(r.review_creation_date)) / 3600000000.0 AS response_hours,
       {_DATE_KEY} AS purchase_date_key
FROM s_order_reviews r LEFT JOIN s_orders o ON o.order_id = r.order_id
""",
    ["order_reviews", "orders"],
)

# ---------------------------------------------------------------- layer rebuild reports

SILVER_REBUILD_ALL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({silver_sql(d)})"
    for d in RAW_DATASETS
)

_MARTS_SQL = {
    "mart_sales_performance": MART_SALES_PERFORMANCE_SQL,
    "mart_logistics_performance": MART_LOGISTICS_PERFORMANCE_SQL,
    "mart_payment_behavior": MART_PAYMENT_BEHAVIOR_SQL,
    "mart_customer_satisfaction": MART_CUSTOMER_SATISFACTION_SQL,
    "mart_seller_performance": MART_SELLER_PERFORMANCE_SQL,
}

GOLD_REBUILD_ALL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for m, sql in _MARTS_SQL.items()
)

PAYMENT_RECONCILIATION_SQL = with_silver(
    """
, f AS (
  SELECT o.order_id, CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
         (SELECT count(*) FROM s_order_items i WHERE i.order_id = o.order_id) AS item_count,
         coalesce((SELECT sum(price) FROM s_order_items i WHERE i.order_id = o.order_id), 0)
           + coalesce((SELECT sum(freight_value) FROM s_order_items i WHERE i.order_id = o.order_id), 0) AS expected,
         (SELECT sum(payment_value) FROM s_order_payments p WHERE p.order_id = o.order_id) AS paid
  FROM s_orders o WHERE o.order_id IS NOT NULL)
SELECT purchase_date, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE item_count > 0 AND round(abs(paid - expected), 2) <= 0.01) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE item_count > 0 AND round(abs(paid - expected), 2) > 0.01) AS BIGINT) AS mismatched,
       CAST(count(*) FILTER (WHERE item_count > 0 AND paid IS NULL) AS BIGINT) AS unpaid,
       CAST(count(*) FILTER (WHERE item_count = 0) AS BIGINT) AS without_items,
       sum(CASE WHEN item_count > 0 THEN round(abs(paid - expected), 2) END) AS total_abs_difference
FROM f GROUP BY purchase_date
""",
    ["orders", "order_items", "order_payments"],
)

SELLER_SHIPPING_COMPLIANCE_SQL = with_silver(
    f"""
SELECT i.seller_id, CAST(date_trunc('month', CAST(o.order_purchase_timestamp AS DATE)) AS DATE) AS purchase_month,
       CAST(count(*) AS BIGINT) AS items,
       CAST(count(*) FILTER (WHERE o.order_delivered_carrier_date IS NOT NULL AND i.shipping_limit_date IS NOT NULL) AS BIGINT) AS handoffs,
       CAST(count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS BIGINT) AS late_handoffs,
       {_pct("count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date)",
             "count(*) FILTER (WHERE o.order_delivered_carrier_date IS NOT NULL AND i.shipping_limit_date IS NOT NULL)")} AS late_pct
FROM s_order_items i LEFT JOIN (SELECT * FROM s_orders WHERE order_id IS NOT NULL) o ON o.order_id = i.order_id
GROUP BY 1, 2
""",
    ["order_items", "orders"],
)

CUSTOMER_COHORT_RETENTION_SQL = with_silver(
    """
, bought AS (
  SELECT c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp) AS month,
         (SELECT sum(price) FROM s_order_items i WHERE i.order_id = o.order_id) AS price
  FROM s_orders o JOIN s_customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL),
first_month AS (SELECT person, min(month) AS cohort FROM bought GROUP BY person),
sizes AS (SELECT cohort, count(*) AS persons FROM first_month GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       any_value(persons) AS cohort_size, count(DISTINCT person) AS active_persons, count(*) AS orders,
       sum(price) AS revenue, count(DISTINCT person) / any_value(persons) AS retention
FROM bought JOIN first_month USING (person) JOIN sizes USING (cohort) GROUP BY 1, 2
""",
    ["orders", "customers", "order_items"],
)

MONITOR_LOAD_VOLUMES_SQL = f"""
WITH loads AS ({" UNION ALL ".join(f"SELECT 'raw_{d}' AS table_name, CAST(_ingestion_timestamp AS DATE) AS d, _source_file AS f FROM raw_{d}" for d in RAW_COLUMNS)}),
calendar AS (
  SELECT table_name, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS load_date
  FROM loads GROUP BY table_name),
days AS (
  SELECT c.table_name, load_date, count(f) AS rows_loaded, count(DISTINCT f) AS files_loaded
  FROM calendar c LEFT JOIN loads l ON l.table_name = c.table_name AND l.d = c.load_date GROUP BY 1, 2),
usual AS (
  SELECT *, quantile_cont(CAST(rows_loaded AS DOUBLE), 0.5) OVER (
    PARTITION BY table_name ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS typical_rows FROM days)
SELECT *, CASE WHEN coalesce(typical_rows, 0) = 0 THEN 'normal' WHEN rows_loaded = 0 THEN 'missing'
  WHEN rows_loaded < typical_rows / 2 THEN 'low' WHEN rows_loaded > typical_rows * 2 THEN 'high' ELSE 'normal' END AS status
FROM usual
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = with_silver(
    """
, baskets AS (
  SELECT DISTINCT i.order_id, i.product_id FROM s_order_items i JOIN s_orders o ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered' AND i.product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(sa.orders) AS orders_a, any_value(sb.orders) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (any_value(sa.orders) * any_value(sb.orders)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sold sa ON sa.product_id = a.product_id JOIN sold sb ON sb.product_id = b.product_id
GROUP BY 1, 2
""",
    ["orders", "order_items"],
)

_BLANKS = r"E' \t\n\r\f\x0B'"


def _zip_prefix_sql(c: str) -> str:
    z = f"trim({c}, {_BLANKS})"
    return rf"CASE WHEN regexp_matches({z}, '^\d+$') AND length({z}) < 5 THEN lpad({z}, 5, '0') ELSE {z} END"


SHIPPING_ROUTE_PERFORMANCE_SQL = with_silver(
    f"""
, points AS (
  SELECT {_zip_prefix_sql('geolocation_zip_code_prefix')} AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM s_geolocation WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL GROUP BY 1),
sent AS (
  SELECT s.seller_state, c.customer_state, i.freight_value, ps.zip AS from_zip, pc.zip AS to_zip,
         radians(ps.lat) AS lat1, radians(pc.lat) AS lat2, radians(pc.lng - ps.lng) AS turn,
         date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS days,
         o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
  FROM s_order_items i JOIN s_orders o ON o.order_id = i.order_id
  LEFT JOIN s_sellers s ON s.seller_id = i.seller_id
  LEFT JOIN s_customers c ON c.customer_id = o.customer_id
  LEFT JOIN points ps ON ps.zip = {_zip_prefix_sql('s.seller_zip_code_prefix')}
  LEFT JOIN points pc ON pc.zip = {_zip_prefix_sql('c.customer_zip_code_prefix')}
  WHERE o.order_status = 'delivered')
SELECT seller_state, customer_state, CAST(count(*) AS BIGINT) AS items,
       avg(CASE WHEN from_zip = to_zip THEN 0 WHEN from_zip <> to_zip THEN 6371 * acos(greatest(-1, least(1,
           sin(lat1) * sin(lat2) + cos(lat1) * cos(lat2) * cos(turn)))) END) AS avg_distance_km,
       round(avg(freight_value), 9) AS avg_freight, avg(days) AS avg_delivery_days,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_items
FROM sent GROUP BY 1, 2
""",
    ["order_items", "orders", "sellers", "customers", "geolocation"],
)

REVIEW_COMPLAINT_TERMS_SQL = with_silver(
    rf"""
, taken AS (
  SELECT row_number() OVER () AS review, order_id, {decimal_sql('review_score')} <= 2 AS negative,
         list_distinct(regexp_extract_all(strip_accents(lower(review_comment_message)), '\p{{L}}+')) AS terms
  FROM s_order_reviews WHERE {decimal_sql('review_score')} IS NOT NULL AND review_comment_message IS NOT NULL),
placed AS (
  SELECT DISTINCT review, negative, terms, product_category_name
  FROM taken t JOIN s_order_items i ON i.order_id = t.order_id JOIN s_products p ON p.product_id = i.product_id),
words AS (SELECT product_category_name, negative, unnest(terms) AS term FROM placed),
totals AS (
  SELECT product_category_name, count(*) FILTER (WHERE negative) AS negative_reviews, count(*) AS category_reviews
  FROM placed GROUP BY 1)
SELECT product_category_name, term, count(*) FILTER (WHERE negative) AS negative_with_term,
       count(*) AS reviews_with_term, any_value(negative_reviews) AS negative_reviews,
       any_value(category_reviews) AS category_reviews,
       (count(*) FILTER (WHERE negative) / any_value(negative_reviews)) / (count(*) / any_value(category_reviews)) AS lift
FROM words JOIN totals USING (product_category_name) GROUP BY 1, 2 HAVING count(*) FILTER (WHERE negative) > 0
""",
    ["order_reviews", "order_items", "products"],
)

CUSTOMER_VALUE_SEGMENTS_SQL = with_silver(
    """
, persons AS (
  SELECT c.customer_unique_id, CAST(max(o.order_purchase_timestamp) AS DATE) AS last_order_date, count(*) AS orders,
         round(coalesce(sum((SELECT sum(price) FROM s_order_items i WHERE i.order_id = o.order_id)), 0), 2) AS revenue
  FROM s_orders o JOIN s_customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
  GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM persons
""",
    ["orders", "customers", "order_items"],
)
