"""Layer jobs that write tables: silver and gold rebuilds, schema-merging overwrite,
merge (upsert) of new loads into silver, and incremental refresh of the sales mart.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timezone
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.plans import marts
from souk.plans.cleaning import RULES, clean, clean_dataset
from souk.sources.raw import DATASETS, raw_name
from souk.sources.tables import TableStore
from souk.streaming.keyed_changes import BATCH, MERGE_EVERY, KeyedChanges


def now_utc() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def counts_frame(spark: SparkSession, label: str, counts: Mapping[str, int]) -> DataFrame:
    """A small report of rows written per table (one row per table written)."""
    return spark.createDataFrame(
        [(k, int(v)) for k, v in counts.items()], f"{label} string, row_count bigint"
    )


def rebuild_silver(
    raw: Mapping[str, DataFrame], store: TableStore, run_time: datetime | None = None
) -> dict[str, int]:
    """Clean every raw dataset and overwrite its silver table; rows written per table.

    One shared run time is stamped on all tables. Datasets are written in manifest order;
    a strict cast failure raises and stops the run.
    """
    run_time = run_time or now_utc()
    written = {}
    for d in DATASETS:
        if d in raw:
            written[d] = store.overwrite(clean_dataset(raw[d], d, run_time), "silver", d)
    return written


def rebuild_gold(store: TableStore, run_time: datetime | None = None) -> dict[str, int]:
    """Build the five marts from the silver tables of ``store`` and overwrite them."""
    run_time = run_time or now_utc()
    silver = {d: store.read("silver", d) for d in DATASETS if store.exists("silver", d)}
    return {
        name: store.overwrite(df, "gold", name)
        for name, df in marts.build_marts(silver, run_time).items()
    }


def rebuild_environment(raw: Mapping[str, DataFrame], store: TableStore) -> DataFrame:
    """Fill all layers of a store of named tables; each table's size as read by its name."""
    names = [("bronze", raw_name(d)) for d in raw]
    for d, df in raw.items():
        store.overwrite(df, "bronze", raw_name(d))
    names += [("silver", d) for d in rebuild_silver({d: store.read("bronze", raw_name(d)) for d in raw}, store)]
    names += [("gold", m) for m in rebuild_gold(store)]

    def size(layer: str, name: str) -> DataFrame:
        table = store.spark.table(store.table_name(layer, name))
        return table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(store.env).alias("env"), F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
            "row_count", F.lit(len(table.columns)).alias("column_count"),
        )

    return reduce(DataFrame.unionByName, [size(*n) for n in names])


def overwrite_with_schema_merge(store: TableStore, df: DataFrame, layer: str, name: str) -> DataFrame:
    """Overwrite a table keeping columns the new rows lack (as typed NULLs); read it back."""
    store.overwrite(df, layer, name, merge_schema=True)
    return store.read(layer, name)


def upsert_by_load_period(
    store: TableStore, raw: DataFrame, dataset: str, cutoff: datetime, period: str = "day"
) -> DataFrame:
    """Build a silver table from rows loaded before ``cutoff``, then merge later loads in order.

    A merge takes the load days of one ``period`` ('day', 'week' or 'month') and stores only the rows
    that they insert or update: the survivor of each key, which is later than any row before, so
    several days at once leave the table as they would one by one. Other rows are not written again
    until the changes of several merges are folded together (see ``keyed_changes``). A replayed merge
    replaces its own changes. Returns the final table.
    """
    loaded = F.col("_ingestion_timestamp")
    first = clean_dataset(raw.where(loaded < F.lit(cutoff)), dataset, now_utc())
    table = KeyedChanges(store, f"silver_{dataset}", RULES[dataset].keys, first.schema)
    table.write(first, 0)
    later = raw.where(loaded >= F.lit(cutoff))
    # The list of load periods is small (one value each), not table data.
    starts = [r[0] for r in later.select(F.date_trunc(period, loaded).alias("start")).distinct().orderBy("start").collect()]
    rule = replace(RULES[dataset], keys=(*RULES[dataset].keys, BATCH))
    for _, numbers in groupby(range(1, len(starts) + 1), lambda number: number // MERGE_EVERY):
        # A merge does not look at the table, so one job works out all those that are folded together.
        first, *others = numbers
        last = others[-1] if others else first
        # Compared as a range of load times, so that the scan skips other periods' rows.
        arrived = later.where(loaded >= F.lit(starts[first - 1]))
        if last < len(starts):
            arrived = arrived.where(loaded < F.lit(starts[last]))
        periods = F.array(*[F.lit(start) for start in starts[first - 1:last]])
        number = F.array_position(periods, F.date_trunc(period, loaded)) + F.lit(first - 1)
        table.write_several(clean(arrived.withColumn(BATCH, number.cast("int")), rule, now_utc()), last)
    return table.before(len(starts) + 1)


# ---------------------------------------------------------------- incremental sales mart


def _sale_dates_of(orders: DataFrame) -> DataFrame:
    return orders.select(F.to_date("order_purchase_timestamp").alias("sale_date"))


def touched_sale_dates(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame], arrived: Mapping[str, DataFrame]
) -> DataFrame:
    """Sale dates whose sales mart rows can change because of newly arrived raw rows.

    A new order version can move its order in or out of 'delivered' or to another date
    (old and new dates); a new item changes its order's date; a new product version can
    change the category of every sale of that product; a new customer version can change
    the state of every order of that customer. Each set is found with a semi join on the
    arrived keys, so only affected orders are read.
    """
    o_old, o_new, items = old["orders"], new["orders"], new["order_items"]
    ids = arrived["orders"].select("order_id").distinct()
    parts = [
        _sale_dates_of(o_old.join(ids, "order_id", "left_semi")),
        _sale_dates_of(o_new.join(ids, "order_id", "left_semi")),
        _sale_dates_of(o_new.join(arrived["order_items"].select("order_id").distinct(), "order_id", "left_semi")),
    ]
    prod = arrived["products"].select("product_id").distinct()
    orders_of_products = items.join(prod, "product_id", "left_semi").select("order_id").distinct()
    parts.append(_sale_dates_of(o_new.join(orders_of_products, "order_id", "left_semi")))
    cust = arrived["customers"].select("customer_id").distinct()
    parts.append(_sale_dates_of(o_new.join(cust, "customer_id", "left_semi")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def refresh_sales_mart(
    store: TableStore,
    raw: Mapping[str, DataFrame],
    cutoff: datetime,
    table: str = "mart_sales_performance",
) -> DataFrame:
    """Build the sales mart from rows loaded before ``cutoff``, then refresh it for later rows.

    The mart is partitioned by ``sale_date``. After the later rows arrive, only sale dates
    they touch are recomputed (the orders are restricted to those dates before any join)
    and written with dynamic partition overwrite; a touched date left without sales has
    its partition overwritten with no rows. Returns the final mart read back.
    """
    names = ["orders", "order_items", "products", "customers"]
    early = {d: raw[d].where(F.col("_ingestion_timestamp") < F.lit(cutoff)) for d in names}
    arrived = {d: raw[d].where(F.col("_ingestion_timestamp") >= F.lit(cutoff)) for d in names}
    run = now_utc()
    old = {d: clean_dataset(early[d], d, run) for d in names}
    first = marts.mart_sales_performance(old["orders"], old["order_items"], old["products"], old["customers"], run)
    store.overwrite(first.repartition("sale_date"), "gold", table, partition_by=["sale_date"])

    run = now_utc()
    new = {d: clean_dataset(raw[d], d, run) for d in names}
    refresh_touched_dates(store, table, old, new, arrived, run)
    return store.read("gold", table)


def refresh_touched_dates(
    store: TableStore,
    table: str,
    old: Mapping[str, DataFrame],
    new: Mapping[str, DataFrame],
    arrived: Mapping[str, DataFrame],
    run: datetime,
) -> None:
    """Rewrite the sales mart partitions of the sale dates that newly arrived rows touch.

    ``old`` and ``new`` are the silver inputs before and after the arrival. Only touched
    dates are recomputed (orders are restricted to those dates before any join) and
    written with dynamic partition overwrite; a touched date left without sales has its
    partition overwritten with no rows. A missing mart table is created.
    """
    spark = store.spark
    touched = touched_sale_dates(old, new, arrived).cache()
    # NULL is a sale date of its own (orders without a purchase time), so match null-safely.
    # ``touched`` holds at most one row per calendar day, so broadcasting it is bounded.
    dated = new["orders"].withColumn("sale_date", F.to_date("order_purchase_timestamp"))
    days = F.broadcast(touched.withColumnRenamed("sale_date", "_day"))
    orders_touched = dated.join(days, dated["sale_date"].eqNullSafe(days["_day"]), "left_semi").drop(
        "sale_date"
    )
    fresh = marts.mart_sales_performance(
        orders_touched, new["order_items"], new["products"], new["customers"], run
    )
    path = store.current_path("gold", table) or store.path("gold", table)
    # Refreshed rows are aggregates of the touched dates only; keep them for the two uses.
    fresh = fresh.persist()
    fresh.repartition("sale_date").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("sale_date").parquet(path)
    written = fresh.select(F.col("sale_date").alias("_day")).distinct()
    emptied = touched.join(written, touched["sale_date"].eqNullSafe(written["_day"]), "left_anti")
    # Dates left without any sale: a handful of values, each cleared with one statement.
    _clear_partitions(spark, path, fresh.schema, [r[0] for r in emptied.collect()])
    fresh.unpersist()
    touched.unpersist()


def _clear_partitions(spark: SparkSession, path: str, schema, dates) -> None:
    """Overwrite the given ``sale_date`` partitions of a Parquet table with no rows."""
    if not dates:
        return
    view = f"souk_gold_{abs(hash(path)) % 10**9}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {view} ({cols}) USING parquet "
        f"PARTITIONED BY (sale_date) LOCATION '{path}'"
    )
    others = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema.fields if f.name != "sale_date")
    for d in dates:
        value = "NULL" if d is None else f"DATE'{d.isoformat()}'"
        spark.sql(
            f"INSERT OVERWRITE TABLE {view} PARTITION (sale_date = {value}) "
            f"SELECT {others} WHERE false"
        )
    spark.sql(f"DROP TABLE IF EXISTS {view}")
