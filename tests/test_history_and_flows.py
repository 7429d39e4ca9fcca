from datetime import datetime

from pyspark.sql import functions as F

from souk.plans import changes, flows
from souk.plans.cleaning import clean_dataset
from souk.sources.raw import raw_table
from souk.sources.tables import TableStore

SELLERS = "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string, _ingestion_timestamp timestamp, _source_file string"


def test_scd2_change_back_opens_a_version(spark):
    d = [datetime(2022, 1, i) for i in range(1, 5)]
    rows = [("s", "1", "a", "SP", d[0], "f1"), ("s", "1", "a", "SP", d[1], "f2"),
            ("s", "2", "b", "RJ", d[2], "f3"), ("s", "1", "a", "SP", d[3], "f4"), (None, "9", "z", "SP", d[0], "f1")]
    h = changes.scd2_sellers(spark.createDataFrame(rows, SELLERS)).orderBy("effective_start_date").collect()
    assert [(r.seller_city, r.is_current) for r in h] == [("a", False), ("b", False), ("a", True)]
    assert h[0].effective_end_date == d[2] and h[2].effective_end_date is None


def test_upsert_by_load_day_equals_rebuild_also_when_replayed(spark, small, scratch):
    store = TableStore(spark, scratch, "dev")
    raw = raw_table(spark, small, "orders")
    full = clean_dataset(raw, "orders")
    cols = [c for c in full.columns if c != "_silver_timestamp"]
    for _ in range(2):
        final = flows.upsert_by_load_period(store, raw, "orders", datetime(2023, 12, 20))
        assert final.select(cols).exceptAll(full.select(cols)).count() == 0
        assert final.count() == full.count()


def test_merges_folded_together_are_worked_out_by_one_job(spark, small, scratch, monkeypatch):
    stored, write = [], flows.KeyedChanges.write_several

    def counted(table, changed, last):
        stored.append(last)
        write(table, changed, last)

    monkeypatch.setattr(flows.KeyedChanges, "write_several", counted)
    raw = raw_table(spark, small, "orders").where("_ingestion_timestamp < '2021-05-20'")
    final = flows.upsert_by_load_period(TableStore(spark, scratch), raw, "orders", datetime(2021, 3, 1))
    days = raw.where("_ingestion_timestamp >= '2021-03-01'").selectExpr("to_date(_ingestion_timestamp)").distinct().count()
    assert days > 10 and stored == [n for n in range(1, days + 1) if n % 10 == 9 or n == days]
    cols = [c for c in final.columns if c != "_silver_timestamp"]
    assert final.select(cols).exceptAll(clean_dataset(raw, "orders").select(cols)).isEmpty()


def test_overwrite_with_schema_merge_keeps_dropped_column(spark, small, scratch):
    store = TableStore(spark, scratch, "dev")
    raw = raw_table(spark, small, "products")
    store.overwrite(clean_dataset(raw, "products"), "silver", "products")
    back = flows.overwrite_with_schema_merge(
        store, clean_dataset(raw.drop("product_photos_qty"), "products"), "silver", "products"
    )
    assert back.columns[2] == "product_photos_qty"
    assert back.where(F.col("product_photos_qty").isNotNull()).count() == 0
    store.overwrite(clean_dataset(raw.drop("product_photos_qty"), "products"), "silver", "products")
    assert "product_photos_qty" not in store.read("silver", "products").columns


def test_incremental_refresh_equals_full_rebuild(spark, small, scratch):
    from souk.plans import duckdb_sql
    from souk.sources.raw import raw_tables
    from tests.conftest import assert_same_as_sql

    store = TableStore(spark, scratch, "dev")
    raw = raw_tables(spark, small, ["orders", "order_items", "products", "customers"])
    mart = flows.refresh_sales_mart(store, raw, datetime(2023, 1, 1))
    cols = ["sale_date", "product_category_name", "customer_state", "total_items_sold", "total_revenue", "total_freight"]
    assert_same_as_sql(mart.select(cols), small, duckdb_sql.MART_SALES_PERFORMANCE_SQL)


def test_forecast_recovers_weekly_pattern(spark):
    from datetime import date, timedelta

    from souk.plans.analytics import forecast_daily_revenue

    start = date(2023, 1, 2)  # a Monday
    rows = []
    for i in range(8 * 7):
        d = start + timedelta(days=i)
        rows.append(("cat", d, 100.0 if d.weekday() < 5 else 20.0))
    daily = spark.createDataFrame(rows, "product_category_name string, sale_date date, revenue double")
    fc = {r.forecast_date: r.forecast_revenue for r in forecast_daily_revenue(daily, horizon_days=14).collect()}
    for d, v in fc.items():
        assert abs(v - (100.0 if d.weekday() < 5 else 20.0)) < 1e-6


def test_forecast_continues_a_trend_and_covers_categories_without_recent_sales(spark):
    from datetime import date, timedelta

    from souk.plans.analytics import forecast_daily_revenue

    start = date(2022, 1, 3)
    rows = [("rising", start + timedelta(days=i), 1000.0 + i) for i in range(52 * 7)] + [("past", start, 70.0)]
    daily = spark.createDataFrame(rows, "product_category_name string, sale_date date, revenue double")
    got = forecast_daily_revenue(daily, horizon_days=14).collect()
    assert {r.product_category_name for r in got} == {"rising", "past"} and len(got) == 28
    for r in got:
        if r.product_category_name == "rising":
            # Weekday shares carry up to three days of the trend.
            assert abs(r.forecast_revenue - (1000 + 52 * 7 - 1 + r.horizon_day)) < 4
        else:
            assert 0 <= r.forecast_revenue < 1


def test_failed_overwrite_keeps_the_old_rows(spark, scratch):
    import pytest

    store = TableStore(spark, scratch, "dev", named=True)
    assert not store.exists("silver", "numbers")
    store.overwrite(spark.range(100), "silver", "numbers")
    failing = spark.range(50).select(F.when(F.col("id") == 49, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        store.overwrite(failing, "silver", "numbers")
    assert store.read("silver", "numbers").count() == 100
    for _ in range(3):  # computed from the table it replaces
        store.overwrite(store.read("silver", "numbers").where("id % 2 = 0").selectExpr("id div 2 AS id"), "silver", "numbers")
    assert store.read("silver", "numbers").count() == 13
    assert spark.table("dev_silver.numbers").count() == 13


def test_product_history_orders_rows_of_one_file_as_the_cleaner_does(spark):
    from souk.plans import changes

    columns = ["product_id", "product_category_name", "product_photos_qty", *changes.PRODUCT_MEASURES]
    schema = ", ".join(f"{c} string" for c in columns) + ", _ingestion_timestamp timestamp, _source_file string"
    early, late = datetime(2022, 1, 1), datetime(2022, 8, 1)
    first = spark.createDataFrame([("p", "toys", "1", "3", "1", "1", "1", early, "a")], schema)
    # As text "2" photos come after "1", and "9" grams after "10".
    later = spark.createDataFrame(
        [("p", "toys", "1", "9", "1", "1", "1", late, "b"), ("p", "toys", "2", "5", "1", "1", "1", late, "b"),
         ("q", "toys", "1", "9", "1", "1", "1", late, "b"), ("q", "toys", "1", "10", "1", "1", "1", late, "b")],
        schema,
    )
    history = changes.extend_history(changes.scd2_products(first), later, "products")
    current = {r.product_id: r.product_weight_g for r in history.where("is_current").collect()}
    cleaned = {r.product_id: r.product_weight_g for r in clean_dataset(first.unionByName(later), "products").collect()}
    assert current == cleaned == {"p": 5.0, "q": 9.0}
