"""Corrections of stored tables, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starlane.operators import joins
from starlane.plans import warehouse as W
from starlane.plans.corrections import erase_customers, reload_month, store_fact_by_month
from starlane.sources.tables import TableStore

NAMES = "product_name string, brand_name string, category_name string"
SALES = (f"product_id long, {NAMES}, customer_id long, customer_name string, staff_id long, staff_name string, store_id long, "
         "store_name string, order_id long, item_id long, order_date date, quantity long, list_price double, discount double")


def sale(order, item, product, customer, day, quantity=1):
    name = None if customer is None else f"c{customer}"
    return (product, f"p{product}", "b", "k", customer, name, 1, "s", 1, "shop", order, item, day, quantity, 2.0, None)


def gold(spark, path, rows):
    store, sales = TableStore(spark, path), spark.createDataFrame(rows, SALES)
    store.write_first("silver", "orders_sales", sales)
    for dim in W.MEMBER_DIMENSIONS:
        store.write_first("gold", dim.name, W.build_dimension(sales, dim))
    store.write_first("gold", "dim_date", W.dim_date(spark))
    dims = [store.read("gold", n) for n in ("dim_products", "dim_customers", "dim_staffs", "dim_stores", "dim_date")]
    return store, W.fact_sales(sales, *dims)


def fact_rows(store):
    rows = store.read("gold", "fact_sales").select("order_id", "item_id", "order_date", "quantity", "product_sk", "customer_sk").collect()
    return sorted(map(tuple, rows), key=str)


def test_one_month_is_exchanged(spark, tmp_path):
    november, december, january = dt.date(2022, 11, 30), dt.date(2022, 12, 1), dt.date(2023, 1, 1)
    old = [sale(1, 1, 10, 5, november), sale(2, 1, 10, 5, december), sale(2, 1, 10, 5, december), sale(3, 1, 10, None, None), sale(4, 1, 10, None, None)]
    store, fact = gold(spark, str(tmp_path), old)
    store_fact_by_month(store, fact)
    before = fact_rows(store)
    # Order 2 has changed, order 3 has arrived with a product that is new, order 1 has changed in another month.
    now = [sale(1, 1, 10, 5, november, 9), sale(2, 1, 10, 5, december, 7), sale(3, 1, 8, 4, december), sale(4, 1, 10, None, None), sale(5, 1, 10, 5, january)]
    sales = spark.createDataFrame(now, SALES)
    broken = sales.withColumn("quantity", F.when(F.col("order_id") == 3, F.raise_error("stopped").cast("long")).otherwise(F.col("quantity")))
    with pytest.raises(Exception, match="stopped"):
        reload_month(store, broken, dt.date(2022, 12, 15))
    assert fact_rows(store) == before
    for _ in range(2):
        reload_month(store, sales, dt.date(2022, 12, 15))
        assert fact_rows(store) == sorted([
            (1, 1, november, 1, 1, 1), (2, 1, december, 7, 1, 1), (3, 1, december, 1, 2, 3), (4, 1, None, 1, 1, None)], key=str)
    reload_month(store, sales.where("order_date is null"), dt.date(2022, 12, 1))     # nothing is left of the month
    assert [r[0] for r in fact_rows(store)] == [1, 4]


def test_erased_customers_are_in_no_file(spark, tmp_path):
    day = dt.date(2023, 3, 1)
    store, fact = gold(spark, str(tmp_path), [sale(1, 1, 10, 70003, day), sale(2, 1, 10, 5, day), sale(3, 1, 10, None, day), sale(1, 2, 11, 70003, day)])
    store.write_first("gold", "fact_sales", fact)
    people = spark.createDataFrame([(70003, "Ann"), (70003, "Anna"), (5, "Bo")], "customer_id long, first_name string")
    orders = spark.createDataFrame([(1, 70003), (2, 5), (3, None)], "order_id long, customer_id long")
    store.write_first("bronze", "customers", people)
    store.write_first("bronze", "store_orders", orders.where("order_id < 3"))
    store.append("bronze", "store_orders", orders.where("order_id = 3"))
    untouched = glob.glob(f"{tmp_path}/bronze/store_orders/_load=1/*.parquet")
    listed = spark.createDataFrame([(70003,), (70003,), (None,), (999,)], "customer_id long")
    want = {("bronze", "customers", 2, 0), ("bronze", "store_orders", 0, 1), ("silver", "orders_sales", 0, 2), ("gold", "dim_customers", 1, 0), ("gold", "fact_sales", 0, 2)}
    assert set(map(tuple, erase_customers(store, listed).collect())) == want
    for path in glob.glob(f"{tmp_path}/**/*.parquet", recursive=True):
        for column in pq.read_table(path).to_pydict().values():
            assert not {70003, "c70003", "Ann", "Anna"} & set(column), path
    assert glob.glob(f"{tmp_path}/bronze/store_orders/_load=1/*.parquet") == untouched
    assert store.row_count("gold", "fact_sales") == 4
    assert {r[2:] for r in map(tuple, erase_customers(store, listed).collect())} == {(0, 0)}


def broadcasts(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("strategy=broadcast")


def test_a_small_catalogue_never_moves_the_sales(spark, tmp_path, monkeypatch):
    rows = [sale(1, 1, 10, 5, dt.date(2022, 12, 1)), sale(2, 1, 11, None, None)]
    store, fact = gold(spark, str(tmp_path), rows)
    want = sorted(map(tuple, fact.collect()), key=str)
    assert broadcasts(fact) == 5     # four dimensions and the calendar
    monkeypatch.setattr(joins, "SENT_BYTES", 0)
    dims = [store.read("gold", n) for n in ("dim_products", "dim_customers", "dim_staffs", "dim_stores", "dim_date")]
    moved = W.fact_sales(store.read("silver", "orders_sales"), *dims)
    assert broadcasts(moved) == 1
    assert sorted(map(tuple, moved.collect()), key=str) == want


def test_erasing_sends_the_requests_to_the_tables(spark, tmp_path, monkeypatch):
    store, fact = gold(spark, str(tmp_path), [sale(1, 1, 10, 5, dt.date(2022, 12, 1)), sale(2, 1, 11, 6, None)])
    store.write_first("gold", "fact_sales", fact)
    for name in ("store_orders", "customers"):
        store.write_first("bronze", name, spark.createDataFrame([(5,), (6,)], "customer_id long"))
    written, replace = [], TableStore.replace
    monkeypatch.setattr(TableStore, "replace", lambda self, layer, name, df, *more, **kw: written.append(broadcasts(df)) or replace(self, layer, name, df, *more, **kw))
    erase_customers(store, spark.createDataFrame([(5,), (5,), (None,)], "customer_id long"))
    assert written == [1] * 5
    assert [r["customer_id"] for r in store.read("bronze", "customers").collect()] == [6]


def test_late_sales_are_found_by_their_keys_alone(spark):
    day = dt.date(2022, 12, 1)
    rows = spark.createDataFrame([(1, 1, 7, day), (1, 2, None, day), (2, 1, None, day), (2, 1, None, day), (3, 1, 7, None)],
                                 "order_id long, item_id long, sent_product_id long, order_date date")
    late = W.late_sales(rows, rows.where("order_id = 1"))
    assert broadcasts(late) == 1
    assert sorted(map(tuple, late.collect())) == [(2, 1, None, day)] * 2
