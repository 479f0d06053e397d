"""Whole-warehouse runs on small made-up feeds: reruns, restarts and daily replays."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from starlane.plans import pipeline as P
from starlane.plans import warehouse as W
from starlane.sources.feeds import FEED_SCHEMAS
from starlane.sources.tables import TableStore

UTC = dt.timezone.utc


def at(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2023, 3, day, hour, tzinfo=UTC)


@pytest.fixture()
def feeds(spark):
    # Made-up feeds over three landing days; every order lands on its order date.
    rows = {
        "brands": [(1, "Trail"), (2, "Peak")],
        "categories": [(1, "Bikes"), (2, "Tents")],
        "stores": [(1, "North", None, "n@x.io", "1 Road", "Town", "ST", "01234")],
        "staffs": [(1, "Ana", "Lee", "a@x.io", None, 1, 1, None), (2, "Bo", None, "b@x.io", None, 1, 1, 1)],
        "products": [(10, "Bike", 1, 1, 2023, 500.0, at(1)), (11, "Tent", 2, 2, 2023, 90.0, at(2)),
                     (12, "Lamp", None, None, None, None, at(3))],
        "customers": [(100, "Cy", "Dee", None, None, "Town", "ST", "01234", at(1)),
                      (101, "Ed", None, "e@x.io", None, "Town", "ST", "01234", at(3))],
        "store_orders": [(1000, 100, 4, dt.date(2023, 3, 1), dt.date(2023, 3, 2), 1, 1, at(1)),
                         (1001, None, 1, dt.date(2023, 3, 2), None, 2, 1, at(2)),
                         (1002, 101, 1, dt.date(2023, 3, 3), None, 1, 1, at(3))],
        "order_items": [(1000, 1, 10, 1, 500.0, 0.1, at(1)), (1001, 1, 11, 2, 90.0, None, at(2)),
                        (1001, 2, 99, -1, 10.0, None, at(2)), (1002, 1, 12, 1, 20.0, 0.0, at(3)),
                        (1002, 1, 12, 1, 20.0, 0.0, at(3))],
        "stocks": [(1, 10, 5, at(1)), (1, 10, 3, at(2)), (1, 11, 0, at(2)), (1, 99, -1, at(3))],
    }
    return {name: spark.createDataFrame(r, FEED_SCHEMAS[name]) for name, r in rows.items()}


def _natural_fact(store: TableStore):
    fact = store.read("gold", "fact_sales")
    dp = store.read("gold", "dim_products").select("product_sk", "product_id")
    dc = store.read("gold", "dim_customers").select("customer_sk", "customer_id")
    x = fact.join(dp, "product_sk", "left").join(dc, "customer_sk", "left")
    got = [tuple(r) for r in x.select("product_id", "customer_id", "order_id", "item_id", "order_date", "quantity").collect()]
    return sorted(got, key=lambda t: tuple((v is None, v) for v in t))


def test_daily_replay_equals_one_full_load(spark, feeds):
    full = TableStore(spark, tempfile.mkdtemp())
    P.run_warehouse(spark, feeds, full, dt.date(2023, 3, 3))
    daily = TableStore(spark, tempfile.mkdtemp())
    days = [dt.date(2023, 3, d) for d in (1, 2, 3)]
    outcomes = P.replay_by_landing_day(spark, feeds, daily, dt.date(2023, 3, 3), days)
    assert outcomes[0]["gold.fact_sales"] == "first"
    assert outcomes[1]["bronze.order_items"] == "append"
    assert _natural_fact(daily) == _natural_fact(full)
    assert daily.row_count("silver", "orders_sales") == full.row_count("silver", "orders_sales") == 5


def test_rerun_writes_nothing_and_restart_finishes(spark, feeds):
    store = TableStore(spark, tempfile.mkdtemp())
    P.run_warehouse(spark, feeds, store, dt.date(2023, 3, 3))
    before = P.warehouse_summary(spark, store).collect()
    outcome = P.run_warehouse(spark, feeds, store, dt.date(2023, 3, 3))
    assert set(outcome.values()) == {"skip"}
    assert P.warehouse_summary(spark, store).collect() == before

    stopped = TableStore(spark, tempfile.mkdtemp())
    specs = P.warehouse_specs(spark, feeds, stopped, dt.date(2023, 3, 3))
    for spec in specs[:11]:
        P.load_table(stopped, spec)
    P.run_warehouse(spark, feeds, stopped, dt.date(2023, 3, 3))
    assert P.warehouse_summary(spark, stopped).collect() == before


def test_increments_read_only_new_loads(spark, feeds):
    """After a run with new orders, dimensions and facts scan that run's sales only and equal a full build."""
    store = TableStore(spark, tempfile.mkdtemp())
    early = {n: df.where(F.col("landed_at") < F.lit(at(3, 0))) if "landed_at" in df.columns else df for n, df in feeds.items()}
    P.run_warehouse(spark, early, store, dt.date(2023, 3, 3))
    assert store.newest("silver", "orders_sales") == 0
    P.run_warehouse(spark, feeds, store, dt.date(2023, 3, 3))
    new = store.unseen(("silver", "orders_sales"), ("silver", "stocks_snapshot"))      # stored by the first run only
    assert sorted(r.order_id for r in new.collect()) == [1002, 1002]
    scan = new._jdf.queryExecution().executedPlan().toString()
    assert "(_load" in scan.split("PartitionFilters:")[1].split("]")[0]     # other loads' files aren't opened
    # Stores had no new member: an empty load notes that the sales were read.
    assert store.newest("gold", "dim_stores") == 1 and store.row_count("gold", "dim_stores") == 1
    full = TableStore(spark, tempfile.mkdtemp())
    P.run_warehouse(spark, feeds, full, dt.date(2023, 3, 3))
    assert _natural_fact(store) == _natural_fact(full)


def test_a_line_that_landed_before_its_order_is_sold_once(spark, feeds):
    store = TableStore(spark, tempfile.mkdtemp())
    late = dict(feeds, store_orders=feeds["store_orders"].where("order_id < 1002"))
    P.run_warehouse(spark, late, store, dt.date(2023, 3, 3))
    for _ in range(2):
        P.run_warehouse(spark, feeds, store, dt.date(2023, 3, 3))
        dated = store.read("silver", "orders_sales").where("order_date is not null")
        assert sorted(r.order_id for r in dated.collect()) == [1000, 1001, 1001, 1002, 1002]


def test_invalid_spec_is_refused_before_any_write(spark, feeds):
    store = TableStore(spark, tempfile.mkdtemp())
    with pytest.raises(P.SpecError):
        P.load_table(store, P.TableSpec("brands", "bronze", "sideways", first=lambda: feeds["brands"]))
    assert not store.exists("bronze", "brands")
    assert P.default_key("categories") == "category_id" and P.default_key("brands") == "brand_id"


def test_fact_keys_follow_stored_dimensions(spark, feeds):
    store = TableStore(spark, tempfile.mkdtemp())
    P.run_warehouse(spark, feeds, store, dt.date(2023, 3, 3))
    fact = store.read("gold", "fact_sales")
    assert fact.count() == 5
    assert fact.where(F.col("product_sk").isNull()).count() == 1
    dim = store.read("gold", "dim_products").orderBy("product_sk").collect()
    assert [r.product_id for r in dim] == [10, 11, 12, None]
    assert store.read("gold", "dim_date").count() == (W.CALENDAR_END - W.CALENDAR_START).days + 1


def test_sql_script_step_binds_dataframes(spark, feeds):
    out = P.run_sql_script(spark, "SELECT count(*) AS n FROM {items} WHERE quantity > 0", items=feeds["order_items"])
    assert out.first().n == 4
