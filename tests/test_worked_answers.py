"""Reports and loads on small made-up feeds whose expected rows were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlane.operators.merges import watermark_append
from starlane.plans import audits, pipeline, retail, sales
from starlane.plans import warehouse as W
from starlane.sources.feeds import FEED_SCHEMAS
from starlane.sources.tables import TableStore
from starlane.streaming.feeds import upsert_stock_levels
from tests.conftest import assert_same_rows

MARCH, APRIL = dt.date(2023, 3, 1), dt.date(2023, 4, 1)


def at(month: int, day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2023, month, day, hour, tzinfo=dt.timezone.utc)


def on(month: int, day: int) -> dt.date:
    return dt.date(2023, month, day)


def _person(number, first, last, landed):
    return (number, first, last, None, None, "Town", "ST", "01234", landed)


# Made up for the tests: re-sends, exact copies, ties, returns, a guest sale, NULL discounts and lost references.
FEEDS = {
    "brands": [(1, "Trail")],
    "categories": [(1, "Bikes")],
    "stores": [(1, "North", None, None, "1 Road", "Town", "ST", "01234"), (2, "South", None, None, "2 Road", "Town", "ST", "01234")],
    "staffs": [(1, "Ana", "Lee", None, None, 1, 1, None), (2, "Bo", "Ray", None, None, 1, 2, 1)],
    "products": [(10, "Bike", 1, 1, 2023, 500.0, at(3, 1)), (10, "Bike", 1, 1, 2023, 450.0, at(3, 9)),
                 (11, "Tent", 1, 1, 2023, None, at(3, 1)), (12, "Lamp", None, None, None, 20.0, at(3, 1))],
    "customers": [_person(100, "Cy", "Dee", at(3, 1)), _person(100, "Cy", "Fox", at(3, 3)),
                  _person(101, "Ed", None, at(3, 1)), _person(101, "Ed", None, at(3, 1)), _person(None, "No", "Id", at(3, 3))],
    "store_orders": [
        (1, 100, 1, on(3, 1), None, 1, 1, at(3, 1)), (1, 100, 4, on(3, 1), on(3, 5), 1, 1, at(3, 6)),
        (2, None, 4, on(3, 2), on(3, 4), 1, 1, at(3, 2)),
        (3, 100, 4, on(4, 1), on(4, 2), 2, 2, at(4, 10)),
        (4, 101, 1, None, None, 1, 1, at(3, 2)),
        (5, 102, 4, on(3, 3), on(3, 4), 1, 1, at(3, 3)), (5, 102, 4, on(3, 3), on(3, 8), 1, 2, at(3, 3)),
    ],
    "order_items": [
        (1, 1, 10, 2, 100.0, 0.1, at(3, 1)), (1, 1, 10, 2, 100.0, 0.1, at(3, 6)), (1, 2, 11, -1, 50.0, None, at(3, 1)),
        (1, 3, 99, 1, 5.0, None, at(3, 1)), (1, 4, None, 1, 7.0, None, at(3, 1)), (2, 1, 10, 1, 100.0, None, at(3, 2)),
        (3, 1, 12, 4, 25.0, 0.2, at(4, 10)), (3, 2, 12, 0, 25.0, None, at(4, 10)), (4, 1, 10, 1, 100.0, 0.0, at(3, 2)),
        (5, 1, 11, 2, 50.0, None, at(3, 3)), (9, 1, 10, 1, 10.0, None, at(3, 2)),
    ],
    "stocks": [(1, 10, 5, at(3, 1)), (1, 10, 3, at(3, 2)), (1, 10, 3, at(3, 2)), (1, 13, 7, at(3, 2)), (2, 12, 2, at(3, 2))],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("feeds"))
    for name, rows in FEEDS.items():
        spark.createDataFrame(rows, FEED_SCHEMAS[name]).write.parquet(f"{out}/{name}.parquet")
    return out


def test_quarantine_reasons(spark, folder):
    got = audits.order_lines_quarantine(spark, folder).where("reason is not null or order_id = 4")
    assert_same_rows(got.select("order_id", "item_id", "reason"), [
        (1, 3, "unknown_product"), (1, 4, "null_product"), (3, 2, "zero_quantity"), (9, 1, "unknown_order"), (4, 1, None)])


def test_duplicate_report(spark, folder):
    got = audits.feed_duplicate_report(spark, folder).where("table_name in ('stocks', 'customers', 'order_items')")
    assert_same_rows(got, [("stocks", 5, 4, 1), ("customers", 5, 4, 2), ("order_items", 11, 11, 1)])


def test_small_customer_counts_are_exact(spark):
    lines = spark.range(5000 * 99).select(
        (F.col("id") % 5000).alias("store_id"), F.lit(MARCH).alias("order_date"), F.col("id").alias("customer_id"))
    assert sales.approx_distinct_customers(lines).where("customers <> 99").count() == 0


def test_undated_rows_reach_only_an_empty_target(spark):
    rows = spark.createDataFrame([(1, MARCH), (2, None)], "id long, d date")
    assert watermark_append(rows.limit(0), rows, "d", undated_if_empty=True).count() == 2
    assert watermark_append(rows.where("id = 2"), rows, "d", undated_if_empty=True).count() == 1
    assert watermark_append(rows.limit(0), rows, "d").count() == 1


def test_late_sales_compare_the_line_as_sent(spark):
    schema = "order_id long, item_id long, sent_product_id long, order_date date"
    stored = spark.createDataFrame([(1, 1, 99, MARCH), (2, 1, None, MARCH)], schema)
    rows = spark.createDataFrame([(1, 1, 99, MARCH), (1, 1, 98, MARCH), (2, 1, None, MARCH), (3, 1, 5, MARCH), (3, 1, 5, MARCH), (4, 1, 5, None)], schema)
    assert_same_rows(W.late_sales(rows, stored), [(1, 1, 98, MARCH), (3, 1, 5, MARCH), (3, 1, 5, MARCH)])


def test_month_ends_are_appended_once(spark, folder, tmp_path):
    store = TableStore(spark, str(tmp_path))
    stocks = spark.read.parquet(f"{folder}/stocks.parquet")
    days = [on(3, 1), on(3, 31)]
    assert retail.append_missing_snapshots(store, stocks, days[:1]) == days[:1]
    assert retail.append_missing_snapshots(store, stocks, days) == days[1:]
    assert retail.append_missing_snapshots(store, stocks, days) == []
    assert len(store.loads("silver", "stocks_snapshot")) == 2
    assert_same_rows(store.read("silver", "stocks_snapshot"), [
        (1, 10, 5, days[0]), (1, 10, 3, days[1]), (1, 13, 7, days[1]), (2, 12, 2, days[1])])


def test_tables_from_sql_scripts(spark, folder, tmp_path):
    store = TableStore(spark, str(tmp_path))
    located = pipeline.script_spec(spark, "shops", "gold", "SELECT store_id FROM parquet.`{location}/stores.parquet`", location=folder)
    assert [pipeline.load_table(store, located) for _ in range(2)] == ["first", "append"]  # the full script again
    assert store.row_count("gold", "shops") == 4

    shops = spark.read.parquet(f"{folder}/stores.parquet")
    new = "SELECT store_id FROM {shops} WHERE store_id > (SELECT max(store_id) FROM {stored})"
    for skip, outcome in ((True, "skip"), (False, "append")):
        name = f"shops_{outcome}"
        spec = pipeline.script_spec(spark, name, "gold", "SELECT store_id FROM {shops}", new, {"shops": shops}, skip_empty=skip)
        assert [pipeline.load_table(store, spec) for _ in range(2)] == ["first", outcome]
        assert store.row_count("gold", name) == 2
    with pytest.raises(pipeline.SpecError):
        pipeline.load_table(store, pipeline.script_spec(spark, "lost", "gold", "SELECT * FROM parquet.`{location}/x`"))


def test_stock_levels_are_upserted_over_restarts(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), TableStore(spark, str(tmp_path / "tables"))
    # Counts arrive out of order; a row without a product is always kept.
    for counts in ([(1, 10, 5, at(3, 5)), (1, None, 1, at(3, 1))], [(1, 10, 9, at(3, 1))], [(1, 10, 4, at(3, 6))], [(2, 10, 8, at(3, 2))]):
        spark.createDataFrame(counts, FEED_SCHEMAS["stocks"]).coalesce(1).write.mode("append").parquet(landing)
        got = upsert_stock_levels(spark, landing, store, str(tmp_path / "progress"), 1)
    assert_same_rows(got, [(1, 10, 4, at(3, 6)), (1, None, 1, at(3, 1)), (2, 10, 8, at(3, 2))])
