"""Silver and gold tables against independent DuckDB statements over the feed tables."""

from __future__ import annotations

import pytest

from starlane.plans import retail
from tests.conftest import assert_same_rows

CASES = [
    ("orders_sales", retail.ORDERS_SALES_SQL),
    ("dim_products", retail.DIM_PRODUCTS_SQL),
    ("dim_customers", retail.DIM_CUSTOMERS_SQL),
    ("dim_staffs", retail.DIM_STAFFS_SQL),
    ("dim_stores", retail.DIM_STORES_SQL),
    ("fact_sales", retail.FACT_SALES_SQL),
    ("star_revenue_by_brand_year", retail.STAR_REVENUE_BY_BRAND_YEAR_SQL),
    ("bronze_stocks_upsert", retail.BRONZE_STOCKS_UPSERT_SQL),
    ("stocks_snapshot", retail.STOCKS_SNAPSHOT_SQL),
    ("fact_stocks", retail.FACT_STOCKS_SQL),
    ("stocks_snapshot_month_ends", retail.STOCKS_SNAPSHOT_MONTH_ENDS_SQL),
    ("bronze_first_load", retail.BRONZE_FIRST_LOAD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_table_matches_duckdb_statement(spark, root, duck, name, sql):
    df = getattr(retail, name)(spark, root)
    assert_same_rows(df, duck.execute(sql).fetchall())


def test_fact_stocks_incremental_appends_second_snapshot_once(spark, root, duck):
    got = retail.fact_stocks_incremental(spark, root)
    assert_same_rows(got, duck.execute(retail.FACT_STOCKS_SQL).fetchall())


def test_stock_fact_takes_a_load_per_date_and_none_twice(spark, root, duck):
    store, dims = retail.stock_dimensions(spark, root, "stock-history")
    stocks, dates = retail.read_table(spark, root, "stocks"), retail.month_ends(*retail.ORDER_PERIOD)
    retail.append_missing_snapshots(store, stocks, dates[:2])
    assert retail.append_stock_facts(store, dims) == dates[:2]
    retail.append_missing_snapshots(store, stocks, dates)
    assert retail.append_stock_facts(store, dims) == dates[2:]
    assert retail.append_stock_facts(store, dims) == []
    assert len(store.loads("gold", "fact_stocks")) == 36
    assert_same_rows(store.read("gold", "fact_stocks"), duck.execute(retail.FACT_STOCKS_MONTH_ENDS_SQL).fetchall())
