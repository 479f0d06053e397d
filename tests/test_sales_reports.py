"""Sales and stock reports against independent DuckDB statements."""

from __future__ import annotations

import bisect

import pytest

from starlane.plans import sales
from tests.conftest import assert_same_rows

EXACT = [
    ("sales_by_store_month", sales.SALES_BY_STORE_MONTH_SQL),
    ("sales_by_brand_category_year", sales.SALES_BY_BRAND_CATEGORY_YEAR_SQL),
    ("top_products_by_store", sales.TOP_PRODUCTS_BY_STORE_SQL),
    ("customer_lifetime_value", sales.CUSTOMER_LIFETIME_VALUE_SQL),
    ("staff_sales_rank", sales.STAFF_SALES_RANK_SQL),
    ("store_daily_running_total", sales.STORE_DAILY_RUNNING_TOTAL_SQL),
    ("store_month_over_month", sales.STORE_MONTH_OVER_MONTH_SQL),
    ("customer_monthly_cohorts", sales.CUSTOMER_MONTHLY_COHORTS_SQL),
    ("product_stock_cover", sales.PRODUCT_STOCK_COVER_SQL),
    ("stockouts_of_selling_products", sales.STOCKOUTS_OF_SELLING_PRODUCTS_SQL),
    ("unsold_stock", sales.UNSOLD_STOCK_SQL),
    ("stock_value_by_store", sales.STOCK_VALUE_BY_STORE_SQL),
    ("order_fulfilment_days", sales.ORDER_FULFILMENT_DAYS_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[n for n, _ in EXACT])
def test_report_matches_duckdb_statement(spark, root, duck, name, sql):
    df = getattr(sales, name)(spark, root)
    assert_same_rows(df, duck.execute(sql).fetchall())


def test_distinct_customers_within_error(spark, root, duck):
    got = {(r[0], r[1]): r[2] for r in sales.distinct_customers_by_store_month_approx(spark, root).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck.execute(sales.DISTINCT_CUSTOMERS_BY_STORE_MONTH_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n, (k, got[k], n)
        else:
            assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_order_value_quantiles_rank_error(spark, root, duck):
    per_store: dict[int, list[float]] = {}
    values = duck.execute(
        sales.SALES_LINES_SQL + " SELECT store_id, order_id, sum(amount) FROM lines GROUP BY 1, 2"
    ).fetchall()
    for store, _, v in values:
        per_store.setdefault(store, []).append(v)
    rows = sales.order_amount_quantiles_by_store(spark, root).collect()
    assert {r.store_id for r in rows} == set(per_store)
    for r in rows:
        vals = sorted(per_store[r.store_id])
        assert r.orders == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            # The same order value summed in another order may differ in the
            # last bits; take the reference's copy of it.
            i = min(range(len(vals)), key=lambda j: abs(vals[j] - v))
            assert abs(vals[i] - v) <= 1e-9 * max(1.0, abs(v))
            v = vals[i]
            below = bisect.bisect_left(vals, v) / len(vals)
            at_or_below = bisect.bisect_right(vals, v) / len(vals)
            assert below <= q + 0.01 and at_or_below >= q - 0.01, (r, q, below, at_or_below)
