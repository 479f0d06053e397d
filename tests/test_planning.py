"""Market baskets, forecasts and customer versions, on made-up rows and the test tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from starlane.operators.keys import dense_keys_by
from starlane.plans import planning
from starlane.plans.planning import bought_together, forecast_units
from starlane.plans.retail import revenue_by_brand_year
from starlane.plans.sales import read_sales_lines
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("block", [200, 3])
def test_pairs_equal_a_plain_count(spark, block):
    """Product 7 is in half of all orders, and one order holds 60 products."""
    rng = random.Random(3)
    orders = {i: {rng.randrange(25) for _ in range(rng.randrange(1, 6))} | ({7} if i % 2 else set()) for i in range(150)}
    orders[999] = set(range(60))
    rows = [(o, p, 1) for o, held in orders.items() for p in held for _ in range(rng.choice([1, 1, 3]))]
    rows += [(1, None, 5), (2, 50, 0), (3, 51, -1), (None, 7, 1), (None, 8, 1)]
    pairs, single = Counter(), Counter()
    for held in orders.values():
        single.update(held)
        pairs.update(combinations(sorted(held), 2))
    want = [(a, b, n, n / single[a], n / single[b], n * len(orders) / (single[a] * single[b])) for (a, b), n in pairs.items() if n >= 2]
    assert_same_rows(bought_together(spark.createDataFrame(rows, "order_id long, product_id long, quantity long"), block=block), want)


def test_baskets_of_the_feed(spark, root, duck):
    assert_same_rows(planning.products_bought_together(spark, root), duck.execute(planning.PRODUCTS_BOUGHT_TOGETHER_SQL).fetchall())


def test_forecast_beats_last_year_and_ignores_later_sales(spark, root):
    start = dt.date(2023, 10, 1)
    lines = read_sales_lines(spark, root).select("store_id", "order_date", "quantity").persist()
    got = {(r.store_id, r.month): r.units for r in forecast_units(lines, start).collect()}
    early = forecast_units(lines.where(F.col("order_date") < F.lit(start)), start).collect()
    assert got == {(r.store_id, r.month): r.units for r in early}
    actual = Counter()
    for r in lines.groupBy("store_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("quantity").alias("n")).collect():
        actual[r.store_id, r.month] = r.n
    lines.unpersist()
    assert {m for _, m in got} == {dt.date(2023, m, 1) for m in (10, 11, 12)} and min(got.values()) >= 0
    error = sum(abs(units - actual[k]) for k, units in got.items())
    year_ago = sum(abs(actual[s, m.replace(year=m.year - 1)] - actual[s, m]) for s, m in got)
    assert error <= 0.95 * year_ago


def test_forecast_of_a_short_history(spark):
    day = dt.date(2023, 2, 10)
    rows = [(1, day, 30), (2, day, 60), (3, day, -5), (4, dt.date(2021, 1, 1), 8)]
    lines = spark.createDataFrame(rows, "store_id long, order_date date, quantity long")
    got = {(r.store_id, r.month.month): r.units for r in forecast_units(lines, dt.date(2023, 12, 1)).collect()}
    assert set(got) == {(s, m) for s in (1, 2, 3, 4) for m in (12, 1, 2)}
    assert got[3, 12] == got[4, 1] == 0
    assert forecast_units(lines.limit(0), dt.date(2023, 12, 1)).count() == 0


def test_numbering_by_two_columns_in_many_ranges(spark):
    """Key 3 has half of all rows, so it spans several ranges."""
    rows = spark.range(4000).selectExpr("if(id % 2 = 0, 3, id % 50) as a", "id as b").repartition(7)
    got = [(r.a, r.b) for r in dense_keys_by(rows, [F.asc("a"), F.asc("b")], "k").orderBy("k").collect()]
    assert got == sorted(got) and len(set(got)) == 4000
    assert [r.k for r in dense_keys_by(rows, [F.asc("a"), F.asc("b")], "k").select("k").orderBy("k").collect()] == list(range(1, 4001))


@pytest.fixture
def nothing_sent_by_size(spark):
    """Spark's own choice of joins as for large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_orders_of_a_popular_product_stay_spread(spark, nothing_sent_by_size):
    """No join brings all orders, or all pairs, of one product together in a task."""
    items = spark.createDataFrame([(o, p, 1) for o in range(20) for p in (7, o % 3)], "order_id long, product_id long, quantity long")
    plan = bought_together(items)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [order_id" in plan and "SortMergeJoin [product_" not in plan


def test_star_report_leaves_the_fact_in_place(spark, nothing_sent_by_size):
    fact = spark.createDataFrame([(1, 1, 2, 5.0, None), (None, 1, 1, 3.0, 0.5)], "product_sk long, date_sk long, quantity long, list_price double, discount double")
    products, days = spark.createDataFrame([(1, "b")], "product_sk long, brand_name string"), spark.createDataFrame([(1, 2022)], "date_sk long, year int")
    report = revenue_by_brand_year(fact, products, days)
    assert "SortMergeJoin" not in report._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in report.collect()} == {("b", 2022, 1, 2, 10.0), (None, 2022, 1, 1, 1.5)}
