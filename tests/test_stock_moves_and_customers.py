"""Stock differences, transfers, duplicate customers and sales by customer version."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from starlane.plans import customers, sales, stock_moves
from tests.conftest import assert_same_rows

UTC = dt.timezone.utc


@pytest.mark.parametrize("module,name", [
    (stock_moves, "stock_count_differences"), (customers, "customer_duplicates"), (customers, "fact_sales_customer_versions")])
def test_job_matches_duckdb_statement(spark, root, duck, module, name):
    assert_same_rows(getattr(module, name)(spark, root), duck.execute(getattr(module, f"{name.upper()}_SQL")).fetchall())


def test_differences_worked_out_by_hand(spark):
    at = lambda day, hour=9: dt.datetime(2023, 5, day, hour, tzinfo=UTC)
    stocks = spark.createDataFrame(
        [(1, 1, 10, at(1)), (1, 1, 12, at(1)), (1, 1, None, at(2)), (1, 1, 4, at(3)), (1, 1, 9, at(3, 20)), (1, 1, 9, at(6)), (2, 1, 5, at(6)), (None, 1, 5, at(7))],
        "store_id long, product_id long, quantity long, landed_at timestamp")
    day = lambda d: dt.date(2023, 5, d)
    lines = spark.createDataFrame(
        [(1, 1, day(1), 2), (1, 1, day(2), 3), (1, 1, day(3), 4), (1, 1, day(5), -1), (1, 1, day(6), 50), (1, 1, dt.date(2023, 4, 30), 70), (2, 1, day(5), 1)],
        "store_id long, product_id long, order_date date, quantity long")
    assert_same_rows(stock_moves.count_differences(stocks, lines), [
        (1, 1, at(3), 10, 4, 5, -1), (1, 1, at(3, 20), 4, 9, 0, 5), (1, 1, at(6), 9, 9, 3, 3)])
    assert stock_moves.count_differences(stocks.limit(0), lines).count() == 0


def check_plan(plan, balances):
    """Nobody gives or gets more than it has or lacks, and as much moves as can."""
    sent, got, moved = defaultdict(int), defaultdict(int), defaultdict(int)
    assert len({r[:3] for r in plan}) == len(plan)
    for product, giver, taker, units in plan:
        assert units > 0
        sent[product, giver] += units
        got[product, taker] += units
        moved[product] += units
    assert all(n <= balances[k] for k, n in sent.items()) and all(n <= -balances[k] for k, n in got.items())
    for product in {p for p, _ in balances}:
        own = [n for (p, _), n in balances.items() if p == product]
        assert moved[product] == min(sum(n for n in own if n > 0), -sum(n for n in own if n < 0))


def test_transfers_of_made_up_balances(spark):
    rng = random.Random(2)
    balances = {(p, s): rng.randrange(-6, 7) for p in range(60) for s in range(rng.randrange(1, 12))}
    balances |= {(100, s): 5 if s % 2 else -5 for s in range(40)}       # pieces that end at the same places
    rows = spark.createDataFrame([(s, p, n) for (p, s), n in balances.items()], "store_id long, product_id long, balance long")
    check_plan([tuple(r) for r in stock_moves.plan_transfers(rows).collect()], balances)


def test_transfers_of_the_feeds(spark, root, duck):
    pairs = duck.execute("SELECT product_id, store_id, greatest(min(quantity), 0) - greatest(max(units_90d), 0) FROM ("
                         + sales.PRODUCT_STOCK_COVER_SQL + ") GROUP BY 1, 2 HAVING count(*) = count(quantity)").fetchall()
    plan = stock_moves.stock_transfer_plan(spark, root)
    assert plan.columns == ["product_id", "from_store_id", "to_store_id", "units"]
    rows = [tuple(r) for r in plan.collect()]
    assert rows
    check_plan(rows, {(p, s): n for p, s, n in pairs})


def test_duplicates_through_others(spark):
    """Made-up contacts: 5 and 3 share a number, 3 and 9 an e-mail, and 2,000 customers one number."""
    rows = [(5, " Ann@Mail.test\t", "+55 (11) 1"), (3, "b@mail.test", "55-111"), (9, "B@MAIL.TEST ", None), (4, "ánn@mail.test", "--"),
            (6, " ", "n/a"), (7, None, ""), (8, "55111", None), (None, "b@mail.test", "55111"), (7, None, None)]
    rows += [(i, f"{i}@mail.test", "0800") for i in range(1000, 3000)]
    found = customers.duplicate_groups(spark.createDataFrame(rows, "customer_id long, email string, phone string"))
    assert_same_rows(found, [(3, 3), (5, 3), (9, 3)] + [(i, 1000) for i in range(1000, 3000)])


def test_versions_on_days(spark):
    at = lambda day, hour=0: dt.datetime(2023, 5, day, hour, tzinfo=UTC)
    versions = spark.createDataFrame([(1, 1, at(3)), (2, 1, at(3, 23)), (3, 1, at(5)), (4, None, at(1))], "customer_sk long, customer_id long, valid_from timestamp")
    days = spark.createDataFrame([(c, dt.date(2023, 5, d)) for c, d in [(1, 1), (1, 3), (1, 4), (1, 4), (1, 5), (1, 9), (2, 5), (None, 5)]], "customer_id long, order_date date")
    got = {(r.customer_id, r.order_date.day): r.customer_sk for r in customers.versions_on_days(versions, days).collect()}
    assert got == {(1, 1): 1, (1, 3): 2, (1, 4): 2, (1, 5): 3, (1, 9): 3, (2, 5): None}
