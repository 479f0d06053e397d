"""Operators on small hand-built frames, including NULLs, repeats, ties and cycles.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlane.functions.columns import business_date, date_key, full_name, utc_instant
from starlane.operators.hierarchy import resolve_chains
from starlane.operators.joins import anti_join_null_safe, not_in
from starlane.operators.keys import dense_keys
from starlane.operators.latest import latest_per_key, smallest_tuple_per_key
from starlane.operators.merges import (
    DuplicateSourceKeyError,
    anti_join_append,
    merge_insert_only,
    merge_update,
    merge_upsert,
    watermark_append,
)
from starlane.plans import warehouse as W

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ana", "Silva"), ("Bo", None), (None, "X")], "first_name string, last_name string")
    assert [r[0] for r in df.select(full_name()).collect()] == ["Ana Silva", None, None]


def test_business_date_in_sao_paulo_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(ts(2, 1),), (ts(2, 4),)], "landed_at timestamp")
    got = df.select(business_date("landed_at"), business_date("landed_at", days_back=1)).collect()
    assert [tuple(r) for r in got] == [("20240101", "20231231"), ("20240102", "20240101")]


def test_date_key_and_calendar(spark):
    cal = W.dim_date(spark)
    assert cal.count() == 7670
    first = cal.orderBy("date_sk").first()
    assert (first.date_sk, first.date_id, first.year, first.month, first.day) == (1, 20100101, 2010, 1, 1)
    df = spark.createDataFrame([(dt.date(2031, 1, 1),), (None,)], "d date")
    joined = W._date_lookup(df, "d", cal)
    assert [r.date_sk for r in joined.collect()] == [None, None]
    assert df.select(date_key("d")).first()[0] == 20310101


@pytest.mark.parametrize("rows_per_range", [1_000_000, 3, 1])
def test_dense_keys_match_a_global_numbering(spark, rows_per_range):
    ids = [(i,) for i in (50, 7, 3, 1000, 42, 8, 9, 10, 11, 12, 999, -5)] + [(None,)]
    members = spark.createDataFrame(ids, "id long")
    got = rows(dense_keys(members, "id", "sk", start=5, rows_per_range=rows_per_range).select("sk", "id"), "sk")
    expected = sorted((i for (i,) in ids if i is not None))
    assert got == [(5 + n, v) for n, v in enumerate(expected)] + [(5 + len(expected), None)]


def test_smallest_tuple_per_key_puts_null_last(spark):
    df = spark.createDataFrame(
        [(1, "b", "x"), (1, "a", None), (1, "a", "z"), (2, None, "y"), (2, "c", None), (None, "q", "q")],
        "id long, a string, b string",
    )
    assert rows(smallest_tuple_per_key(df, "id", ["a", "b"]), "id") == [
        (None, "q", "q"), (1, "a", "z"), (2, "c", None)
    ]


def test_new_dimension_members_are_numbered_after_stored_keys(spark):
    stored = spark.createDataFrame([(1, 10, "ten"), (2, 30, "thirty"), (3, None, None)],
                                   "customer_sk long, customer_id long, customer_name string")
    sales = spark.createDataFrame([(20, "twenty"), (10, "TEN"), (None, None), (40, "forty")],
                                  "customer_id long, customer_name string")
    got = rows(W.new_dimension_members(sales, stored, W.DIM_CUSTOMERS), "customer_sk")
    assert got == [(4, 20, "twenty"), (5, 40, "forty")]


def test_latest_per_key_keeps_distinct_ties_and_collapses_copies(spark):
    df = spark.createDataFrame(
        [(1, 5, ts(1)), (1, 6, ts(2)), (1, 7, ts(2)), (1, 7, ts(2)), (2, 1, ts(1)), (None, 3, ts(1)), (None, 4, ts(2))],
        "k long, v long, landed_at timestamp",
    )
    got = latest_per_key(df, ["k"]).select("k", "v", F.unix_seconds("landed_at") - F.unix_seconds(F.lit(ts(1))))
    day = 86400
    assert rows(got, "k", "v") == [(None, 3, 0), (None, 4, day), (1, 6, day), (1, 7, day), (2, 1, 0)]


def test_insert_only_merge_ignores_changes_and_keeps_new_repeats(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    source = spark.createDataFrame([(2, "changed"), (3, "new"), (3, "new"), (None, "nokey")], "id long, v string")
    assert rows(merge_insert_only(target, source, ["id"]), "id") == [(None, "nokey"), (3, "new"), (3, "new")]


def test_upsert_replaces_every_column_including_null(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (None, "n", "n")], "id long, v string, w string")
    source = spark.createDataFrame([(2, None, "z"), (3, "c", "c")], "id long, v string, w string")
    assert rows(merge_upsert(target, source, ["id"]), "id") == [
        (None, "n", "n"), (1, "a", "x"), (2, None, "z"), (3, "c", "c")
    ]
    dup = spark.createDataFrame([(2, "p", "q"), (2, "r", "s")], "id long, v string, w string")
    with pytest.raises(DuplicateSourceKeyError):
        merge_upsert(target, dup, ["id"])


def test_update_sets_chosen_columns_and_inserts_nothing(spark):
    target = spark.createDataFrame([(1, 10.0, "a"), (1, 10.0, "a"), (2, 20.0, "b")], "id long, price double, n string")
    source = spark.createDataFrame([(1, None, "zz"), (9, 90.0, "q")], "id long, price double, n string")
    got = rows(merge_update(target, source, ["id"], {"price": "price"}), "id")
    assert got == [(1, None, "a"), (1, None, "a"), (2, 20.0, "b")]


def test_watermark_append_is_strict_and_drops_nulls(spark):
    schema = "id long, d date"
    target = spark.createDataFrame([(1, dt.date(2024, 1, 5))], schema)
    source = spark.createDataFrame(
        [(2, dt.date(2024, 1, 4)), (3, dt.date(2024, 1, 5)), (4, dt.date(2024, 1, 6)), (5, None)], schema
    )
    assert rows(watermark_append(target, source, "d")) == [(4, dt.date(2024, 1, 6))]
    empty = spark.createDataFrame([], schema)
    assert len(rows(watermark_append(empty, source, "d"))) == 3


def test_anti_join_append_keeps_repeats_and_replays_to_nothing(spark):
    schema = "o long, i long, p long"
    target = spark.createDataFrame([(1, 1, None)], schema)
    source = spark.createDataFrame([(1, 1, None), (1, 2, 5), (1, 2, 5)], schema)
    inc = anti_join_append(target, source, ["o", "i", "p"])
    assert rows(inc) == [(1, 2, 5), (1, 2, 5)]
    assert anti_join_append(target.unionByName(inc), source, ["o", "i", "p"]).count() == 0


def test_anti_join_append_leaves_source_rows_where_they_are(spark):
    """Only keys are shuffled, so a replay of a whole feed doesn't move the feed."""
    schema = "o long, i long, note string"
    source = spark.createDataFrame([(n % 40, n % 3, "x") for n in range(200)] + [(None, 1, "y")], schema)
    inc = anti_join_append(source.where("o < 39"), source, ["o", "i"])
    assert "hashpartitioning" not in inc._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.o or 0 for r in inc.collect()) == [0] + [39] * 5


def test_not_in_follows_three_valued_logic(spark):
    src = spark.createDataFrame([(1,), (2,), (None,)], "id long")
    with_null = spark.createDataFrame([(1,), (None,)], "id long")
    plain = spark.createDataFrame([(1,)], "id long")
    empty = spark.createDataFrame([], "id long")
    assert not_in(src, "id", with_null).count() == 0
    assert rows(not_in(src, "id", plain)) == [(2,)]
    assert not_in(src, "id", empty).count() == 3
    assert rows(anti_join_null_safe(src, with_null, ["id"])) == [(2,)]


def test_reporting_chain_with_dangling_manager_and_cycle(spark):
    staff = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7)],
        "staff_id long, manager_id long",
    )
    got = rows(resolve_chains(staff, "staff_id", "manager_id"), "staff_id")
    assert got == [(1, 1, 0), (2, 1, 1), (3, 1, 2), (4, 1, 3), (5, 5, 0), (6, 5, 1),
                   (7, None, None), (8, None, None), (9, None, None)]


def test_reporting_chain_matches_walking_each_chain(spark, root):
    staffs = spark.read.parquet(f"{root}/staffs.parquet").select("staff_id", "manager_id")
    edges = {r.staff_id: r.manager_id for r in staffs.collect()}

    def walk(s):
        seen, cur, depth = {s}, s, 0
        while edges.get(cur) is not None and edges[cur] in edges:
            cur = edges[cur]
            if cur in seen:
                return (s, None, None)
            seen.add(cur)
            depth += 1
        return (s, cur, depth)

    got = rows(resolve_chains(staffs, "staff_id", "manager_id"), "staff_id")
    assert got == sorted(walk(s) for s in edges)


def test_utc_instant_is_an_exact_instant(spark):
    got = spark.range(1).select(utc_instant("2023-01-01").alias("t")).first().t
    assert got.replace(tzinfo=None) == dt.datetime(2023, 1, 1) or got.astimezone(UTC) == dt.datetime(2023, 1, 1, tzinfo=UTC)
    assert spark.range(1).select(F.unix_seconds(utc_instant("2023-01-01"))).first()[0] == 1672531200


def test_business_date_follows_the_zone_rules_of_the_day(spark):
    # Sao Paulo kept daylight saving (UTC-2) in January 2019 and standard time (UTC-3) in June.
    df = spark.createDataFrame(
        [(dt.datetime(2019, 1, 15, 2, 30, tzinfo=UTC),), (dt.datetime(2019, 6, 15, 2, 30, tzinfo=UTC),)],
        "landed_at timestamp",
    )
    assert [r[0] for r in df.select(business_date("landed_at")).collect()] == ["20190115", "20190614"]
