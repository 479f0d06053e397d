"""Property tests: operators against brute-force Python on random small inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starlane.operators.keys import dense_keys
from starlane.operators.latest import latest_per_key
from starlane.operators.merges import anti_join_append, merge_upsert

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
UTC = dt.timezone.utc

ids = st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=25, unique=True)


@SETTINGS
@given(ids=ids, per_range=st.sampled_from([1, 2, 5, 1000]), start=st.integers(1, 9))
def test_dense_keys_number_in_order_with_null_last(spark, ids, per_range, start):
    members = spark.createDataFrame([(i,) for i in ids], "id long")
    got = sorted((r.sk, r.id) for r in dense_keys(members, "id", "sk", start, per_range).collect())
    order = sorted(i for i in ids if i is not None) + ([None] if None in ids else [])
    assert got == [(start + n, v) for n, v in enumerate(order)]


rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 2), st.integers(1, 3)),
    min_size=1, max_size=20,
)


@SETTINGS
@given(rows=rows)
def test_latest_per_key_matches_brute_force(spark, rows):
    stamped = [(k, v, dt.datetime(2024, 1, d, tzinfo=UTC)) for k, v, d in rows]
    df = spark.createDataFrame(stamped, "k long, v long, landed_at timestamp")
    got = sorted((r.k is None, r.k, r.v, r.landed_at.day) for r in latest_per_key(df, ["k"]).collect())
    distinct = set(rows)
    want = set()
    for k, v, d in distinct:
        if k is None:
            want.add((k, v, d))
        elif d == max(dd for kk, _, dd in distinct if kk == k):
            want.add((k, v, d))
    assert got == sorted((k is None, k, v, d) for k, v, d in want)


keyed = st.dictionaries(st.integers(0, 6), st.one_of(st.none(), st.integers(0, 9)), max_size=7)


@SETTINGS
@given(target=keyed, source=keyed)
def test_upsert_matches_dictionary_update(spark, target, source):
    t = spark.createDataFrame(list(target.items()), "id long, v long")
    s = spark.createDataFrame(list(source.items()), "id long, v long")
    got = {r.id: r.v for r in merge_upsert(t, s, ["id"]).collect()}
    assert got == {**target, **source}


lines = st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(0, 2))), max_size=12)


@SETTINGS
@given(stored=lines, incoming=lines)
def test_anti_join_append_replay_adds_nothing(spark, stored, incoming):
    t = spark.createDataFrame(stored, "o long, p long")
    s = spark.createDataFrame(incoming, "o long, p long")
    inc = anti_join_append(t, s, ["o", "p"])
    assert sorted(map(tuple, inc.collect()), key=str) == sorted([r for r in incoming if r not in set(stored)], key=str)
    assert anti_join_append(t.unionByName(inc), s, ["o", "p"]).count() == 0
