"""Table storage, CSV feeds, file layout and streaming restarts on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from starlane.operators.layout import cluster, compact, file_stats
from starlane.plans.retail import bronze_stocks_upsert
from starlane.sources.csv_feeds import landing_inventory, read_feed_csv, write_feed_csv, write_feed_file
from starlane.sources.feeds import FEED_SCHEMAS
from starlane.sources.tables import SchemaMismatchError, TableStore
from starlane.streaming import feeds as streams

UTC = dt.timezone.utc


def scratch() -> str:
    return tempfile.mkdtemp(prefix="starlane-io-")


def test_empty_first_load_is_readable_with_its_schema(spark):
    store = TableStore(spark, scratch())
    empty = spark.createDataFrame([], FEED_SCHEMAS["brands"])
    store.write_first("bronze", "brands", empty)
    assert store.exists("bronze", "brands")
    assert store.read("bronze", "brands").schema == empty.schema
    assert store.row_count("bronze", "brands") == 0


def test_append_checks_schema_and_skips_empty_batches(spark):
    store = TableStore(spark, scratch())
    store.write_first("bronze", "t", spark.createDataFrame([(1, "a")], "id long, v string"))
    with pytest.raises(SchemaMismatchError):
        store.append("bronze", "t", spark.createDataFrame([(2, "b", "x")], "id long, v string, w string"))
    assert store.append("bronze", "t", spark.createDataFrame([], "id long, v string")) is False
    assert len(store.loads("bronze", "t")) == 1
    assert store.append("bronze", "t", spark.createDataFrame([(2, "b", "x")], "id long, v string, w string"),
                        schema_mode="merge")
    assert sorted(tuple(r) for r in store.read("bronze", "t").collect()) == [(1, "a", None), (2, "b", "x")]


def test_a_stopped_write_is_invisible(spark):
    store = TableStore(spark, scratch())
    store.write_first("silver", "t", spark.createDataFrame([(1,)], "id long"))
    # What Spark leaves of a load whose writer stopped before its commit.
    spark.createDataFrame([(2,)], "id long").write.parquet(f"{store.path('silver', 't')}/.spark-staging-x/_load=1")
    assert [r.id for r in store.read("silver", "t").collect()] == [1]
    store.append("silver", "t", spark.createDataFrame([(3,)], "id long"))
    assert sorted(r.id for r in store.read("silver", "t").collect()) == [1, 3]


def test_a_slice_is_replaced_by_rows_read_from_it(spark):
    store = TableStore(spark, scratch())
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "part string, id long")
    store.replace("gold", "t", rows, "part", ["a", "b", "c"])
    files = {p: os.listdir(f"{store.path('gold', 't')}/part={p}") for p in "abc"}
    new = store.read_slices("gold", "t").where("part = 'b'").selectExpr("id * 10 as id", "part")
    store.replace("gold", "t", new, "part", ["b", "c"])     # c has no rows any more
    assert sorted(r.id for r in store.read("gold", "t").collect()) == [1, 20]
    assert os.listdir(f"{store.path('gold', 't')}/part=a") == files["a"]


def test_an_upsert_rewrites_only_its_buckets(spark):
    store = TableStore(spark, scratch(), buckets=16)
    largest = lambda rows: rows.groupBy("id", "_bucket").agg(F.max("v").alias("v")).select("id", "v", "_bucket")
    store.upsert("silver", "t", spark.range(500).selectExpr("id", "0L as v"), ["id"], largest)
    before = {d: os.listdir(f"{store.path('silver', 't')}/{d}") for d in os.listdir(store.path("silver", "t")) if "=" in d}
    for _ in range(2):      # a repeated load changes nothing
        store.upsert("silver", "t", spark.createDataFrame([(7, 5), (8, -1), (900, 1)], "id long, v long"), ["id"], largest)
        got = {r.id: r.v for r in store.read("silver", "t").collect()}
        assert got == {**dict.fromkeys(range(500), 0), 7: 5, 900: 1}
    changed = [d for d in before if os.listdir(f"{store.path('silver', 't')}/{d}") != before[d]]
    assert len(before) == 16 and 1 <= len(changed) <= 3


def test_forced_first_load_replaces_the_table(spark):
    store = TableStore(spark, scratch())
    store.write_first("bronze", "t", spark.createDataFrame([(1,), (1,)], "id long"))
    store.write_first("bronze", "t", spark.createDataFrame([(1,), (1,)], "id long"))
    assert store.row_count("bronze", "t") == 2


def test_csv_feed_round_trip_keeps_quotes_nulls_zeros_and_blanks(spark):
    # Made-up store rows: a doubled quote, a comma, padding, accents, a NULL phone, zip codes with zeros.
    rows = [
        (1, 'Wheel 16" - x', None, "a@b.c", " padded street ", "São Paulo", "SP", "01234"),
        (2, "Comma, Inc", "(11) 5555-0000", "X@Y.COM", "Main", "Ørsted", "NY", "00501"),
    ]
    df = spark.createDataFrame(rows, FEED_SCHEMAS["stores"])
    folder = os.path.join(scratch(), "stores")
    write_feed_csv(df.coalesce(1), folder)
    raw = open([os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".csv")][0], "rb").read()
    assert b"\r\n" in raw and b'"Wheel 16"" - x"' in raw and b"NULL" in raw
    back = read_feed_csv(spark, folder, table="stores")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_csv_feed_matches_columns_by_header_name(spark):
    folder = os.path.join(scratch(), "brands")
    os.makedirs(folder)
    with open(os.path.join(folder, "brands.csv"), "wb") as fh:
        fh.write(b"brand_name,extra,brand_id\r\nTrek,x,7\r\nNULL,y,8\r\n")
    back = read_feed_csv(spark, folder, table="brands")
    assert back.columns == ["brand_id", "brand_name", "extra"]
    assert sorted(tuple(r) for r in back.collect()) == [(7, "Trek", "x"), (8, None, "y")]


def test_landing_inventory_lists_only_csv_files_in_the_folder(spark):
    folder = scratch()
    for name in ("brands.csv", "stocks.csv", "brands.CSV", "stocks.csv.gz", "notes.txt"):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("a\n1\n")
    os.makedirs(os.path.join(folder, "old"))
    with open(os.path.join(folder, "old", "customers.csv"), "w") as fh:
        fh.write("a\n1\n")
    got = sorted(tuple(r) for r in landing_inventory(spark, folder).collect())
    assert got == [("brands.csv", "brands", 4), ("stocks.csv", "stocks", 4)]


def test_compact_and_cluster_keep_every_row(spark):
    src = os.path.join(scratch(), "src")
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).alias("a"), (F.col("id") * 7919 % 1000).alias("b"),
        F.when(F.col("id") % 50 == 0, F.lit(None)).otherwise(F.col("id")).alias("c"),
    )
    df.union(df.limit(10)).repartition(40).write.parquet(src)
    original = spark.read.parquet(src)
    out = compact(spark, src, os.path.join(scratch(), "out"), target_rows=2000)
    assert out.exceptAll(original).count() == 0 and original.exceptAll(out).count() == 0
    assert out.select(F.input_file_name()).distinct().count() == 3
    clustered = cluster(original, ["a", "b"], n_files=8)
    assert clustered.exceptAll(original).count() == 0 and original.exceptAll(clustered).count() == 0
    target = os.path.join(scratch(), "z")
    clustered.write.parquet(target)
    # Unclustered files each span nearly the whole range of both columns
    # (normalised spans summing to about 2); clustered files must be far narrower.
    stats = file_stats(spark.read.parquet(target), ["a", "b"]).collect()
    spans: dict[str, list[float]] = {}
    full = {"a": 96.0, "b": 999.0}
    for st in stats:
        if st.row_count and st.min_value is not None:
            spans.setdefault(st.file_path, []).append((int(st.max_value) - int(st.min_value)) / full[st.column_name])
    mean = sum(sum(v) for v in spans.values()) / len(spans)
    assert mean < 1.2, mean


def test_stock_counts_up_to_noon(spark):
    at = lambda hour: dt.datetime(2023, 6, 15, hour, tzinfo=UTC)
    root = scratch()
    counts = [(1, 1, 5, at(3)), (1, 1, 7, at(11)), (1, 1, 9, at(13)), (1, 2, 4, at(12))]
    spark.createDataFrame(counts, FEED_SCHEMAS["stocks"]).write.parquet(f"{root}/stocks.parquet")
    assert [tuple(r)[:3] for r in bronze_stocks_upsert(spark, root, at(12)).collect()] == [(1, 1, 7)]


def test_a_repeated_load_replaces_itself(spark):
    store = TableStore(spark, scratch())
    for value in range(3):
        store.write_load("bronze", "t", spark.createDataFrame([(value,)], "id long"), 0)
    assert [r.id for r in store.read("bronze", "t").collect()] == [2]


def test_landing_folder_and_headers(spark):
    folder = scratch()
    assert landing_inventory(spark, folder).count() == 0
    os.makedirs(f"{folder}/old.csv")
    for name, text in (("a.csv", "order_id,item_id\n1,2\n"), ("old.csv/b.csv", "item_id,order_id\n4,3\n")):
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)
    assert [r.table_name for r in landing_inventory(spark, folder).collect()] == ["a"]
    with open(f"{folder}/c.csv", "w") as f:
        f.write("item_id,order_id\n4,3\n")
    with pytest.raises(Exception, match="header"):
        read_feed_csv(spark, f"{folder}/*.csv", table="order_items").collect()


def _write_batches(spark, folder, batches):
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, FEED_SCHEMAS["order_items"]).coalesce(1).write.parquet(
            os.path.join(folder, f"{i:03d}")
        )


def test_stream_dedup_restart_neither_loses_nor_repeats(spark):
    t = [dt.datetime(2024, 1, d, tzinfo=UTC) for d in (1, 2, 3)]
    b1 = [(1, 1, 5, 2, 1.0, None, t[0]), (1, 1, 5, 1, 1.0, None, t[0]), (1, 2, None, 1, 2.0, 0.1, t[0])]
    b2 = [(1, 1, 5, 9, 9.0, None, t[1]), (1, 2, None, 4, 2.0, 0.1, t[1]), (2, 1, 6, 1, 3.0, None, t[1])]
    # Very late repeats of the first batch, one without a product, after a restart.
    b3 = [(2, 1, 6, 7, 3.0, None, t[2]), (3, 1, 6, 1, 3.0, None, t[2]), (1, 1, 5, 8, 1.0, None, t[2]), (1, 2, None, 8, 1.0, None, t[2])]
    landing, ckpt = os.path.join(scratch(), "landing"), os.path.join(scratch(), "ckpt")
    store = TableStore(spark, scratch())
    _write_batches(spark, landing, [b1, b2])
    streams.dedup_order_lines(spark, landing, store, ckpt, max_files_per_trigger=1)
    _write_batches(spark, os.path.join(landing, "later"), [b3])
    streams.dedup_order_lines(spark, landing, store, ckpt, max_files_per_trigger=1)
    got = sorted(tuple(r)[:6] for r in store.read("bronze", "order_items").collect())
    assert got == [(1, 1, 5, 1, 1.0, None), (1, 2, None, 1, 2.0, 0.1), (2, 1, 6, 1, 3.0, None),
                   (3, 1, 6, 1, 3.0, None)]


def test_stream_high_water_mark_append_skips_late_headers(spark):
    t = [dt.datetime(2024, 1, d, tzinfo=UTC) for d in (1, 2, 3)]
    d = [dt.date(2024, 1, x) for x in range(1, 6)]
    schema = FEED_SCHEMAS["store_orders"]
    landing, ckpt = os.path.join(scratch(), "landing"), os.path.join(scratch(), "ckpt")
    batches = [
        [(1, 5, 1, d[1], None, 1, 1, t[0]), (2, 5, 1, d[0], None, 1, 1, t[0])],
        [(3, 5, 1, d[1], None, 1, 1, t[1]), (4, 5, 1, d[2], None, 1, 1, t[1]), (5, 5, 1, None, None, 1, 1, t[1])],
        [(6, 5, 1, d[4], None, 1, 1, t[2]), (7, 5, 1, d[3], None, 1, 1, t[2])],
    ]
    for i, b in enumerate(batches):
        spark.createDataFrame(b, schema).coalesce(1).write.parquet(os.path.join(landing, f"{i:03d}"))
        os.utime(os.path.join(landing, f"{i:03d}"), (1_600_000_000 + i * 60, 1_600_000_000 + i * 60))
        for f in os.listdir(os.path.join(landing, f"{i:03d}")):
            os.utime(os.path.join(landing, f"{i:03d}", f), (1_600_000_000 + i * 60, 1_600_000_000 + i * 60))
    store = TableStore(spark, scratch())
    got = streams.append_new_order_headers(spark, landing, store, ckpt, max_files_per_trigger=1)
    assert sorted(r.order_id for r in got.collect()) == [1, 2, 4, 6, 7]


def test_overwrite_schema_mode_replaces_the_table(spark):
    store = TableStore(spark, scratch())
    store.write_first("bronze", "t", spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"))
    batch = spark.createDataFrame([(3, "c", "online")], "id long, v string, channel string")
    assert store.append("bronze", "t", batch, schema_mode="overwrite")
    assert [tuple(r) for r in store.read("bronze", "t").collect()] == [(3, "c", "online")]


def test_feed_file_is_written_and_read_by_many_tasks(spark):
    """One file with one header, whichever tasks wrote it; only line breaks inside fields need a single reader."""
    rows = [(i, f'brand "{i}", é') for i in range(500)]
    path = f"{scratch()}/brands.csv"
    write_feed_file(spark.createDataFrame(rows, "brand_id long, brand_name string").repartitionByRange(5, "brand_id"), path)
    lines = open(path, encoding="utf-8", newline="").read().split("\r\n")
    assert lines[:2] == ["brand_id,brand_name", '0,"brand ""0"", é"'] and len(lines) == 502 and lines[-1] == ""
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        back = read_feed_csv(spark, path, table="brands")
        assert sorted(map(tuple, back.collect())) == rows and back.rdd.getNumPartitions() > 1
        broken = spark.createDataFrame([(1, "two\r\nlines"), (2, 'a "\n" b')] + rows[3:], "brand_id long, brand_name string")
        write_feed_file(broken, f"{path}.csv")
        assert sorted(map(tuple, read_feed_csv(spark, f"{path}.csv", table="brands").collect())) == sorted(map(tuple, broken.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    write_feed_file(broken.limit(0), f"{path}.none.csv")
    assert read_feed_csv(spark, f"{path}.none.csv", table="brands").count() == 0
