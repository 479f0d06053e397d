"""Streaming loads of the landing feeds.

Feeds arrive as Parquet files in a landing folder; each job reads the folder
as a stream with the feed's declared schema and writes through
``foreachBatch`` into a :class:`~starlane.sources.tables.TableStore` table,
one load per micro-batch id or an upsert. A batch that is replayed after a
failure replaces its own load or changes nothing, and the stream's checkpoint
records which files were consumed, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlane.functions.columns import net_amount, utc_date
from starlane.operators.joins import anti_join_null_safe
from starlane.operators.latest import latest_one_per_key
from starlane.sources.feeds import FEED_KEYS, FEED_SCHEMAS
from starlane.sources.tables import TableStore

LINE_KEY = FEED_KEYS["order_items"]
STOCK_KEY = FEED_KEYS["stocks"]


def read_feed_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int = 32) -> DataFrame:
    """A feed landing folder as a stream, oldest files first, with the declared schema."""
    return (
        spark.readStream.schema(FEED_SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _run(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _earlier(store: TableStore, layer: str, name: str, batch_id: int) -> DataFrame | None:
    """Rows of the loads written by micro-batches before ``batch_id``."""
    return store.read(layer, name, upto=batch_id - 1) if store.exists(layer, name) else None


# ------------------------------------------------------- order-line dedup

def _arrival_order() -> Column:
    """Sort key of a line among its copies: earliest landing, then smallest measures, NULL last."""
    parts = [F.col("landed_at")]
    for c in ("quantity", "list_price", "discount"):
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def _near(lines: DataFrame, column: str, ranges: int = 50) -> Column:
    """A filter for the values of ``column`` in ``lines``, as some ranges that Parquet can skip files by."""
    low, high = lines.agg(F.min(column), F.max(column)).first()
    found = F.col(column).isNull()
    if low is not None:
        width = (high - low) // ranges + 1
        parts = lines.where(F.col(column).isNotNull()).groupBy(F.expr(f"({column} - {low}) div {width}")).agg(F.min(column).alias("a"), F.max(column).alias("b"))
        for r in parts.collect():       # at most one per range
            found = found | F.col(column).between(r["a"], r["b"])
    return found


def dedup_order_lines(
    spark: SparkSession, landing: str, store: TableStore, checkpoint: str, max_files_per_trigger: int = 32
) -> DataFrame:
    """Stream order lines into bronze keeping only the first arrival of each line key.

    A micro-batch keeps the first of its own copies (keys compare null-safely) and drops the
    lines whose key is stored. The stream holds no state, however long it runs: the stored table is what
    it remembers, so a repeat is dropped however late it comes, also after a restart. Order
    ids grow with time and files are sorted by them, so the lookup reads little more than the
    part of the table near the batch's orders. Lines arrive in landing order, so the first
    batch with a key holds its earliest line.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = latest_one_per_key(batch, list(LINE_KEY), [_arrival_order()]).persist()
        try:
            stored = _earlier(store, "bronze", "order_items", batch_id)
            fresh = first
            if stored is not None:
                fresh = anti_join_null_safe(first, stored.where(_near(first, "order_id")), list(LINE_KEY))
            store.write_load("bronze", "order_items", fresh.sortWithinPartitions("order_id"), batch_id)
        finally:
            first.unpersist()

    _run(read_feed_stream(spark, landing, "order_items", max_files_per_trigger), handle, checkpoint)
    return store.read("bronze", "order_items")


# ----------------------------------------------------- current stock levels

def _latest_counts(df: DataFrame) -> DataFrame:
    """Latest count per store and product; ties at one instant: smallest quantity, NULL last."""
    df = df.dropDuplicates()
    keyed = df.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    best = latest_one_per_key(
        keyed, list(STOCK_KEY), [F.col("landed_at").desc(), F.asc_nulls_last("quantity")]
    )
    # Rows with a NULL key part match nothing: all different ones are kept.
    return best.unionByName(df.where(F.col("store_id").isNull() | F.col("product_id").isNull()))


def upsert_stock_levels(
    spark: SparkSession, landing: str, store: TableStore, checkpoint: str, max_files_per_trigger: int = 32
) -> DataFrame:
    """Stream stock counts into a current-stock table, later counts replacing earlier ones.

    The table is kept in hash buckets of its key, and a micro-batch rewrites only the buckets
    that its counts fall into: what is written follows the batch, not the table. Counts may arrive
    in any order, and a batch that is replayed changes nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.upsert("bronze", "stock_levels", batch, STOCK_KEY, _latest_counts)

    _run(read_feed_stream(spark, landing, "stocks", max_files_per_trigger), handle, checkpoint)
    return store.read("bronze", "stock_levels")


# --------------------------------------------------- landed lines per day

def landed_lines_by_day(
    spark: SparkSession, landing: str, store: TableStore, checkpoint: str, max_files_per_trigger: int = 32
) -> DataFrame:
    """Stream per-UTC-day line counts, units and amount, updated as lines land.

    A stateful aggregation over one-day tumbling event-time windows; no
    watermark, so no late line is ever dropped. The state holds one row per
    landing day. Each batch writes the days it updated; the table keeps the
    last value written per day.
    """
    lines = read_feed_stream(spark, landing, "order_items", max_files_per_trigger)
    per_day = lines.groupBy(F.window("landed_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum(net_amount()).alias("amount")
    )
    out = per_day.select(utc_date(F.col("w.start")).alias("landing_day"), "lines", "units", "amount")

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_load("silver", "landed_lines_by_day", batch.withColumn("_batch", F.lit(batch_id)), batch_id)

    query = (
        out.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    stored = store.read("silver", "landed_lines_by_day")
    last = Window.partitionBy("landing_day").orderBy(F.col("_batch").desc())
    return stored.withColumn("_r", F.row_number().over(last)).where("_r = 1").drop("_r", "_batch")


# ------------------------------------------- high-water-mark order headers

def append_new_order_headers(
    spark: SparkSession, landing: str, store: TableStore, checkpoint: str, max_files_per_trigger: int = 32
) -> DataFrame:
    """Stream order headers, appending those dated after the latest order date already appended.

    The running mark lives in a side table with one row per micro-batch, so
    a batch reads a few rows instead of the headers it has stored.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        marks = _earlier(store, "bronze", "store_orders_marks", batch_id)
        mark = marks.agg(F.max("mark")).first()[0] if marks is not None else None
        rows = batch.where(F.col("order_date").isNotNull())
        if mark is not None:
            rows = rows.where(F.col("order_date") > F.lit(mark))
        rows = rows.persist()
        try:
            store.write_load("bronze", "store_orders", rows, batch_id)
            new_mark = rows.agg(F.max("order_date").alias("mark"))
            if mark is not None:
                new_mark = new_mark.select(F.greatest("mark", F.lit(mark)).alias("mark"))
            store.write_load("bronze", "store_orders_marks", new_mark, batch_id)
        finally:
            rows.unpersist()

    _run(read_feed_stream(spark, landing, "store_orders", max_files_per_trigger), handle, checkpoint)
    return store.read("bronze", "store_orders")
