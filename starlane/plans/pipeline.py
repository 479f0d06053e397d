"""Spec-driven loads and the whole warehouse run.

Each stored table has a :class:`TableSpec` naming its layer and load
strategy. A table with no committed first load gets one; an existing table
takes its incremental load. All specs are validated before anything is
written. Tables are written layer by layer, dimensions before the facts that
look them up, and every later step reads what earlier steps stored, so
facts use the stored keys and a restarted run picks up where it stopped. All
loads of a run share one number; a later run reads only the upstream loads with
greater numbers than the table's own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.operators.joins import missing_keys
from starlane.operators.latest import latest_per_key
from starlane.operators.merges import (
    anti_join_append,
    high_water_mark,
    merge_insert_only,
    watermark_append,
    watermark_filter,
)
from starlane.plans import warehouse as W
from starlane.plans.sales import stock_at
from starlane.session import reliable_checkpoint
from starlane.sources.feeds import FEED_KEYS, FEED_NAMES, FEED_SCHEMAS
from starlane.sources.tables import TableStore

LAYERS = ("bronze", "silver", "gold")
STRATEGIES = ("merge", "upsert", "watermark", "anti_join", "script", "snapshot", "static")


class SpecError(ValueError):
    """A table spec that cannot be run."""


def default_key(table: str) -> str:
    """Key column named after the table: ``brands`` -> ``brand_id``, ``categories`` -> ``category_id``."""
    if table.endswith("ies"):
        return table[:-3] + "y_id"
    return table[:-1] + "_id"


@dataclass(frozen=True)
class TableSpec:
    """How one table is loaded.

    ``strategy``: ``merge`` (insert unseen keys), ``upsert`` (latest row per
    key replaces the stored one), ``watermark`` (rows strictly after the
    stored maximum of ``watermark``), ``anti_join`` (rows with an unseen
    composite key), ``script`` (a function computing the increment from the
    stored table), ``snapshot`` (one stamped copy per run date) or ``static``
    (built once, never incremented). ``sources`` names the stored tables that an
    increment reads: without new loads there, nothing is computed.
    """

    name: str
    layer: str
    strategy: str
    keys: tuple[str, ...] = ()
    watermark: str | None = None
    skip_empty: bool = True
    sources: tuple[tuple[str, str], ...] = ()
    first: Callable[[], DataFrame] | None = field(default=None, compare=False)
    increment: Callable[[DataFrame], DataFrame | None] | None = field(default=None, compare=False)


def validate_spec(spec: TableSpec) -> None:
    if spec.layer not in LAYERS:
        raise SpecError(f"{spec.name}: unknown layer {spec.layer!r}")
    if spec.strategy not in STRATEGIES:
        raise SpecError(f"{spec.name}: unknown strategy {spec.strategy!r}")
    if spec.strategy in ("merge", "upsert", "anti_join") and not spec.keys:
        raise SpecError(f"{spec.name}: strategy {spec.strategy} needs keys")
    if spec.strategy == "watermark" and not spec.watermark:
        raise SpecError(f"{spec.name}: strategy watermark needs a watermark column")
    if spec.first is None:
        raise SpecError(f"{spec.name}: no first-load source")
    if spec.strategy in ("script", "snapshot") and spec.increment is None:
        raise SpecError(f"{spec.name}: strategy {spec.strategy} needs an increment")


def run_sql_script(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run a stored Spark SQL script whose ``{name}`` placeholders name DataFrames."""
    return spark.sql(text, **tables)


def script_spec(
    spark: SparkSession,
    name: str,
    layer: str,
    full: str,
    incremental: str | None = None,
    tables: Mapping[str, DataFrame] | None = None,
    location: str | None = None,
    skip_empty: bool = True,
) -> TableSpec:
    """A table loaded by SQL scripts kept as text.

    The first load runs ``full``; later ones append what ``incremental`` (or
    else ``full``) returns. ``{name}`` in a script stands for one of
    ``tables``, ``{stored}`` for the table as it is stored so far, and
    ``{location}`` for the source folder, to be used in back quotes.
    """
    def run(text: str, **more: DataFrame) -> DataFrame:
        if "{location}" in text:
            if location is None:
                raise SpecError(f"{name}: the script asks for a source location")
            text = text.replace("{location}", location.replace("`", "``").replace("{", "{{").replace("}", "}}"))
        return run_sql_script(spark, text, **(tables or {}), **more)

    return TableSpec(
        name, layer, "script", skip_empty=skip_empty,
        first=lambda: run(full),
        increment=lambda stored: run(incremental or full, stored=stored),
    )


def load_table(store: TableStore, spec: TableSpec, force_first: bool = False, run: int | None = None) -> str:
    """Run the first or incremental load a spec calls for; returns what happened.

    ``'first'`` (table created), ``'append'``, ``'replace'`` (changed rows took
    the place of stored ones) or ``'skip'`` (nothing new). ``run`` numbers the
    load; by default it is greater than all numbers in the store. A table with
    ``sources`` that finds nothing new in their latest loads stores an
    empty load, so that the next run doesn't read them again.
    """
    validate_spec(spec)
    table = (spec.layer, spec.name)
    run = store.next_load() if run is None else run
    if spec.strategy == "upsert":
        return _load_current(store, spec)
    if force_first or not store.exists(*table):
        store.write_first(*table, spec.first(), load_id=run)
        return "first"
    if spec.strategy == "static":
        return "skip"
    if spec.sources and all(store.newest(*s) <= store.newest(*table) for s in spec.sources):
        return "skip"
    stored = store.read(*table)
    source = spec.first() if spec.strategy in ("merge", "watermark", "anti_join") else None
    if spec.strategy == "merge":
        inc = merge_insert_only(stored, source, spec.keys)
    elif spec.strategy == "watermark":
        inc = watermark_append(stored, source, spec.watermark)
    elif spec.strategy == "anti_join":
        inc = anti_join_append(stored, source, spec.keys)
    else:
        inc = spec.increment(stored)
        if inc is None:
            return "skip"
    written = store.append(*table, inc, skip_empty=spec.skip_empty, load_id=run)
    if not written and spec.sources:
        store.append(*table, stored.limit(0), skip_empty=False, load_id=run)
    return "append" if written else "skip"


def _load_current(store: TableStore, spec: TableSpec) -> str:
    """Upsert the rows of the source that differ from the stored state."""
    exists, changes = store.exists(spec.layer, spec.name), latest_per_key(spec.first(), spec.keys)
    if exists:
        stored = store.read(spec.layer, spec.name)
        changes = reliable_checkpoint(missing_keys(changes, stored, changes.columns))
        if changes.isEmpty():
            return "skip"
        # A count older than the stored one changes nothing.
        both = latest_per_key(stored.withColumn("_new", F.lit(False)).unionByName(changes.withColumn("_new", F.lit(True))), spec.keys)
        changes = both.where("_new").drop("_new")
        if changes.isEmpty():
            return "skip"
    store.upsert(spec.layer, spec.name, changes, spec.keys, lambda rows: latest_per_key(rows, spec.keys))
    return "replace" if exists else "first"


# ------------------------------------------------------------ the warehouse

SALES_SOURCES = ("order_items", "store_orders", "products", "brands", "categories", "customers", "staffs", "stores")
BRONZE_MERGE_FEEDS = ("brands", "categories", "customers", "products", "staffs", "stores")

SUMMARY_ORDER = (
    *(("bronze", n) for n in FEED_NAMES),
    ("silver", "orders_sales"),
    ("silver", "stocks_snapshot"),
    ("gold", "dim_products"),
    ("gold", "dim_customers"),
    ("gold", "dim_staffs"),
    ("gold", "dim_stores"),
    ("gold", "dim_date"),
    ("gold", "fact_sales"),
    ("gold", "fact_stocks"),
)


def bronze_specs(feeds: Mapping[str, DataFrame]) -> list[TableSpec]:
    """Bronze specs: feeds stored unchanged, then merged, upserted or appended."""
    specs = []
    for name in FEED_NAMES:
        feed = feeds[name]
        if name in BRONZE_MERGE_FEEDS:
            specs.append(TableSpec(name, "bronze", "merge", keys=(default_key(name),), first=lambda f=feed: f))
        elif name == "stocks":
            specs.append(TableSpec(name, "bronze", "upsert", keys=FEED_KEYS["stocks"], first=lambda f=feed: f))
        elif name == "store_orders":
            specs.append(TableSpec(name, "bronze", "watermark", watermark="order_date", first=lambda f=feed: f))
        else:
            specs.append(TableSpec(name, "bronze", "anti_join", keys=FEED_KEYS[name], first=lambda f=feed: f))
    return specs


def check_declared_schema(store: TableStore, name: str) -> None:
    """Fail when a stored bronze table's columns or types differ from its feed's declaration."""
    stored = [(f.name, f.dataType) for f in store.schema("bronze", name).fields]
    declared = [(f.name, f.dataType) for f in FEED_SCHEMAS[name].fields]
    if stored != declared:
        raise SpecError(f"bronze.{name} stored as {stored}, declared {declared}")


def warehouse_specs(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    store: TableStore,
    as_of: dt.date,
    calendar_range: tuple[dt.date, dt.date] = (W.CALENDAR_START, W.CALENDAR_END),
) -> list[TableSpec]:
    """Every table's spec, in load order. Sources read the stored upstream tables lazily."""

    def bronze(n: str) -> DataFrame:
        return store.read("bronze", n)

    def silver_sales() -> DataFrame:
        return W.orders_sales(*(bronze(n) for n in SALES_SOURCES))

    def sales_increment(stored: DataFrame) -> DataFrame:
        """Sales dated after the latest stored one: new lines, and lines whose order has only now arrived."""
        seen, mark = store.newest("silver", "orders_sales"), high_water_mark(stored, "order_date")
        lookups = [bronze(n) for n in SALES_SOURCES[2:]]
        lines = store.read("bronze", "order_items", after=seen)
        rows = W.orders_sales(lines, watermark_filter(bronze("store_orders"), "order_date", mark), *lookups)
        headers = watermark_filter(store.read("bronze", "store_orders", after=seen), "order_date", mark)
        low, high = headers.agg(F.min("order_id"), F.max("order_id")).first()
        if low is not None:
            # Earlier lines are read only where their order ids can match.
            earlier = store.read("bronze", "order_items", upto=seen).where(F.col("order_id").between(low, high))
            rows = rows.unionByName(W.orders_sales(earlier, headers, *lookups))
        return rows.where(F.col("order_date").isNotNull())

    def snapshot() -> DataFrame:
        return W.stocks_snapshot(stock_at(feeds["stocks"], as_of).select("store_id", "product_id", "quantity"), as_of)

    def snapshot_increment(stored: DataFrame) -> DataFrame | None:
        if stored.where(F.col("dt_stock") == F.lit(as_of)).limit(1).count() > 0:
            return None
        return snapshot()

    silver = ("silver", "orders_sales")

    def dim_spec(dim: W.Dimension) -> TableSpec:
        return TableSpec(
            dim.name, "gold", "script", sources=(silver,),
            first=lambda: W.build_dimension(store.read(*silver), dim),
            # An id that isn't stored yet occurs in new sales only.
            increment=lambda stored: W.new_dimension_members(store.unseen(silver, ("gold", dim.name)), stored, dim),
        )

    def dims() -> dict[str, DataFrame]:
        return {d.name: store.read("gold", d.name) for d in W.MEMBER_DIMENSIONS}

    def fact_sales_rows(sales: DataFrame) -> DataFrame:
        d = dims()
        return W.fact_sales(sales, d["dim_products"], d["dim_customers"], d["dim_staffs"], d["dim_stores"],
                            store.read("gold", "dim_date"))

    def fact_sales_increment(stored: DataFrame) -> DataFrame:
        sales = store.unseen(silver, ("gold", "fact_sales"))
        return fact_sales_rows(watermark_append(stored, sales, "order_date", undated_if_empty=True))

    def fact_stocks_rows(snap: DataFrame) -> DataFrame:
        d = dims()
        return W.fact_stocks(snap, d["dim_products"], d["dim_stores"], store.read("gold", "dim_date"))

    def fact_stocks_increment(stored: DataFrame) -> DataFrame:
        mark = W.fact_stock_mark(stored, store.read("gold", "dim_date"))
        return fact_stocks_rows(watermark_filter(store.unseen(("silver", "stocks_snapshot"), ("gold", "fact_stocks")), "dt_stock", mark))

    start, end = calendar_range
    return [
        *bronze_specs(feeds),
        TableSpec("orders_sales", "silver", "script", sources=(("bronze", "order_items"), ("bronze", "store_orders")),
                  first=silver_sales, increment=sales_increment),
        TableSpec("stocks_snapshot", "silver", "snapshot", first=snapshot, increment=snapshot_increment),
        *(dim_spec(d) for d in W.MEMBER_DIMENSIONS),
        TableSpec("dim_date", "gold", "static", first=lambda: W.dim_date(spark, start, end)),
        TableSpec("fact_sales", "gold", "script", sources=(silver,),
                  first=lambda: fact_sales_rows(store.read("silver", "orders_sales")),
                  increment=fact_sales_increment),
        TableSpec("fact_stocks", "gold", "script", sources=(("silver", "stocks_snapshot"),),
                  first=lambda: fact_stocks_rows(store.read("silver", "stocks_snapshot")),
                  increment=fact_stocks_increment),
    ]


def warehouse_summary(spark: SparkSession, store: TableStore) -> DataFrame:
    """One row per stored table: layer, table_name, row_count (all counted in one job)."""
    counts = store.row_counts(list(SUMMARY_ORDER))
    rows = [(layer, name, n) for (layer, name), n in zip(SUMMARY_ORDER, counts)]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def run_warehouse(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    store: TableStore,
    as_of: dt.date,
    calendar_range: tuple[dt.date, dt.date] = (W.CALENDAR_START, W.CALENDAR_END),
) -> dict[str, str]:
    """Load every table once: first loads where missing, increments elsewhere.

    Returns what happened per table. Validates every spec before writing.
    """
    specs = warehouse_specs(spark, feeds, store, as_of, calendar_range)
    for spec in specs:
        validate_spec(spec)
    outcome, run = {}, store.next_load()
    for spec in specs:
        outcome[f"{spec.layer}.{spec.name}"] = load_table(store, spec, run=run)
        if spec.layer == "bronze" and outcome[f"{spec.layer}.{spec.name}"] == "first":
            check_declared_schema(store, spec.name)
    return outcome


def replay_by_landing_day(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    store: TableStore,
    as_of: dt.date,
    days: list[dt.date],
    calendar_range: tuple[dt.date, dt.date] = (W.CALENDAR_START, W.CALENDAR_END),
) -> list[dict[str, str]]:
    """Run the whole job once per landing day, in date order, on the rows landed so far.

    The first day gives every table its first load; each later day takes the
    incremental loads. Feeds without ``landed_at`` (fixed reference feeds) are
    offered whole every day. Returns what happened per table, per day.
    """
    from starlane.functions.columns import utc_date

    outcomes = []
    for day in sorted(days):
        landed = {
            name: (df.where(utc_date("landed_at") <= F.lit(day)) if "landed_at" in df.columns else df)
            for name, df in feeds.items()
        }
        outcomes.append(run_warehouse(spark, landed, store, as_of, calendar_range))
    return outcomes
