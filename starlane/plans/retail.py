"""Warehouse jobs over a folder of feed tables: silver, gold, snapshots, whole runs.

Each job takes a Spark session and the folder holding the feed tables, runs
the warehouse steps it needs into a fresh folder below the cluster's shared
folder (``spark.checkpoint.dir``), and returns the stored table it was asked
for, read back from storage. ``*_SQL`` constants are independent DuckDB
statements over the raw feed tables (registered as views under their names)
that state what the jobs return; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlane.functions.columns import net_amount, utc_date, utc_instant
from starlane.operators.joins import sent_if_small
from starlane.operators.latest import latest_per_key
from starlane.operators.layout import range_bucket
from starlane.operators.merges import watermark_filter
from starlane.plans import warehouse as W
from starlane.plans.pipeline import (
    TableSpec,
    check_declared_schema,
    load_table,
    run_warehouse,
    warehouse_summary,
)
from starlane.plans.sales import DEFAULT_STOCK_DATE, SALES_LINES_SQL, reconcile_months, sales_lines, stock_at
from starlane.session import new_work_folder
from starlane.sources.feeds import FEED_NAMES, read_feeds, read_table
from starlane.sources.tables import LOAD, TableStore

SALES_FEEDS = ("order_items", "store_orders", "products", "brands", "categories", "customers", "staffs", "stores")

# ---------------------------------------------------------- DuckDB statements

# One row per order line. The tables that grow can be replaced, e.g. by their rows up to a cutoff.
ORDERS_SALES_TEMPLATE = """
SELECT item.product_id, item.product_name, item.brand_name, item.category_name,
       sale.customer_id, sale.customer_name, sale.staff_id, sale.staff_name, sale.store_id, sale.store_name,
       line.order_id, line.item_id, sale.order_date, line.quantity, line.list_price, line.discount
FROM {order_items} AS line
LEFT JOIN (
  SELECT head.order_id, head.order_date, shop.store_id, shop.store_name,
         buyer.customer_id, buyer.first_name || ' ' || buyer.last_name AS customer_name,
         clerk.staff_id, clerk.first_name || ' ' || clerk.last_name AS staff_name
  FROM {store_orders} AS head
  LEFT JOIN {customers} AS buyer ON buyer.customer_id = head.customer_id
  LEFT JOIN staffs AS clerk ON clerk.staff_id = head.staff_id
  LEFT JOIN stores AS shop ON shop.store_id = head.store_id
) AS sale ON sale.order_id = line.order_id
LEFT JOIN (
  SELECT article.product_id, article.product_name, maker.brand_name, kind.category_name
  FROM {products} AS article
  LEFT JOIN brands AS maker ON maker.brand_id = article.brand_id
  LEFT JOIN categories AS kind ON kind.category_id = article.category_id
) AS item ON item.product_id = line.product_id
"""
ORDERS_SALES_SQL = ORDERS_SALES_TEMPLATE.format(
    order_items="order_items", store_orders="store_orders", customers="customers", products="products")

_DIM_SQL = """
{name} AS (
  SELECT row_number() OVER (ORDER BY {id} ASC NULLS LAST) AS {sk}, {id}, {attrs} FROM (
    SELECT *, row_number() OVER (PARTITION BY {id} ORDER BY {order}) AS rn
    FROM (SELECT DISTINCT {id}, {attrs} FROM sales)) WHERE rn = 1
)"""


def _dim_cte(dim: W.Dimension) -> str:
    return _DIM_SQL.format(
        name=dim.name, id=dim.id_col, sk=dim.sk_col, attrs=", ".join(dim.attrs),
        order=", ".join(f"{a} ASC NULLS LAST" for a in dim.attrs),
    )


_CALENDAR_CTE = """
dim_date AS (
  SELECT row_number() OVER (ORDER BY d) AS date_sk, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id,
         d AS date, year(d) AS year, month(d) AS month, day(d) AS day
  FROM (SELECT CAST(generate_series AS DATE) AS d
        FROM generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY))
)"""

GOLD_CTES_SQL = (
    "WITH sales AS (" + ORDERS_SALES_SQL + ")," + ",".join(_dim_cte(d) for d in W.MEMBER_DIMENSIONS)
    + "," + _CALENDAR_CTE
)

DIM_PRODUCTS_SQL = GOLD_CTES_SQL + "\nSELECT * FROM dim_products"
DIM_CUSTOMERS_SQL = GOLD_CTES_SQL + "\nSELECT * FROM dim_customers"
DIM_STAFFS_SQL = GOLD_CTES_SQL + "\nSELECT * FROM dim_staffs"
DIM_STORES_SQL = GOLD_CTES_SQL + "\nSELECT * FROM dim_stores"

# Each surrogate key is looked up by the id it stands for; an id without a member gives NULL.
FACT_SALES_SQL = GOLD_CTES_SQL + """
SELECT (SELECT product_sk FROM dim_products m WHERE m.product_id = row.product_id) AS product_sk,
       (SELECT customer_sk FROM dim_customers m WHERE m.customer_id = row.customer_id) AS customer_sk,
       (SELECT staff_sk FROM dim_staffs m WHERE m.staff_id = row.staff_id) AS staff_sk,
       (SELECT store_sk FROM dim_stores m WHERE m.store_id = row.store_id) AS store_sk,
       (SELECT date_sk FROM dim_date d WHERE d.date = row.order_date) AS date_sk,
       row.item_id, row.order_id, row.order_date, row.quantity, row.list_price, row.discount
FROM sales AS row
"""

FACT_SALES_RECONCILIATION_SQL = SALES_LINES_SQL + """,
sides AS (
  SELECT h.order_date, i.quantity * i.list_price * (1 - coalesce(i.discount, 0)) AS amount, 0 AS is_fact
  FROM items i LEFT JOIN headers h ON i.order_id = h.order_id
  UNION ALL
  SELECT order_date, quantity * list_price * (1 - coalesce(discount, 0)), 1 FROM (""" + ORDERS_SALES_SQL + """)
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       count(*) FILTER (is_fact = 0) AS source_lines, count(*) FILTER (is_fact = 1) AS fact_rows,
       coalesce(sum(amount) FILTER (is_fact = 0), 0) AS source_amount,
       coalesce(sum(amount) FILTER (is_fact = 1), 0) AS fact_amount
FROM sides GROUP BY 1
"""

STAR_REVENUE_BY_BRAND_YEAR_SQL = GOLD_CTES_SQL + """,
fact AS (""" + FACT_SALES_SQL.replace(GOLD_CTES_SQL, "") + """)
SELECT dp.brand_name, cal.year, count(*) AS fact_rows, CAST(sum(f.quantity) AS BIGINT) AS units,
       sum(f.quantity * f.list_price * (1 - coalesce(f.discount, 0))) AS amount
FROM fact f
LEFT JOIN dim_products dp ON f.product_sk = dp.product_sk
LEFT JOIN dim_date cal ON f.date_sk = cal.date_sk
GROUP BY 1, 2
"""

BRONZE_STOCKS_UPSERT_SQL = """
WITH st AS (SELECT DISTINCT * FROM stocks WHERE landed_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')
SELECT store_id, product_id, quantity, landed_at FROM (
  SELECT *, max(landed_at) OVER (PARTITION BY store_id, product_id) AS mx FROM st) WHERE landed_at = mx
"""

STOCKS_SNAPSHOT_SQL = """
WITH st AS (SELECT DISTINCT * FROM stocks WHERE landed_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')
SELECT store_id, product_id, quantity, DATE '2023-12-31' AS dt_stock FROM (
  SELECT *, max(landed_at) OVER (PARTITION BY store_id, product_id) AS mx FROM st) WHERE landed_at = mx
"""

FACT_STOCKS_SQL = GOLD_CTES_SQL + """,
snap AS (""" + STOCKS_SNAPSHOT_SQL + """)
SELECT dp.product_sk, dst.store_sk, cal.date_sk, s.quantity
FROM snap s
LEFT JOIN dim_products dp ON s.product_id = dp.product_id
LEFT JOIN dim_stores dst ON s.store_id = dst.store_id
LEFT JOIN dim_date cal ON cal.date_id = CAST(strftime(s.dt_stock, '%Y%m%d') AS INTEGER)
"""

STOCKS_SNAPSHOT_MONTH_ENDS_SQL = """
WITH ends AS (
  SELECT CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS d
  FROM generate_series(DATE '2021-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) AS t(m)
),
st AS (SELECT DISTINCT store_id, product_id, quantity, landed_at FROM stocks),
cand AS (
  SELECT e.d, s.* FROM ends e JOIN st s ON s.landed_at < CAST(e.d + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
)
SELECT store_id, product_id, quantity, d AS dt_stock FROM (
  SELECT *, max(landed_at) OVER (PARTITION BY d, store_id, product_id) AS mx FROM cand) WHERE landed_at = mx
"""

BRONZE_FIRST_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in FEED_NAMES
)


FACT_STOCKS_MONTH_ENDS_SQL = FACT_STOCKS_SQL.replace(STOCKS_SNAPSHOT_SQL, STOCKS_SNAPSHOT_MONTH_ENDS_SQL)

ORDER_PERIOD = (dt.date(2021, 1, 1), dt.date(2023, 12, 31))


# --------------------------------------------------------------------- jobs

def new_store(spark: SparkSession, purpose: str) -> TableStore:
    """A fresh, empty warehouse below the shared folder."""
    return TableStore(spark, new_work_folder(spark, purpose))


def load_silver_sales(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    """Store silver orders_sales computed from the feed tables and return it read back."""
    feeds = read_feeds(spark, root, SALES_FEEDS)
    spec = TableSpec("orders_sales", "silver", "script",
                     first=lambda: W.orders_sales(*(feeds[n] for n in SALES_FEEDS)),
                     increment=lambda stored: None)
    load_table(store, spec)
    return store.read("silver", "orders_sales")


def load_dimensions(spark: SparkSession, store: TableStore, sales: DataFrame) -> dict[str, DataFrame]:
    """Store the four member dimensions and the calendar; return them read back."""
    out = {}
    for dim in W.MEMBER_DIMENSIONS:
        store.write_first("gold", dim.name, W.build_dimension(sales, dim))
        out[dim.name] = store.read("gold", dim.name)
    store.write_first("gold", "dim_date", W.dim_date(spark))
    out["dim_date"] = store.read("gold", "dim_date")
    return out


def orders_sales(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales: one denormalised row per order line, stored and read back."""
    return load_silver_sales(spark, root, new_store(spark, "orders-sales"))


def _load_dimension(spark: SparkSession, root: str, store: TableStore, dim: W.Dimension) -> DataFrame:
    """Store one dimension, read straight from the joins so that Spark prunes what it doesn't need."""
    feeds = read_feeds(spark, root, SALES_FEEDS)
    store.write_first("gold", dim.name, W.build_dimension(W.orders_sales(*(feeds[n] for n in SALES_FEEDS)), dim))
    return store.read("gold", dim.name)


def _dimension_job(spark: SparkSession, root: str, dim: W.Dimension) -> DataFrame:
    return _load_dimension(spark, root, new_store(spark, dim.name.replace("_", "-")), dim)


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Gold product dimension: one member per product id seen in sales, dense key."""
    return _dimension_job(spark, root, W.DIM_PRODUCTS)


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Gold customer dimension: one member per customer id seen in sales, dense key."""
    return _dimension_job(spark, root, W.DIM_CUSTOMERS)


def dim_staffs(spark: SparkSession, root: str) -> DataFrame:
    """Gold staff dimension: one member per staff id seen in sales, dense key."""
    return _dimension_job(spark, root, W.DIM_STAFFS)


def dim_stores(spark: SparkSession, root: str) -> DataFrame:
    """Gold store dimension: one member per store id seen in sales, dense key."""
    return _dimension_job(spark, root, W.DIM_STORES)


def gold_dimensions(spark: SparkSession, root: str, purpose: str) -> tuple[TableStore, dict[str, DataFrame]]:
    """Store silver sales, the four member dimensions and the calendar; return the stored tables."""
    store = new_store(spark, purpose)
    sales = load_silver_sales(spark, root, store)
    tables = load_dimensions(spark, store, sales)
    tables["orders_sales"] = sales
    return store, tables


def stock_dimensions(spark: SparkSession, root: str, purpose: str) -> tuple[TableStore, dict[str, DataFrame]]:
    """Store the dimensions that stock facts look up: products, stores and the calendar."""
    store = new_store(spark, purpose)
    tables = {dim.name: _load_dimension(spark, root, store, dim) for dim in (W.DIM_PRODUCTS, W.DIM_STORES)}
    store.write_first("gold", "dim_date", W.dim_date(spark))
    tables["dim_date"] = store.read("gold", "dim_date")
    return store, tables


def gold_sales(spark: SparkSession, root: str) -> tuple[TableStore, dict[str, DataFrame]]:
    """Store silver sales, dimensions, calendar and the sales fact; return the stored tables."""
    store, t = gold_dimensions(spark, root, "fact-sales")
    fact = W.fact_sales(t["orders_sales"], t["dim_products"], t["dim_customers"], t["dim_staffs"],
                        t["dim_stores"], t["dim_date"])
    store.write_first("gold", "fact_sales", fact)
    t["fact_sales"] = store.read("gold", "fact_sales")
    return store, t


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Gold sales fact with five surrogate keys, built against the stored dimensions."""
    return gold_sales(spark, root)[1]["fact_sales"]


def fact_sales_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Order lines beside the stored sales fact, per month: what repeats and versions add, what is lost."""
    lines = sales_lines(read_table(spark, root, "order_items"), read_table(spark, root, "store_orders"), undated=True)
    return reconcile_months(lines, fact_sales(spark, root))


def revenue_by_brand_year(fact: DataFrame, dim_products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Star join: fact rows with brand (via product key) and year (via date key), summed."""
    prod = sent_if_small(dim_products.select(F.col("product_sk").alias("_psk"), "brand_name"))
    cal = F.broadcast(calendar.select(F.col("date_sk").alias("_dsk"), "year"))
    x = fact.join(prod, fact["product_sk"] == prod["_psk"], "left").join(cal, fact["date_sk"] == cal["_dsk"], "left")
    return x.groupBy("brand_name", "year").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("quantity").alias("units"), F.sum(net_amount()).alias("amount")
    )


def star_revenue_by_brand_year(spark: SparkSession, root: str) -> DataFrame:
    """Net sales per brand and year from the gold sales fact and its dimensions."""
    _, t = gold_sales(spark, root)
    return revenue_by_brand_year(t["fact_sales"], t["dim_products"], t["dim_date"])


def bronze_stocks_upsert(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Bronze stock counts kept current: latest count per store and product landed before ``as_of``."""
    as_of = as_of or dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    store = new_store(spark, "bronze-stocks")
    state = latest_per_key(read_table(spark, root, "stocks"), ["store_id", "product_id"], before=utc_instant(as_of))
    store.write_first("bronze", "stocks", state)
    return store.read("bronze", "stocks")


def stocks_snapshot(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_STOCK_DATE) -> DataFrame:
    """Periodic snapshot of current stock for run date ``as_of``, appended once per date."""
    store = new_store(spark, "stocks-snapshot")
    append_snapshot(store, read_table(spark, root, "stocks"), as_of)
    append_snapshot(store, read_table(spark, root, "stocks"), as_of)  # a rerun appends nothing
    return store.read("silver", "stocks_snapshot")


def append_snapshot(store: TableStore, stocks: DataFrame, as_of: dt.date) -> str:
    """Append the snapshot for ``as_of`` unless that date is already stored."""
    snap = W.stocks_snapshot(stock_at(stocks, as_of).select("store_id", "product_id", "quantity"), as_of)

    def increment(stored: DataFrame):
        if stored.where(F.col("dt_stock") == F.lit(as_of)).limit(1).count() > 0:
            return None
        return snap

    return load_table(store, TableSpec("stocks_snapshot", "silver", "snapshot", first=lambda: snap, increment=increment))


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last day of every month from ``first``'s month to ``last``'s month."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def snapshots_for_dates(stocks: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The snapshot of every run date in ``dates``, computed in one pass.

    Each count is assigned to the first run date on or after its landing day
    (a binary search over the sorted dates), the latest count per key and
    run date is kept, and it stays current up to the next run date at which
    the key has a newer count. Only then is each count repeated for the run
    dates it covers, so nothing larger than the output is ever built.
    """
    dates = sorted(set(dates))
    epoch = [(d - dt.date(1970, 1, 1)).days for d in dates]
    day = F.unix_date(utc_date("landed_at"))
    landed = stocks.where(F.col("landed_at") < utc_instant(dates[-1] + dt.timedelta(days=1)))
    rows = landed.withColumn("_b", range_bucket(day - 1, epoch))
    winners = latest_per_key(rows, ["store_id", "product_id", "_b"])
    later = Window.partitionBy("store_id", "product_id").orderBy("_b").rangeBetween(1, Window.unboundedFollowing)
    spans = winners.withColumn("_next", F.coalesce(F.min("_b").over(later), F.lit(len(dates))))
    covered = F.slice(F.array(*[F.lit(d) for d in dates]), F.col("_b") + 1, F.col("_next") - F.col("_b"))
    return spans.select("store_id", "product_id", "quantity", F.explode(covered).alias("dt_stock"))


def append_each(store: TableStore, layer: str, name: str, rows: DataFrame, column: str, values: list) -> None:
    """Append one load per value of ``column``, numbered in the order of ``values``, all in one pass."""
    first = store.next_load()
    number = F.array_position(F.array(*(F.lit(v) for v in values)), F.col(column)) + (first - 1)
    store.replace(layer, name, rows.withColumn(LOAD, number.cast("long")), LOAD, range(first, first + len(values)))


def append_missing_snapshots(store: TableStore, stocks: DataFrame, dates: list[dt.date]) -> list[dt.date]:
    """Append the snapshots of those ``dates`` that aren't stored yet, a load each; returns them."""
    exists = store.exists("silver", "stocks_snapshot")
    # One row per snapshot date reaches the driver.
    known = {r[0] for r in store.read("silver", "stocks_snapshot").select("dt_stock").distinct().collect()} if exists else set()
    missing = sorted(set(dates) - known)
    if missing:
        append_each(store, "silver", "stocks_snapshot", snapshots_for_dates(stocks, missing), "dt_stock", missing)
    return missing


def append_stock_facts(store: TableStore, dims: dict[str, DataFrame]) -> list[dt.date]:
    """Append the snapshots dated after the stock fact's latest date, a load each; returns their dates."""
    snaps = store.read("silver", "stocks_snapshot")
    if store.exists("gold", "fact_stocks"):
        mark = W.fact_stock_mark(store.read("gold", "fact_stocks"), dims["dim_date"])
        snaps = watermark_filter(snaps, "dt_stock", mark)
    # One row per snapshot date reaches the driver.
    dated = dims["dim_date"].join(snaps.select(F.col("dt_stock").alias("date")).distinct(), "date")
    keys = {r["date"]: r["date_sk"] for r in dated.select("date", "date_sk").orderBy("date").collect()}
    if keys:
        rows = W.fact_stocks(snaps, dims["dim_products"], dims["dim_stores"], dims["dim_date"])
        append_each(store, "gold", "fact_stocks", rows, "date_sk", list(keys.values()))
    return list(keys)


def stocks_snapshot_month_ends(spark: SparkSession, root: str) -> DataFrame:
    """Backfill of the stock snapshot for every month end of 2021-2023 that isn't stored yet."""
    store = new_store(spark, "snapshot-backfill")
    append_missing_snapshots(store, read_table(spark, root, "stocks"), month_ends(*ORDER_PERIOD))
    return store.read("silver", "stocks_snapshot")


def fact_stocks_month_ends(spark: SparkSession, root: str) -> DataFrame:
    """Gold stock fact with history: every month end of 2021-2023, a load for each."""
    store, dims = stock_dimensions(spark, root, "stock-history")
    append_missing_snapshots(store, read_table(spark, root, "stocks"), month_ends(*ORDER_PERIOD))
    append_stock_facts(store, dims)
    return store.read("gold", "fact_stocks")


def fact_stocks(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_STOCK_DATE) -> DataFrame:
    """Gold stock fact for the snapshot of ``as_of``, keyed on the stored dimensions."""
    store, t = stock_dimensions(spark, root, "fact-stocks")
    append_snapshot(store, read_table(spark, root, "stocks"), as_of)
    fact = W.fact_stocks(store.read("silver", "stocks_snapshot"), t["dim_products"], t["dim_stores"], t["dim_date"])
    store.write_first("gold", "fact_stocks", fact)
    return store.read("gold", "fact_stocks")


def fact_stocks_incremental(
    spark: SparkSession, root: str, as_of1: dt.date = dt.date(2023, 6, 30), as_of2: dt.date = dt.date(2023, 12, 31)
) -> DataFrame:
    """Rows a second snapshot run appends to the stock fact (only dates after the fact's latest)."""
    store, t = stock_dimensions(spark, root, "fact-stocks-increment")
    stocks = read_table(spark, root, "stocks")
    append_snapshot(store, stocks, as_of1)
    first = W.fact_stocks(store.read("silver", "stocks_snapshot"), t["dim_products"], t["dim_stores"], t["dim_date"])
    store.write_first("gold", "fact_stocks", first)
    before = store.loads("gold", "fact_stocks")
    for _ in range(2):  # the second pass is a rerun and must append nothing
        append_snapshot(store, stocks, as_of2)
        stored = store.read("gold", "fact_stocks")
        mark = W.fact_stock_mark(stored, t["dim_date"])
        snap = store.read("silver", "stocks_snapshot")
        if mark is not None:
            snap = snap.where(F.col("dt_stock") > F.lit(mark))
        inc = W.fact_stocks(snap, t["dim_products"], t["dim_stores"], t["dim_date"])
        store.append("gold", "fact_stocks", inc)
    return store.read("gold", "fact_stocks", with_load_id=True).where(
        ~F.col("_load_id").isin(before)
    ).drop("_load_id")


def bronze_first_load(spark: SparkSession, root: str) -> DataFrame:
    """Store the nine feeds unchanged as bronze tables (twice: a forced reload replaces)."""
    store = new_store(spark, "bronze")
    feeds = read_feeds(spark, root)
    for _ in range(2):
        for name in FEED_NAMES:
            store.write_first("bronze", name, feeds[name])
            check_declared_schema(store, name)
    counts = store.row_counts([("bronze", name) for name in FEED_NAMES])
    rows = list(zip(FEED_NAMES, counts))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def warehouse_build(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_STOCK_DATE) -> DataFrame:
    """The whole first run into empty storage; one row per stored table with its row count."""
    store = new_store(spark, "warehouse")
    run_warehouse(spark, read_feeds(spark, root), store, as_of)
    return warehouse_summary(spark, store)


def warehouse_rerun_noop(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_STOCK_DATE) -> DataFrame:
    """Run the whole job twice on the same feeds; the second run must append nothing."""
    store = new_store(spark, "warehouse-rerun")
    feeds = read_feeds(spark, root)
    run_warehouse(spark, feeds, store, as_of)
    outcome = run_warehouse(spark, feeds, store, as_of)
    changed = {t: o for t, o in outcome.items() if o != "skip"}
    if changed:
        raise RuntimeError(f"a rerun with no new feed rows wrote {changed}")
    return warehouse_summary(spark, store)



# The 18 tables of a first warehouse run and their row counts (run date 2023-12-31).
WAREHOUSE_BUILD_SQL = (
    "WITH " + GOLD_CTES_SQL[len("WITH "):] + ",\nstock_state AS (" + BRONZE_STOCKS_UPSERT_SQL.replace(
        "WHERE landed_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'", ""
    ) + "),\nsnap AS (" + STOCKS_SNAPSHOT_SQL + ")\n"
    + "\nUNION ALL\n".join(
        [f"SELECT 'bronze' AS layer, '{n}' AS table_name, (SELECT count(*) FROM {n}) AS row_count"
         for n in FEED_NAMES if n != "stocks"]
        + ["SELECT 'bronze', 'stocks', (SELECT count(*) FROM stock_state)",
           "SELECT 'silver', 'orders_sales', (SELECT count(*) FROM sales)",
           "SELECT 'silver', 'stocks_snapshot', (SELECT count(*) FROM snap)"]
        + [f"SELECT 'gold', '{d.name}', (SELECT count(*) FROM {d.name})" for d in W.MEMBER_DIMENSIONS]
        + ["SELECT 'gold', 'dim_date', (SELECT count(*) FROM dim_date)",
           "SELECT 'gold', 'fact_sales', (SELECT count(*) FROM sales)",
           "SELECT 'gold', 'fact_stocks', (SELECT count(*) FROM snap)"]
    )
)
