"""Validation and current-state jobs over the raw feeds.

Feed checks (repeats, dangling references, bad order lines, late headers),
current versions of re-sent feeds, business dates, the staff hierarchy and
row fingerprints. ``*_SQL`` constants are DuckDB statements over the raw
tables stating what the jobs return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.functions.columns import business_date as business_date_col
from starlane.functions.columns import row_fingerprint as fingerprint_col
from starlane.operators.hierarchy import resolve_chains
from starlane.operators.joins import not_in
from starlane.operators.latest import latest_per_key
from starlane.operators.quality import duplicate_report, late_headers, orphan_report, quarantine_reason
from starlane.session import new_work_folder
from starlane.sources.feeds import FEED_KEYS, FEED_NAMES, read_feeds, read_table
from starlane.sources.tables import TableStore

# References between feeds, as 'table.column' pairs (referring -> referred).
REFERENCES = (
    ("order_items.order_id", "store_orders.order_id"),
    ("order_items.product_id", "products.product_id"),
    ("stocks.product_id", "products.product_id"),
    ("stocks.store_id", "stores.store_id"),
    ("store_orders.store_id", "stores.store_id"),
    ("staffs.store_id", "stores.store_id"),
    ("store_orders.customer_id", "customers.customer_id"),
    ("store_orders.staff_id", "staffs.staff_id"),
    ("staffs.manager_id", "staffs.staff_id"),
    ("products.brand_id", "brands.brand_id"),
    ("products.category_id", "categories.category_id"),
)

FEED_DUPLICATE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS distinct_rows,
       (SELECT count(*) FROM (SELECT {', '.join(FEED_KEYS[n])} FROM {n}
          GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys"""
    for n in FEED_NAMES
)

ORPHAN_REFERENCES_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{src}' AS from_column, '{dst}' AS to_column, count(*) AS row_count,
       count(*) FILTER (WHERE s.{src.split('.')[1]} IS NULL) AS null_rows,
       count(*) FILTER (WHERE s.{src.split('.')[1]} IS NOT NULL AND s.{src.split('.')[1]} NOT IN
          (SELECT {dst.split('.')[1]} FROM {dst.split('.')[0]} WHERE {dst.split('.')[1]} IS NOT NULL)) AS dangling_rows,
       count(DISTINCT s.{src.split('.')[1]}) FILTER (WHERE s.{src.split('.')[1]} NOT IN
          (SELECT {dst.split('.')[1]} FROM {dst.split('.')[0]} WHERE {dst.split('.')[1]} IS NOT NULL)) AS dangling_values
    FROM {src.split('.')[0]} s"""
    for src, dst in REFERENCES
)

ORDER_LINES_QUARANTINE_SQL = """
SELECT i.*, CASE
  WHEN i.product_id IS NULL THEN 'null_product'
  WHEN i.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'unknown_product'
  WHEN i.order_id IS NULL OR i.order_id NOT IN (SELECT order_id FROM store_orders WHERE order_id IS NOT NULL)
    THEN 'unknown_order'
  WHEN i.quantity = 0 THEN 'zero_quantity'
END AS reason
FROM order_items i
"""

LATE_ORDER_HEADERS_SQL = """
WITH d AS (SELECT *, CAST(timezone('UTC', landed_at) AS DATE) AS day FROM store_orders WHERE order_date IS NOT NULL),
per_day AS (SELECT day, max(order_date) AS mx FROM d GROUP BY 1)
SELECT d.order_id, d.order_date, d.landed_at, CAST(d.day - d.order_date AS INTEGER) AS lag_days,
       coalesce(d.order_date <= (SELECT max(mx) FROM per_day p WHERE p.day < d.day), false) AS skipped
FROM d WHERE d.day - d.order_date > 2
"""

CUSTOMERS_NEVER_ORDERED_NOT_IN_SQL = """
SELECT DISTINCT customer_id FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM store_orders)
"""

BUSINESS_DATE_SQL = """
SELECT order_id, landed_at,
       strftime(timezone('America/Sao_Paulo', landed_at), '%Y%m%d') AS business_date,
       strftime(CAST(timezone('America/Sao_Paulo', landed_at) AS DATE) - INTERVAL 1 DAY, '%Y%m%d')
         AS previous_business_date
FROM store_orders
"""

ORDERS_CURRENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM store_orders)
SELECT order_id, customer_id, order_status, order_date, shipped_date, staff_id, store_id, landed_at FROM (
  SELECT *, max(landed_at) OVER (PARTITION BY order_id) AS mx FROM d) WHERE landed_at = mx
"""

PRODUCTS_CURRENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM products)
SELECT product_id, product_name, brand_id, category_id, model_year, list_price, landed_at FROM (
  SELECT *, max(landed_at) OVER (PARTITION BY product_id) AS mx FROM d) WHERE landed_at = mx
"""


def feed_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: rows, distinct rows, and key values held by more than one row."""
    return duplicate_report(read_feeds(spark, root), FEED_KEYS)


def orphan_references_report(spark: SparkSession, root: str) -> DataFrame:
    """Per reference between feeds: rows, NULL rows, dangling rows and dangling values."""
    return orphan_report(read_feeds(spark, root), REFERENCES)


def order_lines_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with the reason they are quarantined; valid lines go on to bronze.

    Writes valid lines to bronze ``order_items`` and the others, with their
    reason, to a ``quarantine`` table; returns every line with its reason.
    """
    checked = quarantine_reason(
        read_table(spark, root, "order_items"),
        read_table(spark, root, "store_orders"),
        read_table(spark, root, "products"),
    )
    store = TableStore(spark, new_work_folder(spark, "quarantine"))
    # One pass over the lines: store them with their reason, then split the stored table.
    store.write_first("bronze", "checked_order_items", checked)
    stored = store.read("bronze", "checked_order_items")
    store.write_first("bronze", "order_items", stored.where(F.col("reason").isNull()).drop("reason"))
    store.write_first("bronze", "quarantine", stored.where(F.col("reason").isNotNull()))
    valid = store.read("bronze", "order_items").withColumn("reason", F.lit(None).cast("string"))
    return valid.unionByName(store.read("bronze", "quarantine"))


def late_order_headers(spark: SparkSession, root: str) -> DataFrame:
    """Order headers landing more than two days late, and whether a daily load would skip them."""
    return late_headers(read_table(spark, root, "store_orders"))


def customers_never_ordered_not_in(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer ids passing SQL ``NOT IN`` against every order header's customer id."""
    ids = read_table(spark, root, "customers").select("customer_id").dropDuplicates()
    return not_in(ids, "customer_id", read_table(spark, root, "store_orders"), "customer_id")


def staff_reporting_chain(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's top manager and the number of levels up to it (NULL on a cycle)."""
    staffs = read_table(spark, root, "staffs")
    resolved = resolve_chains(staffs, "staff_id", "manager_id")
    return resolved.select("staff_id", F.col("top_id").alias("top_manager_id"), "depth")


def business_date(spark: SparkSession, root: str, zone: str = "America/Sao_Paulo") -> DataFrame:
    """Each order header's arrival stamped with its business date and the day before, as yyyymmdd."""
    orders = read_table(spark, root, "store_orders")
    return orders.select(
        "order_id", "landed_at",
        business_date_col("landed_at", zone).alias("business_date"),
        business_date_col("landed_at", zone, days_back=1).alias("previous_business_date"),
    )


def row_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with a NULL-aware 64-bit fingerprint of their line key and measures.

    The fingerprint narrows a feed-to-table comparison to candidate pairs;
    equal fingerprints are still confirmed column by column.
    """
    items = read_table(spark, root, "order_items")
    cols = ["order_id", "item_id", "product_id", "quantity", "list_price", "discount"]
    return items.select(*items.columns, fingerprint_col(*cols).alias("fingerprint"))


def orders_current(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each order header (distinct ties all kept), stored and read back."""
    store = TableStore(spark, new_work_folder(spark, "orders-current"))
    store.write_first("silver", "orders_current", latest_per_key(read_table(spark, root, "store_orders"), ["order_id"]))
    return store.read("silver", "orders_current")


def products_current(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each catalogue product (distinct ties all kept), stored and read back."""
    store = TableStore(spark, new_work_folder(spark, "products-current"))
    store.write_first("silver", "products_current", latest_per_key(read_table(spark, root, "products"), ["product_id"]))
    return store.read("silver", "products_current")

