"""Sales reports over the raw order feeds.

Every report starts from the same *sales lines*: order lines with exact
re-sends collapsed (rows equal in every column but ``landed_at``), each joined
to the current version of its order header (latest landing; ties broken by
store, order date, customer and staff, NULL last). Lines without a header or
without an order date are left out. A line's net amount is
quantity x list price x (1 - discount), a missing discount counting as 0, so
returns (negative quantities) reduce sums.

Scale notes: the line de-duplication and the header pick each pre-aggregate
map-side, then one sort-merge join on ``order_id`` brings them together (AQE
splits a skewed order). Reports aggregate with partial aggregation, so hot
stores, products or customers shrink before their shuffle. Windows only run
over already aggregated rows (per store: days or months; per customer: months).

Each job has a ``*_SQL`` constant: an independent DuckDB statement over the
raw tables, registered as views under their names, used by the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlane.functions.columns import month_start, net_amount, utc_instant
from starlane.operators.latest import latest_one_per_key, latest_per_key
from starlane.sources.feeds import read_table

LINE_COLUMNS = ("order_id", "item_id", "product_id", "quantity", "list_price", "discount")

# DuckDB form of the sales lines, shared by the DuckDB statements below.
SALES_LINES_SQL = """
WITH items AS (
  SELECT DISTINCT order_id, item_id, product_id, quantity, list_price, discount
  FROM order_items
),
headers AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY landed_at DESC, store_id ASC NULLS LAST, order_date ASC NULLS LAST,
               customer_id ASC NULLS LAST, staff_id ASC NULLS LAST) AS rn
    FROM store_orders) WHERE rn = 1
),
lines AS (
  SELECT i.order_id, i.item_id, i.product_id, i.quantity, i.list_price, i.discount,
         h.store_id, h.customer_id, h.staff_id, h.order_date,
         i.quantity * i.list_price * (1 - coalesce(i.discount, 0)) AS amount
  FROM items i JOIN headers h ON i.order_id = h.order_id
  WHERE h.order_date IS NOT NULL
)
"""


def current_order_headers(store_orders: DataFrame) -> DataFrame:
    """One header per order: latest landing, ties by store, date, customer, staff (NULL last)."""
    order = [
        F.col("landed_at").desc(),
        F.asc_nulls_last("store_id"),
        F.asc_nulls_last("order_date"),
        F.asc_nulls_last("customer_id"),
        F.asc_nulls_last("staff_id"),
    ]
    return latest_one_per_key(store_orders, ["order_id"], order)


def sales_lines(order_items: DataFrame, store_orders: DataFrame, undated: bool = False) -> DataFrame:
    """De-duplicated order lines joined to their current header, with ``amount``.

    Lines without a header or an order date are left out unless ``undated``.
    Copies of a line share its order, so one shuffle on ``order_id`` serves
    both the de-duplication and the join.
    """
    items = order_items.select(*LINE_COLUMNS)
    headers = current_order_headers(
        store_orders.select("order_id", "store_id", "customer_id", "staff_id", "order_date", "landed_at")
    ).drop("landed_at")
    if undated:
        joined = items.dropDuplicates().join(headers, "order_id", "left")
    else:
        items = items.where(F.col("order_id").isNotNull()).repartition("order_id").dropDuplicates()
        joined = items.join(headers.where(F.col("order_date").isNotNull()), "order_id", "inner")
    return joined.withColumn("amount", net_amount())


def read_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    return sales_lines(read_table(spark, root, "order_items"), read_table(spark, root, "store_orders"))


# ---------------------------------------------------------------- monthly sales

SALES_BY_STORE_MONTH_SQL = SALES_LINES_SQL + """
SELECT store_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
       count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, sum(amount) AS amount
FROM lines GROUP BY 1, 2
"""


def store_month_sales(lines: DataFrame) -> DataFrame:
    """Orders, lines, units and net amount per store and calendar month."""
    return lines.groupBy("store_id", month_start("order_date").alias("month")).agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("amount").alias("amount"),
    )


def sales_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per store: orders, lines, units and net amount."""
    return store_month_sales(read_sales_lines(spark, root))


# ------------------------------------------------- brand / category / year

SALES_BY_BRAND_CATEGORY_YEAR_SQL = SALES_LINES_SQL + """
, cur AS (
  SELECT product_id, brand_id, category_id FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
      ORDER BY landed_at DESC, brand_id ASC NULLS LAST, category_id ASC NULLS LAST) AS rn
    FROM products) WHERE rn = 1
)
SELECT c.brand_id, c.category_id, b.brand_name, k.category_name,
       CAST(year(l.order_date) AS INTEGER) AS year,
       count(*) AS lines, CAST(sum(l.quantity) AS BIGINT) AS units, sum(l.amount) AS amount
FROM lines l
LEFT JOIN cur c ON l.product_id = c.product_id
LEFT JOIN brands b ON c.brand_id = b.brand_id
LEFT JOIN categories k ON c.category_id = k.category_id
GROUP BY 1, 2, 3, 4, 5
"""


def current_products(products: DataFrame, order_by: list[Column] | None = None) -> DataFrame:
    """One catalogue row per product: the latest landing, ties by brand then category."""
    order = order_by or [
        F.col("landed_at").desc(),
        F.asc_nulls_last("brand_id"),
        F.asc_nulls_last("category_id"),
    ]
    return latest_one_per_key(products.where(F.col("product_id").isNotNull()), ["product_id"], order)


def brand_category_year_sales(
    lines: DataFrame, products: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    """Lines, units and amount per brand, category and year, from current catalogue rows."""
    cur = current_products(products.select("product_id", "brand_id", "category_id", "landed_at")).drop(
        "landed_at"
    )
    # Aggregate per product and year first: the catalogue lookup then touches
    # one row per product-year instead of one per line.
    per_product = lines.groupBy("product_id", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("amount").alias("amount")
    )
    joined = per_product.join(cur, "product_id", "left")
    grouped = joined.groupBy("brand_id", "category_id", "year").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("amount").alias("amount")
    )
    b, c = brands.select("brand_id", "brand_name"), categories.select("category_id", "category_name")
    out = grouped.join(b, "brand_id", "left").join(c, "category_id", "left")
    return out.select(
        "brand_id", "category_id", "brand_name", "category_name", "year",
        F.col("lines").cast("long").alias("lines"), "units", "amount",
    )


def sales_by_brand_category_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales per brand and category, using each product's current catalogue entry."""
    return brand_category_year_sales(
        read_sales_lines(spark, root),
        read_table(spark, root, "products"),
        read_table(spark, root, "brands"),
        read_table(spark, root, "categories"),
    )


# ------------------------------------------------------------ top products

TOP_PRODUCTS_BY_STORE_SQL = SALES_LINES_SQL + """
, per AS (
  SELECT store_id, product_id, sum(amount) AS amount, CAST(sum(quantity) AS BIGINT) AS units
  FROM lines WHERE product_id IS NOT NULL GROUP BY 1, 2
)
SELECT store_id, rank, product_id, amount, units FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY amount DESC, product_id) AS INTEGER) AS rank
  FROM per) WHERE rank <= 10
"""


def top_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the greatest net amount per store (ties: smaller id)."""
    per = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("store_id", "product_id")
        .agg(F.sum("amount").alias("amount"), F.sum("quantity").alias("units"))
    )
    w = Window.partitionBy("store_id").orderBy(F.col("amount").desc(), F.col("product_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("store_id", "rank", "product_id", "amount", "units")


def top_products_by_store(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling products of each store over the whole period, by net amount."""
    return top_products(read_sales_lines(spark, root))


# ----------------------------------------------------- customer lifetime

CUSTOMER_LIFETIME_VALUE_SQL = SALES_LINES_SQL + """
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS orders, sum(amount) AS amount
FROM lines WHERE customer_id IS NOT NULL GROUP BY 1
"""


def lifetime_value(lines: DataFrame) -> DataFrame:
    """First and last order date, distinct orders and net amount per customer (guests left out)."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.countDistinct("order_id").alias("orders"),
            F.sum("amount").alias("amount"),
        )
    )


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: first and last order date, number of orders and total net amount."""
    return lifetime_value(read_sales_lines(spark, root))


# ------------------------------------------------------- staff ranking

STAFF_SALES_RANK_SQL = SALES_LINES_SQL + """
, per AS (
  SELECT store_id, CAST(year(order_date) AS INTEGER) AS year, staff_id, sum(amount) AS amount
  FROM lines WHERE staff_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT store_id, year, staff_id, amount,
       CAST(rank() OVER (PARTITION BY store_id, year ORDER BY amount DESC) AS INTEGER) AS rank
FROM per
"""


def staff_rank(lines: DataFrame) -> DataFrame:
    """Yearly net sales per store and staff member, ranked within store and year."""
    per = (
        lines.where(F.col("staff_id").isNotNull())
        .groupBy("store_id", F.year("order_date").alias("year"), "staff_id")
        .agg(F.sum("amount").alias("amount"))
    )
    w = Window.partitionBy("store_id", "year").orderBy(F.col("amount").desc())
    return per.withColumn("rank", F.rank().over(w))


def staff_sales_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank the staff of each store by yearly net sales."""
    return staff_rank(read_sales_lines(spark, root))


# -------------------------------------------------- daily running total

STORE_DAILY_RUNNING_TOTAL_SQL = SALES_LINES_SQL + """
, per AS (SELECT store_id, order_date, sum(amount) AS amount FROM lines GROUP BY 1, 2)
SELECT store_id, order_date, amount,
       sum(amount) OVER (PARTITION BY store_id ORDER BY order_date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_amount
FROM per
"""


def daily_running_total(lines: DataFrame) -> DataFrame:
    """Daily net sales per store and the running total since the store's first sale."""
    per = lines.groupBy("store_id", "order_date").agg(F.sum("amount").alias("amount"))
    w = Window.partitionBy("store_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("running_amount", F.sum("amount").over(w))


def store_daily_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Daily net sales per store with the running total since the store's first sale."""
    return daily_running_total(read_sales_lines(spark, root))


# ------------------------------------------------------ month over month

STORE_MONTH_OVER_MONTH_SQL = SALES_LINES_SQL + """
, per AS (
  SELECT store_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(amount) AS amount
  FROM lines GROUP BY 1, 2
)
SELECT a.store_id, a.month, a.amount, p.amount AS previous_amount,
       CASE WHEN p.amount IS NULL OR p.amount = 0 THEN NULL ELSE a.amount / p.amount - 1 END AS growth
FROM per a LEFT JOIN per p
  ON a.store_id = p.store_id AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""


def month_over_month(lines: DataFrame) -> DataFrame:
    """Monthly net sales per store against the previous calendar month."""
    per = lines.groupBy("store_id", month_start("order_date").alias("month")).agg(
        F.sum("amount").alias("amount")
    )
    w = Window.partitionBy("store_id").orderBy("month")
    prev_month, prev_amount = F.lag("month").over(w), F.lag("amount").over(w)
    out = per.withColumn(
        "previous_amount",
        F.when(prev_month == F.add_months(F.col("month"), -1), prev_amount),
    )
    return out.withColumn(
        "growth",
        F.when(
            F.col("previous_amount").isNotNull() & (F.col("previous_amount") != 0),
            F.col("amount") / F.col("previous_amount") - 1,
        ),
    )


def store_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly net sales per store compared with the previous calendar month."""
    return month_over_month(read_sales_lines(spark, root))


# ----------------------------------------------------------- cohorts

CUSTOMER_MONTHLY_COHORTS_SQL = SALES_LINES_SQL + """
, act AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(amount) AS amount
  FROM lines WHERE customer_id IS NOT NULL GROUP BY 1, 2
),
coh AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER)
         AS months_since,
       count(*) AS customers, sum(a.amount) AS amount
FROM act a JOIN coh c ON a.customer_id = c.customer_id
GROUP BY 1, 2
"""


def monthly_cohorts(lines: DataFrame) -> DataFrame:
    """Customers by month of first order, counted as active in each later month."""
    activity = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("amount").alias("amount"))
    )
    # At most one row per customer and month reaches this window.
    w = Window.partitionBy("customer_id")
    tagged = activity.withColumn("cohort_month", F.min("month").over(w))
    since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    return tagged.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("amount").alias("amount")
    )


def customer_monthly_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Retention cohorts: customers grouped by month of first order, active in later months."""
    return monthly_cohorts(read_sales_lines(spark, root))


# ------------------------------------------- approximate distinct customers

# Theta sketches keep up to 2^14 hashed values: smaller sets are counted exactly,
# larger ones with about 0.8% standard error.
THETA_LG_ENTRIES = 14

DISTINCT_CUSTOMERS_BY_STORE_MONTH_SQL = SALES_LINES_SQL + """
SELECT store_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(count(DISTINCT customer_id) AS DOUBLE) AS customers
FROM lines WHERE customer_id IS NOT NULL GROUP BY 1, 2
"""


def approx_distinct_customers(lines: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Estimated distinct customers per store and month from mergeable theta sketches."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("store_id", month_start("order_date").alias("month"))
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", lg_entries)).cast("double").alias("customers"))
    )


def distinct_customers_by_store_month_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per store and month (within 5%, exact below 100)."""
    return approx_distinct_customers(read_sales_lines(spark, root))


# --------------------------------------------------- order value quantiles

ORDER_AMOUNT_QUANTILES_ACCURACY = 10_000


def order_value_quantiles(lines: DataFrame, accuracy: int = ORDER_AMOUNT_QUANTILES_ACCURACY) -> DataFrame:
    """Order count and approximate median / 90th percentile of order value per store.

    ``percentile_approx`` returns values taken from the data with a rank error
    of at most 1/accuracy, and merges its summaries map-side.
    """
    orders = lines.groupBy("order_id", "store_id").agg(F.sum("amount").alias("value"))
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    out = orders.groupBy("store_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return out.select("store_id", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def order_amount_quantiles_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of order value per store."""
    return order_value_quantiles(read_sales_lines(spark, root))


# ------------------------------------------------------- fact reconciliation

def reconcile_months(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows and net amount per month of the order lines beside those of a sales fact.

    ``lines`` includes undated ones, which both sides report under a NULL month.
    A side without rows in a month shows 0.
    """
    def side(rows: DataFrame, amount: Column, is_fact: int) -> DataFrame:
        return rows.select(month_start("order_date").alias("month"), amount.alias("amount"), F.lit(is_fact).alias("is_fact"))

    both = side(lines, F.col("amount"), 0).unionByName(side(fact, net_amount(), 1))
    source, stored = F.col("is_fact") == 0, F.col("is_fact") == 1
    return both.groupBy("month").agg(
        F.count_if(source).alias("source_lines"),
        F.count_if(stored).alias("fact_rows"),
        F.coalesce(F.sum(F.when(source, F.col("amount"))), F.lit(0.0)).alias("source_amount"),
        F.coalesce(F.sum(F.when(stored, F.col("amount"))), F.lit(0.0)).alias("fact_amount"),
    )


# ---------------------------------------------------------------- stock

DEFAULT_STOCK_DATE = dt.date(2023, 12, 31)


def end_of_day(day: dt.date) -> Column:
    """The UTC instant starting the day after ``day``."""
    return utc_instant(day + dt.timedelta(days=1))


def stock_at(stocks: DataFrame, as_of: dt.date) -> DataFrame:
    """Stock state at the end of ``as_of``: latest count per store and product landed by then."""
    return latest_per_key(stocks, ["store_id", "product_id"], "landed_at", before=end_of_day(as_of))


STOCK_AT_SQL = """
WITH st AS (
  SELECT DISTINCT * FROM stocks WHERE landed_at < TIMESTAMPTZ '{next_day} 00:00:00+00'
),
stock AS (
  SELECT store_id, product_id, quantity, landed_at FROM (
    SELECT *, max(landed_at) OVER (PARTITION BY store_id, product_id) AS mx FROM st
  ) WHERE landed_at = mx
)
"""


def _stock_sql(as_of: dt.date) -> str:
    return STOCK_AT_SQL.format(next_day=(as_of + dt.timedelta(days=1)).isoformat())


def _window_units(lines: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    lo = as_of - dt.timedelta(days=days)
    recent = lines.where((F.col("order_date") > F.lit(lo)) & (F.col("order_date") <= F.lit(as_of)))
    return recent.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units"))


PRODUCT_STOCK_COVER_SQL = _stock_sql(DEFAULT_STOCK_DATE).rstrip() + "," + SALES_LINES_SQL.replace(
    "WITH items AS", "items AS", 1
) + """
, u AS (
  SELECT store_id, product_id, CAST(sum(quantity) AS BIGINT) AS units FROM lines
  WHERE order_date > DATE '2023-10-02' AND order_date <= DATE '2023-12-31' GROUP BY 1, 2
)
SELECT s.store_id, s.product_id, s.quantity, coalesce(u.units, 0) AS units_90d,
       CASE WHEN coalesce(u.units, 0) <= 0 OR s.quantity IS NULL THEN NULL
            ELSE s.quantity / (u.units / 90.0) END AS days_of_cover
FROM stock s LEFT JOIN u ON s.store_id = u.store_id AND s.product_id = u.product_id
"""


def stock_cover(stock: DataFrame, lines: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Per stock row: units sold over the previous ``days`` and days of cover at that pace."""
    units = _window_units(lines, as_of, days)
    out = stock.join(units, ["store_id", "product_id"], "left").withColumn(
        "units_90d", F.coalesce(F.col("units"), F.lit(0)).cast("long")
    )
    cover = F.when(
        (F.col("units_90d") > 0) & F.col("quantity").isNotNull(),
        F.col("quantity") / (F.col("units_90d") / F.lit(float(days))),
    )
    return out.select("store_id", "product_id", "quantity", "units_90d", cover.alias("days_of_cover"))


def product_stock_cover(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_STOCK_DATE) -> DataFrame:
    """Days of stock cover per store and product at ``as_of`` against 90-day average daily sales."""
    stock = stock_at(read_table(spark, root, "stocks"), as_of).select("store_id", "product_id", "quantity")
    return stock_cover(stock, read_sales_lines(spark, root), as_of)


STOCKOUTS_OF_SELLING_PRODUCTS_SQL = _stock_sql(DEFAULT_STOCK_DATE).rstrip() + "," + SALES_LINES_SQL.replace(
    "WITH items AS", "items AS", 1
) + """
, u AS (
  SELECT store_id, product_id, CAST(sum(quantity) AS BIGINT) AS units FROM lines
  WHERE order_date > DATE '2023-12-01' AND order_date <= DATE '2023-12-31' GROUP BY 1, 2
),
k AS (
  SELECT store_id, product_id,
         CASE WHEN bool_or(quantity IS NULL) THEN NULL ELSE min(quantity) END AS quantity,
         bool_or(quantity IS NULL OR quantity <= 0) AS out_of_stock
  FROM stock GROUP BY 1, 2
)
SELECT k.store_id, k.product_id, k.quantity, u.units AS units_30d
FROM k JOIN u ON k.store_id = u.store_id AND k.product_id = u.product_id
WHERE k.out_of_stock AND u.units >= 1
"""


def stockouts(stock: DataFrame, lines: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Store-product pairs out of stock (NULL or <= 0) that sold at least one unit recently."""
    per_key = stock.groupBy("store_id", "product_id").agg(
        F.min("quantity").alias("_min"),
        F.max(F.col("quantity").isNull().cast("int")).alias("_has_null"),
    )
    out = per_key.where((F.col("_has_null") == 1) | (F.col("_min") <= 0))
    units = _window_units(lines, as_of, days).where(F.col("units") >= 1)
    joined = out.join(units, ["store_id", "product_id"], "inner")
    return joined.select(
        "store_id",
        "product_id",
        F.when(F.col("_has_null") == 1, F.lit(None).cast("long")).otherwise(F.col("_min")).alias("quantity"),
        F.col("units").alias("units_30d"),
    )


def stockouts_of_selling_products(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_STOCK_DATE
) -> DataFrame:
    """Store-product pairs out of stock at ``as_of`` although they sold in the previous 30 days."""
    stock = stock_at(read_table(spark, root, "stocks"), as_of)
    return stockouts(stock, read_sales_lines(spark, root), as_of)


UNSOLD_STOCK_SQL = _stock_sql(DEFAULT_STOCK_DATE).rstrip() + "," + SALES_LINES_SQL.replace(
    "WITH items AS", "items AS", 1
) + """
SELECT s.store_id, s.product_id, s.quantity FROM stock s
WHERE s.quantity > 0 AND NOT EXISTS (
  SELECT 1 FROM lines l WHERE l.product_id = s.product_id AND l.order_date <= DATE '2023-12-31')
"""


def unsold(stock: DataFrame, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Positive stock rows of products that never sold anywhere up to ``as_of``."""
    sold = lines.where(F.col("order_date") <= F.lit(as_of)).select("product_id").dropDuplicates()
    held = stock.where(F.col("quantity") > 0).select("store_id", "product_id", "quantity")
    return held.join(sold, "product_id", "left_anti").select("store_id", "product_id", "quantity")


def unsold_stock(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_STOCK_DATE) -> DataFrame:
    """Stock held at ``as_of`` for products that never sold anywhere up to that date."""
    return unsold(stock_at(read_table(spark, root, "stocks"), as_of), read_sales_lines(spark, root), as_of)


STOCK_VALUE_BY_STORE_SQL = _stock_sql(DEFAULT_STOCK_DATE).rstrip() + """,
price AS (
  SELECT product_id, list_price AS price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
      ORDER BY landed_at DESC, list_price ASC NULLS LAST) AS rn
    FROM products WHERE landed_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' AND product_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT s.store_id,
       CAST(sum(CASE WHEN s.quantity > 0 THEN s.quantity END) AS BIGINT) AS units,
       CAST(sum(CASE WHEN s.quantity > 0 AND p.price IS NOT NULL THEN s.quantity END) AS BIGINT) AS priced_units,
       sum(CASE WHEN s.quantity > 0 AND p.price IS NOT NULL THEN s.quantity * p.price END) AS value,
       count(CASE WHEN s.quantity > 0 AND p.price IS NULL THEN 1 END) AS unpriced_rows
FROM stock s LEFT JOIN price p ON s.product_id = p.product_id
GROUP BY 1
"""


def stock_value(stock: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """Positive units, priced units, value and unpriced rows of stock per store."""
    prices = latest_one_per_key(
        products.where(F.col("landed_at") < end_of_day(as_of)).where(F.col("product_id").isNotNull())
        .select("product_id", "list_price", "landed_at"),
        ["product_id"],
        [F.col("landed_at").desc(), F.asc_nulls_last("list_price")],
    ).select("product_id", F.col("list_price").alias("price"))
    joined = stock.join(prices, "product_id", "left")
    pos = F.col("quantity") > 0
    priced = pos & F.col("price").isNotNull()
    return joined.groupBy("store_id").agg(
        F.sum(F.when(pos, F.col("quantity"))).alias("units"),
        F.sum(F.when(priced, F.col("quantity"))).alias("priced_units"),
        F.sum(F.when(priced, F.col("quantity") * F.col("price"))).alias("value"),
        F.count(F.when(pos & F.col("price").isNull(), F.lit(1))).alias("unpriced_rows"),
    )


def stock_value_by_store(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_STOCK_DATE) -> DataFrame:
    """Value of stock on hand per store at ``as_of``, priced at current catalogue prices."""
    return stock_value(stock_at(read_table(spark, root, "stocks"), as_of), read_table(spark, root, "products"), as_of)


# ----------------------------------------------------------- fulfilment

ORDER_FULFILMENT_DAYS_SQL = """
WITH h AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
      ORDER BY landed_at DESC, store_id ASC NULLS LAST, order_date ASC NULLS LAST, customer_id ASC NULLS LAST,
               staff_id ASC NULLS LAST, order_status ASC NULLS LAST, shipped_date ASC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM store_orders)) WHERE rn = 1
)
SELECT store_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
       avg(shipped_date - order_date) AS avg_days, CAST(max(shipped_date - order_date) AS INTEGER) AS max_days
FROM h WHERE order_status = 4 AND order_date IS NOT NULL AND shipped_date IS NOT NULL
GROUP BY 1, 2
"""


def fulfilment_days(store_orders: DataFrame) -> DataFrame:
    """Average and maximum order-to-shipment days per store and month, completed orders only.

    Each order counts in its current version: latest landing, ties broken by
    store, order date, customer, staff, status and shipped date (NULL last),
    so a re-send carrying a shipped date wins over one without it.
    """
    headers = latest_one_per_key(
        store_orders,
        ["order_id"],
        [F.col("landed_at").desc()]
        + [F.asc_nulls_last(c) for c in
           ("store_id", "order_date", "customer_id", "staff_id", "order_status", "shipped_date")],
    )
    done = headers.where(
        (F.col("order_status") == 4) & F.col("order_date").isNotNull() & F.col("shipped_date").isNotNull()
    )
    days = F.datediff("shipped_date", "order_date")
    return done.groupBy("store_id", month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(days).alias("avg_days"),
        F.max(days).alias("max_days"),
    )


def order_fulfilment_days(spark: SparkSession, root: str) -> DataFrame:
    """Shipping speed per store and month over completed orders."""
    return fulfilment_days(read_table(spark, root, "store_orders"))
