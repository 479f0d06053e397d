"""Customers across their records: registered twice, and as they were at each sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlane.functions.columns import utc_date
from starlane.operators.components import connected_components
from starlane.plans.history_jobs import DIM_CUSTOMERS_HISTORY_SQL, store_customer_versions
from starlane.plans.sales import SALES_LINES_SQL, read_sales_lines
from starlane.session import new_work_folder
from starlane.sources.feeds import read_table
from starlane.sources.tables import TableStore

CUSTOMER_DUPLICATES_SQL = r"""
WITH RECURSIVE used AS (
  SELECT DISTINCT customer_id AS id, 'e' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS contact FROM customers
  UNION SELECT customer_id, 'p' || regexp_replace(phone, '[^0-9]', '', 'g') FROM customers
),
links AS (
  SELECT DISTINCT a.id AS a, b.id AS b FROM used a JOIN used b ON a.contact = b.contact AND a.id <> b.id AND length(a.contact) > 1
),
reached AS (SELECT a AS id, a AS other FROM links UNION SELECT r.id, l.b FROM reached r JOIN links l ON r.other = l.a)
SELECT id AS customer_id, min(other) AS group_id FROM reached GROUP BY 1
"""

FACT_SALES_CUSTOMER_VERSIONS_SQL = SALES_LINES_SQL + ", dim AS (" + DIM_CUSTOMERS_HISTORY_SQL + """),
first AS (SELECT customer_id, min_by(customer_sk, valid_from) AS customer_sk FROM dim GROUP BY 1)
SELECT coalesce(d.customer_sk, f.customer_sk) AS customer_sk, l.order_id, l.item_id, l.product_id, l.store_id, l.order_date,
       l.quantity, l.list_price, l.discount
FROM (SELECT *, CAST(order_date + 1 AS TIMESTAMP) AS day_end FROM lines) l
ASOF LEFT JOIN (SELECT *, timezone('UTC', valid_from) AS start FROM dim) d ON l.customer_id = d.customer_id AND l.day_end > d.start
LEFT JOIN first f ON l.customer_id = f.customer_id
"""


def duplicate_groups(customers: DataFrame) -> DataFrame:
    """Customer ids that share an e-mail address or phone number, directly or through others.

    E-mails are compared in lower case without surrounding white space, phone numbers by their
    digits; what is empty then links nobody. All ids with one contact are tied to the smallest of
    them, so a number that a million customers share makes a million links, not all pairs.
    Returns customer_id and group_id (the smallest id of the group) for groups of at least two.
    """
    contact = F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), F.lower(F.regexp_replace("email", r"^\s+|\s+$", "")).alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.regexp_replace("phone", "[^0-9]", "").alias("value"))))
    used = customers.where("customer_id is not null").select("customer_id", contact.alias("contact"))
    used = used.where("contact.value <> ''").distinct()
    smallest = used.groupBy("contact").agg(F.min("customer_id").alias("a"))
    links = used.join(smallest, "contact").where("a < customer_id").select("a", F.col("customer_id").alias("b"))
    return connected_components(links).toDF("customer_id", "group_id")


def customer_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Customers registered more than once, by all e-mails and phone numbers they ever had."""
    return duplicate_groups(read_table(spark, root, "customers"))


def versions_on_days(versions: DataFrame, days: DataFrame) -> DataFrame:
    """The customer version valid at the end of each of ``days`` (customer_id, order_date).

    ``versions`` has customer_id, customer_sk and valid_from, with keys that rise with valid_from
    within a customer. Days before a customer's first version get that one. Versions are first
    reduced to the last of each day, so a customer has at most one row per day in the window.
    """
    starts = versions.groupBy("customer_id", utc_date("valid_from").alias("order_date")).agg(
        F.min("customer_sk").alias("first"), F.max("customer_sk").alias("last"))
    every = starts.unionByName(days.distinct(), allowMissingColumns=True).where("customer_id is not null")
    own = Window.partitionBy("customer_id")
    # Without explicit rows, a window in order includes all rows of the same day.
    valid = F.coalesce(F.max("last").over(own.orderBy("order_date")), F.min("first").over(own))
    return every.select("customer_id", "order_date", valid.alias("customer_sk")).distinct()


def fact_sales_customer_versions(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact whose customer key points to the version of the customer at the time of the order."""
    store = TableStore(spark, new_work_folder(spark, "sales-by-customer-version"))
    versions = store_customer_versions(store, read_table(spark, root, "customers"))
    days = read_table(spark, root, "store_orders").where("order_date is not null").select("customer_id", "order_date")
    keys = versions_on_days(versions, days)
    fact = read_sales_lines(spark, root).join(keys, ["customer_id", "order_date"], "left")
    store.write_first("gold", "fact_sales_customer_versions", fact.select(
        "customer_sk", "order_id", "item_id", "product_id", "store_id", "order_date", "quantity", "list_price", "discount"))
    return store.read("gold", "fact_sales_customer_versions")
