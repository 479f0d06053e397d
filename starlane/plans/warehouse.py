"""Silver and gold tables of the retail star schema, as DataFrame functions.

silver ``orders_sales``     one denormalised row per order line
silver ``stocks_snapshot``  current stock per store and product, stamped with a run date
gold   ``dim_products``, ``dim_customers``, ``dim_staffs``, ``dim_stores``
                            one member per id seen in sales, dense surrogate key
gold   ``dim_date``         daily calendar with a ``yyyyMMdd`` key
gold   ``fact_sales``       sales rows with five surrogate keys
gold   ``fact_stocks``      snapshot rows with product, store and date keys

All functions are pure: DataFrames in, DataFrame out. Storage and load
strategy live in :mod:`starlane.plans.pipeline`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.functions.columns import date_key, date_parts, full_name
from starlane.operators.joins import anti_join_null_safe, rows_with_missing_keys, sent_if_small
from starlane.operators.keys import dense_keys
from starlane.operators.latest import smallest_tuple_per_key

SALES_COLUMNS = (
    "product_id", "product_name", "brand_name", "category_name",
    "customer_id", "customer_name", "staff_id", "staff_name",
    "store_id", "store_name", "order_id", "item_id", "order_date",
    "quantity", "list_price", "discount",
)

CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


# ------------------------------------------------------------------ silver

def orders_sales(
    order_items: DataFrame,
    store_orders: DataFrame,
    products: DataFrame,
    brands: DataFrame,
    categories: DataFrame,
    customers: DataFrame,
    staffs: DataFrame,
    stores: DataFrame,
    sent_product: bool = False,
) -> DataFrame:
    """Denormalise every order line through seven left joins.

    Every line is kept; a key present k times in a looked-up table repeats the
    line k times. Ids come from the looked-up side, so a dangling id becomes
    NULL. Names are ``first || ' ' || last`` and NULL when either part is.
    ``sent_product`` adds ``sent_product_id``, the product id as the line gave it.

    Plan: customers are joined to the order headers, of which there are several
    times fewer than lines; a left join through the header gives the same rows
    as one after it. Lines and headers meet on ``order_id``. The catalogue is
    sent to all executors while it is small enough, so the joined rows aren't
    shuffled again, and a hot product needs no task of its own. Names of staffs,
    stores, brands and categories come last, so no shuffle carries them.
    """
    lines = order_items.select(
        "order_id", "item_id", F.col("product_id").alias("_line_product_id"),
        "quantity", "list_price", "discount",
    )
    headers = store_orders.select("order_id", "customer_id", "staff_id", "store_id", "order_date")
    cust, staff, store, b, c = (
        customers.select(F.col("customer_id").alias("_c_id"), "customer_id", full_name().alias("customer_name")),
        staffs.select(F.col("staff_id").alias("_s_id"), "staff_id", full_name().alias("staff_name")),
        stores.select(F.col("store_id").alias("_st_id"), "store_id", "store_name"),
        brands.select(F.col("brand_id").alias("_b_id"), "brand_name"),
        categories.select(F.col("category_id").alias("_k_id"), "category_name"),
    )
    h = headers.select(
        F.col("order_id").alias("_h_order_id"), F.col("customer_id").alias("_h_customer_id"),
        F.col("staff_id").alias("_h_staff_id"), F.col("store_id").alias("_h_store_id"), "order_date",
    )
    h = h.join(cust, h["_h_customer_id"] == cust["_c_id"], "left").drop("_h_customer_id", "_c_id")
    prod = sent_if_small(products.select("product_id", "product_name", "brand_id", "category_id"))

    x = lines.join(h, lines["order_id"] == h["_h_order_id"], "left").drop("_h_order_id")
    x = x.join(prod, x["_line_product_id"] == prod["product_id"], "left")
    x = x.join(staff, x["_h_staff_id"] == staff["_s_id"], "left")
    x = x.join(store, x["_h_store_id"] == store["_st_id"], "left")
    x = x.join(b, x["brand_id"] == b["_b_id"], "left").join(c, x["category_id"] == c["_k_id"], "left")
    sent = [F.col("_line_product_id").alias("sent_product_id")] if sent_product else []
    return x.select(*SALES_COLUMNS, *sent)


# --------------------------------------------------------------- dimensions

@dataclass(frozen=True)
class Dimension:
    """A member dimension drawn from silver sales: key, surrogate key, attributes."""

    name: str
    id_col: str
    sk_col: str
    attrs: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.sk_col, self.id_col, *self.attrs)


DIM_PRODUCTS = Dimension("dim_products", "product_id", "product_sk", ("product_name", "brand_name", "category_name"))
DIM_CUSTOMERS = Dimension("dim_customers", "customer_id", "customer_sk", ("customer_name",))
DIM_STAFFS = Dimension("dim_staffs", "staff_id", "staff_sk", ("staff_name",))
DIM_STORES = Dimension("dim_stores", "store_id", "store_sk", ("store_name",))
MEMBER_DIMENSIONS = (DIM_PRODUCTS, DIM_CUSTOMERS, DIM_STAFFS, DIM_STORES)


def dimension_members(sales: DataFrame, dim: Dimension) -> DataFrame:
    """One member per distinct id (NULL is one member) with its smallest attribute tuple."""
    return smallest_tuple_per_key(sales, dim.id_col, dim.attrs)


def build_dimension(sales: DataFrame, dim: Dimension, start: int = 1) -> DataFrame:
    """Members numbered ``start..`` in ascending id order, the NULL member last."""
    members = dimension_members(sales, dim)
    return dense_keys(members, dim.id_col, dim.sk_col, start=start).select(*dim.columns)


def new_dimension_members(sales: DataFrame, stored: DataFrame, dim: Dimension) -> DataFrame:
    """Members of ``sales`` whose id (null-safe) is not stored, numbered after the stored keys.

    Stored members never change. A stored NULL member blocks only a new NULL
    member, never every candidate as SQL ``NOT IN`` would.
    """
    top = stored.agg(F.max(dim.sk_col)).first()[0]
    start = (int(top) + 1) if top is not None else 1
    fresh = anti_join_null_safe(dimension_members(sales, dim), stored, [dim.id_col])
    return dense_keys(fresh, dim.id_col, dim.sk_col, start=start).select(*dim.columns)


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Daily calendar from ``start`` to ``end`` inclusive.

    Generated from ``spark.range`` so the days are spread over tasks; the key
    of a day is its position, so ``date_sk`` is dense and needs no sort.
    """
    days = (end - start).days + 1
    base = spark.range(0, days).select(
        (F.col("id") + 1).alias("date_sk"), F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    )
    return base.select("date_sk", date_key("date").alias("date_id"), "date", *date_parts("date"))


# -------------------------------------------------------------------- facts

FACT_SALES_COLUMNS = (
    "product_sk", "customer_sk", "staff_sk", "store_sk", "date_sk",
    "item_id", "order_id", "order_date", "quantity", "list_price", "discount",
)


def _key_table(dim: DataFrame, id_col: str, sk_col: str) -> DataFrame:
    return dim.select(F.col(id_col).alias(f"_k_{sk_col}"), sk_col).where(F.col(f"_k_{sk_col}").isNotNull())


def _lookup(rows: DataFrame, key: DataFrame, id_col: str, sk_col: str) -> DataFrame:
    """Left-join ``rows`` to a dimension's (id, sk) table; NULL or unknown ids give NULL keys."""
    return rows.join(key, rows[id_col] == key[f"_k_{sk_col}"], "left").drop(f"_k_{sk_col}")


def _lookups(rows: DataFrame, dims: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Several key lookups, each against the dimension's (id, sk) columns.

    Only a dimension of more than some million members makes the rows move.
    """
    for dim, id_col, sk_col in dims:
        rows = _lookup(rows, sent_if_small(_key_table(dim, id_col, sk_col)), id_col, sk_col)
    return rows


def _date_lookup(rows: DataFrame, date_col: str, calendar: DataFrame) -> DataFrame:
    # The calendar's size is fixed by its date range, so broadcasting it is safe.
    cal = F.broadcast(calendar.select(F.col("date_id").alias("_k_date_id"), "date_sk"))
    return rows.join(cal, date_key(date_col) == cal["_k_date_id"], "left").drop("_k_date_id")


def fact_sales(
    sales: DataFrame,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    dim_staffs: DataFrame,
    dim_stores: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Each sales row with its five surrogate keys, ids, date and measures."""
    x = _lookups(sales, [
        (dim_products, "product_id", "product_sk"),
        (dim_customers, "customer_id", "customer_sk"),
        (dim_staffs, "staff_id", "staff_sk"),
        (dim_stores, "store_id", "store_sk"),
    ])
    x = _date_lookup(x, "order_date", calendar)
    return x.select(*FACT_SALES_COLUMNS)


LINE_KEY = ("order_id", "item_id", "sent_product_id")


def late_sales(sales: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Dated sales rows whose line is not in the fact yet, for a repair load.

    Loads by high-water mark skip orders that arrive late. ``stored_lines``
    holds the line keys of all rows the fact has taken; keys are compared
    null-safely, so a re-sent line of a stored key adds nothing.
    """
    return rows_with_missing_keys(sales.where(F.col("order_date").isNotNull()), stored_lines, LINE_KEY)


def stocks_snapshot(stock_state: DataFrame, as_of: dt.date) -> DataFrame:
    """The stock state stamped with the run date ``dt_stock``."""
    return stock_state.select("store_id", "product_id", "quantity", F.lit(as_of).alias("dt_stock"))


def fact_stocks(
    snapshot: DataFrame, dim_products: DataFrame, dim_stores: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Snapshot rows with product, store and date keys; unsold products get a NULL key."""
    x = _lookups(snapshot, [(dim_products, "product_id", "product_sk"), (dim_stores, "store_id", "store_sk")])
    x = _date_lookup(x, "dt_stock", calendar)
    return x.select("product_sk", "store_sk", "date_sk", "quantity")


def fact_stock_mark(fact: DataFrame, calendar: DataFrame):
    """Latest calendar date reached from a stock fact's ``date_sk`` (None when empty)."""
    cal = F.broadcast(calendar.select(F.col("date_sk").alias("_sk"), "date"))
    return fact.join(cal, fact["date_sk"] == cal["_sk"], "left").agg(F.max("date")).first()[0]
