"""Corrections of a stored warehouse: a month loaded again, customers erased."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.operators.joins import anti_join_null_safe, sent_if_small
from starlane.plans import warehouse as W
from starlane.sources.tables import LOAD, TableStore

MONTH, UNDATED = "_month", "undated"


def month_slice(day: Column) -> Column:
    """Name of the slice that holds a sales row: its month, or ``undated``."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit(UNDATED))


def store_fact_by_month(store: TableStore, fact: DataFrame) -> None:
    """Store the sales fact in slices by month, so that one month can be exchanged."""
    store.replace("gold", "fact_sales", fact.withColumn(MONTH, month_slice(F.col("order_date"))), MONTH, [UNDATED])


def reload_month(store: TableStore, sales: DataFrame, month: dt.date) -> None:
    """Replace one month of the sales fact by the current ``sales``; all other months stay as they are.

    Members that the stored dimensions lack are added first, and stored keys never change. Undated
    fact rows whose line is among the new rows are removed, because their order has arrived. Both
    slices change in one commit, so a job that stops before it leaves the old month whole.
    """
    for dim in W.MEMBER_DIMENSIONS:
        store.append("gold", dim.name, W.new_dimension_members(sales, store.read("gold", dim.name), dim))
    dims = [store.read("gold", dim.name) for dim in (W.DIM_PRODUCTS, W.DIM_CUSTOMERS, W.DIM_STAFFS, W.DIM_STORES)]
    first = month.replace(day=1)
    inside = (F.col("order_date") >= F.lit(first)) & (F.col("order_date") < F.add_months(F.lit(first), 1))
    of_month = sales.where(inside)
    rows = W.fact_sales(of_month, *dims, store.read("gold", "dim_date")).withColumn(MONTH, month_slice(F.col("order_date")))
    undated = store.read_slices("gold", "fact_sales").where(F.col(MONTH) == UNDATED)
    undated = anti_join_null_safe(undated, of_month, ["order_id", "item_id"])
    store.replace("gold", "fact_sales", rows.unionByName(undated), MONTH, [f"{first:%Y-%m}", UNDATED])


# Tables that name customers, with the columns that are emptied; NULL: the whole row goes.
ERASED = (
    ("gold", "fact_sales", "customer_sk", ("customer_sk",)),
    ("gold", "dim_customers", "customer_id", None),
    ("silver", "orders_sales", "customer_id", ("customer_id", "customer_name")),
    ("bronze", "store_orders", "customer_id", ("customer_id",)),
    ("bronze", "customers", "customer_id", None),
)


def _erase(store: TableStore, layer: str, name: str, column: str, emptied: tuple[str, ...] | None, keys: DataFrame) -> int:
    """Delete rows whose ``column`` is among ``keys``, or empty some of their columns; returns how many."""
    listed = keys.select(F.col(keys.columns[0]).alias("_key")).withColumn("_listed", F.lit(True))

    def marked(rows: DataFrame) -> DataFrame:
        return rows.join(listed, F.col(column) == F.col("_key"), "left").drop("_key")

    stored = store.read_slices(layer, name)
    # A number per load that holds a listed customer; all other loads keep their files.
    found = {r[LOAD]: r["n"] for r in marked(stored.select(column, LOAD)).where("_listed").groupBy(LOAD).agg(F.count("*").alias("n")).collect()}
    if found:
        rows = marked(stored.where(F.col(LOAD).isin(list(found))))
        if emptied is None:
            rows = rows.where("_listed is null")
        else:
            rows = rows.withColumns({c: F.when(F.col("_listed").isNull(), F.col(c)) for c in emptied})
        store.replace(layer, name, rows.select(stored.columns), LOAD, sorted(found))
    return sum(found.values())


def erase_customers(store: TableStore, listed: DataFrame) -> DataFrame:
    """Remove customers from every layer; their sales stay, as sales to guests.

    ``listed`` has ``customer_id``. Loads that hold a listed customer are written anew in place of
    the old files, so no stored copy is left. The fact goes first, while the dimension still tells
    which keys to empty, so a run that stopped part-way is finished by another. Returns a row
    per table: layer, table_name, rows_deleted and rows_changed.
    """
    listed = listed.select("customer_id").where("customer_id is not null").distinct().persist()
    members = store.read("gold", "dim_customers").join(sent_if_small(listed), "customer_id", "left_semi")
    members = members.select("customer_sk").distinct().persist()
    try:
        # Requests are few beside the tables, so the tables' rows stay where they are.
        keys = {"customer_sk": sent_if_small(members), "customer_id": sent_if_small(listed)}
        counts = []
        for layer, name, column, emptied in ERASED:
            n = _erase(store, layer, name, column, emptied, keys[column])
            counts.append((layer, name, n if emptied is None else 0, 0 if emptied is None else n))
    finally:
        listed.unpersist()
        members.unpersist()
    return store.spark.createDataFrame(counts, "layer string, table_name string, rows_deleted bigint, rows_changed bigint")
