"""Validation jobs over raw feeds: repeats, dangling references, quarantine, late rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlane.functions.columns import utc_date


def duplicate_counts(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, distinct rows and repeated key values (null-safe) of one feed, as one row."""
    # One scan: equal rows first, then keys. groupBy puts NULL key parts in one group.
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = distinct.groupBy(*keys).agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
    )


def duplicate_report(feeds: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per feed: row_count, distinct_rows and repeated_keys."""
    parts = [duplicate_counts(name, df, keys[name]) for name, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reference_counts(
    from_name: str, source: DataFrame, from_col: str, to_name: str, target: DataFrame, to_col: str
) -> DataFrame:
    """Rows, NULL rows, dangling rows and dangling values of one reference, as one row.

    Referring values are counted per value first (partial aggregation), so a
    value repeated on a third of the rows costs one row in the join.
    """
    per_value = source.groupBy(F.col(from_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    known = target.select(F.col(to_col).alias("_k")).where(F.col("_k").isNotNull()).dropDuplicates()
    joined = per_value.join(known, per_value["_v"] == known["_k"], "left")
    dangling = F.col("_v").isNotNull() & F.col("_k").isNull()
    return joined.groupBy().agg(
        F.lit(from_name).alias("from_column"),
        F.lit(to_name).alias("to_column"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(dangling, F.col("_n"))), F.lit(0)).cast("long").alias("dangling_rows"),
        F.count(F.when(dangling, F.lit(1))).alias("dangling_values"),
    )


def orphan_report(feeds: Mapping[str, DataFrame], references: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per reference ``('table.column', 'table.column')``."""
    parts = []
    for src, dst in references:
        st, sc = src.split(".")
        dt_, dc = dst.split(".")
        parts.append(reference_counts(src, feeds[st], sc, dst, feeds[dt_], dc))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_reason(order_items: DataFrame, store_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with ``reason``: the first failed check, NULL for a valid line.

    Checks in order: null_product, unknown_product, unknown_order,
    zero_quantity. Negative quantities are returns and pass.
    """
    known_products = products.select(F.col("product_id").alias("_kp")).where(F.col("_kp").isNotNull()).dropDuplicates()
    known_orders = store_orders.select(F.col("order_id").alias("_ko")).where(F.col("_ko").isNotNull()).dropDuplicates()
    x = order_items.join(known_products, order_items["product_id"] == known_products["_kp"], "left")
    x = x.join(known_orders, x["order_id"] == known_orders["_ko"], "left")
    reason = (
        F.when(F.col("product_id").isNull(), F.lit("null_product"))
        .when(F.col("_kp").isNull(), F.lit("unknown_product"))
        .when(F.col("_ko").isNull(), F.lit("unknown_order"))
        .when(F.col("quantity") == 0, F.lit("zero_quantity"))
    )
    return x.select(*order_items.columns, reason.alias("reason"))


def late_headers(store_orders: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Order headers landing more than ``min_lag_days`` after their order date.

    ``skipped`` tells whether a daily high-water-mark load would drop the row:
    its order date is on or before the greatest order date among rows landed
    on earlier UTC dates. That mark is computed per landing date (one row per
    day) and joined back.
    """
    dated = store_orders.where(F.col("order_date").isNotNull()).withColumn("_day", utc_date("landed_at"))
    per_day = dated.groupBy("_day").agg(F.max("order_date").alias("_day_max"))
    # One row per landing day: a single ordered window over a few thousand rows.
    marks = per_day.select(
        "_day",
        F.max("_day_max").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)).alias("_mark"),
    )
    lag = F.datediff(F.col("_day"), F.col("order_date"))
    late = dated.withColumn("lag_days", lag).where(F.col("lag_days") > min_lag_days)
    # One row per landing day: bounded by the calendar span, not by data volume.
    joined = late.join(F.broadcast(marks), "_day", "left")
    skipped = F.coalesce(F.col("order_date") <= F.col("_mark"), F.lit(False))
    return joined.select("order_id", "order_date", "landed_at", "lag_days", skipped.alias("skipped"))
