"""Dense surrogate keys (1..N without gaps) computed without a global sort task.

A window ordered over the whole table runs in a single task. Instead the
members are split into key ranges using approximate quantiles as cut points;
each range is numbered by its own window task, and every range adds the
exact count of the ranges before it. Only the cut points and per-range counts
(one scalar per range) pass through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.session import reliable_checkpoint

from starlane.operators.layout import range_bucket

# Members per numbering task; keeps each task's sort comfortably in memory.
ROWS_PER_RANGE = 1_000_000


def dense_keys(
    members: DataFrame,
    order_col: str,
    key_name: str,
    start: int = 1,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Number ``members`` start, start+1, ... in ascending ``order_col``, NULL last.

    ``order_col`` must be numeric and identify the member (one row per value),
    which is how dimension members are built. Up to ``rows_per_range``
    members are numbered by one ordered window task; beyond that the
    members are split into key ranges numbered in parallel.
    """
    col = F.col(order_col)
    # Members are read several times below (count, cut points, numbering);
    # a reliable checkpoint keeps the upstream plan from running again.
    members = reliable_checkpoint(members)
    total = members.where(col.isNotNull()).count()
    ranges = max(1, math.ceil(total / rows_per_range))
    if ranges == 1:
        # Few enough members for one task: number them with a single ordered window.
        w = Window.orderBy(F.asc_nulls_last(order_col))
        return members.withColumn(key_name, (F.lit(start - 1) + F.row_number().over(w)).cast("long"))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(members.approxQuantile(order_col, probs, 1.0 / (10 * ranges))))
    bucket = F.when(col.isNull(), F.lit(len(cuts) + 1)).otherwise(range_bucket(col, cuts))
    tagged = members.withColumn("_range", bucket.cast("int"))
    counts = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # A handful of rows, one per range: a single-task window is fine here.
    offsets = counts.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_offset"),
    )
    within = Window.partitionBy("_range").orderBy(F.asc_nulls_last(order_col))
    numbered = tagged.join(F.broadcast(offsets), "_range").withColumn(
        key_name,
        (F.lit(start - 1) + F.col("_offset") + F.row_number().over(within)).cast("long"),
    )
    return numbered.drop("_range", "_offset")


def dense_keys_by(rows: DataFrame, order: Sequence[Column], key_name: str) -> DataFrame:
    """Number ``rows`` 1, 2, ... in the order of several columns, in parallel.

    The rows are sorted into ranges, one per task, and stored; each row's key is its place in its
    range plus the rows of the ranges before. Rows that share the first column, however many, can
    lie in several ranges. The order should leave no ties.
    """
    placed = reliable_checkpoint(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per range.
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    numbered = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    place = F.col("_at").bitwiseAND((1 << 33) - 1)
    return numbered.withColumn(key_name, F.col("_before") + place + 1).drop("_part", "_before", "_at")
