"""Current-version selection over feeds that re-send rows.

Growing feeds re-send rows: exact copies, and newer versions of the same key
told apart by their landing instant. These operators pick current versions
with one shuffle on the key. Spark plans ``rank``/``row_number`` filters with a
map-side group limit, so a key holding a large share of all rows is cut down
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str = "landed_at",
    before: Column | None = None,
) -> DataFrame:
    """Rows holding the greatest ``order_col`` of their key; all distinct ties kept.

    Exact copies count once. Rows whose key has a NULL part match no other
    row (as in a keyed upsert), so each of them is kept. ``before`` optionally
    restricts the rows to those with ``order_col`` strictly before an instant.
    """
    if before is not None:
        df = df.where(F.col(order_col) < before)
    # Collapse copies first: partial aggregation removes them map-side, so a
    # hot group of identical rows never reaches one task whole.
    distinct = df.dropDuplicates()
    keyed = distinct.where(~_any_null(keys))
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    current = keyed.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")
    return current.unionByName(distinct.where(_any_null(keys)))


def latest_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Exactly one row per key: the first by ``order_by`` (which decides ties).

    NULL key values form one group, as in SQL ``PARTITION BY``.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def smallest_tuple_per_key(df: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """One row per ``key`` with the smallest ``attrs`` tuple, NULL after every value.

    Distinct (key, attrs) tuples are formed first with map-side partial
    aggregation, so a key repeated on millions of rows shrinks to its few
    distinct tuples before the per-key pick.
    """
    order = [F.asc_nulls_last(a) for a in attrs]
    return latest_one_per_key(df.select(key, *attrs).dropDuplicates(), [key], order)
