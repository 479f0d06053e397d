"""Join helpers: small sides sent to all executors, null-safe anti joins, SQL NOT IN."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlane.session import reliable_checkpoint

SENT_BYTES = 200_000_000


def sent_if_small(side: DataFrame) -> DataFrame:
    """``side``, marked for broadcast if its rows take at most 200 MB in memory; else a join may shuffle.

    Spark's own threshold is far lower, so a wide table would be shuffled to meet a catalogue of a
    few MB. The rows are measured, so ``side`` should be cheap to read: a stored table or a cached one.
    """
    text = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in side.schema.fields if isinstance(f.dataType, T.StringType)]
    row = sum(text, F.lit(8 * (len(side.columns) + 2)))
    size = side.agg(F.sum(row.cast("long"))).first()[0] or 0
    return F.broadcast(side) if size <= SENT_BYTES else side


def anti_join_null_safe(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``source`` whose key (compared null-safely) occurs in no ``target`` row."""
    t = target.select(*keys).dropDuplicates()
    t = t.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    cond = None
    for k in keys:
        c = source[k].eqNullSafe(t[f"_t_{k}"])
        cond = c if cond is None else cond & c
    return source.join(t, cond, "left_anti")


def missing_keys(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys of ``source`` (NULLs equal each other) that occur in no ``target`` row.

    Keys are grouped, not joined: copies meet within each task first, and both sides are shuffled once.
    """
    marked = source.select(*keys, F.lit(False).alias("_known")).unionByName(target.select(*keys, F.lit(True).alias("_known")))
    return marked.groupBy(*keys).agg(F.bool_or("_known").alias("_known")).where("not _known").drop("_known")


def rows_with_missing_keys(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of :func:`anti_join_null_safe`, for a ``source`` that ``target`` holds mostly or wholly.

    Only keys are compared; the few that are missing are then sent to where the rows are.
    """
    missing = reliable_checkpoint(missing_keys(source, target, keys)).toDF(*(f"_m_{k}" for k in keys))
    same = [source[k].eqNullSafe(missing[f"_m_{k}"]) for k in keys]
    return source.join(sent_if_small(missing), same, "left_semi")


def not_in(source: DataFrame, column: str, values: DataFrame, values_column: str | None = None) -> DataFrame:
    """Rows of ``source`` for which ``column NOT IN (values)`` is true in SQL logic.

    One NULL among the values rejects every row; a NULL ``column`` passes only
    when the values are empty. The two conditions are read as scalars, and the
    rest is an equi anti join that shuffles on the key, so neither side has to
    fit in one task the way a null-aware broadcast anti join would require.
    """
    vc = values_column or column
    vals = values.select(F.col(vc).alias("_v"))
    if vals.where(F.col("_v").isNull()).limit(1).count() > 0:
        return source.limit(0)
    if vals.limit(1).count() == 0:
        return source
    present = vals.dropDuplicates()
    return source.where(F.col(column).isNotNull()).join(
        present, source[column] == present["_v"], "left_anti"
    )
