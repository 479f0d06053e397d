"""Load and merge operators over plain DataFrames.

Each returns the rows to write (or the table after the merge); storage is the
caller's concern. Merges are joins: no ``MERGE`` statement is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.operators.joins import rows_with_missing_keys


class DuplicateSourceKeyError(ValueError):
    """A merge source holds more than one row for a key."""


def high_water_mark(df: DataFrame, col: str):
    """Greatest non-NULL value of ``col`` (None for an empty or all-NULL input)."""
    return df.agg(F.max(col)).first()[0]


def watermark_filter(df: DataFrame, col: str, mark) -> DataFrame:
    """Rows strictly after ``mark``; NULL values never pass. No mark: every non-NULL row."""
    cond = F.col(col).isNotNull()
    if mark is not None:
        cond = cond & (F.col(col) > F.lit(mark))
    return df.where(cond)


def watermark_append(target: DataFrame, source: DataFrame, col: str, undated_if_empty: bool = False) -> DataFrame:
    """Source rows dated strictly after the target's high-water mark on ``col``.

    Late rows (on or before the mark) are skipped by design; feeds with late
    rows use :func:`anti_join_append`. Rows without a date are never appended,
    except to an empty target with ``undated_if_empty``: it takes every row.
    """
    mark = high_water_mark(target, col)
    if undated_if_empty and mark is None and target.isEmpty():
        return source
    return watermark_filter(source, col, mark)


def anti_join_append(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose composite key (null-safe) is absent from the target.

    Duplicates within the source are all kept, so a replay of the same batch
    adds nothing while a first delivery keeps its repeated rows.
    """
    return rows_with_missing_keys(source, target, keys)


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k] == right[f"_s_{k}"]
        cond = c if cond is None else cond & c
    return cond


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key equals no target key (NULL keys match nothing).

    Changed versions of known keys are ignored and nothing is deleted; the
    merged table is ``target`` plus these rows.
    """
    known = target.select(*[F.col(k).alias(f"_s_{k}") for k in keys]).dropDuplicates()
    return source.join(known, _key_match(source, known, keys), "left_anti")


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise when any non-NULL key occurs on more than one row."""
    nonnull = df
    for k in keys:
        nonnull = nonnull.where(F.col(k).isNotNull())
    dup = nonnull.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateSourceKeyError(f"source repeats key {dup[0].asDict()}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target after an upsert: matched keys take every source column, new keys are inserted.

    Presence flags decide which side wins, so a source NULL replaces a stored
    value. Source keys must be unique; rows with a NULL key match nothing.
    """
    require_unique_keys(source, keys)
    cols = target.columns
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_in_source"))
    t = target.withColumn("_in_target", F.lit(True))
    joined = t.join(s, _key_match(t, s, keys), "full_outer")
    took = F.col("_in_source").isNotNull()
    return joined.select(*[F.when(took, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in cols])


def merge_update(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    updates: Mapping[str, str | Column],
) -> DataFrame:
    """Set chosen columns on target rows whose key the source holds; insert nothing.

    ``updates`` maps a target column to a source column name (or an
    expression over ``_s_<column>`` names). Target rows keep their
    multiplicity; the source must hold each key once.
    """
    require_unique_keys(source, keys)
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in source.columns], F.lit(True).alias("_in_source"))
    joined = target.join(s, _key_match(target, s, keys), "left")
    matched = F.col("_in_source").isNotNull()
    out = []
    for c in target.columns:
        if c in updates:
            expr = updates[c]
            expr = F.col(f"_s_{expr}") if isinstance(expr, str) else expr
            out.append(F.when(matched, expr).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
