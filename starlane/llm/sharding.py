"""Globally sorted shards of near-equal size, by histogram sort.

The executors count the exact bytes between candidate borders. Where a shard has to end inside an
interval, or an interval is too full, finer candidates are counted until every shard ends within
the tolerance. Only then do the rows move, once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlane.session import stored

_PROBES, _FINER = 4096, 64      # intervals of the first pass, and those that a later pass makes of one
_ZERO = 2**63                   # longs are counted from the smallest


def _positions(key: pd.Series, tie: pd.Series) -> np.ndarray:
    """(key, tie) as 16 bytes that sort like the pair."""
    both = np.stack([key.to_numpy(np.int64), tie.to_numpy(np.int64)], 1).view(np.uint64) + np.uint64(_ZERO)
    return both.astype(">u8").view("S16").ravel()


def _borders(starts: list[int]) -> np.ndarray:
    return np.array([s.to_bytes(16, "big") for s in starts], "S16")


def _counts(rows: DataFrame, starts: list[int]) -> np.ndarray:
    """Exact bytes and rows from each start to the next."""
    borders = _borders(starts)
    cell = F.pandas_udf(lambda key, tie: pd.Series(np.searchsorted(borders, _positions(key, tie), "right") - 1), "long")
    found = np.zeros((len(starts), 2), np.int64)
    for r in rows.groupBy(cell("key", "tie").alias("cell")).agg(F.sum("size"), F.count("*")).collect():  # a row per interval
        found[r[0]] = r[1:]
    return found


def _split(rows: DataFrame, shards: int, tolerance: float) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Starts of intervals, the shard of each, and the rows before each in its shard."""
    low, high = rows.agg(F.min(F.struct("key", "tie")), F.max(F.struct("key", "tie"))).first()
    if low is None:
        return [0], np.zeros(1, np.int64), np.zeros(1, np.int64)
    low, high = (((p.key + _ZERO) << 64) + p.tie + _ZERO for p in (low, high))
    cut = lambda a, b, n: list(range(a, b, max(1, -(-(b - a) // n))))
    starts = cut(low, high + 1, _PROBES)
    while True:
        counts = _counts(rows, starts)
        ends = np.cumsum(counts[:, 0])
        before, total = ends - counts[:, 0], int(ends[-1])
        goals = np.array([total * s // shards for s in range(1, shards)])
        inside = np.minimum(np.searchsorted(ends, goals), len(ends) - 1)
        miss = np.minimum(goals - before[inside], ends[inside] - goals)
        coarse = set(inside[miss > tolerance * total / shards]) | set(np.flatnonzero(counts[:, 0] > 4 * total / _PROBES))
        finer = []
        for i, start in enumerate(starts):
            end = starts[i + 1] if i + 1 < len(starts) else high + 1
            finer += cut(start, end, _FINER) if i in coarse else [start]
        if len(finer) == len(starts):      # all within the tolerance, or equal rows that nothing can tell apart
            break
        starts = finer
    nearest = inside + (ends[inside] - goals < goals - before[inside])
    shard = np.searchsorted(np.sort(nearest), np.arange(len(starts)), "right")
    ahead = np.cumsum(counts[:, 1]) - counts[:, 1]
    return starts, shard, ahead - ahead[np.searchsorted(shard, shard)]


def shard_rows(docs: DataFrame, shards: int, tolerance: float = 0.001) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot``, its place in the shard, from 0 without gaps.

    Shards follow each other in the order of doc_id (NULL first), rows of one doc_id in that of a
    hash of their text, so even a very frequent id can be divided. A row weighs its text's UTF-8
    bytes plus 1; every shard ends within ``tolerance`` of its share of all bytes, unless identical
    rows outweigh that. With fewer rows than shards, some shards are empty. Columns named shard or
    slot are replaced; all others stay.
    """
    docs = docs.drop("shard", "slot")
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-_ZERO))
    tie = F.xxhash64("text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    starts, shard, ahead = _split(stored(docs.select(key.alias("key"), tie.alias("tie"), size.alias("size")), "sizes"), shards, tolerance)
    borders = _borders(starts)

    def place(key: pd.Series, tie: pd.Series) -> pd.DataFrame:
        cell = np.searchsorted(borders, _positions(key, tie), "right") - 1
        return pd.DataFrame({"cell": cell, "shard": shard[cell], "ahead": ahead[cell]})

    placed = docs.withColumn("_place", F.pandas_udf(place, "cell long, shard int, ahead long")(key, tie))
    row = F.row_number().over(Window.partitionBy("_place.cell").orderBy(key, tie))
    return placed.withColumn("slot", F.col("_place.ahead") + row - 1).withColumn("shard", F.col("_place.shard")).drop("_place")


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """The ``documents`` dealt to sorted shards of near-equal bytes."""
    sharded = shard_rows(spark.read.parquet(f"{folder}/documents.parquet"), shards)
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
