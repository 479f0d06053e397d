"""Which stored tables of the corpus jobs are small enough to send to all executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BROADCAST_ROWS = 500_000


def bounded(small: DataFrame, items: Column | None = None) -> DataFrame:
    """A stored table of short rows, marked for broadcast up to 500,000 rows; else a join shuffles both sides.

    Where rows hold lists, ``items`` is the length of a row's list; together they may have 2,000,000.
    """
    rows, held = small.agg(F.count("*"), F.sum(items if items is not None else F.lit(0))).first()
    return F.broadcast(small) if rows <= _BROADCAST_ROWS and (held or 0) <= 4 * _BROADCAST_ROWS else small
