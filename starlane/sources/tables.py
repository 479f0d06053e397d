"""Warehouse tables as plain Parquet folders, cut into slices that Spark replaces whole.

A table ``<root>/<layer>/<name>`` is partitioned by one column:

* ``_load``, the number of the load that brought a row, for tables that grow by appending;
* ``_bucket``, a hash of the key, for tables that hold the current state of each key;
* any column of the caller's, such as a month, for tables reloaded by it.

Every write uses Spark's dynamic partition overwrite: rows go to a hidden staging folder first and
take the place of the slices they belong to when the job commits. A write that stopped before
leaves the table as it was, and one that is repeated replaces itself. One writer per table is
assumed; this is not a transactional table format.

Load numbers grow across all tables of a store, so a table's newest one tells how far it has read
its sources: what they loaded later is new to it (``unseen``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD, BUCKET = "_load", "_bucket"
Table = tuple[str, str]             # layer and name


class SchemaMismatchError(ValueError):
    """An append whose columns or types differ from the stored table."""


def _names(fields: T.StructType) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in fields.fields]


class TableStore:
    """Bronze, silver and gold tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets          # of tables that hold current states; fixed once they are stored

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _list(self, pattern: str) -> list[str]:
        """Paths that match a pattern, on any file system that Spark reaches."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        path = hadoop.Path(pattern)
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(status.getPath().toString() for status in found or ())

    def _slices(self, layer: str, name: str) -> list[str]:
        return [p.rsplit("/", 1)[1] for p in self._list(f"{self.path(layer, name)}/[^.]*=*")]

    # -------------------------------------------------------------- loads
    def exists(self, layer: str, name: str) -> bool:
        return bool(self._slices(layer, name))

    def loads(self, layer: str, name: str) -> list[int]:
        """Numbers of the table's loads, in order."""
        return sorted(int(d.removeprefix(f"{LOAD}=")) for d in self._slices(layer, name) if d.startswith(f"{LOAD}="))

    def newest(self, layer: str, name: str) -> int:
        return max(self.loads(layer, name), default=-1)

    def next_load(self) -> int:
        """A number greater than that of every load in the store."""
        return 1 + max((int(p.rsplit("=", 1)[1]) for p in self._list(f"{self.root}/*/*/{LOAD}=*")), default=-1)

    # --------------------------------------------------------------- read
    def read(self, layer: str, name: str, with_load_id: bool = False, after: int | None = None, upto: int | None = None) -> DataFrame:
        """The table's rows, of the loads after one and up to another if given; ``_load_id`` on request."""
        df = self.read_slices(layer, name)
        if after is not None:
            df = df.where(F.col(LOAD) > after)
        if upto is not None:
            df = df.where(F.col(LOAD) <= upto)
        by = df.columns[-1]
        return df.withColumnRenamed(by, "_load_id") if with_load_id else df.drop(by)

    def read_slices(self, layer: str, name: str) -> DataFrame:
        """The table's rows with the column it is sliced by, which comes last."""
        slices = self._slices(layer, name)
        if not slices:
            raise FileNotFoundError(f"table {layer}.{name} has no committed load")
        by = slices[0].split("=")[0]
        newest = f"{LOAD}={self.newest(layer, name)}" if by == LOAD else slices[-1]
        # Loads only ever add columns, so the newest one has them all; earlier rows read as NULL.
        schema = self.spark.read.parquet(f"{self.path(layer, name)}/{newest}").schema
        return self.spark.read.schema(schema.add(by, "long" if by in (LOAD, BUCKET) else "string")).parquet(self.path(layer, name))

    def unseen(self, source: Table, reader: Table) -> DataFrame:
        """Rows of ``source`` from loads after the newest one of ``reader``; Spark reads only their files."""
        return self.read(*source, after=self.newest(*reader))

    def row_count(self, layer: str, name: str) -> int:
        return self.read(layer, name).count()

    def row_counts(self, tables: list[Table]) -> list[int]:
        """Row counts of several tables, computed in one Spark job."""
        parts = [
            self.read(layer, name).agg(F.lit(i).alias("_i"), F.count(F.lit(1)).alias("_n"))
            for i, (layer, name) in enumerate(tables)
        ]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        got = {r["_i"]: r["_n"] for r in union.collect()}
        return [int(got[i]) for i in range(len(tables))]

    def schema(self, layer: str, name: str) -> T.StructType:
        return self.read(layer, name).schema

    # -------------------------------------------------------------- write
    def replace(self, layer: str, name: str, df: DataFrame, by: str, values: Sequence, keep_empty: bool = True) -> bool:
        """Let the slices ``values`` of column ``by`` hold exactly the rows of ``df``; True if it has any.

        All slices with rows change in one commit, and ``df`` may read the table itself. A slice
        without rows becomes empty, or isn't made at all without ``keep_empty``.
        """
        path = self.path(layer, name)
        before = {v: self._list(f"{path}/{by}={v}/*") for v in values}
        df.write.mode("overwrite").option("compression", "zstd").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)
        empty = [v for v in values if self._list(f"{path}/{by}={v}/*") == before[v]]
        for v in empty:
            if before[v] or keep_empty:
                self.spark.createDataFrame([], df.drop(by).schema).write.mode("overwrite").parquet(f"{path}/{by}={v}")
        return len(empty) < len(values)

    def write_load(self, layer: str, name: str, df: DataFrame, load_id: int, keep_empty: bool | None = None) -> bool:
        """Write ``df`` as load ``load_id``; a load that is written again replaces itself.

        An empty load is kept only if the table has no other, unless ``keep_empty`` says otherwise.
        """
        keep_empty = not self.exists(layer, name) if keep_empty is None else keep_empty
        return self.replace(layer, name, df.withColumn(LOAD, F.lit(load_id).cast("long")), LOAD, [load_id], keep_empty)

    def write_first(self, layer: str, name: str, df: DataFrame, load_id: int = 0) -> None:
        """The table becomes exactly ``df``. If this stops part-way, later loads may stay: run it again."""
        others = [n for n in self.loads(layer, name) if n != load_id]
        self.write_load(layer, name, df, load_id, keep_empty=True)
        for n in others:
            self.write_load(layer, name, df.limit(0), n, keep_empty=True)

    def append(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        skip_empty: bool = True,
        schema_mode: str | None = None,
        load_id: int | None = None,
    ) -> bool:
        """Append ``df`` as a new load; returns False when it has no rows and nothing was written.

        The stored schema must match exactly unless ``schema_mode`` is
        ``'merge'`` (new columns are added; stored rows read them as NULL) or
        ``'overwrite'`` (the table is replaced by ``df``).
        """
        if not self.exists(layer, name):
            raise FileNotFoundError(f"table {layer}.{name} has no committed load")
        if schema_mode == "overwrite":
            self.write_first(layer, name, df)
            return True
        stored = self.schema(layer, name)
        if _names(df.schema) != _names(stored):
            if schema_mode != "merge":
                raise SchemaMismatchError(
                    f"append to {layer}.{name}: {df.schema.simpleString()} != {stored.simpleString()}"
                )
            stored_types = dict(_names(stored))
            for column, kind in _names(df.schema):
                if stored_types.get(column, kind) != kind:
                    raise SchemaMismatchError(f"column {column} changes type in {layer}.{name}")
            df = self.spark.createDataFrame([], stored).unionByName(df, allowMissingColumns=True)
        load_id = self.newest(layer, name) + 1 if load_id is None else load_id
        return self.write_load(layer, name, df, load_id, keep_empty=not skip_empty) or not skip_empty

    def upsert(self, layer: str, name: str, rows: DataFrame, keys: Sequence[str], current: Callable[[DataFrame], DataFrame]) -> None:
        """Merge ``rows`` into a table of current states, rewriting only the buckets that they fall into.

        ``current`` picks the rows that stand from stored and new ones together. Applying the
        same rows again must change nothing, so that a stopped load can be repeated.
        """
        bucket = F.pmod(F.hash(*keys), F.lit(self.buckets)).cast("long")
        rows = rows.withColumn(BUCKET, bucket).persist()
        try:
            touched = sorted(r[0] for r in rows.select(BUCKET).distinct().collect())    # as many as there are buckets
            known = rows
            if self.exists(layer, name):
                known = self.read_slices(layer, name).where(F.col(BUCKET).isin(touched)).unionByName(rows)
            elif not touched:
                touched = [0]
            if touched:
                self.replace(layer, name, current(known).repartition(BUCKET), BUCKET, touched)
        finally:
            rows.unpersist()
