"""File layout jobs for stored Parquet tables: statistics, compaction, clustering.

Each rewrite goes to a new location and never touches the files it reads.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def file_stats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per stored file of a Parquet scan: size, rows, and each column's min, max and NULL count.

    One row per (file, column); min and max are computed in the column's own
    type and reported as text. Works from the scan's hidden ``_metadata``
    column, so it reads only the listed columns.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [
            F.min(c).cast("string").alias(f"_min{i}"),
            F.max(c).cast("string").alias(f"_max{i}"),
            F.count_if(F.col(c).isNull()).alias(f"_nul{i}"),
        ]
    per_file = df.groupBy(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("size_bytes")
    ).agg(*aggs)
    per_col = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_min{i}").alias("min_value"),
                F.col(f"_max{i}").alias("max_value"),
                F.col(f"_nul{i}").alias("null_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return per_file.select(
        "file_path", "size_bytes", F.col("_rows").alias("row_count"), F.inline(per_col)
    )


def compact(spark: SparkSession, source: str, target: str, target_rows: int = 1_000_000) -> DataFrame:
    """Rewrite the Parquet table at ``source`` into files of about ``target_rows`` rows at ``target``.

    The row count comes from Parquet footers. A round-robin repartition into
    ``ceil(rows / target_rows)`` partitions spreads rows evenly over the files
    (merging scan partitions without a shuffle would leave them uneven), and
    ``maxRecordsPerFile`` caps each file. Spark sorts rows before a
    round-robin split, so a retried task rebuilds the same files. All
    columns, audit columns included, are carried unchanged.
    """
    df = spark.read.parquet(source)
    rows = df.count()
    n_files = max(1, math.ceil(rows / target_rows))
    df.repartition(n_files).write.option("maxRecordsPerFile", target_rows).mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def range_bucket(col: Column, cuts: Sequence) -> Column:
    """Index of the range between sorted ``cuts`` holding ``col`` (binary search, log2 depth)."""

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(col < F.lit(cuts[mid - 1]), build(lo, mid - 1)).otherwise(build(mid, hi))

    return build(0, len(cuts))


def zorder_key(df: DataFrame, columns: Sequence[str], bits: int = 8) -> Column:
    """Z-order value interleaving each column's quantile bucket (``bits`` bits per column).

    Buckets come from approximate quantiles, so skewed values still spread
    over the range; NULLs take bucket 0 and sort together.
    """
    n = 1 << bits
    probs = [i / n for i in range(1, n)]
    buckets = []
    for c in columns:
        cuts = sorted(set(v for v in df.approxQuantile(c, probs, 1.0 / (4 * n)) if v is not None))
        b = F.when(F.col(c).isNull(), F.lit(0)).otherwise(range_bucket(F.col(c), cuts) + 1)
        # Spread the column's buckets over all ``bits`` bits, so a column with
        # few distinct values still owns the high bits of the interleaving.
        used = len(cuts) + 2
        buckets.append(F.least(F.floor(b * F.lit(n) / F.lit(used)), F.lit(n - 1)).cast("long"))
    z = F.lit(0).cast("long")
    k = len(columns)
    for bit in range(bits):
        for j, b in enumerate(buckets):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(b, bit).bitwiseAND(F.lit(1)), bit * k + j))
    return z


def cluster(df: DataFrame, columns: Sequence[str], n_files: int = 64) -> DataFrame:
    """Rows reordered so each of about ``n_files`` partitions covers a narrow range of every column.

    One column is a plain range sort; several are interleaved by Z-order.
    Range partitioning samples the key to pick balanced boundaries.
    """
    if len(columns) == 1:
        c = F.asc_nulls_first(columns[0])
        return df.repartitionByRange(n_files, c).sortWithinPartitions(c)
    z = zorder_key(df, columns)
    keyed = df.withColumn("_z", z)
    return keyed.repartitionByRange(n_files, "_z").sortWithinPartitions("_z").drop("_z")


def write_clustered(
    spark: SparkSession, source: str, target: str, columns: Sequence[str], n_files: int = 64
) -> DataFrame:
    """Rewrite the table at ``source`` clustered on ``columns`` into ``target``.

    Files below ``source`` are found recursively, so a table stored in
    sub-folders (one per landing month, say) is read whole.
    """
    src = spark.read.option("recursiveFileLookup", "true").parquet(source)
    cluster(src, columns, n_files).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
