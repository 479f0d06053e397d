"""Exact duplicates through an extendible-hash index on shared storage.

The index holds one entry for each different text, in buckets by the first bits of its hash. Where
a bucket is too full, one more bit divides it, so buckets stay small however the hashes fall.
Texts are compared byte by byte when the entries are made: copies collapse within each task
before anything is shuffled, and texts of one hash that differ become a chain of entries.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.session import stored

BUCKET = 4096       # entries that a bucket holds before it is divided
_BITS = 16          # bits of the largest directory; its 65,536 buckets may hold more


def normalised(text: Column) -> Column:
    """The text with each run of blanks, tabs and line breaks as one blank; NULL as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def directory(counts: dict[int, int], most: int = BUCKET) -> list[int]:
    """The bucket of each prefix of _BITS bits, given the entries per prefix.

    The directory starts with one bucket and doubles while one of them holds more than ``most``
    entries; only the buckets that are too full are divided.
    """
    pointers, depth = [0] * 2**_BITS, 0
    held = {0: sum(counts.values())}
    while depth < _BITS and max(held.values()) > most:
        depth += 1
        full = {b for b, n in held.items() if n > most}
        # A divided bucket keeps its number for the prefixes whose next bit is 0.
        for prefix in range(2**_BITS):
            if pointers[prefix] in full and (prefix >> (_BITS - depth)) & 1:
                pointers[prefix] += 2 ** (_BITS - depth)
        held = dict.fromkeys(held, 0)
        for prefix, n in counts.items():
            held[pointers[prefix]] = held.get(pointers[prefix], 0) + n
    return pointers


def _prefix(hashed: str) -> Column:
    return F.shiftrightunsigned(hashed, 64 - _BITS).cast("int")


def build_index(docs: DataFrame, hash_text=F.xxhash64) -> tuple[DataFrame, DataFrame]:
    """The index of all different texts, and its directory (prefix, bucket).

    An entry has bucket, hash, text_sha256, keep_id (the smallest doc_id with that text) and
    group_size (how many rows have it).
    """
    texts = docs.select(F.col("doc_id").cast("long"), normalised(F.col("text")).alias("text"))
    # Grouping by the text itself compares bytes; equal texts of a task meet before the shuffle.
    entries = texts.groupBy(hash_text("text").alias("hash"), "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = stored(entries.select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "different-texts")
    counts = {r.prefix: r["count"] for r in entries.groupBy(_prefix("hash").alias("prefix")).count().collect()}   # 2**_BITS rows at most
    pointers = docs.sparkSession.createDataFrame(list(enumerate(directory(counts))), "prefix int, bucket int")
    index = entries.withColumn("prefix", _prefix("hash")).join(F.broadcast(pointers), "prefix").drop("prefix")
    return stored(index.repartition("bucket").sortWithinPartitions("bucket", "hash"), "text-index"), pointers


def exact_duplicates(docs: DataFrame, hash_text=F.xxhash64) -> DataFrame:
    """Which row stays of each group of equal texts.

    ``docs`` needs ``doc_id`` and ``text``. Texts are equal when they are the same after each run of
    blanks, tabs and line breaks became one blank; NULL counts as empty. Returns a row per input
    row: doc_id, keep_id (the smallest doc_id of its group), group_size, kept and text_sha256 (of
    the normalised text). Rows that repeat the kept doc_id are all kept; a NULL id is kept only in
    a group without ids.
    """
    index, pointers = build_index(docs, hash_text)
    text = normalised(F.col("text"))
    rows = docs.select("doc_id", hash_text(text).alias("hash"), F.sha2(text, 256).alias("text_sha256"))
    rows = rows.withColumn("prefix", _prefix("hash")).join(F.broadcast(pointers), "prefix")
    # Texts of one hash that differ are told apart by their SHA-256.
    found = rows.join(index, ["bucket", "hash", "text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def keep_one_of_equal(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text an earlier doc_id has; rows without an id are kept."""
    dropped = exact_duplicates(docs.where("doc_id is not null")).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among the ``documents`` and the row that stays of each group."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
