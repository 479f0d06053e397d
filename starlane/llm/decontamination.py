"""Benchmark passages in training texts, found by winnowing.

Of each text only the smallest hash of 4 neighbouring words is kept in every window of 7 of them,
with its place. A shared run of 10 words holds such a window on both sides, hence a shared hash.
From the places of shared hashes, hits are extended: every run of 10 words around one is compared
word by word. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm.storage import bounded
from starlane.session import stored

WINDOW, _GRAM = 10, 4           # words
_BROADCAST_ROWS = 500_000       # benchmark passages up to this many, and up to
_BROADCAST_BYTES = 64 << 20     # this size together, are sent to all executors
_PLACE = 2**30 - 1              # bits of a fingerprint that hold its place; a text has fewer words
_SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATORS), "")


def _shifted(values: str, by: int, combine: str) -> Column:
    """Each element combined with the one ``by`` places on; at the end only what is there."""
    return F.expr(f"zip_with({values}, slice({values}, {by + 1}, size({values})), (a, b) -> {combine})")


def _winnowed(hashes: DataFrame, length: int) -> DataFrame:
    """Adds ``kept``: hashes of which any run of ``length`` words has one, the same in every text.

    The upper bits are the hash, the lower ones its place in the text.
    """
    gram, reach, out = min(_GRAM, length), 1, hashes.withColumn("kept", F.col("hashes"))
    while reach < gram:
        step = min(reach, gram - reach)
        out, reach = out.withColumn("kept", _shifted("kept", step, "xxhash64(a, b)")), reach + step
    out = out.withColumn("kept", F.expr(f"transform(kept, (h, i) -> (h & ~{_PLACE}L) | i)"))
    window, reach = length - gram + 1, 1
    while reach < window:
        step = min(reach, window - reach)
        out, reach = out.withColumn("kept", _shifted("kept", step, "least(a, b)")), reach + step
    return out.withColumn("kept", F.array_distinct("kept"))


def _hashed(rows: DataFrame, *keep: str) -> DataFrame:
    """Hashes of the words. Lower-casing all letters, and the one that depends on its
    neighbours beforehand, is quick and can only make more words equal."""
    folded = F.lower(F.replace("text", F.lit(chr(0x3A3)), F.lit(chr(0x3C3))))
    words = rows.select(*keep, _words(folded).alias("words"))
    return words.select(*keep, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))


def _hash(fingerprint: str) -> Column:
    return F.col(fingerprint).bitwiseAND(~_PLACE)


def _bounded(small: DataFrame, size: Column) -> DataFrame:
    """A stored table, marked for broadcast if it is small; else both sides are shuffled. ``size``: bytes of a row."""
    rows, held = small.agg(F.count("*"), F.sum(size)).first()
    return F.broadcast(small) if rows <= _BROADCAST_ROWS and (held or 0) <= _BROADCAST_BYTES else small


def _runs(words: DataFrame, starts: str, *keep: str) -> DataFrame:
    """Runs of ``length`` words at each of ``starts`` (an expression): ``start`` and the words as one text."""
    cut = f"transform({starts}, i -> struct(i as start, array_join(slice(words, i + 1, length), ' ') as passage))"
    return words.where("size(words) >= length").select(*keep, "length", F.explode(F.expr(cut)).alias("run")).select(*keep, "length", "run.*")


def _around_hits(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """All runs of each length that hold a hit, given the ``places`` of the hits in a text."""
    each = texts.select("*", F.explode(F.array(*map(F.lit, lengths))).alias("length"))
    near = f"flatten(transform(places, p -> sequence(p - length + least(length, {_GRAM}), p)))"
    return _runs(each, f"filter(array_distinct({near}), i -> i between 0 and size(words) - length)", "doc_id")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of ``docs`` inside passages of ``benchmark`` (item_id, text).

    A-Z are lower-cased; words are runs of letters, digits and characters beyond ASCII. A passage is
    10 neighbouring words of an item, or all of an item with fewer. ``docs`` needs doc_id and text.

    Returns a row per input row: doc_id, n_words, n_hit (words inside a passage) and items, the
    sorted ids (as text) of the items with a passage in the document. NULL texts have no words and
    items without words or id never match; rows that repeat a doc_id are taken together.
    """
    exact = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    items = stored(benchmark.where("item_id is not null").select("item_id", "text", _words(exact).alias("words"))
                   .where("size(words) > 0").withColumn("length", F.least(F.size("words"), F.lit(WINDOW))), "items")
    lengths = sorted(r.length for r in items.select("length").distinct().collect())     # 10 at most

    hashes = _hashed(docs, "doc_id")
    signed, known = hashes.withColumn("prints", F.array().cast("array<bigint>")), None
    for length in lengths:
        signed = _winnowed(signed, length).withColumn("prints", F.concat("prints", "kept")).drop("kept")
        own = _winnowed(_hashed(items.where(F.col("length") == length), "item_id"), length).select(F.explode("kept").alias("print"))
        known = own if known is None else known.unionByName(own)
    signed = stored(signed.select("doc_id", F.size("hashes").cast("long").alias("n_words"), "prints"), "fingerprints")
    counted = signed.select("doc_id", "n_words")
    if known is None:
        return counted.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))

    prints = _bounded(stored(known.select(_hash("print").alias("hash")).distinct(), "benchmark-fingerprints"), F.lit(8))
    found = signed.select("doc_id", F.explode("prints").alias("print")).withColumn("hash", _hash("print")).join(prints, "hash")
    # A text has no more places than words.
    hits = found.groupBy("doc_id").agg(F.collect_set(F.col("print").bitwiseAND(_PLACE).cast("int")).alias("places"))
    hits = bounded(stored(hits, "hits"), F.size("places"))

    passages = _runs(items, "sequence(0, size(words) - length)", "item_id")
    passages = passages.groupBy("length", "passage").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    passages = _bounded(stored(passages, "passages"), F.octet_length("passage") + F.octet_length(F.array_join("items", " ")))
    texts = docs.select("doc_id", "text").join(hits, "doc_id").select("doc_id", "places", _words(exact).alias("words"))
    hits = _around_hits(texts, lengths).join(passages, ["length", "passage"])
    # A passage adds the words that those before it in the document don't reach.
    hits = hits.select("doc_id", "start", (F.col("start") + F.col("length")).alias("end"), "items")
    reached = F.expr("coalesce(max(end) over (partition by doc_id order by start, end rows between unbounded preceding and 1 preceding), 0)")
    hits = hits.withColumn("new", F.greatest(F.col("end") - F.greatest("start", reached), F.lit(0)))
    found = hits.groupBy("doc_id").agg(
        F.sum("new").cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    bad = find_contamination(docs, benchmark).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the ``benchmark`` in each of the ``documents``."""
    found = find_contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
