"""Similarity join of texts on their word n-grams, exact at any size.

Texts with equal shingle sets are first merged into one. The remaining sets are banded by
size, and those of a band that share a key (see ``shingles``) form a tile. Each text is compared
with that smallest id of its tiles with which it shares most keys; only texts that are still apart
after that are compared with each other. Bitmaps bound each pair's overlap from above before the sorted hash arrays are
intersected, so a tile of copies costs one link for each text, not one for each pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm.shingles import Similarity, bitmap, shingle_set
from starlane.llm.storage import bounded
from starlane.operators.components import connected_components
from starlane.session import stored


def _set_id(hashes: np.ndarray) -> bytes | None:
    return xxhash.xxh128_digest(hashes.tobytes()) if len(hashes) else None


def _signatures(texts: DataFrame, words: int) -> DataFrame:
    """Per text: set size, 128-bit hash of the set and bitmap."""

    def sign(batches):
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch["id"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_id(s) for s in sets], pa.binary()),
                pa.array([bitmap(s) for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "set_id", "bits"])

    return texts.mapInArrow(sign, "doc_id long, n_shingles long, set_id binary, bits array<long>")


def _keys(texts: DataFrame, words: int, similarity: Similarity) -> DataFrame:
    """Per text: hash and keys of its set. Computed where they are used, as they need as much room as the texts."""

    def sign(batches):
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"].to_pylist()]
            keys = [similarity.keys(s) for s in sets]
            ends = np.cumsum([0] + [len(k) for k in keys]).astype(np.int32)
            flat = np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([
                batch["id"],
                pa.array([_set_id(s) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
            ], ["id", "set_id", "keys"])

    return texts.mapInArrow(sign, "id long, set_id binary, keys array<long>")


def _may_link(similarity: Similarity) -> Column:
    """True unless sizes and bitmaps of x and y rule out a link."""
    # Similar sets have bitmaps of one length, or one of twice the other's length, which is halved.
    length = "least(size(x.bits), size(y.bits))"
    x, y = (f"if(size({s}.bits) > {length}, zip_with(slice({s}.bits, 1, {length}), slice({s}.bits, {length} + 1, {length}), "
            f"(p, q) -> p ^ q), {s}.bits)" for s in "xy")
    apart = F.expr(f"aggregate(zip_with({x}, {y}, (p, q) -> bit_count(p ^ q)), 0, (total, n) -> total + n)")
    total = F.col("x.n_shingles") + F.col("y.n_shingles")
    smaller = F.least("x.n_shingles", "y.n_shingles")
    near = lambda common: 100 * common >= similarity.percent * (total - common)
    return near(smaller) & near(F.floor((total - apart) / 2))


def _verified(pairs: DataFrame, texts: DataFrame, words: int, similarity: Similarity) -> DataFrame:
    """The pairs (a, b) whose texts are similar, by intersecting their sorted hashes."""

    def hashes(batches):
        for batch in batches:
            sets = [shingle_set(t, words).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.binary())], ["id", "hashes"])

    def similar(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(similarity.linked(common, len(x), len(y)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def sets(side, name):
        ids = bounded(stored(pairs.select(F.col(side).alias("id")).distinct(), "pair-ids"))
        found = texts.join(ids, "id").mapInArrow(hashes, "id long, hashes binary")
        return found.select(F.col("id").alias(side), F.col("hashes").alias(name))

    pairs = stored(pairs, "pairs")
    both = sets("b", "y").join(bounded(pairs), "b").join(sets("a", "x"), "a")
    return stored(both.select("a", "b", "x", "y").mapInArrow(similar, "a long, b long"), "similar-pairs")


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts linked by similar word shingles.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two texts are linked when
    their sets of distinct ``words``-word shingles satisfy
    ``100 * intersection >= percent * union``; a text with fewer words is one shingle.

    Returns (doc_id, n_shingles, component_id), a row per input row; ``component_id`` is the
    smallest doc_id reachable by links. NULL texts and texts without words have no shingles and
    stay alone. Rows that repeat a doc_id share its component; a NULL doc_id gets a NULL one
    unless an equal text has an id. An empty table gives an empty result.
    """
    similarity = Similarity(percent)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    signed = stored(_signatures(texts, words), "signatures")
    first = stored(signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("bits").alias("bits")), "sets")
    sizes = first.where("id is not null").select("id", "n_shingles", "bits")
    same = signed.select("doc_id", "n_shingles", "set_id").join(first.select("set_id", "id"), "set_id", "left")
    copies = stored(same.where("doc_id <> id").select(F.col("doc_id").alias("id"), "set_id").distinct(), "equal-sets")

    tile = "partition by key"
    keyed = _keys(texts.where("id is not null"), words, similarity).join(bounded(copies), ["id", "set_id"], "left_anti")
    tiles = keyed.select(F.explode("keys").alias("key"), "id").select(
        "key", "id", F.expr(f"min(id) over ({tile})").alias("least"), F.expr(f"max(id) over ({tile})").alias("most"))
    tiles = stored(tiles.where("least < most").select("key", "id", "least"), "tiles")

    stars = tiles.where("least < id").groupBy(F.col("least").alias("a"), F.col("id").alias("b")).agg(F.count("*").alias("shared"))
    near = (stars.join(sizes.alias("x"), F.col("a") == F.col("x.id"))
            .join(sizes.alias("y"), F.col("b") == F.col("y.id")).where(_may_link(similarity))
            .groupBy("b").agg(F.max(F.struct("shared", "a")).alias("best")).select("best.a", "b"))
    near = stored(near, "nearest")
    links = _verified(near, texts, words, similarity)
    joined = connected_components(links)

    # Texts of a tile that are not in one component yet: compare those across components.
    placed = tiles.join(joined, "id", "left").withColumn("part", F.coalesce("component_id", "id"))
    mixed = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key")
    members = stored(placed.join(mixed, "key").join(sizes, "id").select("key", "id", "part", "n_shingles", "bits"), "mixed-tiles")
    across = (members.alias("x").join(members.alias("y"), "key")
              .where((F.col("x.part") < F.col("y.part")) & _may_link(similarity))
              .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    late = _verified(across.join(near, ["a", "b"], "left_anti"), texts, words, similarity)
    if not late.isEmpty():
        joined = connected_components(links.unionByName(late))

    return same.join(joined, "id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "id", "doc_id").alias("component_id"))


def keep_one_of_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row for each group of similar texts: that of the smallest doc_id.

    Rows without an id are kept.
    """
    groups = similar_texts(docs.where("doc_id is not null"), words, percent)
    dropped = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(bounded(dropped), "doc_id", "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the ``documents`` table that share at least 85% of their 4-word shingles."""
    return similar_texts(spark.read.parquet(f"{folder}/documents.parquet"), words=4, percent=85)
