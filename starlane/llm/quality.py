"""Text quality by compression: good text shrinks more with a dictionary of good text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

BLOCK = 1024            # bytes compressed at a time, so that long texts lean on the dictionary throughout
_DICTIONARY = 110_000   # bytes
_SHORT = 100            # added to each length: a few words are weak evidence


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text and the logistic curve over the size difference.

    Without labelled texts of both kinds there are no dictionaries and every score is the same.
    """

    good: bytes | None
    bad: bytes | None
    slope: float
    offset: float

    def scorer(self):
        """A function from texts (UTF-8) to scores from 0 to 1."""
        both = [_compressor(d) for d in (self.good, self.bad)] if self.good and self.bad else None

        def score(texts: list[bytes | None]) -> np.ndarray:
            gain = np.array([_gain(both, _blocks(t or b"")) if both else 0.0 for t in texts])
            return 1 / (1 + np.exp(-np.clip(self.slope * gain + self.offset, -30, 30)))

        return score


def _blocks(text: bytes) -> list[bytes]:
    return [text[i : i + BLOCK] for i in range(0, len(text), BLOCK)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(
        level=3, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def _gain(both: list[zstandard.ZstdCompressor], blocks: list[bytes]) -> float:
    """How much smaller the good dictionary makes the text than the bad one, relative to its length."""
    good, bad = (sum(len(c.compress(b)) for b in blocks) for c in both)
    return (bad - good) / (sum(map(len, blocks)) + _SHORT)


def _logistic(gain: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one feature, by Newton's method with a slight penalty."""
    x, w = np.c_[gain, np.ones(len(gain))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - label)) + 1e-3 * w * [1, 0]
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 1e-9])
        step = np.linalg.solve(curve, slope)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by their id, from which no label is learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> QualityModel:
    """Learn from labelled documents that are not held out.

    At most ``per_label`` documents of each label are read, chosen by a hash of their id, with
    their whole texts. Half of them build the dictionaries; the others calibrate the score,
    weighted to the labels' true shares.
    NULL labels, ids and texts are left out.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label"))
    known = known.where(~held_out(F.col("doc_id")) & F.col("label").isin(0, 1))
    shares = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(shares) < 2:
        return QualityModel(None, None, 0.0, 3.0 if 1 in shares else -3.0 if 0 in shares else 0.0)
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for k in (0, 1)]

    def cut(batches):
        for batch in batches:
            parts = [_blocks(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"], pa.array(parts, pa.list_(pa.binary()))], ["doc_id", "label", "parts"])

    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    sample = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")   # at most 2 * per_label ids
    rows = sorted(sample.select("doc_id", "label", "text").mapInArrow(
        cut, "doc_id long, label int, parts array<binary>").collect(), key=lambda r: (r.doc_id, r.parts))
    teach, tune = rows[::2], rows[1::2]
    found = []
    for label in (1, 0):
        parts = [bytes(p) for r in teach if r.label == label for p in r.parts]
        try:
            found.append(zstandard.train_dictionary(_DICTIONARY, parts).as_bytes())
        except zstandard.ZstdError:     # too little text to choose from: all of it is the dictionary
            found.append(b"".join(parts)[-_DICTIONARY:])
    tune = tune if len({r.label for r in tune}) == 2 else rows
    if not all(found) or len({r.label for r in tune}) < 2:
        return QualityModel(None, None, 0.0, float(np.log(shares[1] / shares[0])))
    both = [_compressor(d) for d in found]
    label = np.array([r.label for r in tune], float)
    weight = np.where(label == 1, shares[1] / label.sum(), shares[0] / (1 - label).sum())
    gain = np.array([_gain(both, [bytes(p) for p in r.parts]) for r in tune])
    return QualityModel(*found, *_logistic(gain, label, weight * len(tune) / sum(shares.values())))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``score``: how likely a reader would call the text good, 0 to 1.

    Whole texts are scored. NULL and empty texts get the score of a text without evidence.
    A column named ``score`` is replaced.
    """
    docs = docs.drop("score")

    def score(batches):
        scorer = model.scorer()
        for batch in batches:
            texts = pa.compute.cast(batch.column("text"), pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scorer(texts))], [*batch.schema.names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def document_quality(spark: SparkSession, folder: str, reject_below: float = 0.3) -> DataFrame:
    """Quality of each of the ``documents``, learned from the ``labels`` of those not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= reject_below).cast("int").alias("predicted"))
