"""Cleaning of a text corpus for training, stage by stage.

Each stage reads what the one before kept, from a table in the cluster's shared folder, so a run
that loses executors repeats no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm.decontamination import drop_contaminated
from starlane.llm.exact_dedup import keep_one_of_equal
from starlane.llm.ngram_join import keep_one_of_similar
from starlane.llm.packing import pack
from starlane.llm.quality import fit_quality, score_quality
from starlane.session import stored


def reject_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from the ``labels``, doesn't reject."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).where("score >= 0.3").select(docs.columns)


def reject_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return keep_one_of_equal(docs)


def reject_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its 5-word shingles."""
    return keep_one_of_similar(docs, words=5, percent=80)


def reject_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the ``benchmark``."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def fill_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences that hold all that is left, in UTF-8 bytes."""
    return pack(docs, F.octet_length("text"))


STAGES = [
    ("quality", reject_poor),
    ("exact copies", reject_copies),
    ("near copies", reject_near_copies),
    ("benchmark leaks", reject_leaks),
    ("packing", fill_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
