"""Token counts of texts, kept for every prefix.

A text is encoded once. What is stored is how the token count changes at each of its characters,
mostly a byte each, so the exact count of any prefix is a sum and the longest prefix within a budget a
search; neither encodes anything again.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starlane.llm.bpe import ESCAPE, prefix_counter


def unpacked(changes: bytes) -> np.ndarray:
    """The change in token count at each character."""
    if ESCAPE not in changes:
        return np.frombuffer(changes, np.int8)
    parts, at = [], 0
    while (end := changes.find(ESCAPE, at)) >= 0:
        parts += [np.frombuffer(changes[at:end], np.int8), np.frombuffer(changes[end + 1 : end + 5], "<i4")]
        at = end + 5
    return np.concatenate([*parts, np.frombuffer(changes[at:], np.int8)])


def _fitting(changes: bytes, budget: int) -> int:
    within = np.flatnonzero(np.cumsum(unpacked(changes), dtype=np.int64) <= budget)
    return int(within[-1]) + 1 if len(within) else 0


def prefix_tokens(docs: DataFrame, tokenizer: str, budget: int | None = None) -> DataFrame:
    """Token counts of whole texts and of all their prefixes.

    ``tokenizer`` is the path of a byte-level BPE vocabulary with word ends, in the JSON format of
    the tokenizers library. Counts equal that library's, without added begin and end tokens;
    special strings inside a text count as one token. ``docs`` needs ``doc_id`` and ``text``.

    Returns a row per input row: doc_id, n_bytes and n_tokens of the text, and ``changes``, a
    signed byte per character (a longer prefix can need fewer tokens), or five bytes for a character
    of more than 127 tokens, such as a letter under a long stack of marks; ``unpacked`` reads both. A position inside a
    composed character has the count before that character. A NULL text counts as empty.
    With a ``budget``, ``n_chars`` takes the place of ``changes``: the length in characters of the
    longest prefix of at most so many tokens. No second Python process is needed to find it.
    """
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches):
        counter = prefix_counter(vocabulary.value)
        for batch in batches:
            changes = [counter.changes(t or "") for t in batch["text"].to_pylist()]
            totals = [int(unpacked(c).sum(dtype=np.int64)) for c in changes]
            last = pa.array(changes, pa.binary()) if budget is None else pa.array([_fitting(c, budget) for c in changes], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(totals, pa.int64()), last], names)

    kept = "changes binary" if budget is None else "n_chars long"
    names = ["doc_id", "n_bytes", "n_tokens", kept.split()[0]]
    texts = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, {kept}")


@F.pandas_udf(LongType())
def tokens_before(changes: pd.Series, position: pd.Series) -> pd.Series:
    """Exact token count of the first ``position`` characters."""
    return pd.Series([int(unpacked(c)[:p].sum(dtype=np.int64)) for c, p in zip(changes, position)])


@F.pandas_udf(LongType())
def longest_prefix(changes: pd.Series, budget: pd.Series) -> pd.Series:
    """Length in characters of the longest prefix of at most ``budget`` tokens."""
    return pd.Series([_fitting(c, b) for c, b in zip(changes, budget)])


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of each of the ``documents``, and whether they exceed a context of ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = prefix_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def documents_within_budget(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, budget: int = 2048) -> DataFrame:
    """The longest prefix of each of the ``documents`` that has at most ``budget`` tokens.

    Returns doc_id, n_tokens (of the whole text), n_chars (of the prefix) and text (the prefix; NULL stays NULL).
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # The text travels with the id, so that nothing is joined afterwards.
    cut = prefix_tokens(docs.select(F.struct("doc_id", "text").alias("doc_id"), "text"), path, budget).select("doc_id.*", "n_tokens", "n_chars")
    return cut.select("doc_id", "n_tokens", "n_chars", F.expr("substring(text, 1, cast(n_chars as int))").alias("text"))
