"""Prefix token counts against the tokenizers library, prefix by prefix."""

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlane.llm.bpe import prefix_counter
from starlane.llm.token_counts import documents_within_budget, longest_prefix, prefix_tokens, tokens_before, unpacked

TEXTS = [
    "", None, " \n\t", "Hello, world! It's 12345 o'clock.", "'re you're 'r 'LL", "internationalization tokenization",
    "a<|endoftext|>b <|startoftext|><|endoftext|", "École ΑΣ Σ' İstanbul ſK", "한국어 日本語", "x\x1cy \x85z",
    "aaaaaaaaaaaaaaa", "!?*** ---- http://a.b/c?d=e&f", "\U0001F937‍♀️", "word " * 3000, "é" * 500,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def count(path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_every_prefix(spark, path, count):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    for row in prefix_tokens(docs, path).collect():
        text, total = TEXTS[row.doc_id] or "", 0
        assert (row.n_bytes, row.n_tokens, len(row.changes)) == (len(text.encode()), count(text), len(text))
        for k, change in enumerate(row.changes[:300], 1):
            total += change - 256 * (change > 127)
            assert total == count(text[:k]), text[:k]


def test_letters_with_many_marks(spark, path, count):
    letters = ["a" + "\u0323\u0301" * n for n in (30, 45, 50, 150)]
    texts = [f"one {letter} two {letter}" for letter in letters]
    docs = spark.createDataFrame([(i, t, 4 + len(letters[i])) for i, t in enumerate(texts)], "doc_id long, text string, end int").coalesce(1)
    counted = prefix_tokens(docs, path).join(docs.select("doc_id", "end"), "doc_id").withColumn("before", tokens_before("changes", "end"))
    for row in counted.withColumn("fits", longest_prefix("changes", "before")).collect():
        text = texts[row.doc_id]
        assert (row.n_tokens, row.before) == (count(text), count(text[: row.end]))
        assert row.fits == row.end + 1      # the blank after the letter costs nothing


def test_long_runs_of_signs(path, count):
    with open(path, encoding="utf-8") as f:
        counter = prefix_counter(f.read())
    for run in ("'" + "-" * 60, "''" + "=*" * 30, "'ll'll--'", "it's'!!'re"):
        assert np.cumsum(unpacked(counter.changes(run))).tolist() == [count(run[: k + 1]) for k in range(len(run))]
    began = time.process_time()
    assert unpacked(counter.changes("'" + "-" * 100_000)).sum() == count("'" + "-" * 100_000)
    assert time.process_time() - began < 3      # the count by the library included


def test_budgets(spark, path, count):
    text = TEXTS[3]
    counted = prefix_tokens(spark.createDataFrame([(None, text)], "doc_id long, text string"), path)
    for budget in (0, 3, 7, 100):
        length, = counted.select(longest_prefix("changes", F.lit(budget))).first()
        assert length == max(k for k in range(len(text) + 1) if count(text[:k]) <= budget)
        assert counted.select(tokens_before("changes", F.lit(length))).first()[0] == count(text[:length])


def test_documents_within_budget(spark, tmp_path, count):
    docs = spark.createDataFrame(enumerate(TEXTS), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    cut = documents_within_budget(spark, str(tmp_path), budget=9)
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "EvalPython" not in plan     # one Python process a task
    for row in cut.collect():
        text = TEXTS[row.doc_id]
        assert row.text == (text and text[: row.n_chars]) and row.n_tokens == count(text or "")
        assert row.n_chars == max(k for k in range(min(len(text or ""), 2000) + 1) if count((text or "")[:k]) <= 9)


def test_empty_table(spark, path):
    assert prefix_tokens(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
