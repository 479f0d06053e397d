"""Compression scores: held-out accuracy on made-up good and bad texts, and odd rows."""

import random

from pyspark.sql import functions as F

from starlane.llm.quality import document_quality, fit_quality, held_out, score_quality
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    good = ["river", "stone", "walks", "under", "quiet", "morning", "light", "and", "the", "of"]
    bad = ["BUY!!", "$$$", "click***", "WIN!!", "%%%", "free***"]
    rows = [(i, " ".join(rng.choices(good if i % 3 else bad, k=rng.randint(20, 400))), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (5000, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    found = score_quality(docs, model).where(held_out(F.col("doc_id"))).collect()
    assert len(found) > 80
    assert sum((r.score >= 0.3) == (r.doc_id % 3 > 0) for r in found) >= 0.97 * len(found)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (None, "word " * 40_000, None)], "doc_id long, text string, score double")
    for labels in ([], [(1, 1)], [(1, 1), (2, 0), (3, 1)]):
        model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        rows = score_quality(docs, model).collect()
        assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(docs.limit(0), model).count() == 0


def test_documents(spark):
    root = data_dir("sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = document_quality(spark, root).collect()
    assert len(rows) == 10_000
    known = [r for r in rows if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in known) >= 0.95 * len(known)
