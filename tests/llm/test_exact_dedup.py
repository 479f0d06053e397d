"""Groups of equal texts against a plain grouping, with hash collisions forced."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starlane.llm.exact_dedup import BUCKET, directory, exact_duplicates, keep_one_of_equal

TEXTS = ["a  b", "a b", "a\t\r\nb", "a b ", None, "", " ", "x\x1cy", "x y", "é\x0bü", "é ü", "long " * 30_000, "long\n" * 30_000]


@pytest.mark.parametrize("hash_text", [F.xxhash64, lambda c: F.length(c).cast("long")])
def test_groups(spark, hash_text):
    rows = [(100 - i, t, "x") for i, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string").repartition(6)
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_duplicates(docs, hash_text).collect()} == want
    kept = keep_one_of_equal(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(min, groups.values()))


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in exact_duplicates(docs).collect()) == [
        (0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True)]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_directory_divides_full_buckets_only():
    assert set(directory({})) == {0}
    counts = {p: 100 for p in range(2**15, 2**15 + 300)} | {5: 10}
    buckets = directory(counts, most=BUCKET)
    held = defaultdict(int)
    for prefix, n in counts.items():
        held[buckets[prefix]] += n
    assert max(held.values()) <= BUCKET
    assert len(set(buckets[: 2**15])) == 1
