"""Runs of repeated phrases against a search of every stretch and period."""

import hashlib
import random

import numpy as np
import pytest

from starlane.llm.periodic_runs import COVER, WIDTH, CommonExtensions, find_runs, periodic_runs, run_report


def brute_runs(words, shortest, repeats):
    """Every maximal stretch by its smallest period, from the definition."""
    found = {}
    for p in range(1, len(words) // repeats + 1):
        i = 0
        while i + p < len(words):
            if words[i] != words[i + p]:
                i += 1
                continue
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i - start + p >= max(shortest, repeats * p):
                found.setdefault((start, i - start + p), p)
    return sorted((start, p, length) for (start, length), p in found.items())


def made_text(rng):
    """Made-up words from a small vocabulary, with phrases that repeat, some within others."""
    out = []
    while len(out) < rng.choice([0, 5, 30, 200, 700]):
        part = [rng.choice("abcd") for _ in range(rng.randrange(1, 40))]
        part = part * rng.choice([1, 1, 2, 3, 4, 9]) + part[: rng.randrange(len(part))]
        out += part * rng.choice([1, 1, 3])
    return out


def test_cover_reaches_every_pair():
    assert {(a - b) % WIDTH for a in COVER for b in COVER} == set(range(WIDTH))


def test_common_extensions():
    rng = np.random.default_rng(4)
    words = np.concatenate([np.tile(rng.integers(0, 2, 50), 20), rng.integers(0, 2, 300), np.tile([1], 200), [7]])
    i, j = rng.integers(0, len(words), (2, 3000))
    i, j = i[i != j], j[i != j]
    got = CommonExtensions(words).lengths(i, j)
    for a, b, n in zip(i, j, got):
        ahead = next(k for k in range(len(words)) if words[a + k : a + k + 1] != words[b + k : b + k + 1] or max(a, b) + k >= len(words) - 1)
        assert n == ahead


@pytest.mark.parametrize("shortest,repeats", [(24, 3), (3, 2), (10, 4)])
def test_runs_equal_those_of_a_plain_search(shortest, repeats):
    rng = random.Random(5)
    texts = [made_text(rng) for _ in range(150)]
    codes = [np.array([ord(w) for w in t], np.int64) for t in texts]
    text, start, length, period = find_runs(codes, shortest, repeats)
    got = [[] for _ in texts]
    for k, s, n, p in zip(text, start, length, period):
        got[k].append((s, p, n))
    assert got == [brute_runs(t, shortest, repeats) for t in texts]
    assert sum(map(len, got)) > 100


def test_texts(spark):
    rng = random.Random(8)
    texts = [" ".join(made_text(rng)) for _ in range(60)] + [None, "", " \t\r\n", "é é", " a\tb\r\na  b " * 9, "x " * 100_000]
    rows = [(i // 2, t, "x") for i, t in enumerate(texts)] + [(None, "b " * 30, "x")]     # ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = sorted((tuple(r) for r in run_report(periodic_runs(docs)).collect()), key=str)
    want = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        runs = brute_runs(words, 24, 3) if len(words) < 10_000 else [(0, 1, len(words))]
        gone = {i for start, p, n in runs for i in range(start + p, start + n)}
        top = min(runs, key=lambda r: (-r[2] / r[1], r[0], r[1])) if runs else None
        lines = "".join(f"{start},{n},{p}\n" for start, p, n in runs)
        left = b" ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((doc_id, len(runs), *((top[0], top[2], top[1], 1000 * top[2] // top[1]) if top else [None] * 4),
                     hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(left).hexdigest()))
    assert got == sorted(want, key=str)


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
