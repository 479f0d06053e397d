"""Collocations against a count of every phrase; all texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starlane.llm import collocations as c


def brute(rows, least, longest, within, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(chr(ord(ch) + 32) if "A" <= ch <= "Z" else ch for ch in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i : i + size])] += 1
    out = []
    for lang, every in counts.items():
        found = []
        frequent = {p: a for p, a in every.items() if a >= least}
        for p, a in frequent.items():
            if len(p) == 1:
                continue
            held = any(len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) and 100 * b >= within * a for q, b in frequent.items())
            score, _, l, r = min((10**6 * a * a // (every[p[:k]] * every[p[k:]]), k, every[p[:k]], every[p[k:]]) for k in range(1, len(p)))
            if not held:
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("ranked,tile,longest", [(200_000, 512, 3), (5, 2, 3), (0, 4, 4)])
def test_phrases(spark, monkeypatch, ranked, tile, longest):
    for name, value in (("RANKED", ranked), ("TILE", tile), ("_GROUP", 3000)):
        monkeypatch.setattr(c, name, value)
    rng = random.Random(1)
    vocabulary = ["the", "The", "of", "New", "york", "é", "日本", "a\x1cb", "x" * 80, *(f"w{i}" for i in range(25))]
    rows = [(None, None), ("und", ""), ("en", " \t\n"), ("en", "a"), ("xx", "new york. " * 30)]
    for _ in range(600):
        words = [rng.choice(vocabulary) if rng.random() < 0.7 else "new york city" for _ in range(rng.randrange(60))]
        rows.append((rng.choice(["en", "fr", None, "und"]), "".join(w + rng.choice([" ", " ", " ", "\t ", ", ", "\r\n", "."]) for w in words)))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(4)
    got = sorted(map(tuple, c.collocations(docs, 10, longest, 50, 40).collect()))
    assert got == brute(rows, 10, longest, 50, 40)
    assert len(got) > 50


def test_pairs():
    rng = np.random.default_rng(3)
    a, b = (np.minimum(rng.geometric(0.005, 600_000), 4000) - 1 for _ in range(2))
    want = Counter(zip(a.tolist(), b.tolist()))
    x, y, n = c.count_pairs(a, b)
    assert dict(zip(zip(x.tolist(), y.tolist()), n.tolist())) == want and len(x) == len(want)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    a, l, r = 3_000_000_017, 3_000_000_019, 3_000_000_029
    rows = [("en", "x y", a), ("en", "x", l), ("en", "y", r)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, n long")
    monkeypatch.setattr(c, "count_phrases", lambda *_: (counts, counts))
    assert c.collocations(spark.createDataFrame([], "lang string, text string")).first().score == 10**6 * a * a // (l * r)


def test_empty_table(spark):
    assert c.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
