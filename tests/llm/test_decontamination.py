"""Benchmark passages against a search at every word."""

import random
import re

from starlane.llm.decontamination import drop_contaminated, find_contamination

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    out = {}
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            size = min(10, len(w))
            runs = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in runs:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        out[doc_id] = len(own), len(hit), sorted(found)
    return out


def test_equal_to_brute_force(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["Ab", "b", "É", "é", "c1", "dd", "ΑΣ", "ΑΣ'", "f"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([1, 3, 3, 9, 10, 11, 25, 40, 40])]
    items[0] = (0, "Rare")
    items += [(10, None), (11, "!?"), (12, items[6][1]), (12, "one more text under a used id, rather long this one")]
    docs = []
    for i in range(150):
        text = [word() for _ in range(rng.choice([0, 2, 9, 30, 80]))]
        if i % 3:
            w = words(rng.choice(items)[1])
            at = rng.randrange(len(w) + 1)
            text[5:5] = [x.upper() if x.isascii() else x for x in w[at : at + rng.choice([8, 10, 12, 40])]]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text)))
    docs += [(200, None), (201, ""), (202, "rare " * 2000)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, items int").repartition(4)
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(docs, items)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(table, bench).collect()} == want
    kept = drop_contaminated(table, bench)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, hit, _) in want.items() if not hit}


def test_very_long_words_and_repeated_ids(spark, monkeypatch):
    """Texts without blanks are single words of any length; such passages are too large to send to all tasks."""
    monkeypatch.setattr("starlane.llm.decontamination._BROADCAST_BYTES", 1000)
    long = ["\u6f22" * 20_000 + str(i) for i in range(12)]
    items = spark.createDataFrame([("a", " ".join(long)), ("b", long[3])], "item_id string, text string")
    docs = spark.createDataFrame(
        [(1, "x " * 50 + " ".join(long[1:11]) + " y"), (2, " ".join(long[:3])), (3, long[3]), (4, "x " * 30), (4, "y " * 40 + long[3])], "doc_id long, text string")
    found = {(r.doc_id, r.n_words, r.n_hit, *r["items"]) for r in find_contamination(docs, items).collect()}
    assert found == {(1, 61, 10, "a", "b"), (2, 3, 0), (3, 1, 1, "b"), (4, 30, 1, "b"), (4, 41, 1, "b")}


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame(r, s) for r, s in (
        ([(1, "a b")], "doc_id long, text string"), ([(1, "a b")], "item_id long, text string")))
    assert find_contamination(docs, items.limit(0)).first().n_hit == 0
    assert find_contamination(docs.limit(0), items).count() == 0
