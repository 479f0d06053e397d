"""Similar-text groups against a comparison of all pairs."""

import random

import pytest

from starlane.llm.ngram_join import keep_one_of_similar, similar_texts

SCHEMA = "doc_id long, text string, key string, n_shingles int"


def brute_force(rows, words, percent):
    sets, root = {}, {}
    for doc_id, text in rows:
        w = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
        root[doc_id] = doc_id

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(i, len(sets[i]), find(i)) for i in ids}


def made_up_texts():
    """Random words with copies, copies of copies, a quoted passage and odd texts, made up for the test."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdé", k=3))
    passage = [word() for _ in range(25)]
    texts = [[word() for _ in range(rng.choice([3, 8, 20, 60, 200]))] for _ in range(60)]
    texts += [t[:30] + passage + t[30:] for t in texts[:30]]
    for _ in range(120):
        t = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 2, 4])):
            t[rng.randrange(len(t))] = word()
        texts.append(t)
    odd = [None, "", " \n\t", "One", "one", "a b", "A b", "x " * 3000, "É a b c d", "é a b c d"]
    return list(enumerate([" ".join(t) for t in texts] + odd))


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, words, percent):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA).repartition(5)
    got = {tuple(r) for r in similar_texts(docs, words, percent).collect()}
    assert got == brute_force(rows, words, percent)


def test_empty_and_repeated_rows(spark):
    assert similar_texts(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "a b c", "k", 1), (1, "a b c", "k", 1), (2, "a b c", None, None), (None, "z z", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(tuple(r)[2] or 0 for r in similar_texts(docs).collect()) == [0, 1, 1, 1]
    kept = keep_one_of_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 1]
