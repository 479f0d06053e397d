"""Secret spans; every credential here is made up for the test."""

import random

import numpy as np

from starlane.llm.secret_network import AFTER, BEFORE, WINDOW, SecretNetwork, cut, features, groups
from starlane.llm.secrets import candidates, document_secrets, find_secrets, fit_network, pattern_spans

KEY = "0123456789abcdef" * 3


def test_patterns():
    assert pattern_spans(f'x TOKEN = "{KEY}" y') == [("assign", 2, 59), ("hex", 11, 59)]
    assert pattern_spans("token: secret: abcdefghij") == []            # the first match takes "secret" along
    assert pattern_spans("api_key=abcdefgh apikey:abcdefg") == [("assign", 0, 16)]
    assert pattern_spans("é AKIA" + "A1" * 6 + " AKIA123") == [("access", 2, 18)]
    assert pattern_spans(f"to{chr(0x212A)}en=abcdefgh") == []                    # only ASCII letters count, in either case
    assert pattern_spans(KEY[:31]) == []


def test_network_adds_unseen_secrets(spark):
    rng = random.Random(2)
    rows = []
    for i in range(900):
        key = "".join(rng.choices("0123456789abcdef", k=40))
        other = f"mail{i}.example-{i}.com/page/{i}" if i % 2 else f"section.{i}.part.{i}.of.text"
        rows.append((i, f"some words token = \"{key}\" more {other} words"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    network = fit_network(docs)
    new = spark.createDataFrame([(1, "a key " + "9f3c08d1b7e62a450c9be1f7d38a264" + " b"), (2, "see mail7.example-7.com/page/7 there"), (3, None), (None, "")], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(new, network).collect()}
    assert found == {1: [("network", 6, 37)], 2: [], 3: [], None: []}


def made_document(rng, i, name):
    """Made-up words, one password under ``name``, and an address."""
    words = lambda n: " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(3, 14))) for _ in range(n))
    password = "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=rng.randrange(9, 16)))
    return f"{words(20)} {name}={password} {words(20)} www.{words(1)}.com/{words(1)}", password


def test_short_passwords_under_unknown_names(spark):
    """Recall and false alarms on passwords of 9 to 15 characters that no pattern names."""
    rng = random.Random(4)
    docs = [(i, made_document(rng, i, rng.choice(["password", "secret", "token"]))[0]) for i in range(1500)]
    network = fit_network(spark.createDataFrame(docs, "doc_id long, text string"))
    new = [made_document(rng, i, rng.choice(["pwd", "login_key", "credential"])) for i in range(400)]
    hits = alarms = others = 0
    for r in find_secrets(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(new)], "doc_id long, text string"), network).collect():
        text, password = new[r.doc_id]
        found = [text[s.start : s.end] for s in r.spans]
        hits += any(password in f for f in found)
        alarms += sum(password not in f for f in found)
        others += len(candidates(text)) - 1
    assert hits >= 0.9 * len(new)
    assert alarms <= 0.02 * others


def test_scores_equal_those_of_the_trained_form():
    rng = np.random.default_rng(1)
    net = SecretNetwork(*(rng.normal(0, 0.3, s).astype(np.float32) for s in ((14 * 5, 16), 16, 32, 1)))
    text = "key: " + "aB3=" * 60 + " é plain text, abcdefgh12"
    runs = np.array(candidates(text)).T
    first, last = np.maximum(0, runs[0] - BEFORE), np.minimum(len(text), runs[1] + AFTER)
    run, at = cut(first, last)
    want = np.zeros(len(first))
    for k, a in zip(run, at):
        near = text[a : min(a + WINDOW, last[k])]
        want[k] = max(want[k], net.score(features(near, max(0, runs[0][k] - a), max(0, runs[1][k] - a))[None])[0])
    assert np.allclose(net.score_runs(groups(text), first, *runs, last), want, atol=1e-5)


def test_documents(spark, root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = document_secrets(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = [f"{k}:{s}:{e}" for k, s, e in pattern_spans(texts[r.doc_id])]
        assert [s for s in r.spans.split(",") if s and not s.startswith("network")] == base
        assert r.n_assign + r.n_access + r.n_hex == len(base)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fit_network(docs) is None
    assert find_secrets(docs, None).count() == 0
