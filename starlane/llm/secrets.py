"""Finding of credentials in texts: fixed patterns, and a network for what they miss."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm.secret_network import AFTER, BEFORE, WINDOW, SecretNetwork, cut, features, groups, train

KINDS = ("assign", "access", "hex", "network")
_ASSIGN = re.compile(r"""(?:(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
_WORDS = ("passw", "secret", "token", "api")

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) of the fixed patterns, in order.

    ``assign``: a credential's name, ``=`` or ``:``, and a value of 8 or more characters.
    ``access``: an access key id of 16 or more. ``hex``: 32 or more hexadecimal digits.
    """
    found = []
    lowered = text.lower()
    if any(w in lowered for w in _WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs of 8 or more characters that keys, tokens and passwords are made of; long words are, too."""
    return [m.span() for m in _CANDIDATE.finditer(text)]


def _overlaps(start: int, end: int, spans: list[Span]) -> bool:
    return any(s < end and start < e for _, s, e in spans)


def _surroundings(runs: list[tuple[int, int]], size: int) -> tuple[np.ndarray, ...]:
    """first, start, end and last of candidates within a text of ``size`` characters."""
    start, end = np.array(runs, np.int64).reshape(-1, 2).T
    return np.maximum(0, start - BEFORE), start, end, np.minimum(size, end + AFTER)


def fit_network(docs: DataFrame, documents: int = 20_000, per_label: int = 3000, recall: float = 0.98) -> SecretNetwork | None:
    """Learn what the patterns' findings look like.

    The candidates of about ``documents`` documents, chosen by a hash of their text, are labelled by
    whether a pattern covers them. They are cut into windows, all of whose places count alike; at
    most ``per_label`` windows of each label, again by hash, reach the driver. None if there are
    too few to learn from.
    """

    def label(batches):
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                spans, runs = pattern_spans(text), candidates(text)
                first, start, end, last = _surroundings(runs, len(text))
                for k, at in zip(*(c.tolist() for c in cut(first, last))):
                    near, covered = text[at : min(at + WINDOW, int(last[k]))], _overlaps(*runs[k], spans)
                    # Most words are no secrets: an eighth of them is enough to choose from.
                    if covered or zlib.crc32(near.encode("utf-8", "replace")) % 8 == 0:
                        found.append((int(covered), near, max(0, int(start[k]) - at), max(0, min(len(near), int(end[k]) - at))))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["label", "near", "start", "end"])

    texts = docs.where("text is not null").select("text")
    share = min(1.0, documents / max(1, texts.count()))
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    seen = chosen.mapInArrow(label, "label long, near string, start long, end long").persist()
    rows = [r for k in (0, 1) for r in seen.where(F.col("label") == k).distinct()
            .orderBy(F.xxhash64("near", "start"), "near", "start", "end").limit(per_label).collect()]
    seen.unpersist()
    pairs = [(features(r.near, r.start, r.end), r.label) for r in rows]
    # Long ones once more without their surroundings: a key can stand anywhere, a short password is known by its name.
    pairs += [(features(r.near[r.start : r.end], 0, r.end - r.start), r.label) for r in rows if r.end - r.start >= 16]
    if not pairs:
        return None
    x, y = zip(*pairs)
    return train(np.stack(x), np.array(y, np.float32), recall)


def find_secrets(docs: DataFrame, network: SecretNetwork | None) -> DataFrame:
    """Secrets in whole texts.

    ``docs`` needs ``doc_id`` and ``text``. Returns a row per input row: doc_id and ``spans``, an
    array of (kind, start, end) in code points, end exclusive, ordered by start. Findings of the
    patterns always stay; the network adds candidates that no pattern touches, as ``network``.
    NULL texts have no spans.
    """

    def add_scored(texts, out):
        """Add what the network finds; a few texts are scored as one row of characters."""
        runs, parts, before = [], [], 0
        for i, text in enumerate(texts):
            own = [r for r in candidates(text) if not (out[i] and _overlaps(*r, out[i]))]
            runs += [(i, *r) for r in own]
            parts.append([c + before for c in _surroundings(own, len(text))])
            before += len(text)
        if runs:
            scores = network.score_runs(groups("".join(texts)), *(np.concatenate(c) for c in zip(*parts)))
            for k in np.flatnonzero(scores >= network.threshold).tolist():
                i, start, end = runs[k]
                out[i].append(("network", start, end))

    def find(batches):
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            out = [pattern_spans(t) for t in texts]
            at = 0
            while network and at < len(texts):
                end, size = at, 0
                while end < len(texts) and size < 1_000_000:
                    size += len(texts[end])
                    end += 1
                add_scored(texts[at:end], out[at:end])
                at = end
            spans = [[{"kind": k, "start": s, "end": e} for k, s, e in sorted(o, key=lambda s: (s[1], KINDS.index(s[0])))] for o in out]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each of the ``documents``: counts per kind, a digest of the patterns' spans, all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_secrets(docs, fit_network(docs))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    count = "cast(size(filter(spans, s -> s.kind = '{0}')) as long) as n_{0}"
    return found.selectExpr(
        "doc_id", *(count.format(k) for k in KINDS[:3]),
        f"sha2({joined.format('filter(spans, s -> s.kind <> ' + repr('network') + ')')}, 256) as base_sha256",
        f"{joined.format('spans')} as spans")
