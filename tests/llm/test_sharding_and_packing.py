"""Shards and packed sequences: whole, within their bounds, on skewed and odd rows."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starlane.llm.packing import LENGTHS, documents_by_tokens, pack, pack_group, packed_documents
from starlane.llm.sharding import document_shards, shard_rows
from starlane.llm.token_counts import document_token_counts


def check_shards(rows, shards, slack):
    size = lambda r: len((r.text or "").encode()) + 1
    held = defaultdict(list)
    for r in rows:
        held[r.shard].append(r)
    share = sum(map(size, rows)) / shards
    for shard, own in held.items():
        assert 0 <= shard < shards
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(map(size, own)) - share) <= slack
    ordered = sorted(rows, key=lambda r: (r.shard, r.slot))
    ids = [-(2**63) if r.doc_id is None else r.doc_id for r in ordered]
    assert ids == sorted(ids)


def test_one_key_with_a_third_of_all_rows(spark):
    rows = [(7 if i % 3 == 0 else i * i * 1_000_003, f"text {i} " * (1 + i % 40), i) for i in range(6000)]
    rows += [(None, None, 1), (5, None, 2), (5, "", 3), (-(2**63), "x", None), (2**63 - 1, "y" * 500, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot long").repartition(5)
    found = shard_rows(docs, 7).collect()
    assert len(found) == len(rows)
    check_shards(found, 7, slack=1000)


def test_few_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in shard_rows(docs, 4).collect()) == [(1, "a"), (1, "a"), (2, "b")]
    assert shard_rows(docs.limit(0), 4).count() == 0


def test_document_shards(spark, root):
    rows = document_shards(spark, root).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r["size"]
    assert len(rows) == 1000 and len(sizes) == 16
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)


def test_packing_is_whole_and_tight(spark):
    sizes = [(i, (i * 7919) % 3000) for i in range(5000)] + [(9001, 100_000), (9002, None), (None, 5), (3, 77)]
    docs = spark.createDataFrame(sizes, "doc_id long, capacity long")
    pieces = pack(docs, F.col("capacity")).collect()
    bins, parts = defaultdict(list), defaultdict(list)
    for p in pieces:
        bins[p.sequence_id].append(p)
        parts[p.doc_id].append((p.start, p["size"]))
    assert Counter(sum(s for _, s in parts[i]) for i in range(4, 9000) if i in parts) == Counter(n for i, n in sizes if i and 4 <= i < 9000)
    assert sorted(parts[9001])[-1][0] + sorted(parts[9001])[-1][1] == 100_000
    assert parts[9002] == [(0, 0)] and parts[None] == [(0, 5)] and len(parts[3]) == 2
    used = 0
    for own in bins.values():
        end = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == end
            end += p["size"] + 1
        assert own[0].capacity == min(n for n in LENGTHS if n >= end)
        used += end
    assert used >= 0.97 * sum(own[0].capacity for own in bins.values())


def test_pack_nothing(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), F.length("text")).count() == 0


def test_each_sequence_opens_at_its_own_length():
    # 7 takes 3 in a sequence of 10; for 6 and 6 one of 12 is cheaper than two of 10; 2 gets the shortest.
    assert pack_group([7, 6, 6, 3], (5, 10, 12), 0) == ([0, 1, 1, 0], [10, 12])
    assert pack_group([12, 2], (5, 10, 12), 0) == ([0, 1], [12, 5])
    assert pack_group([], (5,), 0) == ([], [])


def test_close_to_the_cheapest_packing():
    """Against all ways to group up to seven pieces."""
    lengths, rng = (8, 12, 20), random.Random(5)

    def cheapest(sizes):
        if not sizes:
            return 0
        first, rest, best = sizes[0], sizes[1:], 10**9
        for chosen in range(2 ** len(rest)):
            held = first + sum(s for i, s in enumerate(rest) if chosen >> i & 1)
            if held <= lengths[-1]:
                best = min(best, min(n for n in lengths if n >= held) + 1 + cheapest([s for i, s in enumerate(rest) if not chosen >> i & 1]))
        return best

    spent = least = 0
    for _ in range(100):
        sizes = sorted((rng.randrange(1, 21) for _ in range(rng.randrange(1, 8))), reverse=True)
        bins, final = pack_group(sizes, lengths, 1)
        for at, length in enumerate(final):
            held = sum(s for b, s in zip(bins, sizes) if b == at)
            assert length == min(n for n in lengths if n >= held)
        spent, least = spent + sum(final) + len(final), least + cheapest(sizes)
    assert spent <= 1.1 * least


def test_documents_are_whole_in_bytes_and_in_tokens(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n"))
    whole = lambda packed: {r.doc_id: r.n for r in packed.groupBy("doc_id").agg(F.sum("size").alias("n")).collect()}
    assert whole(packed_documents(spark, root)) == {r.doc_id: r.n for r in docs.collect()}
    counts = {r.doc_id: r.n_tokens for r in document_token_counts(spark, root).collect()}
    assert whole(documents_by_tokens(spark, root)) == counts
