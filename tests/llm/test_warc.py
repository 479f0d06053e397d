"""Web archives, from single streams to records that open by offset; all pages are made up."""

import datetime as dt
import gzip
import hashlib
import os
import random
import tempfile

import pytest

from starlane.llm import warc
from starlane.llm.warc import archived_pages, normalise_archives, read_records, refer_copies, split_records, write_archives

WHEN = dt.datetime(2024, 2, 3, tzinfo=dt.timezone.utc)


def round_trip(spark, pages):
    raw, target = (os.path.join(tempfile.mkdtemp(prefix="warc-"), "x") for _ in range(2))
    write_archives(refer_copies(pages), raw, WHEN)
    index = normalise_archives(spark, raw, target)
    return raw, target, index, read_records(index, target)


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "_PIECE", 5000)
    rng = random.Random(2)
    bodies = [None, "", "\r\n\r\n", "WARC/1.1\r\n\r\n", "é" * 500, "x" * 999, "y" * 1000, "z" * 3_000_000]
    bodies += ["".join(rng.choices("ab\r\n", k=2000)) for _ in range(5)]
    rows = [(i, f"http://x.io/{i}", rng.choice(bodies), "c") for i in range(200)]
    rows += [(7, None, "y" * 1000, "c"), (None, "http://x.io/a b\r\nEvil: 1", "y" * 1000, "c"), (900, "u", "y" * 1000, "c"), (900, "u", "y" * 1000, "c")]
    pages = spark.createDataFrame(rows, "record_id long, uri string, payload string, refers_to string").repartition(5)
    _, target, index, records = round_trip(spark, pages)
    largest = {}
    for i, _, body, _ in rows:
        if len((body or "").encode()) >= 1000:
            largest[body] = max(largest.get(body, -1), -1 if i is None else i)
    want = []
    for i, uri, body, _ in rows:
        data = (body or "").encode()
        revisit = body in largest and largest[body] != i
        want.append((None if i is None else str(i), "revisit" if revisit else "response", str(largest[body]) if revisit else None,
                     len(data), hashlib.sha1(data).hexdigest(), None if revisit else data))
    got = [(r.record_id, r.type, r.refers_to, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload)) for r in records.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    # Every record opens by itself, and the archive is still one valid gzip file.
    entry = index.where("record_id = '900'").first()
    with open(f"{target}/{entry.archive}", "rb") as archive:
        data = archive.read()
    assert gzip.decompress(data[entry.offset : entry.offset + entry.length]).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert len(list(split_records([gzip.decompress(data)]))) == index.where(index.archive == entry.archive).count()


def test_archives_of_many_members_and_damaged_ones(spark):
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length: 3\r\n\r\nabc\r\n\r\n"
    source, target = tempfile.mkdtemp(prefix="warc-"), os.path.join(tempfile.mkdtemp(prefix="warc-"), "x")
    with open(f"{source}/a.warc.gz", "wb") as f:
        f.write(gzip.compress(record * 2) + gzip.compress(record))
    assert normalise_archives(spark, source, target).count() == 3
    with pytest.raises(ValueError):
        list(split_records([record[:-1]]))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "record_id long, uri string, payload string")
    assert round_trip(spark, empty)[3].count() == 0


def test_pages(spark, root, duck):
    want = duck.execute(f"""
        WITH p AS (SELECT page_id, coalesce(html, '') AS html FROM read_parquet('{root}/pages.parquet')),
             q AS (SELECT *, CASE WHEN strlen(html) >= 1000 THEN max(page_id) OVER (PARTITION BY html) ELSE page_id END AS kept FROM p)
        SELECT page_id, strlen(html), sha1(html), CASE WHEN kept = page_id THEN 'response' ELSE 'revisit' END,
               CASE WHEN kept <> page_id THEN kept END FROM q""").fetchall()
    assert sorted(map(tuple, archived_pages(spark, root).collect())) == sorted(want)
