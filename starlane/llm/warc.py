"""Web archives (WARC) that can be read from any record on.

Spark writes archives as one gzip stream a file, so reading a record means inflating all before it.
``normalise_archives`` inflates each such stream once, gives every record a gzip member of its own
and writes an index of offsets beside the archive. ``read_records`` then opens records by offset, so
many tasks share a large archive.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import unquote_plus

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm.storage import bounded
from starlane.session import new_work_folder, stored

_END = "\r\n\r\n"
_PIECE = 1 << 22                # bytes that are inflated at a time
_SHARE = 32 << 20               # bytes of an archive that a task reads
_INDEX = "archive string, offset long, length long, type string, record_id string, payload_digest string"


# ---------------------------------------------------------------- writing

def refer_copies(pages: DataFrame, least: int = 1000) -> DataFrame:
    """Say which records need no payload because another record has the same one.

    ``pages`` needs ``record_id`` and ``payload``. Adds ``refers_to`` (replacing such a column): of
    records with equal payloads of at least ``least`` bytes, the one with the largest record_id
    keeps the payload, as do rows that repeat this id; the others, those without an id included,
    refer to it. NULL payloads count as empty. Where all ids of a payload are NULL, each keeps it.
    """
    pages = pages.drop("refers_to")
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    key = F.when(F.octet_length(payload) >= least, F.sha2(payload, 256))
    copies = pages.select(key.alias("_key"), "record_id").where("_key is not null").groupBy("_key")
    keepers = stored(copies.agg(F.max("record_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"), "equal-payloads")
    found = pages.withColumn("_key", key).join(bounded(keepers), "_key", "left").drop("_key")
    return found.withColumn("refers_to", F.when(~F.col("record_id").eqNullSafe(F.col("refers_to")), F.col("refers_to")))


def _name(value: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(F.url_encode(value.cast("string")), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, captured: dt.datetime) -> None:
    """Write a WARC record per row into new files of ``folder``, each one gzip stream.

    ``pages`` needs record_id, uri, payload and refers_to (see ``refer_copies``). An address that holds
    blanks or control characters is written percent-encoded as a whole.
    """
    payload = F.coalesce(F.col("payload").cast("string"), F.lit(""))
    size, revisit = F.octet_length(payload).cast("string"), F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(_END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(payload))
    uri = F.when(F.col("uri").rlike(r"[\x00-\x20\x7F]"), F.url_encode("uri")).otherwise(F.coalesce("uri", F.lit("")))
    same = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), _name(F.col("record_id")), F.lit("\r\nWARC-Target-URI: "), uri,
        F.lit(f"\r\nWARC-Date: {captured.astimezone(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}\r\nWARC-Payload-Digest: sha1:"), F.sha1(payload.cast("binary")),
        F.when(revisit, F.concat(F.lit(f"\r\n{same}"), _name(F.col("refers_to")))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"),
        F.lit(_END), block)
    # A record ends with two line breaks, which is what Spark puts after each row.
    pages.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(folder)


# ------------------------------------------------------------ normalising

def _inflated(source) -> Iterator[bytes]:
    """Contents of a gzip file, one member or many, a piece at a time."""
    inflater, held, begun = zlib.decompressobj(31), b"", False
    while held := held or source.read(_PIECE):
        begun = True
        yield inflater.decompress(held, _PIECE)
        held = inflater.unconsumed_tail
        if inflater.eof:
            held, inflater, begun = inflater.unused_data, zlib.decompressobj(31), False
    if begun:
        yield inflater.flush()
        if not inflater.eof:
            raise ValueError("the archive ends within a gzip member")


def split_records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and whole bytes of each WARC record of a stream."""
    held, need, headers = bytearray(), 0, {}
    for piece in pieces:
        held += piece
        while len(held) >= max(need, 1):
            if not need:
                end = held.find(_END.encode())
                if end < 0:
                    break
                headers = _headers(bytes(held[:end]))
                need = end + 8 + int(headers["content-length"])
                continue
            yield headers, bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError("the archive ends within a record")


def _headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _plain(name: str | None) -> str | None:
    """The id within ``<urn:record:...>``; other ids as they are."""
    inner = re.fullmatch("<urn:record:(.*)>", name or "")
    return (unquote_plus(inner[1]) or None) if inner else name


def _digest(headers: dict[str, str]) -> str | None:
    return headers.get("warc-payload-digest", "").partition(":")[2] or None


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the gzip archives of ``source`` in ``target`` with a member per record; returns their index.

    Each archive is read once as a stream, of which a task holds one record and one piece at a time. Its index, a
    file of JSON lines, lies beside it: archive, offset, length, type, record_id and payload_digest.
    ``target`` must be a folder that all executors can write to.
    """

    def rewrite(path: str) -> tuple[str, int]:
        name = re.sub(r"(\.txt|\.warc)?\.gz$", "", path.rsplit("/", 1)[1]) + ".warc.gz"
        store, inner = fs.FileSystem.from_uri(path)
        there, folder = fs.FileSystem.from_uri(target)
        own = f"{folder}/.{name}-{uuid.uuid4().hex}"       # an attempt that stops leaves no file that counts
        offset = 0
        with store.open_input_stream(inner, compression=None) as read, \
                there.open_output_stream(own, compression=None) as write, there.open_output_stream(f"{own}.index", compression=None) as index:
            for headers, record in split_records(_inflated(read)):
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(record) + packer.flush()
                write.write(member)
                index.write(json.dumps({
                    "archive": name, "offset": offset, "length": len(member), "type": headers.get("warc-type"),
                    "record_id": _plain(headers.get("warc-record-id")), "payload_digest": _digest(headers)}).encode() + b"\n")
                offset += len(member)
        there.move(own, f"{folder}/{name}")
        there.move(f"{own}.index", f"{folder}/{name}.index")
        return name, offset

    def work(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                name, size = rewrite(path)
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size])], ["archive", "size"])

    there, folder = fs.FileSystem.from_uri(target)
    there.create_dir(folder)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    stored(files.repartition(max(1, files.count()), "path").mapInArrow(work, "archive string, size long"), "archives")
    return archive_index(spark, target)


# ---------------------------------------------------------------- reading

def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """All index entries of a folder of normalised archives."""
    return spark.read.schema(_INDEX).option("pathGlobFilter", "*.index").json(folder)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of a normalised folder that ``index``, or a part of it, names.

    Returns record_id, uri, type, refers_to, payload_bytes, payload_digest and payload. A revisit
    has no payload of its own; its size and digest are those of the payload it refers to. A
    payload that doesn't have the digest of its record is an error.
    """
    names = ["record_id", "uri", "type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def open_record(member: bytes) -> tuple:
        (headers, record), = split_records([zlib.decompress(member, 31)])
        block = record[record.index(_END.encode()) + 4 : -4]
        end = block.find(_END.encode())
        payload, digest = block[end + 4 :], _digest(headers)
        size, revisit = len(payload), headers["warc-type"] == "revisit"
        if revisit:
            size, payload = int(_headers(block[:end]).get("content-length", 0)), None
        elif hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"record {headers.get('warc-record-id')} is damaged")
        return (_plain(headers.get("warc-record-id")), headers.get("warc-target-uri"), headers["warc-type"],
                _plain(headers.get("warc-refers-to")), size, digest, payload)

    def read(batches):
        store, inner = fs.FileSystem.from_uri(folder)
        name, archive, found, held = None, None, [], 0

        def full():
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

        for batch in batches:
            for own, offset, length in zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length"))):
                if own != name:
                    name, archive = own, store.open_input_file(f"{inner}/{own}")
                archive.seek(offset)
                found.append(open_record(archive.read(length)))
                held += found[-1][4]
                if held > _PIECE or len(found) >= 10_000:
                    yield full()
                    found, held = [], 0
        if found:
            yield full()

    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, total // _SHARE)
    shares = index.select("archive", "offset", "length").repartition(tasks, "archive", F.expr(f"offset div {_SHARE // 8}"))
    schema = ", ".join(f"{n} {k}" for n, k in zip(names, ("string", "string", "string", "string", "long", "string", "binary")))
    return shares.sortWithinPartitions("archive", "offset").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ``pages`` written as web archives, and what the archives say when they are read back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    raw, archives = new_work_folder(spark, "archive-streams"), new_work_folder(spark, "archives")
    write_archives(refer_copies(pages), raw, dt.datetime.now(dt.timezone.utc))
    records = read_records(normalise_archives(spark, raw, archives), archives)
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"))
