"""Packing of texts into training sequences of several permitted lengths."""

from __future__ import annotations

import os
from bisect import bisect_left
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm.token_counts import prefix_tokens
from starlane.session import stored

LENGTHS = (2048, 4096, 8192, 16384)
_GROUP = 50_000     # pieces packed together; more would not fill sequences noticeably better


def _filled(size: int, length: int, waiting: int) -> int:
    """How full a sequence of ``length`` gets with a piece of ``size`` and the largest ``waiting`` ones that fit."""
    room = length - size
    while fits := waiting & ((2 << room) - 1):
        room -= fits.bit_length() - 1
    return length - room


def pack_group(sizes: list[int], lengths: tuple[int, ...], overhead: int) -> tuple[list[int], list[int]]:
    """Best fit of ``sizes`` (descending, from 1): the bin of each piece, and each bin's length.

    A piece goes where it leaves the least room. If it fits nowhere, a bin opens with the length
    that costs least for what it will hold, judged by the pieces still to come. A bin costs its
    length plus ``overhead``. At the end each bin shrinks to the shortest length that holds its contents.
    """
    count = Counter(sizes)
    waiting = sum(1 << size for size in count)      # bit s is set while a piece of size s is to come
    rooms: dict[int, list[int]] = {}
    open_rooms = 0                                  # bit r is set while some bin has room r
    bins, filled = [], []
    for size in sizes:
        count[size] -= 1
        if not count[size]:
            waiting ^= 1 << size
        if fitting := open_rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            at = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room = min(lengths[bisect_left(lengths, size):], key=lambda n: (n + overhead) / _filled(size, n, waiting))
            at = len(filled)
            filled.append(0)
        room -= size
        rooms.setdefault(room, []).append(at)
        open_rooms |= 1 << room
        bins.append(at)
        filled[at] += size
    return bins, [lengths[bisect_left(lengths, f)] for f in filled]


def pack(docs: DataFrame, length: Column, lengths: tuple[int, ...] = LENGTHS, overhead: int = 64) -> DataFrame:
    """Sequences of the permitted ``lengths`` that hold all of ``docs``.

    ``length`` gives a document's length; each piece takes one more place, for a separator.
    Documents longer than the longest sequence are cut into full sequences and a rest. Lengths of
    NULL count as 0, so every row has at least one piece; rows that repeat a doc_id are packed each
    for itself. Pieces are dealt by hash to groups of about 50,000 that are packed independently.

    Returns a row per piece: sequence_id, capacity (the sequence's length), offset (the piece's
    place in it), doc_id, start and size (the part of the document, without the separator).
    """
    lengths = tuple(sorted(lengths))
    most = lengths[-1] - 1
    # Stored first, so that a task that runs again finds its rows in the same places.
    own = stored(docs.select(F.col("doc_id").cast("long"), F.coalesce(length.cast("long"), F.lit(0)).alias("length")), "text-lengths")
    pieces = own.select("doc_id", "length", F.explode(F.sequence(F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(most))).alias("start"))
    pieces = pieces.select("doc_id", "start", F.least(F.col("length") - F.col("start"), F.lit(most)).alias("size"))
    total = own.agg(F.sum(F.greatest(F.ceil(F.col("length") / most), F.lit(1)))).first()[0] or 0
    groups = max(1, -(-total // _GROUP))
    # Rows of one id are spread by their place in the table as well: an id may be very frequent.
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", F.monotonically_increasing_id()), F.lit(groups)))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id", "start"], ascending=[False, True, True])
        bins, final = pack_group((group["size"] + 1).tolist(), lengths, overhead)
        bins = pd.Series(bins, group.index)
        group["sequence_id"] = group["part"] * 2**24 + bins
        group["capacity"] = bins.map(dict(enumerate(final)))
        group["offset"] = (group["size"] + 1).groupby(bins).cumsum() - group["size"] - 1
        return group[["sequence_id", "capacity", "offset", "doc_id", "start", "size"]].astype({"doc_id": "Int64"})

    return dealt.groupBy("part").applyInPandas(
        fill, "sequence_id long, capacity long, offset long, doc_id long, start long, size long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` packed for a byte-level model: lengths are UTF-8 bytes."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), F.octet_length("text"))


def documents_by_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The ``documents`` packed by their token counts; offset, start and size count tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(prefix_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path), F.col("n_tokens"))
