"""Phrases whose words occur together more often than they would by chance.

Phrases are counted one word longer at a time. Frequent phrases have numbers by frequency, so a
longer phrase is a pair: the number of its beginning and that of its last word. The plane of all
pairs is cut into tiles. Tiles of frequent phrases and words are counted in an array with a place
for every pair; the pairs of all other tiles are sorted. Frequent pairs are ranked in their turn
and begin the phrases of the next length.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlane.session import stored

TILE = 512                      # numbers on each side of a tile
RANKED, _LONGEST = 200_000, 64  # phrases that all tasks know by rank, and their greatest length in bytes
_SLOTS = 26                     # bits of a hash by which tasks recognise the other frequent phrases
_GROUP = 2_000_000              # words that are counted together
_BREAK = b"\xff"                # stands where no phrase goes on; no UTF-8 text holds it
_MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", _BREAK * 10 + b" ")


def split_words(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z), with a break at each punctuation mark and line end."""
    return text.lower().translate(_MARKS).replace(_BREAK, b" \xff ").split()


def count_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs of numbers from 0 on, and how often each occurs."""
    if not len(a):
        return a, b, a
    wide = int(b.max()) // TILE + 1
    tile = a // TILE * wide + b // TILE
    tiles, sizes = np.unique(tile, return_counts=True)
    parts, rest = [], np.ones(len(a), bool)
    for t in tiles[sizes >= TILE * TILE // 4]:
        own = tile == t
        counts = np.bincount(a[own] % TILE * TILE + b[own] % TILE, minlength=TILE * TILE)
        at = np.flatnonzero(counts)
        parts.append((t // wide * TILE + at // TILE, t % wide * TILE + at % TILE, counts[at]))
        rest &= ~own
    key, counts = np.unique(a[rest] << 32 | b[rest], return_counts=True)
    parts.append((key >> 32, key & 0xFFFFFFFF, counts))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _noted(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each slot of a bitmap is set."""
    return (bits[slots >> 6] >> (slots & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def _word_slot(word: bytes) -> int:
    return zlib.crc32(word) >> (32 - _SLOTS)


def _key_slots(keys: np.ndarray) -> np.ndarray:
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)).astype(np.int64)


class _Words(dict):
    """Number of each frequent word of one language, the most frequent first; -1 for others."""

    def __init__(self, ranked: list[bytes], others: np.ndarray | None):
        super().__init__(zip(ranked, range(len(ranked))))
        self[_BREAK] = -1
        self.known, self._words, self._others = len(ranked), list(ranked), others

    def __missing__(self, word: bytes) -> int:
        slot = _word_slot(word)
        if self._others is None or not int(self._others[slot >> 6]) >> (slot & 63) & 1:
            return -1
        self[word] = number = len(self._words)
        self._words.append(word)
        return number

    def names(self, numbers: np.ndarray) -> list[bytes]:
        return [self._words[k] for k in numbers.tolist()]


class _Phrases:
    """Numbers of frequent phrases of one length, as ``_Words``; a phrase is known by the numbers of its two parts."""

    def __init__(self, begins: _Words | _Phrases, words: _Words, ranked: np.ndarray, others: np.ndarray | None):
        self._begins, self._last, self._others = begins, words, others
        self._order = np.argsort(ranked)
        self._sorted = np.append(ranked[self._order], np.iinfo(np.int64).max)
        self.known, self._ranked, self._keys = len(ranked), ranked, ranked

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of different pairs; those of rarer phrases hold until the next call."""
        at = np.searchsorted(self._sorted, keys)
        found = self._sorted[at] == keys
        out = np.full(len(keys), -1, np.int64)
        out[found] = self._order[at[found]]
        if self._others is not None:
            slots, plain = _key_slots(keys), self.ranked(keys)
            slots[~plain] = np.fromiter(map(_word_slot, self.named(keys[~plain])), np.int64, int((~plain).sum()))
            more = np.flatnonzero(~found & _noted(self._others, slots))
            out[more] = self.known + np.arange(len(more))
            self._keys = np.concatenate([self._ranked, keys[more]])
        return out

    def ranked(self, keys: np.ndarray) -> np.ndarray:
        """Whether all tasks know both parts by their rank."""
        return (keys >> 32 < self._begins.known) & (keys & 0xFFFFFFFF < self._last.known)

    def named(self, keys: np.ndarray) -> list[bytes]:
        return [x + b" " + y for x, y in zip(self._begins.names(keys >> 32), self._last.names(keys & 0xFFFFFFFF))]

    def names(self, numbers: np.ndarray) -> list[bytes]:
        return self.named(self._keys[numbers])


def _levels(known: list, lang: str) -> list:
    """The numberings of one language for phrases of 1, 2, ... words, and a last one without numbers."""
    ranked, others = known[0]
    levels = [_Words(ranked.get(lang, []), others)]
    none = np.empty(0, np.int64)
    for ranked, others in [*known[1:], ({}, None)]:
        levels.append(_Phrases(levels[-1], levels[0], ranked.get(lang, none), others))
    return levels


def count_longest(words: np.ndarray, levels: list) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of as many words as there are levels, as keys of the last one, and how often they occur."""
    begins = words
    for size, level in enumerate(levels[1:], 2):
        n = max(0, len(words) - size + 1)
        # A phrase is frequent only if what follows its first word is, too.
        at = np.flatnonzero((begins[:n] >= 0) & (begins[1 : n + 1] >= 0) & (words[size - 1 :] >= 0))
        first, last = begins[at], words[at + size - 1]
        if level is levels[-1]:
            a, b, counts = count_pairs(first, last)
            return a << 32 | b, counts
        keys, inverse = np.unique(first << 32 | last, return_inverse=True)
        begins = np.full(len(words), -1, np.int64)
        begins[at] = level.number(keys)[inverse]
    raise ValueError("phrases have two words or more")


_COUNTS = "lang string, key long, phrase binary, n long"


def _emitted(lang: str, keys, phrases, counts) -> pa.RecordBatch:
    n = len(counts)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * n, pa.string()), pa.nulls(n, pa.int64()) if keys is None else pa.array(keys, pa.int64()),
         pa.nulls(n, pa.binary()) if phrases is None else pa.array(phrases, pa.binary()), pa.array(counts, pa.int64())], ["lang", "key", "phrase", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs per language: lang, phrase and n."""

    def count(batches):
        found: dict[str, Counter] = {}

        def counted():
            for lang, counts in found.items():
                counts.pop(_BREAK, None)
                yield _emitted(lang, None, list(counts), list(counts.values()))

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                found.setdefault(lang, Counter()).update(split_words(text))
            if sum(map(len, found.values())) > _GROUP // 4:
                yield from counted()
                found = {}
        yield from counted()

    return texts.mapInArrow(count, _COUNTS).groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))


def _bitmap(slots: DataFrame) -> np.ndarray:
    bits = slots.selectExpr("slot div 64 as at", "shiftleft(1L, cast(slot % 64 as int)) as bit").groupBy("at").agg(F.bit_or("bit").alias("bits"))
    rows, out = bits.toArrow(), np.zeros(1 << (_SLOTS - 6), np.int64)      # as many rows at most
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint64)


def _ranks(frequent: DataFrame, name: str) -> tuple[dict, np.ndarray | None]:
    """The RANKED most frequent phrases by language, given by column ``name``, and a bitmap of all if there are more.

    Very long words have no rank, so what is sent to all tasks stays small.
    """
    short = frequent.where(f"{name} is not null" if name == "key" else F.octet_length(name) <= _LONGEST)
    top = short.orderBy(F.desc("n"), "lang", name).limit(RANKED).select("lang", F.col(name).cast("long" if name == "key" else "binary")).toArrow()
    ranked: dict[str, list] = {}
    for lang, phrase in zip(top["lang"].to_pylist(), top[name].to_pylist()):
        ranked.setdefault(lang, []).append(phrase)
    if name == "key":
        ranked = {lang: np.array(keys, np.int64) for lang, keys in ranked.items()}
    return ranked, None if frequent.count() == len(top) else _bitmap(frequent)


def count_phrases(texts: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language, and all its words.

    ``texts`` has lang and text (binary), neither NULL. Both results have lang, phrase and n.
    """
    words = stored(count_words(texts), "words")
    frequent = words.where(F.col("n") >= least)
    every, context = frequent, texts.sparkSession.sparkContext
    slot = F.expr(f"shiftright(crc32(cast(phrase as binary)), {32 - _SLOTS})")
    known = [context.broadcast(_ranks(frequent.withColumn("slot", slot), "phrase"))]
    for _ in range(longest - 1):

        def count(batches, known=tuple(known)):
            levels: dict[str, list] = {}
            held: dict[str, list[np.ndarray]] = {}
            size = 0

            def counted():
                for lang, parts in held.items():
                    keys, counts = count_longest(np.concatenate(parts), levels[lang])
                    last = levels[lang][-1]
                    # Where all tasks know the parts by rank, their numbers stand for the phrase.
                    plain = last.ranked(keys)
                    yield _emitted(lang, keys[plain], None, counts[plain])
                    yield _emitted(lang, None, last.named(keys[~plain]), counts[~plain])

            for batch in batches:
                for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                    if lang not in levels:
                        levels[lang] = _levels([k.value for k in known], lang)
                    own = split_words(text)
                    own.append(_BREAK)
                    held.setdefault(lang, []).append(np.fromiter(map(levels[lang][0].__getitem__, own), np.int64, len(own)))
                    size += len(own)
                    if size > _GROUP:
                        yield from counted()
                        held, size = {}, 0
            yield from counted()

        def name(batches, known=tuple(known)):
            levels: dict[str, list] = {}
            for batch in batches:
                phrases, langs = batch["phrase"].to_pylist(), np.array(batch["lang"].to_pylist(), object)
                slots = np.array([0 if p is None else _word_slot(p) for p in phrases], np.int64)
                plain, keys = batch["key"].is_valid().to_numpy(zero_copy_only=False), batch["key"].fill_null(0).to_numpy()
                slots[plain] = _key_slots(keys[plain])
                for lang in set(langs[plain]):
                    if lang not in levels:
                        levels[lang] = _levels([k.value for k in known], lang)
                    own = np.flatnonzero(plain & (langs == lang))
                    for k, phrase in zip(own.tolist(), levels[lang][-1].named(keys[own])):
                        phrases[k] = phrase
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"], batch["key"], pa.array(phrases, pa.binary()), batch["n"], pa.array(slots)], ["lang", "key", "phrase", "n", "slot"])

        longer = texts.mapInArrow(count, _COUNTS).groupBy("lang", "key", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        longer = stored(longer.mapInArrow(name, f"{_COUNTS}, slot long").withColumn("phrase", F.col("phrase").cast("string")), "phrases")
        every = every.unionByName(longer.select("lang", "phrase", "n"))
        if len(known) < longest - 1:
            known.append(context.broadcast(_ranks(longer, "key")))
    return every, words


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, within: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much their words belong together.

    ``docs`` needs ``lang`` (NULL: und) and ``text`` (NULL: empty). Phrases have 2 to ``longest``
    words, don't cross punctuation or line ends, and occur at least ``least`` times (a). Cut in two
    parts that occur l and r times, a phrase scores 1,000,000 * a * a / (l * r), rounded down; its
    lowest-scoring cut counts, the first of equal ones. A phrase is left out if a longer one that
    holds it occurs at least ``within`` percent as often. Returns lang, rank, phrase, a, l, r, n
    (all words of the language) and score; equal scores rank by a, then by phrase.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).where("text is not null")
    counts, words = count_phrases(texts, least, longest)
    phrases = counts.where("instr(phrase, ' ') > 0").withColumn("words", F.split("phrase", " "))
    part = lambda start, size: f"array_join(slice(words, {start}, {size}), ' ')"
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)"))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", F.expr(part("1", "k")).alias("left"), F.expr(part("k + 1", "size(words) - k")).alias("right"))
    known = counts.select("lang", "phrase", "n")
    cuts = cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"])
    # Products can pass 64 bits.
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.withColumns({"over": F.lit(1_000_000).cast("decimal(7,0)") * (wide("a") * wide("a")), "under": wide("l") * wide("r")})
    scored = cuts.withColumn("score", F.expr("over div under")).groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut"))

    sizes = phrases.where("size(words) > 2").withColumn("size", F.explode(F.expr("sequence(2, size(words) - 1)")))
    inner = sizes.withColumn("at", F.explode(F.expr("sequence(1, size(words) - size + 1)"))).select("lang", F.expr(part("at", "size")).alias("phrase"), "n")
    held = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    left = scored.join(held, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {within} * a"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of each language of the ``documents``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
