"""Stretches of a text that repeat one phrase over and over, found exactly.

A run is a stretch of words with a smallest period, as long as it gets. For each period p, every
stretch that repeats itself p words on covers a point of a grid, so runs are found by asking at
each grid point how far the text and its copy p words on agree, in both directions. Such a
question compares a few words to reach two positions whose suffixes are sorted; the rest is a
range minimum over the common prefixes of sorted neighbours. Only the positions of a difference
cover are sorted: about a fifth, yet any two positions reach a pair of them within a few words.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 31                          # words of a block; the cover holds every difference modulo WIDTH
COVER = (0, 1, 3, 8, 12, 18)
_GROUP = 200_000                    # words of short texts that are searched together
_POINTS = 1_000_000                 # grid points that are looked at together


def _steps() -> np.ndarray:
    """steps[a, b]: fewest words on at which positions a and b (modulo WIDTH) are both in the cover."""
    member = np.isin(np.arange(WIDTH), COVER)
    at = np.arange(WIDTH)
    both = member[(at[:, None, None] + at) % WIDTH] & member[(at[None, :, None] + at) % WIDTH]
    return both.argmax(2)


_STEPS = _steps()


class CommonExtensions:
    """How many words from positions i and j on are the same, for many pairs (i, j) at once.

    ``words`` are integers; the last one must occur nowhere else, so that no comparison passes the end.
    """

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.words = np.concatenate([words, np.full(WIDTH, -1, words.dtype)])
        self._minima = None

    def _sort(self) -> None:
        """Order the suffixes at the cover's positions; keep the common blocks of neighbours."""
        blocks = np.lib.stride_tricks.sliding_window_view(self.words, WIDTH)
        places = [np.arange(c, self.size, WIDTH) for c in COVER]
        starts = np.concatenate(places)
        self._place = np.full(self.size, -1, np.int64)      # of a text position among the sorted ones
        self._place[starts] = np.arange(len(starts))
        rows = np.ascontiguousarray(blocks[starts].astype(np.int32)).view(f"V{4 * WIDTH}").ravel()
        names = [np.unique(rows, return_inverse=True)[1].astype(np.int64)]
        # Names for twice as many blocks, until all suffixes differ.
        while (span := 1 << (len(names) - 1)) < len(starts) and names[-1].max() + 1 < len(starts):
            later = np.full(len(starts), -1, np.int64)
            later[: len(starts) - span] = names[-1][span:]
            names.append(np.unique(names[-1] * (len(starts) + 1) + later + 1, return_inverse=True)[1].astype(np.int64))
        order = np.argsort(names[-1], kind="stable")
        self._rank = np.empty(len(order), np.int64)
        self._rank[order] = np.arange(len(order))
        x, y = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(x), np.int64)
        for level in range(len(names) - 1, -1, -1):
            live = np.flatnonzero(np.maximum(x, y) < len(order))
            same = live[names[level][x[live]] == names[level][y[live]]]
            common[same] += 1 << level
            x[same] += 1 << level
            y[same] += 1 << level
        self._minima = [common]
        while (half := 1 << (len(self._minima) - 1)) * 2 <= len(common):
            self._minima.append(np.minimum(self._minima[-1][:-half], self._minima[-1][half:]))

    def _blocks(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common whole blocks of two different positions of the cover."""
        if self._minima is None:
            self._sort()
        a, b = self._rank[self._place[i]], self._rank[self._place[j]]
        a, b = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(b - a)[1] - 1
        out = np.empty(len(i), np.int64)
        for k in np.unique(level):
            own = np.flatnonzero(level == k)
            out[own] = np.minimum(self._minima[k][a[own]], self._minima[k][b[own] - (1 << int(k))])
        return out

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        out = np.zeros(len(i), np.int64)
        # Most pairs differ within the few words before their suffixes are sorted.
        live, limit = np.arange(len(i)), _STEPS[i % WIDTH, j % WIDTH]
        synced = []
        while len(live):
            there = out[live] == limit[live]
            synced.append(live[there])
            live = live[~there]
            live = live[self.words[i[live] + out[live]] == self.words[j[live] + out[live]]]
            out[live] += 1
        synced = np.concatenate(synced) if synced else live
        if len(synced):
            out[synced] += WIDTH * self._blocks(i[synced] + out[synced], j[synced] + out[synced])
            live = synced
            while len(live):
                live = live[self.words[i[live] + out[live]] == self.words[j[live] + out[live]]]
                out[live] += 1
        return out


def _grid(starts: np.ndarray, sizes: np.ndarray, shortest: int, repeats: int):
    """Pairs (i, period) such that each run of a text has one in its first half; in portions."""
    most = np.where(sizes >= shortest, sizes // repeats, 0)
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    # Words of a run that equal the word one period on.
    step = np.maximum(1, np.maximum(shortest - period, (repeats - 1) * period) // 2)
    points = -(-(sizes[text] - period) // step)
    ends, at = np.cumsum(points), 0
    while at < len(text):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _POINTS, "right")))
        n = points[at:end]
        number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(starts[text[at:end]], n) + number * np.repeat(step[at:end], n), np.repeat(period[at:end], n)
        at = end


def find_runs(texts: list[np.ndarray], shortest: int = 24, repeats: int = 3) -> tuple[np.ndarray, ...]:
    """All runs of at least ``shortest`` words and ``repeats`` periods.

    ``texts`` are arrays of word numbers from 0 on. Returns arrays: text, start, length and
    smallest period of each run, ordered by text, start and period.
    """
    def joined(texts):
        """All texts in one row, each before and after a number of its own, with their starts and sizes."""
        row = [np.array([-2], np.int64)]
        for k, t in enumerate(texts):
            row += [t, np.array([-3 - k], np.int64)]
        sizes = np.array([len(t) for t in texts], np.int64)
        return np.concatenate(row), np.cumsum(sizes + 1) - sizes, sizes

    # A run agrees with itself one period on for this many words at least, and half of them follow a grid point.
    least = -(-(repeats - 1) * shortest // repeats)
    need = least - max(1, least // 2) + 1

    def agreeing(words, starts, sizes):
        for i, period in _grid(starts, sizes, shortest, repeats):
            for k in range(need):
                same = words[i + k] == words[i + period + k]
                i, period = i[same], period[same]
            yield i, period

    words, starts, sizes = joined(texts)
    hits = np.zeros(len(texts), bool)
    for i, _ in agreeing(words, starts, sizes):
        hits[np.searchsorted(starts, i, "right") - 1] = True
    chosen = np.flatnonzero(hits)       # most texts hold no run; only the others are sorted
    words, starts, sizes = joined([texts[k] for k in chosen])
    forward, backward = CommonExtensions(words), CommonExtensions(words[::-1])
    found = [np.empty((0, 3), np.int64)]
    for i, period in agreeing(words, starts, sizes):
        ahead = forward.lengths(i, i + period)
        behind = backward.lengths(len(words) - i, len(words) - i - period)
        length = behind + ahead + period
        whole = length >= np.maximum(shortest, repeats * period)
        found.append(np.unique(np.stack([i - behind, length, period], 1)[whole], axis=0))
    start, length, period = np.unique(np.concatenate(found), axis=0).T
    # A run also repeats itself after twice its period, and so on: the smallest period stands.
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    order = np.flatnonzero(first)
    order = order[np.lexsort((period[order], start[order]))]
    text = np.searchsorted(starts, start[order], "right") - 1
    return chosen[text], start[order] - starts[text], length[order], period[order]


def periodic_runs(docs: DataFrame, shortest: int = 24, repeats: int = 3) -> DataFrame:
    """Runs of each text, and the text with each run reduced to its first period.

    ``docs`` needs ``doc_id`` and ``text``; words are separated by blanks, tabs and line breaks.
    Returns a row per input row: doc_id, ``runs`` (an array of start, length and period, in words,
    by start and then period) and ``collapsed``, the words that are left, joined by one blank. A
    NULL or empty text has no runs and collapses to an empty one. Rows of one doc_id are
    treated one by one. Texts are searched in groups; a long one alone, within one task.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def answer(ids, texts):
        numbers, fresh = {}, count()
        words = [t.split() if t else [] for t in texts]
        codes = [np.fromiter(map(numbers.setdefault, w, fresh), np.int64, len(w)) for w in words]
        text, start, length, period = find_runs(codes, shortest, repeats)
        for k in np.unique(text):
            own = text == k
            gone = np.zeros(len(words[k]) + 1, np.int64)
            np.add.at(gone, start[own] + period[own], 1)
            np.add.at(gone, start[own] + length[own], -1)
            words[k] = [w for w, g in zip(words[k], np.cumsum(gone).tolist()) if not g]
        ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], fields=list(run_type))
        return pa.RecordBatch.from_arrays(
            [ids, pa.ListArray.from_arrays(ends, runs), pa.array([b" ".join(w) for w in words], pa.binary())], ["doc_id", "runs", "collapsed"])

    def search(batches):
        for batch in batches:
            sizes = np.cumsum(batch["size"].to_numpy(zero_copy_only=False))
            at = 0
            while at < len(sizes):
                end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + 6 * _GROUP, "right")))
                part = batch.slice(at, end - at)
                yield answer(part["doc_id"], part["text"].to_pylist())
                at = end

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
    found = texts.mapInArrow(search, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def _more_repeats(run: Column, best: Column) -> Column:
    """Whether ``run`` repeats its period more often than ``best``, compared exactly."""
    more, same = run["length"] * best["period"], best["length"] * run["period"]
    return best.isNull() | (more > same) | ((more == same) & (F.struct(run["start"], run["period"]) < F.struct(best["start"], best["period"])))


def run_report(found: DataFrame) -> DataFrame:
    """The output of ``periodic_runs`` as one line of figures and digests per text.

    The columns start, length, period and exponent_milli (1000 * length / period) describe the run
    that repeats its period most often; they are NULL without runs. runs_sha256 covers a line
    ``start,length,period`` per run.
    """
    most = F.aggregate("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"),
                       lambda best, run: F.when(_more_repeats(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("top", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.expr("1000 * top.length div top.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
