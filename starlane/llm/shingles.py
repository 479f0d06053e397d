"""Word-shingle sets of one text and the signatures that find similar sets.

Two sets are *similar* when ``100 * |x & y| >= percent * |x | y|``. Their
symmetric difference then holds at most ``difference(min size)`` elements.
Cut the hash range into one more part than that and at least one part holds
the same elements in both sets; a hash of each part's content (its *key*) is
therefore shared by every similar pair, and hardly ever by dissimilar ones.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FEWEST_BITS = 512
_FIRST = 4          # smallest set size with a band
_RATIO = 1.4        # largest size over smallest size of a band


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``words``-word shingles of a UTF-8 text.

    A-Z are lower-cased; words are separated by blanks, tabs and line breaks.
    A text with fewer words is one shingle; one without words has none.
    """
    found = text.lower().split() if text else []
    if not found:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    width = min(words, len(each))
    out = np.zeros(len(each) - width + 1, np.uint64)
    for i in range(width):
        out = (out + each[i : i + len(out)]) * _MIX
    return np.unique(out ^ (out >> np.uint64(29)))


@dataclass(frozen=True)
class Similarity:
    """A Jaccard threshold in percent, with the bounds that follow from it."""

    percent: int
    _edges: np.ndarray = field(init=False, repr=False, compare=False)

    def __post_init__(self):
        if not 72 <= self.percent <= 99:
            raise ValueError("percent must lie between 72 and 99")  # a pair's sizes must fit adjacent bands
        edges = [0, _FIRST]
        while edges[-1] < 2**40:
            edges.append(max(edges[-1] + 1, int(edges[-1] * _RATIO)))
        # Small bands widen until two similar sizes can never lie two bands apart.
        kept = edges[:2]
        for e in edges[2:]:
            if 100 * kept[-1] <= self.percent * (e - 1):
                kept.append(e)
        object.__setattr__(self, "_edges", np.array(kept, np.int64))

    def difference(self, smaller: int) -> int:
        """Most elements that only one of two similar sets holds, given the smaller size."""
        return (100 - self.percent) * smaller // self.percent

    def linked(self, common: int, a: int, b: int) -> bool:
        return 100 * common >= self.percent * (a + b - common)

    def bands(self, size: int) -> list[int]:
        """Bands in which a set meets every similar set: its own and that of its smallest partner."""
        least = -(-self.percent * size // 100)
        return sorted({int(b) for b in np.searchsorted(self._edges, [least, size], "right")})

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Keys of a sorted set; any two similar sets share at least one.

        Parts of one or two elements are left out while enough others remain: a passage that
        many texts quote would otherwise tie them all together.
        """
        out = []
        for band in self.bands(len(hashes)) if len(hashes) else []:
            most = self.difference(int(self._edges[band]) - 1)
            parts = most + 1 + most // 4
            part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            salt = np.uint64(xxhash.xxh64_intdigest(b"%d" % band))
            found = (np.add.reduceat(hashes, starts) + salt) * _MIX + part[starts] * salt
            # This many parts, at least, are the same in a similar set.
            same = parts - self.difference(len(hashes))
            heavy = np.diff(np.r_[starts, len(hashes)]) > 2
            out.append(found[heavy] if parts - heavy.sum() < same else found)
            if parts - len(starts) >= same:
                # They might all be empty: of the elements in hash order, similar sets also
                # share one among the first (size - overlap needed + 1).
                prefix = len(hashes) - (-(-self.percent * len(hashes) // 100)) + 1
                out.append((hashes[:prefix] ^ salt) * _MIX)
        return np.unique(np.concatenate(out)) if out else np.empty(0, np.uint64)


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """Parity of the number of elements per hash slot, as longs: one slot or more for each element.

    Two sets differ in at least as many elements as their bitmaps differ in bits. The number of
    slots is a power of two, so the halves of a bitmap combined by XOR are that of half the length.
    """
    slots = max(_FEWEST_BITS, 1 << (len(hashes) - 1).bit_length()) if len(hashes) else _FEWEST_BITS
    odd = np.bincount((hashes & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)
