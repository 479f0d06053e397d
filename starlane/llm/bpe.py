"""Exact token counts of every prefix of a text, for byte-level BPE with word ends.

BPE never looks past a piece of its split pattern, and inside a piece an encoding is right
exactly when each pair of neighbouring tokens is: when no merge across their border comes before
the merges that built them. So the last token of each prefix follows from the shorter prefixes,
and one pass over a word counts all of its prefixes.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import ahocorasick
import regex

# Unicode's White_Space; Python's own \s also takes the separators 1C to 1F.
_SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_RUNS = re.compile(f"[^{_SPACE}]+|[{_SPACE}]+")
_NEVER = 1 << 60
ESCAPE = b"\x80"
_MOST_WORDS, _LONGEST_WORD = 400_000, 64    # remembered per Python worker


def _byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    shown = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [shown[b] for b in range(256)]


def _packed(change: int) -> bytes:
    """One signed byte, or ESCAPE and four bytes where that is too narrow."""
    return bytes([change & 255]) if -128 < change < 128 else ESCAPE + change.to_bytes(4, "little", signed=True)


class PrefixCounter(dict):
    """Maps a run of blanks or non-blanks to the change in token count at each of its characters."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        model, end = spec["model"], spec["model"]["end_of_word_suffix"]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._pieces = regex.compile(split["pattern"]["Regex"])
        special = [t["content"] for t in spec["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self._shown = _byte_characters()
        vocab = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._rank = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(merges)}
        self._built = {vocab[a + b]: (vocab[a], vocab[b], r) for r, (a, b) in enumerate(merges)}
        self._fits: dict[int, bool] = {}     # by both tokens' numbers in one
        self._edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        single = set(self._shown) | {c + end for c in self._shown}
        usable = {t: i for t, i in vocab.items() if t in single or (i in self._built and self._reached(i))}
        self._tokens = ahocorasick.Automaton()
        for text in {t.removesuffix(end) for t in usable}:
            self._tokens.add_word(text, (len(text), usable.get(text), usable.get(text + end)))
        self._tokens.make_automaton()
        self._pieces_seen: dict[str, list[int]] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that stand at one side of ``token`` while it is built, with the merge that ends each."""
        found = self._edges.get((token, side))
        if found is None:
            found = [(token, _NEVER)]
            if token in self._built:
                inner = self._edge(self._built[token][side], side)
                found += [(inner[0][0], self._built[token][2]), *inner[1:]]
            self._edges[token, side] = found
        return found

    def _crossed(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Whether a merge across the border comes before rank ``until`` and those that build the two."""
        ranks = self._rank
        for x, x_end in self._edge(left, 1):
            for y, y_end in self._edge(right, 0):
                rank = ranks.get((x, y))
                if rank is not None and rank < x_end and rank <= y_end and rank < until:
                    return True
        return False

    def _reached(self, token: int) -> bool:
        """Whether encoding the token's own text gives the token."""
        left, right, rank = self._built[token]
        return not self._crossed(left, right, rank)

    def _fit(self, left: int, right: int) -> bool:
        fits = self._fits[left << 32 | right] = not self._crossed(left, right)
        return fits

    def _word(self, piece: str) -> list[int]:
        """Token count of each prefix of one piece that ends at a character."""
        found = self._pieces_seen.get(piece)
        if found is not None:
            return found
        if piece.isascii() and piece.isprintable():
            shown, ends = piece, None
        else:
            shown, ends = "", []
            for c in piece:
                shown += "".join([self._shown[b] for b in c.encode("utf-8", "surrogatepass")])
                ends.append(len(shown))
        # Up to each byte: the last token and the count inside a word; the count if the word ends there.
        last, count, closed = [-1] * (len(shown) + 1), [0] * (len(shown) + 1), [0] * (len(shown) + 1)
        fits = self._fits
        for at, (length, inner, final) in self._tokens.iter(shown):
            at += 1
            start = at - length
            before = last[start]
            if inner is not None and last[at] < 0:
                fit = fits.get(before << 32 | inner) if start else True
                if fit or fit is None and self._fit(before, inner):
                    last[at] = inner
                    count[at] = count[start] + 1
            if final is not None and not closed[at]:
                fit = fits.get(before << 32 | final) if start else True
                if fit or fit is None and self._fit(before, final):
                    closed[at] = count[start] + 1
        found = [closed[e] for e in ends] if ends else closed[1:]
        if len(piece) <= _LONGEST_WORD:
            self._pieces_seen[piece] = found
        return found

    def _normal(self, text: str) -> str:
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _plain(self, run: str) -> list[int]:
        """Counts after each character of a non-blank run without special strings."""
        normal = self._normal(run)
        if len(normal) == len(run) and unicodedata.is_normalized("NFC", run):
            widths = None
        else:   # a position inside a composed character has the count before it
            units = regex.findall(r"(?s)\X", run)
            widths = [(len(u), len(self._normal(u))) for u in units]
            if sum(w for _, w in widths) != len(normal):
                widths = [(len(run), len(normal))]
        counts, total = [], 0
        for piece in self._pieces.findall(normal):
            own = self._word(piece)
            if piece[0] == "'" and piece[1:2].isalpha():    # 're and the like: a shorter prefix is split otherwise
                own = [*(self._total(piece[:k]) for k in range(1, len(piece))), own[-1]]
            counts += [total + n for n in own]
            total += own[-1]
        if widths is None:
            return counts
        out, at = [], 0
        for raw, width in widths:
            out += [counts[at - 1] if at else 0] * (raw - 1)
            at += width
            out.append(counts[at - 1] if at else 0)
        return out

    def _total(self, text: str) -> int:
        return sum(self._word(p)[-1] for p in self._pieces.findall(text))

    def __missing__(self, run: str) -> bytes:
        if run.isascii() and run.isalpha():     # most words: one piece, as it is
            return self._keep(run, self._word(run.lower()))
        counts, total, at = [], 0, 0
        if not run[0].isspace() or run[0] in "\x1c\x1d\x1e\x1f":
            for m in [*self._special.finditer(run), None]:
                part = run[at : m.start() if m else len(run)]
                if part:
                    counts += [total + n for n in self._plain(part)]
                    total = counts[-1]
                if m:   # until it is complete, a special string is ordinary text
                    counts += [total + n for n in self._plain(m.group())[:-1]]
                    total += 1
                    counts.append(total)
                    at = m.end()
        else:
            counts = [0] * len(run)
        return self._keep(run, counts)

    def _keep(self, run: str, counts: list[int]) -> bytes:
        found = bytes([(after - before) & 255 for before, after in zip([0, *counts], counts)])
        if max(counts) > 127:
            found = b"".join([_packed(after - before) for before, after in zip([0, *counts], counts)])
        if len(run) <= _LONGEST_WORD:
            if len(self) >= _MOST_WORDS:
                self.clear()
                self._fits.clear()
                self._pieces_seen.clear()
            self[run] = found
        return found

    def changes(self, text: str) -> bytes:
        """Per character of ``text`` the change in token count, as signed bytes; see _packed for large ones."""
        return b"".join(map(self.__getitem__, _RUNS.findall(text)))


@lru_cache(maxsize=2)
def prefix_counter(tokenizer_json: str) -> PrefixCounter:
    """One counter per Python worker and vocabulary."""
    return PrefixCounter(tokenizer_json)
