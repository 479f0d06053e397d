"""A small character convolution that tells secrets from other runs of letters and digits."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW, STEP, BEFORE, AFTER = 96, 64, 24, 8     # characters
_WIDTH, _FILTERS = 5, 16
_GROUPS = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "=", ":", "\"'`", " \t\r\n", "+/", "_-.", "@"]
_OTHER, _INSIDE = len(_GROUPS), len(_GROUPS) + 1
_FEATURES = len(_GROUPS) + 2
_GROUP = np.full(128, _OTHER)
for _i, _chars in enumerate(_GROUPS):
    _GROUP[[ord(c) for c in _chars]] = _i


def cut(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over all characters from ``first`` to ``last``: whose they are, and their starts."""
    n = np.maximum(1, -(-(last - first - WINDOW + STEP) // STEP))
    run = np.repeat(np.arange(len(n)), n)
    return run, first[run] + STEP * (np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n))


def groups(text: str) -> np.ndarray:
    """The group of each character."""
    return _GROUP[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 127)]


def features(text: str, start: int, end: int) -> np.ndarray:
    """A window's characters as the network is trained on them; start to end is the candidate."""
    codes = groups(text)
    x = np.zeros((WINDOW, _FEATURES), np.float32)
    x[np.arange(len(codes)), codes] = 1
    x[start:end, _INSIDE] = 1
    return x


def _spread(x: np.ndarray) -> np.ndarray:
    """Each position's neighbourhood of _WIDTH characters as one row."""
    rows = np.lib.stride_tricks.sliding_window_view(x, _WIDTH, axis=1)
    return np.ascontiguousarray(rows).reshape(len(x), WINDOW - _WIDTH + 1, -1)


@dataclass
class SecretNetwork:
    """Convolution, maximum and mean over all positions, and a logistic output."""

    kernel: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    shift: np.ndarray
    threshold: float = 1.0

    def score_runs(self, codes: np.ndarray, first: np.ndarray, start: np.ndarray, end: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The highest score of any window of each candidate, start to end; its surroundings are first to last.

        All positions are in ``codes``, the groups of one text or several in a row. A convolution over
        characters is a sum of table rows, one for each two neighbours, so nothing is multiplied.
        """
        kernel = np.zeros((_WIDTH, 2, _OTHER + 2, _FILTERS), np.float32)       # by place, inside or not, group; the last is none
        by_place = self.kernel.reshape(_FEATURES, _WIDTH, _FILTERS).transpose(1, 0, 2)
        kernel[:, :, : _OTHER + 1] = by_place[:, None, : _OTHER + 1]
        kernel[:, 1] += by_place[:, None, _INSIDE]
        single = kernel.reshape(_WIDTH, -1, _FILTERS)
        n = single.shape[1]
        pairs = [(single[k][:, None] + single[k + 1]).reshape(n * n, _FILTERS) for k in (0, 2)]
        pairs[0] = pairs[0] + self.bias
        run, at = cut(first, last)
        length = np.minimum(last[run] - at, WINDOW)
        scores, rest = np.empty(len(run)), np.maximum(self.bias, 0)
        order = np.argsort(length, kind="stable")
        for own in np.array_split(order, -(-len(order) // 1024)) if len(order) else []:
            size = min(WINDOW, int(length[own[-1]]) + _WIDTH - 1)
            place = at[own, None] + np.arange(size)
            group = codes[np.minimum(place, len(codes) - 1)].astype(np.int64)
            group[place >= last[run[own], None]] = _OTHER + 1
            group += (_OTHER + 2) * ((place >= start[run[own], None]) & (place < end[run[own], None]))
            two = group[:, :-1] * n + group[:, 1:]
            wide = size - _WIDTH + 1
            hidden = pairs[0][two[:, :wide]]
            hidden += pairs[1][two[:, 2 : wide + 2]]
            hidden += single[4][group[:, 4:]]
            np.maximum(hidden, 0, out=hidden)
            left = WINDOW - _WIDTH + 1 - wide       # positions after the text
            top = np.maximum(hidden.max(1), rest) if left else hidden.max(1)
            mean = (hidden.sum(1) + left * rest) / (WINDOW - _WIDTH + 1)
            scores[own] = 1 / (1 + np.exp(-np.clip(np.concatenate([top, mean], 1) @ self.out + self.shift[0], -30, 30)))
        best = np.zeros(len(first))
        np.maximum.at(best, run, scores)
        return best

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([self._forward(_spread(x[i : i + 256]))[-1] for i in range(0, len(x), 256)] or [np.empty(0)])

    def _forward(self, rows: np.ndarray):
        hidden = np.maximum(rows @ self.kernel + self.bias, 0)
        pooled = np.concatenate([hidden.max(1), hidden.mean(1)], 1)
        return hidden, pooled, 1 / (1 + np.exp(-np.clip(pooled @ self.out + self.shift[0], -30, 30)))

    def _gradients(self, x: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        rows = _spread(x)
        hidden, pooled, p = self._forward(rows)
        error = (p - label) / len(x)
        back = error[:, None] * self.out
        spread = np.repeat(back[:, None, _FILTERS:] / hidden.shape[1], hidden.shape[1], 1)
        top = hidden.argmax(1)
        i, k = np.ogrid[: len(x), :_FILTERS]
        spread[i, top, k] += back[:, :_FILTERS]
        spread *= hidden > 0
        flat = spread.reshape(-1, _FILTERS)
        return [rows.reshape(len(flat), -1).T @ flat, flat.sum(0), pooled.T @ error, np.array([error.sum()])]


def train(x: np.ndarray, label: np.ndarray, recall: float, passes: int = 12) -> SecretNetwork | None:
    """Fit on labelled windows, with a threshold that finds ``recall`` of unseen secrets.

    A quarter of the rows is kept from fitting and sets the threshold: within what the recall
    allows, halfway to the highest score of other runs. None without enough rows.
    """
    rng = np.random.default_rng(5)
    test = rng.permutation(len(x)) % 4 == 0
    if min(label[test].sum(), label[~test].sum(), (1 - label[test]).sum(), (1 - label[~test]).sum()) < 3:
        return None
    net = SecretNetwork(
        rng.normal(0, 0.15, (_FEATURES * _WIDTH, _FILTERS)).astype(np.float32), np.zeros(_FILTERS, np.float32),
        rng.normal(0, 0.3, 2 * _FILTERS).astype(np.float32), np.zeros(1, np.float32))
    weights = [net.kernel, net.bias, net.out, net.shift]
    speed, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    fit = np.flatnonzero(~test)
    for _ in range(passes):
        for batch in np.array_split(rng.permutation(fit), -(-len(fit) // 64)):
            step += 1
            for w, g, m, v in zip(weights, net._gradients(x[batch], label[batch]), speed, square):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    found = np.sort(net.score(x[test & (label == 1)]))
    most = float(found[int((1 - recall) * len(found))])
    others = min(most, float(net.score(x[test & (label == 0)]).max()))
    odds = [np.log(p / (1 - p)) for p in np.clip([most, others], 1e-6, 1 - 1e-6)]
    net.threshold = float(1 / (1 + np.exp(-np.mean(odds))))
    return net
