"""Word boundaries and word hashes of a whole text at once, in numpy.

A word is a run of bytes other than space and the control characters 9 to 13,
after lower-casing A-Z.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
MULTIPLIER = 0x9E3779B97F4A7C15
WINDOW = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, dtype=np.uint64)])


_UP = _powers(MULTIPLIER, WINDOW)
_DOWN = _powers(pow(MULTIPLIER, -1, 1 << 64), WINDOW)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def lower_bytes(text: str | None) -> bytes:
    """UTF-8 with A-Z in lower case; null is empty."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in ``data``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(SPACE[np.frombuffer(data, dtype=np.uint8)], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands."""
    out = np.zeros(len(starts), dtype=np.uint64)
    codes = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    done = 0
    while done < len(starts):
        first = int(starts[done])
        upto = int(np.searchsorted(ends, first + WINDOW, side="right"))
        if upto == done:  # one word longer than the window
            h = 0
            for k in range(first, int(ends[done]), WINDOW):
                part = codes[k:min(k + WINDOW, int(ends[done]))]
                h = (h * MULTIPLIER + int((part * _UP[:len(part)]).sum(dtype=np.uint64))) % (1 << 64)
            out[done] = h
            done += 1
            continue
        span = codes[first:int(ends[upto - 1])]
        sums = np.r_[np.uint64(0), np.cumsum(span * _UP[:len(span)], dtype=np.uint64)]
        a, b = starts[done:upto] - first, ends[done:upto] - first
        out[done:upto] = (sums[b] - sums[a]) * _DOWN[a]
        done = upto
    return mixed(out)
