"""Hashes of words and word shingles for whole batches of texts, computed on their UTF-8 bytes.

Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return;
A-Z are lower-cased.  All hashes are 64 bits wide and equal on every machine.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_UP = np.ones(1, np.uint64)
_DOWN = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads each input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of BASE and of its inverse, modulo 2**64."""
    global _UP, _DOWN
    if len(_UP) < n:
        for name, base in (("_UP", BASE), ("_DOWN", pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, 1 << 20), base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)
    return _UP, _DOWN


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts in ``data``, and how many words each text has.

    A word's hash is the polynomial of its bytes: a difference of prefix sums, shifted back to power zero.
    """
    if not data.size:
        return np.empty(0, np.uint64), np.zeros(len(at) - 1, np.int64)
    inside = (data != 32) & ((data - np.uint8(9)) > 4)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edge = at[at < data.size]
    first[edge] = inside[edge]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edge = at[at > 0] - 1
    last[edge] = inside[edge]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers(data.size)
    lower = data + np.uint8(32) * ((data - np.uint8(65)) < 26)
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * up[: data.size], out=sums[1:])
    words = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
    return words, np.diff(np.searchsorted(start, at))


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``width`` words, and how many each text has.

    A text with fewer words has one run, its whole sequence; a text without words has none.
    """
    runs = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
    ends = np.cumsum(counts)
    begin = np.cumsum(runs) - runs
    at = np.arange(runs.sum()) + np.repeat(ends - counts - begin, runs)
    stop = np.repeat(ends, runs)
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        here = at + k < stop
        word = words[np.minimum(at + k, len(words) - 1)] if len(words) else words
        out = mix(out * np.uint64(BASE) + np.where(here, word, np.uint64(k + 1)))
    return out, runs
