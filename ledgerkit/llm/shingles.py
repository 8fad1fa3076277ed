"""Hashes of word sequences, computed for many texts at once in numpy.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
A word's hash is a polynomial in its bytes, so that running sums over all
bytes give the hashes of all words without a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed together, unless one text is longer.
PART = 1 << 19
BASE = 0x9E3779B97F4A7C15

_byte = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_byte[65:91] = _byte[97:123]
_visible = np.ones(256, bool)
_visible[[32, *range(9, 14)]] = False
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, PART + 1), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in joined texts, and how many words each text has.

    ``ends`` gives the border of each text in ``data``, from 0 to its length.
    """
    n = len(data)
    visible = np.zeros(n + 2, bool)
    visible[1:-1] = _visible[data]
    begins = visible[1:-1] & ~visible[:-2]
    stops = visible[1:-1] & ~visible[2:]
    borders = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < n)]
    begins[borders] |= visible[borders + 1]
    stops[borders - 1] |= visible[borders]
    first, last = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    up, down = powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte[data] * up, out=sums[1:])
    hashes = mixed((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))
    return hashes, np.diff(np.searchsorted(first, ends))


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all sequences of ``size`` words, and how many each text has.

    A text with fewer words has one sequence of all of them; one without
    words has none.
    """
    ends = np.cumsum(counts)
    own = np.repeat(ends, counts)
    place = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for j in range(size):
        there = np.minimum(place + j, len(words) - 1)
        total += np.where(place + j < own, words[there], np.uint64(0)) * np.uint64(pow(BASE, j + 1, 1 << 64))
    whole = place + size <= own
    short = (counts > 0) & (counts < size)
    whole[(ends - counts)[short]] = True
    return mixed(total[whole]), np.where(short, 1, np.maximum(counts - size + 1, 0))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    texts = pa.array(texts.to_pylist(), pa.large_binary()) if texts.null_count else texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + PART, "right")) - 1)
        own = ends[at : stop + 1]
        found, counts = shingle_hashes(*word_hashes(data[own[0] : own[-1]], own - own[0]), size)
        for part in np.split(found, np.cumsum(counts)[:-1]):
            yield np.unique(part)
        at = stop
