"""Word and shingle hashes of many texts at once.

Words are runs of bytes other than ASCII white space, with A-Z in lower
case. A polynomial hash over the UTF-8 bytes of a whole Arrow batch gives
every word's 64-bit hash without a Python loop over words.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER += 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of a run of texts: text i has words offsets[i]:offsets[i + 1]."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray  # byte where a word starts, from the start of its text
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        table = np.full(n, base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def text_runs(column: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow column into runs of whole texts of about ``max_bytes``.

    Yields the first row, the run's bytes and its texts' offsets. Null
    texts count as empty; a longer text makes a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def split_words(data: np.ndarray, texts: np.ndarray) -> Words:
    """Hash the words of the texts that lie at ``texts`` in ``data``."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts), np.int64), none, none)
    solid = ~_SPACE[data]
    begins, closes = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    filled = texts[1:] > texts[:-1]
    heads, tails = texts[:-1][filled], texts[1:][filled] - 1
    begins[heads] = solid[heads]
    closes[tails] = solid[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_LOWER[data] * _power(_BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_INVERSE, n)[starts])
    offsets = np.searchsorted(starts, texts)
    shift = np.repeat(texts[:-1], np.diff(offsets))
    return Words(hashes, offsets, starts - shift, ends - shift)


def roll(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k words from each position on; the last k - 1 positions are left out."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total = total * np.uint64(_BASE) + hashes[j:j + n]
    return mix(total)


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its k-word shingles.

    A text of fewer than k words has one shingle, its whole sequence; one
    without words has none.
    """
    for _, data, texts in text_runs(column):
        words = split_words(data, texts)
        rolled = roll(words.hashes, k)
        for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if b - a >= k:
                yield np.unique(rolled[a:b - k + 1])
            elif b > a:
                yield roll(words.hashes[a:b], b - a)
            else:
                yield np.zeros(0, np.uint64)
