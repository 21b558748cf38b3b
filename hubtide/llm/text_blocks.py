"""Words and windows of many texts at once, with numpy over Arrow buffers.

A task gets its texts as Arrow batches.  The functions here cut a batch into
blocks of whole texts, find every word of a block and give each a 64-bit
hash, without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

ALNUM = np.zeros(256, dtype=bool)
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_KEPT = 1 << 20
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1 modulo 2**64; a Python worker keeps the first million."""
    have = _powers[base]
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 2**64))])
    _powers[base] = have[:_KEPT].copy() if len(have) > _KEPT else have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one map)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def blocks(column: pa.Array, limit: int = 1 << 20, rows: int = 4096) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of whole texts.

    A run holds at most ``rows`` texts and ``limit`` bytes, or one longer text.  NULL is an empty
    text.  ``offsets`` has one entry more than the run has rows.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = min(n, at + rows, max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1))
        yield at, to, everything[ends[at]:ends[to]], ends[at:to + 1] - ends[at]
        at = to


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes from ``start`` to ``end``, wherever they lie."""
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start])


def words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with A-Z lower-cased, and where each text's words begin.

    ``letters`` tells for each byte value whether it belongs to words.  The
    second array has one entry more than there are texts.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = letters[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = ~inside
    ends[1:] &= inside[:-1]
    ends[0] = False
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]  # a word that ends where the next text's first begins
    starts[cuts] = True
    ends[cuts] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return span_hash(prefix_hash(LOWER[data]), start, end), np.searchsorted(start, offsets)


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text that each item belongs to, from where each text's items begin."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each of at most 4096 texts, as sorted 52-bit hashes.

    Words are runs without white space.  A text of fewer words has its whole
    sequence as one shingle, a text without words none.  The second array
    tells where each text's shingles begin.
    """
    word, bounds = words(data, offsets, SPACED)
    count = np.diff(bounds)
    if not len(word):
        return word, np.zeros(len(offsets), np.int64)
    joined = np.zeros(len(word), np.uint64)
    for k in range(size):
        joined[:len(word) - k] += word[k:] * np.uint64(pow(_BASE, k + 1, 2**64))
    left = np.repeat(bounds[1:], count) - np.arange(len(word))
    text = owners(bounds)
    whole = left >= size
    short = np.flatnonzero((count > 0) & (count < size))
    for k in short:
        joined[bounds[k]] = sum(int(w) * pow(_BASE, i + 1, 2**64) for i, w in enumerate(word[bounds[k]:bounds[k + 1]])) + int(count[k]) * _INVERSE & 2**64 - 1
    whole[bounds[short]] = True
    key = np.sort(text[whole].astype(np.uint64) << np.uint64(52) | mix(joined[whole]) >> np.uint64(12))
    key = key[np.append(True, key[1:] != key[:-1])]
    return key & np.uint64(2**52 - 1), np.searchsorted(key >> np.uint64(52), np.arange(len(offsets), dtype=np.uint64))
