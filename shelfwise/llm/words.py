"""Hashes of the words and word shingles of many texts at once, for use inside tasks.

Works on the byte buffer of a whole Arrow column instead of looping over texts.
Words are runs of anything but space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 20
_LONG_WORD = 1 << 16
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_WORD_BYTE = ~_SPACE


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWERED = np.arange(256)
_LOWERED[65:91] += 32
_BYTE_VALUE = mix((_LOWERED.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0xD6E8FEB86659FD93


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_TABLES: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, made once in each worker."""
    if not _TABLES:
        size = _BLOCK + _LONG_WORD + 1
        _TABLES.extend([_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)])
    return _TABLES


def pieces(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """The texts in slices of about ``most_bytes``, at least one text each, to keep working memory small."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    piece = (np.cumsum(sizes) - sizes) // most_bytes
    edges = np.flatnonzero(np.diff(piece, prepend=-1))
    for lo, hi in zip(edges, [*edges[1:], len(texts)]):
        yield texts.slice(lo, hi - lo)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each begins and the last ends.  NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; no word crosses from one text to the next."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = _WORD_BYTE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begins[cuts] = inside[cuts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(closes) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever it stands."""
    powers, inverses = _power_tables()
    out = np.zeros(len(starts), np.uint64)
    long_words = np.flatnonzero(ends - starts > _LONG_WORD)
    edges = np.searchsorted(starts, np.arange(0, len(data) + _BLOCK, _BLOCK))
    for lo, hi in zip(edges[:-1], edges[1:]):
        if lo == hi:
            continue
        s, e = starts[lo:hi], ends[lo:hi]
        base, top = s[0], min(e[-1], s[-1] + _LONG_WORD)
        total = np.zeros(top - base + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data[base:top]] * powers[:top - base], out=total[1:])
        out[lo:hi] = (total[np.minimum(e, top) - base] - total[s - base]) * inverses[s - base]
    out = mix(out)
    for i in long_words:
        word = _LOWERED[data[starts[i]:ends[i]]].astype(np.uint8).tobytes()
        out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return out


def joined(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` neighbouring words, by its first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    runs = hashes[:len(hashes) - n + 1] + np.uint64(n)
    for k in range(1, n):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(hashes) - n + 1 + k])
    return runs if n > 1 else mix(runs)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def shingle_sets(texts: pa.Array, n: int = 5) -> list[np.ndarray]:
    """The sorted distinct ``n``-word shingles of each text.

    A text of fewer words has its whole sequence as its only shingle; a text
    without words has none.
    """
    data, bounds = text_bytes(texts)
    starts, ends = word_spans(data, bounds)
    hashes = word_hashes(data, starts, ends)
    runs = joined(hashes, n)
    first = np.searchsorted(starts, bounds)
    sets = []
    for lo, hi in zip(first[:-1], first[1:]):
        words = hi - lo
        if words >= n:
            sets.append(distinct(runs[lo:hi - n + 1]))
        else:
            sets.append(joined(hashes[lo:hi], words) if words else np.zeros(0, np.uint64))
    return sets
