"""Vectorised hashes of words, word windows and byte windows of many texts at once.

All hashes are Rabin-Karp polynomials modulo 2**64 taken from prefix sums, so the
hash of any window costs two lookups whatever its length, and are mixed at the end.
They depend on the text alone: equal windows have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Text bytes hashed at once: arrays of eight bytes per text byte stay near 16 MB.
SLICE_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    return _powers(base, 1 << max(10, (n - 1).bit_length()))[:n]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every pair of bounds."""
    prefix = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=prefix[1:])
    return mix((prefix[end] - prefix[start]) * powers(BASE_INVERSE, len(values) + 1)[start])


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of ``data``, which must end with a space."""
    space = SPACES[np.frombuffer(data, dtype=np.uint8)]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(space) and not space[0]:
        edge = np.concatenate(([0], edge))
    return edge[0::2], edge[1::2]


def shingle_hashes(texts: list[bytes], width: int, short_as_one: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every window of ``width`` words, and each one's text (its index in ``texts``).

    Texts with fewer words have no window, or with ``short_as_one`` their whole
    word sequence as one (none without words).
    """
    data = b" ".join(texts) + b" "
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    start, end = word_bounds(data)
    words = span_hashes(BYTE_VALUES[np.frombuffer(data, dtype=np.uint8)], start, end)
    first = np.searchsorted(start, offsets)  # of each text's words
    count = np.diff(first)
    windows = np.maximum(count - width + 1, 0)
    if short_as_one:
        windows[(count > 0) & (count < width)] = 1
    owner = np.repeat(np.arange(len(texts)), windows)
    begin = first[:-1][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    return span_hashes(words, begin, np.minimum(begin + width, first[1:][owner])), owner


def distinct_by_text(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text, sorted by text, then hash."""
    order = np.argsort(hashes)
    small = owner[order].astype(np.uint16) if len(owner) and owner[-1] < 1 << 16 else owner[order]
    order = order[np.argsort(small, kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def text_slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut record batches into runs of rows of about ``limit`` text bytes; null texts come as empty."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(text).cast(pa.large_binary()).to_pylist()]
        at = size = 0
        for i, t in enumerate(texts):
            if size and size + len(t) > limit:
                yield batch.slice(at, i - at), texts[at:i]
                at, size = i, 0
            size += len(t)
        if at < len(texts):
            yield batch.slice(at), texts[at:]
