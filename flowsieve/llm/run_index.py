"""A run-length compressed Burrows-Wheeler transform of many short texts.

In repetitive text, equal contexts tend to follow equal bytes, so the transform
has few runs. Each run keeps a sample: the smallest owner of the string of
``width`` bytes that its rows begin with. Reading a text backwards through the
runs finds, at every place, the match it continues and that match's sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Texts of fewer bytes in all sort by packed keys: two ranks and a place of so many bits each.
PACKED_BITS = 21
NO_OWNER = np.iinfo(np.int64).max


def _sort(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places sorted by two ranks, then by place, and the dense rank of each place by the two."""
    if len(high) >> PACKED_BITS:
        order = np.lexsort((low, high))
        new = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
    else:
        bits = np.uint64(PACKED_BITS)
        keys = (high.astype(np.uint64) << bits | low.astype(np.uint64)) << bits | np.arange(len(high), dtype=np.uint64)
        keys.sort()
        order = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        keys >>= bits
        new = keys[1:] != keys[:-1]
    ranks = np.zeros(len(order), dtype=np.int64)
    ranks[order[1:]] = np.cumsum(new)
    return order, ranks


def _ahead(values: np.ndarray, by: int, left: np.ndarray) -> np.ndarray:
    """Values so many places ahead; 0 past the end of the place's text."""
    out = np.zeros_like(values)
    n = len(values) - by
    out[:n] = np.where(left[:n] >= by, values[by:], 0)
    return out


@dataclass(frozen=True)
class RunIndex:
    starts: np.ndarray  # first row of each run
    leads_to: np.ndarray  # row of the text that is one byte longer, for that first row
    samples: np.ndarray  # smallest owner of the string that the run's rows begin with
    entries: np.ndarray  # row of the last string of each text

    @classmethod
    def build(cls, data: np.ndarray, sizes: np.ndarray, owners: np.ndarray, width: int) -> RunIndex:
        """Index texts of at least ``width`` bytes, given end to end, each with its owner."""
        ends = np.cumsum(sizes + 1) - 1  # each text is followed by a separator, which sorts first
        text = np.repeat(np.arange(len(sizes)), sizes + 1)
        left = ends[text] - np.arange(len(text))
        used = np.bincount(data, minlength=256) > 0
        bits = int(used.sum()).bit_length()
        symbols = np.zeros(len(text), dtype=np.int64)
        symbols[left > 0] = np.cumsum(used)[data]

        # Two keys of as many bytes as fit a rank, then ranks of twice as many bytes each time,
        # until they tell all texts apart.
        depth, key = 1, symbols
        while (depth + 1) * bits < PACKED_BITS and 2 * (depth + 1) <= width:
            key = key << bits | _ahead(symbols, depth, left)
            depth += 1
        order, rank = _sort(key, _ahead(key, depth, left))
        depth *= 2
        groups = None
        while True:
            if groups is None and 2 * depth >= width:
                far = _ahead(rank + 1, max(0, width - depth), left)
                groups = rank, far
            if depth > sizes.max():
                break
            order, rank = _sort(rank, _ahead(rank + 1, depth, left))
            depth *= 2

        new = np.ones(len(order), dtype=bool)
        whole = left[order] >= width
        new[1:] = whole[1:] != whole[:-1]
        for key in groups:
            key = key[order]
            new[1:] |= key[1:] != key[:-1]
        least = np.minimum.reduceat(np.where(whole, owners[text[order]], NO_OWNER), np.flatnonzero(new))

        before = symbols[order - 1]  # a text's first place follows the separator of the one before
        cut = new.copy()
        cut[1:] |= before[1:] != before[:-1]
        starts = np.flatnonzero(cut)
        length = np.diff(starts, append=len(order))
        by_symbol = np.argsort(before[starts], kind="stable")
        leads_to = np.empty(len(starts), dtype=np.int64)
        leads_to[by_symbol] = np.cumsum(length[by_symbol]) - length[by_symbol]
        rows = np.empty(len(order), dtype=np.int64)
        rows[order] = np.arange(len(order))
        return cls(starts, leads_to, least[np.cumsum(new)[starts] - 1], rows[ends - width])

    def earlier_matches(self, sizes: np.ndarray, owners: np.ndarray, width: int) -> np.ndarray:
        """For each indexed text, bit i tells whether the ``width`` bytes from place i also belong to a smaller owner."""
        found = np.zeros(len(sizes), dtype=np.uint64)
        by_size = np.argsort(-sizes, kind="stable")
        longest, rows = -sizes[by_size], self.entries[by_size]
        for matched in range(width, int(sizes.max()) + 1):
            rows = rows[: np.searchsorted(longest, -matched, side="right")]
            own = by_size[: len(rows)]
            run = np.searchsorted(self.starts, rows, side="right") - 1
            found[own] |= (self.samples[run] < owners[own]).astype(np.uint64) << (sizes[own] - matched).astype(np.uint64)
            rows = self.leads_to[run] + rows - self.starts[run]
        return found
