"""Find stretches of text that repeat themselves: words, lines or paragraphs over and over.

A run of period q holds a block of words, of a length that is a power of two and
starting at a multiple of it, that comes again q words later. So every such block
is looked up in the words just after it. Its occurrences are one stretch of the
suffix array, and a wavelet tree over the array tells the next one after a given
place. Where they overlap by half or more they lie at equal distances and are
taken as one progression, so even a document of one single word stays cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.hashing import text_slices, word_bounds
from flowsieve.llm.spans import number_spans

#: The shortest run that is looked for. Blocks of four words, one every three words, meet all of this length.
LEAST_WORDS = 12


class Blocks:
    """All blocks of a sequence of numbers whose lengths are powers of two, and where each comes again.

    ``names[k][i]`` is the place in the suffix array of the first suffix that
    starts with the 2**k numbers at i, and ``ends[k][i]`` that after the last one.
    """

    def __init__(self, sequence: np.ndarray):
        n = self.size = len(sequence)
        self.names: list[np.ndarray] = []
        self.ends: list[np.ndarray] = []
        key, unique = sequence.astype(np.int64), False
        while not unique:
            order = np.argsort(key, kind="stable")
            first = np.flatnonzero(np.diff(key[order], prepend=-1))
            sizes = np.diff(first, append=n)
            name = np.full(n + 1, -1)  # beyond the end nothing is alike
            name[order] = np.repeat(first, sizes)
            end = np.empty(n, dtype=np.int64)
            end[order] = np.repeat(first + sizes, sizes)
            self.names.append(name)
            self.ends.append(end)
            unique = len(first) == n
            half = 1 << len(self.names) - 1
            after = np.zeros(n, dtype=np.int64)
            after[: max(0, n - half)] = name[half:n] + 1
            key = name[:n] * (n + 1) + after
        self._split(order)

    def _split(self, suffixes: np.ndarray) -> None:
        """Wavelet tree: for each bit of the suffixes' places, the highest first, how many before each entry have a 0."""
        self.zeros = []
        for bit in reversed(range(max(1, self.size.bit_length()))):
            one = suffixes >> bit & 1 == 1
            self.zeros.append((bit, np.append(0, np.cumsum(~one))))
            suffixes = np.concatenate((suffixes[~one], suffixes[one]))

    def next(self, low: np.ndarray, high: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Smallest place from ``at`` on among the suffixes low to high, or the size of the sequence."""
        a, b, smaller = low, high, np.zeros(len(at), dtype=np.int64)
        for bit, zeros in self.zeros:
            one = at >> bit & 1 == 1
            za, zb = zeros[a], zeros[b]
            smaller += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        some = smaller < high - low
        a, b, rank, found = low[some], high[some], smaller[some], np.zeros(some.sum(), dtype=np.int64)
        for bit, zeros in self.zeros:
            za, zb = zeros[a], zeros[b]
            one = rank >= zb - za
            rank = np.where(one, rank - (zb - za), rank)
            found |= one.astype(np.int64) << bit
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        out = np.full(len(at), self.size)
        out[some] = found
        return out

    def stretch(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the longest stretch around ``at`` and ``at + period`` in which numbers a period apart are equal."""
        start, end = at, at + period
        for k in reversed(range(len(self.names))):
            name, step = self.names[k], 1 << k
            end = end + np.where(name[end - period] == name[end], step, 0)
            back = start - step
            start = np.where((back >= 0) & (name[np.maximum(back, 0)] == name[np.maximum(back, 0) + period]), back, start)
        return start, end


def _candidates(blocks: Blocks, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to try, from the blocks of 2**level words."""
    size = 1 << level
    nearest, farthest, apart = (1, 4 * size - 2, size - 1) if level == 2 else (2 * size - 1, 4 * size - 2, size)
    at = np.arange(0, blocks.size, apart)
    at = at[blocks.ends[level][at] - blocks.names[level][at] > 1]
    after = at + nearest
    while len(at):
        low, high = blocks.names[level][at], blocks.ends[level][at]
        found = blocks.next(low, high, after)
        near = (found < blocks.size) & (found <= at + farthest)
        at, low, high, found = at[near], low[near], high[near], found[near]
        yield at, found - at
        after = blocks.next(low, high, found + 1)

        # Two occurrences that overlap by half or more: all up to the end of that stretch follow at the same distance.
        dense = (after < blocks.size) & (after - found <= size // 2)
        place, first, period = at[dense], found[dense], after[dense] - found[dense]
        start, end = blocks.stretch(place, period)
        other_start, other_end = blocks.stretch(first, period)
        yield place, other_start - start
        yield place, other_end - end
        touching = (start < other_start) & (other_start <= end)
        place, first, period, last = place[touching], first[touching], period[touching], other_end[touching] - size
        count = (np.minimum(last, place + farthest) - first) // period + 1
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        yield np.repeat(place, count), np.repeat(first - place, count) + step * np.repeat(period, count)
        after[dense] = other_end - size + 1


def find_runs(sequence: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run of a sequence of numbers, by start, then period."""
    if least < LEAST_WORDS:
        raise ValueError(f"runs of fewer than {LEAST_WORDS} words can't be found")
    blocks = Blocks(sequence)
    tries = [pair for level in range(2, len(blocks.names)) for pair in _candidates(blocks, level)]
    if not tries:
        return (np.zeros(0, dtype=np.int64),) * 3
    at, period = (np.concatenate(x) for x in zip(*tries, strict=True))
    real = (period > 0) & (at + period < blocks.size)
    at, period = np.unique(np.stack((at[real], period[real])), axis=1)
    start, end = blocks.stretch(at, period)
    long = end - start >= np.maximum(least, 2 * period)
    start, end, period = start[long], end[long], period[long]
    # A run also repeats at multiples of its period.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _runs_of_texts(texts: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, and the text, start, length and period of each run."""
    data = b" ".join(texts) + b" "
    start, end = word_bounds(data)
    first = np.searchsorted(start, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    letters = np.frombuffer(data, dtype=np.uint8)
    inside = np.repeat(np.arange(2 * len(start) + 1) % 2 == 1, np.diff(np.stack((start, end), 1).ravel(), prepend=0, append=len(data)))
    number, distinct = number_spans(letters[inside], np.append(0, np.cumsum(end - start)))
    word = owner * len(distinct) + number  # words of different texts are never alike

    # A run repeats its first four words, which few texts do at all.
    pairs = np.unique(word[:-1] * len(distinct) + number[1:], return_inverse=True)[1] if len(word) > 3 else np.zeros(0, dtype=np.int64)
    fours, times = np.unique(pairs[:-2] * (len(word) + 1) + pairs[2:], return_inverse=True, return_counts=True)[1:]
    repeats = np.zeros(len(texts), dtype=bool)
    repeats[owner[: len(fours)][times[fours] > 1]] = True
    chosen = np.flatnonzero(repeats[owner])
    begin, stop, period = find_runs(word[chosen], least)
    return np.diff(first), owner[chosen[begin]], chosen[begin] - first[owner[chosen[begin]]], stop - begin, period


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find every run of every whole text, and leave only the first period of each.

    A run is a stretch of ``least`` words or more in which words one period apart
    are equal, that holds its smallest period at least twice and can't be made
    longer. Returns one row for each row of ``docs``: the id, ``n_words``,
    ``runs`` (structs of start, length and period in words, by start, then
    period) and ``collapsed``, the words that stay, joined by one space. Runs may
    overlap; a word goes if any of them repeats it. Null texts and texts without
    words have no runs and an empty ``collapsed``.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            count, owner, start, length, period = _runs_of_texts(texts, least)
            kept = [b" ".join(t.split()) for t in texts]
            edge = np.searchsorted(owner, np.arange(len(texts) + 1))
            for i in np.unique(owner).tolist():
                words, own = np.zeros(count[i] + 1, dtype=np.int64), slice(edge[i], edge[i + 1])
                np.add.at(words, start[own] + period[own], 1)
                np.add.at(words, start[own] + length[own], -1)
                kept[i] = b" ".join(compress(texts[i].split(), np.cumsum(words) == 0))
            runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
            columns = [pa.array(count, pa.int64()), pa.ListArray.from_arrays(pa.array(edge, pa.int32()), runs), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_words", "runs", "collapsed"])

    slim = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = f"id {slim.schema['id'].dataType.simpleString()}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return slim.mapInArrow(find, kind).withColumnRenamed("id", id)


def summarise_runs(found: DataFrame, id: str = "doc_id") -> DataFrame:
    """The number of runs of each text, the longest one (the first among equals), and digests of all runs and of what stays.

    ``found`` has the columns of :func:`collapse_runs`. Texts without runs have
    nulls for the longest.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("longest", longest).select(
        id,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
