"""Choose documents that resemble a target collection, by importance resampling on hashed words and word pairs.

Every word and every pair of neighbouring words falls into a bucket by its CRC-32.
A bucket that is more usual in the target than in the corpus speaks for a document.
Tasks know the CRC states of frequent words and the buckets of pairs of the most
frequent ones beforehand. The CRC of any other word is worked out where it stands,
and that of a pair from the states of both words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.llm.hashing import text_slices, word_bounds
from flowsieve.llm.spans import number_spans, places_in
from flowsieve.session import checkpoint

BUCKETS = 10_000
#: Words that make up at least one in so many of a corpus are known beforehand; there can't be more of them.
FREQUENT = 1 << 16
#: Pairs of words that make up at least one in so many are known beforehand.
PAIRED = 1 << 9
#: Longer words (bytes) are never taken for frequent, and their pairs are hashed one by one.
LONG = 63

#: Text bytes whose words a task looks at together.
SLICE_BYTES = 4 << 20
SPACE_STATE = np.uint32(crc32(b" "))

#: Lower-cases A to Z and turns every other ASCII character but digits into a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() and not chr(b).isupper() else b + 32 if chr(b).isupper() else 32 for b in range(256))


@lru_cache(maxsize=1)
def shifts() -> np.ndarray:
    """What each byte of a CRC-32 becomes when up to ``LONG`` bytes follow: by their number, the byte's place and its value."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> 1) ^ np.where(step & 1, np.uint32(0xEDB88320), np.uint32(0))
    state = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(LONG):
        state.append((state[-1] >> 8) ^ step[state[-1] & 255])
    return np.stack(state)


def pair_states(first: np.ndarray, second: np.ndarray | np.uint32, size: np.ndarray | int) -> np.ndarray:
    """CRC of two strings on end, from both CRCs and the size of the second."""
    table = shifts()
    return second ^ table[size, 0, first & 255] ^ table[size, 1, first >> 8 & 255] ^ table[size, 2, first >> 16 & 255] ^ table[size, 3, first >> 24]


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Text and number of each word, and the distinct words."""
    data = b" ".join(texts).translate(WORD_BYTES) + b" "
    start, end = word_bounds(data)
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, offsets)))
    letters = np.frombuffer(data, dtype=np.uint8)
    return owner, *number_spans(letters[letters != 32], np.append(0, np.cumsum(end - start)))


class Features:
    """Buckets of the words and word pairs of texts. ``words`` are frequent ones, the most frequent first, of which ``paired`` have pairs known beforehand."""

    def __init__(self, words: list[bytes], paired: int):
        self.words = pa.array(words, pa.binary())
        self.states = np.array([*map(crc32, words)], dtype=np.uint32)
        state, size = self.states[:paired], np.array([*map(len, words[:paired])], dtype=np.int64)
        self.pairs = np.full((paired + 1, paired + 1), -1, dtype=np.int16)  # the last place is that of all other words
        self.pairs[:-1, :-1] = pair_states(pair_states(state, SPACE_STATE, 1)[:, None], state, size) % BUCKETS

    def buckets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text and bucket of every feature, first of the words, then of the pairs; and the number of words of each text."""
        owner, number, distinct = words_of(texts)
        place, size = places_in(distinct, self.words), pa.compute.binary_length(distinct).to_numpy()
        state = np.empty(len(distinct), dtype=np.uint32)
        state[place >= 0] = self.states[place[place >= 0]]
        state[place < 0] = [*map(crc32, distinct.filter(pa.array(place < 0)).to_pylist())]
        spaced = pair_states(state, SPACE_STATE, 1)

        follows = owner[1:] == owner[:-1]
        a, b = number[:-1][follows], number[1:][follows]
        known = np.where((place >= 0) & (place < len(self.pairs)), place, len(self.pairs) - 1)
        pairs = self.pairs[known[a], known[b]]
        rest = np.flatnonzero(pairs < 0)
        a, b = a[rest], b[rest]
        pairs[rest] = pair_states(spaced[a], state[b], np.minimum(size[b], LONG)) % BUCKETS
        for i in np.flatnonzero(size[b] > LONG):
            pairs[rest[i]] = crc32(distinct[b[i]].as_py(), int(spaced[a[i]])) % BUCKETS
        return np.concatenate((owner, owner[1:][follows])), np.concatenate(((state % BUCKETS).astype(np.int16)[number], pairs)), np.bincount(owner, minlength=len(texts))


def frequent_words(docs: DataFrame, text: str = "text") -> Features:
    """The features of a corpus, with its frequent words known beforehand."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches, "text", SLICE_BYTES):
            _, number, distinct = words_of(texts)
            yield pa.RecordBatch.from_arrays([distinct, pa.array(np.bincount(number, minlength=len(distinct)), pa.int64())], ["word", "times"])

    found = docs.select(F.col(text).alias("text")).mapInArrow(find, "word binary, times long").where(F.octet_length("word") <= LONG)
    counts = checkpoint(found.groupBy("word").agg(F.sum("times").alias("times")))
    total = counts.agg(F.sum("times")).first()[0] or 0
    usual = sorted(((n, bytes(w)) for w, n in counts.where(F.col("times") * FREQUENT >= total).collect()), reverse=True)
    return Features([w for _, w in usual], sum(n * PAIRED >= total for n, _ in usual))


def bucket_totals(docs: DataFrame, features: Features, text: str = "text") -> DataFrame:
    """Number of features of all texts in each ``bucket`` that has any: ``total``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS, dtype=np.int64)
        for _, texts in text_slices(batches, "text", SLICE_BYTES):
            sums += np.bincount(features.buckets(texts)[1], minlength=BUCKETS)
        filled = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(sums[filled])], ["bucket", "total"])

    return docs.select(F.col(text).alias("text")).mapInArrow(add, "bucket long, total long").groupBy("bucket").agg(F.sum("total").alias("total"))


def bucket_gains(corpus: DataFrame, target: DataFrame) -> list[int]:
    """For each bucket, 1000 times the logarithm of how much more usual it is in the target than in the corpus, rounded down.

    Every bucket counts as having one feature more than it has, so empty ones have a gain too.
    """
    everywhere = Window.partitionBy()
    both = (
        corpus.sparkSession.range(BUCKETS).withColumnRenamed("id", "bucket")
        .join(corpus.withColumnRenamed("total", "own"), "bucket", "left").join(target.withColumnRenamed("total", "wanted"), "bucket", "left")
        .select("bucket", *(F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in ("own", "wanted")))
        .withColumns({"all_own": F.sum("own").over(everywhere), "all_wanted": F.sum("wanted").over(everywhere)})
    )
    ratio = (F.col("wanted") + 1) * (F.col("all_own") + BUCKETS) / ((F.col("own") + 1) * (F.col("all_wanted") + BUCKETS))
    return [gain for _, gain in sorted(both.select("bucket", F.floor(1000 * F.log(ratio))).collect())]


def weigh_documents(docs: DataFrame, features: Features, gains: list[int], id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row the id, ``n_words``, ``n_features`` and ``weight``, the mean gain of its features rounded down (0 without any)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = np.array(gains, dtype=np.int64)
        for batch, texts in text_slices(batches, "text", SLICE_BYTES):
            owner, bucket, words = features.buckets(texts)
            count = np.bincount(owner, minlength=len(texts))
            weight = np.bincount(owner, gain[bucket], len(texts)).astype(np.int64) // np.maximum(count, 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(words), pa.array(count), pa.array(weight)], ["id", "n_words", "n_features", "weight"])

    slim = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return slim.mapInArrow(weigh, f"id {slim.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long").withColumnRenamed("id", id)


def random_part(id: str, seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from the id, so that the highest sums of weight and noise are a weighted sample."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(2.0**32))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more, those like the texts of ``target`` more likely.

    Words are runs of ASCII letters (lower-cased), digits and characters outside
    ASCII. Returns one row for each row of ``docs``: the id, ``n_features``,
    ``weight``, ``score`` (the weight and a random part) and ``rank``, from 1 for
    the highest score, null for documents that aren't drawn. Ties go to the
    smaller id, null last. Null texts have no features and a weight of 0; rows
    without id share one random part. An empty target weighs all buckets by how
    rare they are in ``docs``.
    """
    features = frequent_words(docs, text)
    gains = bucket_gains(bucket_totals(docs, features, text), bucket_totals(target, features, text))
    weighed = checkpoint(weigh_documents(docs, features, gains, id, text).withColumn("score", F.col("weight") + random_part(id, seed)))

    # Scores are whole numbers in a narrow range: counting each one ranks all documents without sorting them in one place.
    enough = F.col("n_words") >= least_words
    scores = weighed.where(enough).groupBy("score").agg(F.count("*").alias("n"))
    higher = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = scores.select("score", higher.alias("higher"), (F.sum("n").over(Window.partitionBy()) * percent / 100).cast("long").alias("drawn"))
    place = F.col("higher") + F.row_number().over(Window.partitionBy("score", enough).orderBy(F.col(id).asc_nulls_last()))
    return weighed.join(places, "score", "left").select(id, "n_features", "weight", "score", F.when(enough & (place <= F.col("drawn")), place).cast("long").alias("rank"))
