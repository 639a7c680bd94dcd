"""Remove passages that repeat across documents: windows of words, by Rabin-Karp hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.hashing import shingle_hashes, text_slices
from flowsieve.llm.shared_hashes import holds, shared_hashes

LAST_ID = 2**63 - 1


def with_found(docs: DataFrame, found: DataFrame, id: str, text: str) -> DataFrame:
    """Documents as columns id and text, with the hashes found for them, or null."""
    slim = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    key = F.coalesce("id", F.lit(LAST_ID)).alias("key")
    return slim.select("*", key).join(found.withColumnRenamed("id", "key"), "key", "left").select("id", "text", "hashes")


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n places lie in one of the windows that begin at ``starts``."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + width, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def runs(mask: np.ndarray) -> list[dict[str, int]]:
    """Maximal runs of true places as half-open intervals."""
    edge = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return [{"start": a, "end": b} for a, b in zip(edge[0::2], edge[1::2], strict=True)]


def remove_repeated_windows(docs: DataFrame, width: int = 13, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every word covered by a window of ``width`` words that a document of smaller id also holds.

    Hashes of all windows are counted in Spark; the repeated ones merge into
    maximal intervals of removed words. Windows are judged on the input, so one
    copy of each passage stays whole. Returns one row per row of ``docs``:
    the id, ``n_words``, ``n_removed``, ``removed`` (intervals of word places)
    and ``kept_text`` (the words left, joined by one space).

    Null and empty texts have no words. Rows of equal id count as one document
    and don't remove each other's words; rows without id come after all others.
    Two different windows share a hash with probability 2**-62.
    """
    known = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(LAST_ID)).alias("id"), F.col(text).alias("text"))
    found = shared_hashes(known, lambda texts: shingle_hashes(texts, width), earlier=True, id="id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            sets = batch.column("hashes").to_pylist()
            some = [i for i, s in enumerate(sets) if s]
            hashes, owner = shingle_hashes([texts[i] for i in some], width)
            hit = holds(hashes, owner, [sets[i] for i in some])
            edge = np.searchsorted(owner, np.arange(len(some) + 1))
            at = {i: np.flatnonzero(hit[a:b]) for i, a, b in zip(some, edge, edge[1:])}
            rows = []
            for i, t in enumerate(texts):
                words = t.split()
                n, spans = len(words), []
                if i in at:
                    gone = covered(at[i], width, n)
                    spans = runs(gone)
                    words = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                rows.append((n, n - len(words), spans, b" ".join(words).decode()))
            n, gone, spans, kept = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(spans, SPANS), pa.array(kept, pa.string())],
                [id, "n_words", "n_removed", "removed", "kept_text"],
            )

    return with_found(docs, found, id, text).mapInArrow(cut, f"`{id}` long, n_words long, n_removed long, removed array<struct<start: int, end: int>>, kept_text string")


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
