"""Count the tokens of every text by a sentencepiece model, without making their ids.

A piece of the vocabulary has spaces only at its front, so no token reaches over
the start of a run of spaces. What lies between two such starts, a pre-token,
has the same number of tokens in every text. So distinct pre-tokens are counted
once, and a text's count is a sum over its pre-tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.hashing import text_slices
from flowsieve.llm.spans import number_spans, places_in
from flowsieve.session import checkpoint

#: Pre-tokens that make up at least one in so many of a corpus are sent to every task; there can't be more of them.
FREQUENT = 1 << 17
#: Longer pre-tokens (bytes) are never taken for frequent, so what is sent stays small.
LONG = 64
#: Text bytes whose pre-tokens a task looks at together.
SLICE_BYTES = 8 << 20

#: The model writes spaces as this character, and takes it for a space.
SPACE = "▁"


def pre_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Text and number of each pre-token, and the distinct ones; the model puts a space before every text that isn't empty."""
    texts = [b" " + t.replace(SPACE.encode(), b" ") if t else t for t in texts]
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    starts = data == 32
    starts[1:] &= data[:-1] != 32
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(starts)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, offsets)))
    return owner, *number_spans(data, np.append(start, len(data)))


class PieceCounter:
    """Numbers of tokens of pre-tokens."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        inner = next((p for p in map(pieces.id_to_piece, range(pieces.get_piece_size())) if SPACE in p.lstrip(SPACE)), None)
        if inner:
            raise ValueError(f"the model has pieces with a space after other characters, such as {inner!r}")
        self.encode = pieces.encode
        self.space = len(self.encode("a ")) - len(self.encode("a"))

    def count(self, found: pa.Array) -> list[int]:
        """Tokens of each pre-token; its first space is the one that the model adds."""
        texts = [p[1:].decode() for p in found.to_pylist()]
        return [len(ids) if text else self.space for text, ids in zip(texts, self.encode(texts, num_threads=1), strict=True)]


@lru_cache(maxsize=2)
def piece_counter(model: bytes) -> PieceCounter:
    """The counter for the content of a model file, kept between the tasks of a worker."""
    return PieceCounter(model)


def read_model(path: str) -> bytes:
    """Content of a model file, sent to the executors with the job."""
    with open(path, "rb") as file:
        return file.read()


def frequent_pre_tokens(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Pre-tokens that make up at least one in ``FREQUENT`` of all: ``piece`` and ``tokens``, how many it has."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches, "text", SLICE_BYTES):
            _, number, distinct = pre_tokens(texts)
            yield pa.RecordBatch.from_arrays([distinct, pa.array(np.bincount(number, minlength=len(distinct)), pa.int64())], ["piece", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = piece_counter(model).count(batch.column("piece"))
            yield pa.RecordBatch.from_arrays([batch.column("piece"), pa.array(tokens, pa.int64())], ["piece", "tokens"])

    found = docs.select(F.col(text).alias("text")).mapInArrow(find, "piece binary, times long").where(F.octet_length("piece") <= LONG)
    counts = checkpoint(found.groupBy("piece").agg(F.sum("times").alias("times")))
    total = counts.agg(F.sum("times")).first()[0] or 0
    return counts.where(F.col("times") * FREQUENT >= total).select("piece").mapInArrow(count, "piece binary, tokens long")


def count_tokens(docs: DataFrame, model: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every whole text: one row for each row of ``docs`` with the id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    The counts are those of the sentencepiece library without begin, end or other
    special tokens. Null and empty texts have none. Rows may repeat or lack an id.

    Frequent pre-tokens are counted once and joined to each document's in
    memory. A task counts the rare ones itself, once for many documents: finding
    another task that knows one costs more than counting it.
    """
    frequent = frequent_pre_tokens(docs, model, text).toArrow()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tokens = frequent.column("piece").combine_chunks(), frequent.column("tokens").to_numpy()
        for batch, texts in text_slices(batches, "text", SLICE_BYTES):
            owner, number, distinct = pre_tokens(texts)
            place = places_in(distinct, known)
            counts = np.zeros(len(distinct), dtype=np.int64)
            counts[place >= 0] = tokens[place[place >= 0]]
            counts[place < 0] = piece_counter(model).count(distinct.filter(pa.array(place < 0)))
            sums = np.bincount(owner, counts[number], len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([*map(len, texts)], pa.int64()), pa.array(sums)], ["id", "n_bytes", "n_tokens"])

    slim = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return slim.mapInArrow(add, f"id {slim.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long").withColumnRenamed("id", id)
