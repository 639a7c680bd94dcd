"""Byte-level BPE: encode texts to token ids and back, by the ranks of a public vocabulary file.

A sequence of tokens is what merging by rank produces exactly if each adjacent
pair is. So a piece of text is encoded from left to right with the longest token
whose pair with the one before holds, stepping back where none does. A place from
which the rest can't be encoded is never visited again, which keeps the work in
proportion to the text however long a piece without spaces gets.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.hashing import text_slices

#: Splits a text into the pieces that are encoded on their own.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Results remembered by a worker; a full memo starts over.
MEMO_SIZE = 400_000


class Encoder(dict):
    """Token ids of pieces of text, as packed little-endian 32-bit integers, worked out when first asked for."""

    def __init__(self, ranks: bytes, pieces: str = PIECES):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) }
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.find_pieces = regex.compile(pieces).findall
        self.known = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.known.add_word(token.decode("latin-1"), (len(token), rank))
        self.known.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.prefixes: dict[int, int | None] = {}

    def merge(self, data: bytes) -> list[bytes]:
        """Merge adjacent parts, lowest rank first and leftmost among equals; for short data."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 40:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens again."""
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) >= MEMO_SIZE:
                self.pairs.clear()
            a, b = self.tokens[left], self.tokens[right]
            found = self.pairs[left, right] = self.merge(a + b) == [a, b]
        return found

    def shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        if token not in self.prefixes:
            data = self.tokens[token]
            self.prefixes[token] = next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ranks), None)
        return self.prefixes[token]

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest: list[int | None] = [None] * (len(piece) + 1)
        for end, (size, token) in self.known.iter(piece.decode("latin-1")):
            start = end - size + 1
            if longest[start] is None or size > len(self.tokens[longest[start]]):
                longest[start] = token
        dead = bytearray(len(piece) + 1)
        out: list[int] = []
        at, token = 0, longest[0]
        while at < len(piece):
            while token is not None:
                end = at + len(self.tokens[token])
                if not dead[end] and (not out or self.fits(out[-1], token)):
                    break
                token = self.shorter(token)
            if token is None:
                if not out:
                    raise ValueError("the vocabulary lacks single bytes of the text")
                dead[at] = 1
                token = out.pop()
                at -= len(self.tokens[token])
                token = self.shorter(token)
            else:
                out.append(token)
                at, token = end, longest[end]
        return out

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MEMO_SIZE:
            self.clear()
        found = np.array(self.encode(piece.encode()), dtype="<u4").tobytes()
        if len(piece) < 64:
            self[piece] = found
        return found

    def encode_text(self, text: str) -> bytes:
        """Packed token ids of a whole text."""
        return b"".join(map(self.__getitem__, self.find_pieces(text)))


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Encoder:
    """The encoder for the content of a rank file, kept between the tasks of a worker."""
    return Encoder(ranks)


def read_ranks(path: str) -> bytes:
    """Content of a rank file (lines of a base64 token and its rank), sent to the executors with the job."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: the id, and ``tokens``, packed little-endian unsigned 32-bit integers.

    Special tokens are not recognised. Null and empty texts have no tokens.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks)
        for batch, texts in text_slices(batches, "text"):
            tokens = pa.array([own.encode_text(t.decode()) for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), tokens], ["id", "tokens"])

    slim = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return slim.mapInArrow(encode, f"id {slim.schema['id'].dataType.simpleString()}, tokens binary").withColumnRenamed("id", id)


def decode_tokens(encoded: DataFrame, ranks: bytes, tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null where the ids are."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        known = encoder(ranks).tokens
        return pa.array([None if ids is None else b"".join(map(known.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in column.to_pylist()], pa.binary())

    return encoded.withColumn(decoded, decode(tokens))
