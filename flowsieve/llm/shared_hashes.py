"""Find the hashes that documents share with other documents.

A corpus has about as many windows as words, so one row each would swamp a
shuffle. Here every task packs its hashes into one row per slice of text and
bucket of the hash range: seven bytes a hash, plus a run of document ids. A hash
that many documents of a slice hold travels once, so even one that a third of
the corpus holds adds at most one entry a slice to its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.hashing import text_slices

#: Text bytes whose hashes meet in one bucket, which a task holds in memory.
BUCKET_BYTES = 16 << 20
#: Fewer buckets would not tell the top six bits of a hash, which aren't sent.
MIN_BUCKETS = 64

#: Two bits of every hash are cleared: a bucket gives the top six, so seven bytes hold the rest.
KEPT_BITS = np.uint64(~(3 << 56) & ((1 << 64) - 1))

#: Texts (UTF-8 bytes) to hashes and the index of each one's text.
Hasher = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
#: Hashes, the index of each one's text and the number of texts to one key for each text.
Keyer = Callable[[np.ndarray, np.ndarray, int], np.ndarray]

PACKED = "bucket long, ids binary, counts binary, hashes binary, found boolean"
FOUND = pa.schema([("id", pa.int64()), ("hashes", pa.binary())])


def bucket_count(docs: DataFrame, text: str, size: int = BUCKET_BYTES) -> int:
    """Buckets for the hashes of ``docs``, one for about ``size`` bytes of its text: a power of two, as a bucket is a run of top bits."""
    total = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    return max(MIN_BUCKETS, 1 << (total // size).bit_length())


def is_drawn(hashes: np.ndarray, one_in: int) -> np.ndarray:
    """Whether each hash is among the one in ``one_in`` that are judged, the same ones for every text."""
    return (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(one_in) == 0


def _by_id(ids: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Packed hashes of every id; ids must be sorted."""
    edge = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)] if len(ids) else []
    for a, b in zip(edge, edge[1:]):
        yield int(ids[a]), hashes[a:b].tobytes()


def _unique(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, sorted by hash, then id."""
    order = np.lexsort((ids, hashes))
    ids, hashes = ids[order], hashes[order]
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1])
    return ids[new], hashes[new]


def _judge(ids: np.ndarray, hashes: np.ndarray, earlier: bool) -> tuple[np.ndarray, np.ndarray]:
    """Of distinct pairs sorted by hash, then id: which lead their hash, and which are shared."""
    lead = np.ones(len(ids), dtype=bool)
    lead[1:] = hashes[1:] != hashes[:-1]
    shared = ~lead
    if not earlier:
        shared[:-1] |= ~lead[1:]
    return lead, shared


def shared_hashes(docs: DataFrame, hasher: Hasher, earlier: bool, id: str = "doc_id", text: str = "text", keyer: Keyer | None = None, one_in: int = 1) -> DataFrame:
    """Hashes that each document shares with another one, or with one of smaller id.

    Returns ``id`` and ``hashes``, an array of binaries of packed unsigned 64-bit
    hashes, for documents that share any; one row for each id, in which a hash may
    come twice. Rows of equal id count as one document. Ids must not be null. With ``keyer``, a document's id
    is the key made from its hashes, so texts with equal hashes count as one;
    ``hasher`` must then give each hash of a text once. Of those hashes, only one
    in ``one_in`` is judged: those that :func:`is_drawn` names.
    """
    bits = bucket_count(docs, text, BUCKET_BYTES * one_in).bit_length() - 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            hashes, owner = hasher(texts)
            if keyer:
                ids = keyer(hashes, owner, len(texts))
                single = np.zeros(len(texts), dtype=bool)
                single[np.unique(ids, return_index=True)[1]] = True
                drawn = single[owner] & is_drawn(hashes, one_in)
                hashes, owner = hashes[drawn] & KEPT_BITS, owner[drawn]
                order = np.argsort(hashes)
                ids, hashes = ids[owner[order]], hashes[order]
            else:
                ids, hashes = _unique(batch.column("id").to_numpy(zero_copy_only=False)[owner], hashes & KEPT_BITS)
            lead, shared = _judge(ids, hashes, earlier)
            bucket = hashes >> np.uint64(64 - bits)
            rows = []
            if shared.any():
                order = np.argsort(ids[shared], kind="stable")
                for i, packed in _by_id(ids[shared][order], hashes[shared][order]):
                    rows.append((i % (1 << bits), np.int64(i).tobytes(), None, packed, True))
            ids, hashes, bucket = ids[lead], hashes[lead], bucket[lead]
            edge = np.searchsorted(bucket, np.arange((1 << bits) + 1, dtype=np.uint64))
            for b in np.flatnonzero(np.diff(edge)):
                own, part = ids[edge[b] : edge[b + 1]], hashes[edge[b] : edge[b + 1]]
                order = np.argsort(own, kind="stable")
                who, count = np.unique(own, return_counts=True)
                low = np.ascontiguousarray(part[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7])
                rows.append((int(b), np.diff(who, prepend=0).tobytes(), count.astype("<u4").tobytes(), low.tobytes(), False))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.bool_()), strict=True)], ["bucket", "ids", "counts", "hashes", "found"])

    def meet(table: pa.Table) -> pa.Table:
        out, ids, hashes = [], [], []
        for bucket, who, count, packed, found in zip(*(table.column(c).to_pylist() for c in ("bucket", "ids", "counts", "hashes", "found")), strict=True):
            if found:
                out.append((int(np.frombuffer(who, np.int64)[0]), packed))
                continue
            ids.append(np.repeat(np.cumsum(np.frombuffer(who, np.int64)), np.frombuffer(count, "<u4")))
            wide = np.zeros((len(ids[-1]), 8), dtype=np.uint8)
            wide[:, :7] = np.frombuffer(packed, np.uint8).reshape(-1, 7)
            wide[:, 7] = bucket >> (bits - 6) << 2
            hashes.append(wide.view("<u8").ravel())
        if ids:
            who, full = _unique(np.concatenate(ids), np.concatenate(hashes))
            _, shared = _judge(who, full, earlier)
            order = np.argsort(who[shared], kind="stable")
            out += _by_id(who[shared][order], full[shared][order])
        return pa.Table.from_arrays([pa.array([x[i] for x in out], t) for i, t in enumerate((pa.int64(), pa.binary()))], schema=FOUND)

    packed = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(pack, PACKED)
    found = packed.groupBy("bucket").applyInArrow(meet, "id long, hashes binary")
    return found.groupBy("id").agg(F.collect_list("hashes").alias("hashes"))


def holds(hashes: np.ndarray, owner: np.ndarray, sets: list[list[bytes] | None]) -> np.ndarray:
    """Whether each hash is in the set of its text, given as :func:`shared_hashes` returns it."""
    salt = np.arange(len(sets), dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    known = [np.frombuffer(b"".join(s), dtype="<u8") + salt[i] for i, s in enumerate(sets) if s]
    if not known:
        return np.zeros(len(hashes), dtype=bool)
    return np.isin((hashes & KEPT_BITS) + salt[owner], np.concatenate(known))
