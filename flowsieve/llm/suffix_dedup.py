"""Remove passages that repeat across documents, byte by byte, with run-length compressed text indexes.

One index of a whole corpus would fit no machine, so equal strings first have to
meet. Every string of ``width`` bytes is filed under its anchor: of the shorter
strings within it, the one with the smallest hash. Neighbouring strings mostly
share an anchor and travel as one piece of text, and only pieces whose anchor
several documents hold travel at all. Each task indexes the pieces of its
anchors and reads them back for matches with earlier documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.hashing import BYTE_VALUES, mix, span_hashes, text_slices
from flowsieve.llm.run_index import RunIndex
from flowsieve.llm.shared_hashes import KEPT_BITS, bucket_count, holds, shared_hashes
from flowsieve.llm.substring_dedup import LAST_ID, SPANS, covered, runs, with_found

#: Length of an anchor in bytes.
ANCHOR = 20
#: Most strings in one piece, so that a number of 32 bits marks those found.
MOST_STRINGS = 32


class Pieces(NamedTuple):
    data: bytes
    anchor: np.ndarray  # hash of each piece's anchor
    owner: np.ndarray  # index of its text
    start: np.ndarray  # place of its first string in data
    count: np.ndarray  # number of its strings, one at each place from start


def cut_pieces(texts: list[bytes], width: int) -> Pieces:
    """Cut texts into runs of neighbouring strings of ``width`` bytes with the same anchor."""
    data = b"".join(texts)
    n = len(data) - width + 1
    if n <= 0:
        return Pieces(data, *(np.empty(0, dtype=t) for t in (np.uint64, np.int64, np.int64, np.int64)))
    places = len(data) - ANCHOR + 1
    eight = lambda at: np.ndarray((places,), "<u8", data, at, (1,))
    least = mix(eight(0) * np.uint64(0x9E3779B97F4A7C15) + eight(8) * np.uint64(0xC2B2AE3D27D4EB4F) + eight(ANCHOR - 8) * np.uint64(0x165667B19E3779F9))
    span, wanted = 1, width - ANCHOR + 1
    while span < wanted:  # smallest of the next 1, 2, 4 ... hashes
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    offsets = np.cumsum([0] + [len(t) for t in texts])
    new = np.zeros(n, dtype=bool)
    new[0] = True
    new[1:] = least[1:] != least[:-1]
    new[offsets[offsets < n]] = True
    start = np.flatnonzero(new)
    owner = np.searchsorted(offsets, start, side="right") - 1
    stop = np.minimum(np.append(start[1:], n), offsets[owner + 1] - width + 1)
    start, owner, stop = (x[stop > start] for x in (start, owner, stop))
    parts = -(-(stop - start) // MOST_STRINGS)
    if (parts > 1).any():
        turn = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start, owner, stop = (np.repeat(x, parts) for x in (start, owner, stop))
        start = start + turn * MOST_STRINGS
    # The smallest of many hashes has mostly zeros on top; mixed again, anchors spread over the whole range.
    return Pieces(data, mix(least[start]) & KEPT_BITS, owner, start, np.minimum(stop - start, MOST_STRINGS))


#: Text bytes in the corpus for each group of anchors that meet in one task.
GROUP_BYTES = 2 << 20
FOUND_SPANS = pa.schema([("id", pa.int64()), ("spans", pa.binary())])
SPAN = np.dtype([("place", "<u4"), ("found", "<u4")])
#: Tells texts apart that have the same id.
ROW = np.dtype([("id", "<i8"), ("check", "<u4")])


def _found_rows(rows: np.ndarray, places: np.ndarray, found: np.ndarray) -> tuple[list[int], list[bytes]]:
    """Pieces with strings that an earlier document holds, packed for each text: its id, then its checksum and spans."""
    some = found > 0
    rows, places, found = rows[some], places[some], found[some]
    order = np.lexsort((rows["check"], rows["id"]))
    rows = rows[order]
    spans = np.empty(len(rows), dtype=SPAN)
    spans["place"], spans["found"] = places[order], found[order]
    edge = np.append(np.flatnonzero(np.append(True, rows[1:] != rows[:-1])), len(rows)) if len(rows) else np.zeros(1, dtype=np.int64)
    return rows["id"][edge[:-1]].tolist(), [rows["check"][a].tobytes() + spans[a:b].tobytes() for a, b in zip(edge, edge[1:])]


def _all_of(count: np.ndarray) -> np.ndarray:
    return (np.uint64(1) << count.astype(np.uint64)) - np.uint64(1)


def _match_pieces(texts: list[bytes], ids: np.ndarray, tags: np.ndarray, width: int) -> np.ndarray:
    """Bits of the strings in each piece that also belong to a smaller id."""
    known: dict[bytes, int] = {}
    which = np.array([known.setdefault(t, len(known)) for t in texts])
    texts = list(known)
    sizes = np.array([len(t) for t in texts])
    least = np.full(len(texts), LAST_ID)
    np.minimum.at(least, which, ids)
    tag = np.empty(len(texts), dtype=tags.dtype)
    tag[which] = tags
    # A piece that is the only text of its anchor has no string in common with another one.
    _, group, members = np.unique(tag, return_inverse=True, return_counts=True)
    several = np.flatnonzero(members[group] > 1)
    found = np.zeros(len(texts), dtype=np.uint64)
    if len(several):
        data = np.frombuffer(b"".join([texts[i] for i in several.tolist()]), dtype=np.uint8)
        index = RunIndex.build(data, sizes[several], least[several], width)
        found[several] = index.earlier_matches(sizes[several], least[several], width)
    return np.where(least[which] < ids, _all_of(sizes[which] - width + 1), found[which])


def remove_repeated_bytes(docs: DataFrame, width: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every byte covered by a string of ``width`` bytes that a document of smaller id also holds.

    Texts are taken as UTF-8; strings are judged on the input and never cross
    documents. Returns one row per row of ``docs``: the id, ``n_bytes``,
    ``n_removed``, ``removed`` (maximal intervals of byte places) and ``kept``
    (the bytes left).

    Null texts are empty. Rows of equal id count as one document and don't
    remove each other's bytes; rows without id come after all others. ``width``
    is at least 28. A piece of text passes for another one, and then loses too
    much, with a probability of 2**-64.
    """
    known = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(LAST_ID)).alias("id"), F.col(text).alias("text"))
    groups = bucket_count(known, "text", GROUP_BYTES)

    def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        pieces = cut_pieces(texts, width)
        return pieces.anchor, pieces.owner

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            sets = batch.column("hashes").to_pylist()
            some = [i for i, s in enumerate(sets) if s]
            if not some:
                continue
            data, anchor, owner, start, count = cut_pieces([texts[i] for i in some], width)
            hit = holds(anchor, owner, [sets[i] for i in some])
            anchor, owner, start, count = (x[hit] for x in (anchor, owner, start, count))
            if not len(anchor):
                continue
            own = np.empty(len(some), dtype=ROW)
            own["id"] = batch.column("id").fill_null(LAST_ID).to_numpy()[some]
            own["check"] = [crc32(texts[i]) for i in some]
            place = start - np.cumsum([0] + [len(texts[i]) for i in some])[owner]
            rows_of, stop = own[owner], start + count + width - 1
            ids = rows_of["id"]
            # Of the same piece in several documents of this slice, only the first document's travels.
            key = span_hashes(BYTE_VALUES[np.frombuffer(data, dtype=np.uint8)], start, stop)
            order = np.lexsort((ids, key))
            new = np.ones(len(order), dtype=bool)
            new[1:] = key[order[1:]] != key[order[:-1]]
            later = np.empty(len(order), dtype=bool)
            later[order] = ids[order] != ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
            found, spans = _found_rows(rows_of[later], place[later], _all_of(count[later]))
            rows = [(i % groups, np.int64(i).tobytes(), None, None, None, s) for i, s in zip(found, spans, strict=True)]

            group = (anchor % np.uint64(groups)).astype(np.int64)
            first = np.flatnonzero(~later)
            first = first[np.argsort(group[first], kind="stable")]
            edge = np.flatnonzero(np.diff(group[first], prepend=-1, append=groups)).tolist()
            texts_of = [data[a:b] for a, b in zip(start[first].tolist(), stop[first].tolist(), strict=True)]
            tags = (anchor[first] >> np.uint64(24)).astype("<u4")
            for a, b in zip(edge, edge[1:]):
                at = first[a:b]
                rows.append((int(group[at[0]]), rows_of[at].tobytes(), place[at].astype("<u4").tobytes(), count[at].astype("<u1").tobytes(), tags[a:b].tobytes(), pa.compress(b"".join(texts_of[a:b]), "zstd", asbytes=True)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), *[pa.binary()] * 5), strict=True)], ["group", "ids", "places", "counts", "tags", "data"])

    def match(table: pa.Table) -> pa.Table:
        out_ids, out_spans, texts, parts = [], [], [], []
        for who, place, count, tag, data in zip(*(table.column(c).to_pylist() for c in ("ids", "places", "counts", "tags", "data")), strict=True):
            if place is None:
                out_ids.append(int(np.frombuffer(who, np.int64)[0]))
                out_spans.append(data)
                continue
            count = np.frombuffer(count, "<u1").astype(np.int64)
            edge = np.cumsum(np.append(0, count + width - 1)).tolist()
            data = pa.decompress(data, edge[-1], "zstd", asbytes=True)
            texts += [data[a:b] for a, b in zip(edge, edge[1:])]
            parts.append((np.frombuffer(who, ROW), np.frombuffer(place, "<u4"), np.frombuffer(tag, "<u4")))
        if parts:
            rows, places, tags = map(np.concatenate, zip(*parts, strict=True))
            more_ids, more_spans = _found_rows(rows, places, _match_pieces(texts, rows["id"], tags, width))
            out_ids += more_ids
            out_spans += more_spans
        return pa.Table.from_arrays([pa.array(out_ids, pa.int64()), pa.array(out_spans, pa.binary())], schema=FOUND_SPANS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            rows = []
            for t, found in zip(texts, batch.column("hashes").to_pylist(), strict=True):
                spans = []
                check = np.uint32(crc32(t)).tobytes() if found else b""
                if found := [f[4:] for f in found or () if f[:4] == check]:
                    pieces = np.frombuffer(b"".join(found), dtype=SPAN)
                    bits = np.flatnonzero(np.unpackbits(np.ascontiguousarray(pieces["found"]).view(np.uint8), bitorder="little"))
                    spans = runs(covered(pieces["place"][bits // 32].astype(np.int64) + bits % 32, width, len(t)))
                kept = [0, *(x for s in spans for x in (s["start"], s["end"])), len(t)]
                kept = b"".join(t[a:b] for a, b in zip(kept[0::2], kept[1::2], strict=True))
                rows.append((len(t), len(t) - len(kept), spans, kept))
            n, gone, spans, kept = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(spans, SPANS), pa.array(kept, pa.binary())],
                [id, "n_bytes", "n_removed", "removed", "kept"],
            )

    shared = shared_hashes(known, anchors, earlier=False, id="id")
    packed = with_found(docs, shared, id, text).mapInArrow(pack, "group long, ids binary, places binary, counts binary, tags binary, data binary")
    found = packed.groupBy("group").applyInArrow(match, "id long, spans binary").groupBy("id").agg(F.collect_list("spans").alias("hashes"))
    return with_found(docs, found, id, text).mapInArrow(cut, f"`{id}` long, n_bytes long, n_removed long, removed array<struct<start: int, end: int>>, kept binary")
