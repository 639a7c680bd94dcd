import re

import numpy as np

from flowsieve.llm import run_index, suffix_dedup
from flowsieve.llm.substring_dedup import remove_repeated_windows
from flowsieve.llm.suffix_dedup import remove_repeated_bytes

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def expected(rows, split, width, joint):
    """Kept text of each row by comparing with the windows of all documents of smaller id."""
    first = {}
    units = [(float("inf") if i is None else i, split((t or "").encode())) for i, t in rows]
    for i, own in units:
        for at in range(len(own) - width + 1):
            key = tuple(own[at : at + width])
            first[key] = min(i, first.get(key, i))
    out = []
    for (i, _), (order, own) in zip(rows, units):
        gone = [False] * len(own)
        for at in range(len(own) - width + 1):
            if first[tuple(own[at : at + width])] < order:
                gone[at : at + width] = [True] * width
        runs = sum(g and not b for g, b in zip(gone, [False, *gone]))
        out.append((i, len(own), sum(gone), runs, joint(u for u, g in zip(own, gone) if not g)))
    return sorted(out, key=repr)


def test_words_match_brute_force(odd_docs, odd_texts):
    found = remove_repeated_windows(odd_docs, 13).collect()
    rows = [(r["doc_id"], r["n_words"], r["n_removed"], len(r["removed"]), r["kept_text"].encode()) for r in found]
    assert sorted([(None if i == 2**63 - 1 else i, *r) for i, *r in rows], key=repr) == expected(odd_texts, WORDS.findall, 13, b" ".join)


def test_bytes_match_brute_force(odd_docs, odd_texts):
    found = remove_repeated_bytes(odd_docs, 50).collect()
    rows = [(r["doc_id"], r["n_bytes"], r["n_removed"], len(r["removed"]), bytes(r["kept"])) for r in found]
    assert sorted(rows, key=repr) == expected(odd_texts, bytes, 50, bytes)
    assert sum(r[2] for r in rows) > 1000


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_windows(empty).collect() == remove_repeated_bytes(empty).collect() == []


def test_every_string_is_in_one_piece():
    texts = [b"", b"x" * 49, b"y" * 400, bytes(range(256)) * 2, b"z" * 50]
    pieces = suffix_dedup.cut_pieces(texts, 50)
    offsets = np.cumsum([0] + [len(t) for t in texts])
    places = [(o, s + i - offsets[o]) for o, s, c in zip(pieces.owner, pieces.start, pieces.count) for i in range(c)]
    assert sorted(places) == [(o, i) for o, t in enumerate(texts) for i in range(len(t) - 49)]


def test_anchors_spread_over_the_hash_range():
    text = np.random.default_rng(3).integers(97, 123, 200_000, dtype=np.uint8).tobytes()
    top = suffix_dedup.cut_pieces([text], 50).anchor >> np.uint64(58)
    assert np.bincount(top.astype(np.int64), minlength=64).max() < 0.03 * len(top)


def test_index_finds_matches_of_smaller_owners(monkeypatch):
    base = np.random.default_rng(2).choice(np.frombuffer(b"abc\0", np.uint8), 300)
    for bits in (10, 21):
        monkeypatch.setattr(run_index, "PACKED_BITS", bits)
        texts = list(dict.fromkeys(bytes(base[a * 7 % 200 :][: 20 + a % 31]) for a in range(60)))
        sizes, owners = np.array([len(t) for t in texts]), np.arange(len(texts)) % 11
        index = run_index.RunIndex.build(np.frombuffer(b"".join(texts), np.uint8), sizes, owners, 20)
        found = index.earlier_matches(sizes, owners, 20)
        for text, owner, bits_found in zip(texts, owners, found.tolist()):
            earlier = [t for t, o in zip(texts, owners) if o < owner]
            assert bits_found == sum(1 << i for i in range(len(text) - 19) if any(text[i : i + 20] in t for t in earlier))
