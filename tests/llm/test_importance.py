import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from flowsieve.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plainly(rows, target):
    """Every row's result, worked out without hashing ahead."""
    bucket = lambda f: crc32(f.encode()) % 10_000
    own = Counter(bucket(f) for _, t in rows for f in features(t)[1])
    wanted = Counter(bucket(f) for t in target for f in features(t)[1])
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + 10_000) / ((own[b] + 1) * (wanted.total() + 10_000))))
    out = []
    for i, t in rows:
        words, found = features(t)
        weight = sum(map(gain, map(bucket, found))) // max(1, len(found))
        drawn = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None, len(words)])
    able = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[: 25 * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=repr)


@pytest.mark.parametrize("frequent, paired", [(1 << 16, 1 << 9), (60, 30), (0, 0)])
def test_equals_plain_python(spark, odd_docs, odd_texts, monkeypatch, frequent, paired):
    """Whether all, some or no features are known beforehand."""
    monkeypatch.setattr(importance, "FREQUENT", frequent)
    monkeypatch.setattr(importance, "PAIRED", paired)
    odd_texts = [*odd_texts, (900, "x" * 61 + " " + "y" * 62 + " a " + "z" * 63 + " b b"), (901, "w" * 70 + " " + "v" * 90)]
    odd_docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(odd_texts[-2:], "doc_id long, text string"))
    target = ["Kan lo3 mista, rolo kata.", None, "", odd_texts[3][1], "stn Kan"]
    found = importance.resample(odd_docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=repr) == plainly(odd_texts, target)


def test_likeness_is_favoured(spark):
    """Made-up documents on two subjects: with the target on one of them, most drawn documents are too."""
    rows = [(i, " ".join(f"{'ab'[i % 2]}{(i * 7 + k) % 40}" for k in range(30))) for i in range(400)]
    target = spark.createDataFrame([(" ".join(f"a{k}" for k in range(40)),)] * 100, "text string")
    drawn = importance.resample(spark.createDataFrame(rows, "doc_id long, text string"), target).where("rank is not null").collect()
    assert len(drawn) == 100 and sum(r["doc_id"] % 2 == 0 for r in drawn) > 80


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, none).collect() == []
