import hashlib
import random

import numpy as np
import pytest

from flowsieve.llm.periodic_runs import collapse_runs, find_runs, summarise_runs


def plain_runs(words, least=12):
    """Every run, from all periods at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end), period)
            start = max(end - period, start) + 1
    return sorted((s, e, p) for (s, e), p in found.items())


def made_up_words(draw):
    """Few different words, with parts repeated, so that runs nest, touch and overlap."""
    words = []
    while len(words) < draw.randrange(1, 260):
        part = [draw.randrange(draw.choice((1, 2, 3, 9))) for _ in range(draw.randrange(1, 12))]
        words += (part + words[-draw.randrange(1, 60) :] * draw.randrange(2)) * draw.choice((1, 1, 2, 3, 7))
    return words[:400]


def test_runs_equal_plain_search():
    draw = random.Random(11)
    for _ in range(1500):
        words = made_up_words(draw)
        assert list(zip(*map(np.ndarray.tolist, find_runs(np.array(words))))) == plain_runs(words), words


def test_one_word_many_times_is_one_run():
    assert [x.tolist() for x in find_runs(np.zeros(300_000, dtype=np.int64))] == [[0], [300_000], [1]]


def test_shorter_runs_are_refused():
    with pytest.raises(ValueError, match="fewer than 12"):
        find_runs(np.zeros(9, dtype=np.int64), 4)


def test_texts(spark, odd_docs, odd_texts):
    draw = random.Random(3)
    extra = [(500 + i, " \n".join(f"é{w}" for w in made_up_words(draw))) for i in range(60)]
    docs = odd_docs.select("doc_id", "text", "size").union(spark.createDataFrame([(*r, 1) for r in extra], "doc_id long, text string, size int"))
    expected = []
    for i, text in [*odd_texts, *extra]:
        words = (text or "").encode().split()
        runs = plain_runs(words)
        gone = {k for s, e, p in runs for k in range(s + p, e)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        s, e, p = min(runs, key=lambda r: (r[0] - r[1], r[0], r[2]), default=(None,) * 3)
        best = (s, e - s, p, 1000 * (e - s) // p) if runs else (None,) * 4
        listed = "".join(f"{s},{e - s},{p}\n" for s, e, p in sorted(runs, key=lambda r: (r[0], r[2])))
        expected.append((i, len(runs), *best, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()))
    found = summarise_runs(collapse_runs(docs))
    assert found.columns == ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
