import random
from itertools import product
from math import exp, log

import numpy as np

from flowsieve.llm.line_quality import OWN_FEATURES, fit_line_model, line_features, messages, score_documents


def test_marginals_match_all_labellings():
    odds, good, bad = np.array([0.3, -1.2, 2.0, 0.1, -0.4]), 1.1, 0.4
    first = np.array([0, 4, 5])
    forward, backward = messages(odds, first, good, bad)
    for a, b in zip(first, first[1:]):
        total = {(i, y): 0.0 for i in range(a, b) for y in (0, 1)}
        for labels in product((0, 1), repeat=int(b - a)):
            weight = exp(sum(o * y for o, y in zip(odds[a:b], labels)) + sum({(1, 1): good, (0, 0): bad}.get(p, 0) for p in zip(labels, labels[1:])))
            for i, y in enumerate(labels):
                total[a + i, y] += weight
        for i in range(a, b):
            assert abs(log(total[i, 1] / total[i, 0]) - forward[i] - backward[i]) < 1e-9


def test_features_look_at_neighbours_of_the_same_text_only():
    features, size, first = line_features([b"AB cd cd cd", b"", b"x\n\n12 12"])
    assert first.tolist() == [0, 1, 2, 5] and size.tolist() == [11, 0, 1, 0, 5]
    own, before, after = np.split(features, 3, axis=1)
    assert own.shape[1] == OWN_FEATURES and np.isclose(own[0, 0], 2 / 11) and own[0, -1] == 0.5 and own[4, -1] == 0.5
    assert not before[[0, 1, 2]].any() and not after[[0, 1, 4]].any()
    assert (before[3] == own[2]).all() and (after[3] == own[4]).all()


def test_held_out_documents_are_told_apart(spark):
    """Made-up prose and shouted junk, some lines of each in the other."""
    draw = random.Random(1)
    line = lambda bad: " ".join(draw.choice(("lorem", "ipsum", "dolor", "sit")) for _ in range(12)).upper() + " ###" if bad else " ".join(draw.choice(("amet", "sed", "do", "elit")) for _ in range(12)) + "."
    rows = [(i, "\n".join(line(bad != (draw.random() < 0.15)) for _ in range(9)), int(not bad)) for i in range(160) for bad in [i % 2 == 0]]
    docs = spark.createDataFrame([*rows, (500, None, 1), (501, "", 0), (None, "\n\n", 0), (502, "x" * 30000, None)], "doc_id long, text string, quality int")
    model = fit_line_model(docs.select("doc_id", "text"), docs.where("doc_id < 80 or doc_id >= 500").select("doc_id", "quality"))
    found = score_documents(docs, model).collect()
    scores = {r["doc_id"]: r["score"] for r in found}
    assert len(found) == 164 and all((scores[i] > 0.5) == bool(good) for i, _, good in rows[80:])
    assert scores[500] == scores[501] == scores[None] == 0 and 0 <= scores[502] <= 1
    assert {len(r["line_scores"]) for r in found} == {1, 3, 9}
    assert score_documents(docs.limit(0), model).collect() == []
