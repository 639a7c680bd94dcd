import math
import random

import pytest

from flowsieve.operators.drift import feature_drift

NAN, INF = float("nan"), float("inf")


def plain_distance(main, second):
    """Both samples' shares compared after every value."""
    if not main or not second:
        return None
    return max(abs(sum(v <= x for v in main) / len(main) - sum(v <= x for v in second) / len(second)) for x in main + second)


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up captures of three features: many ties, spread values, and one with hardly any value."""
    draw = random.Random(2)
    odd = [None, NAN, INF, -INF, -0.0, 0.0]
    row = lambda shift: (
        draw.choice(["ddos", "Benign", " ddos", None]), draw.choice([None, draw.randrange(4) + shift]), draw.choice([draw.gauss(shift, 2), draw.gauss(0, 1), draw.choice(odd)]),
        draw.choice(odd[:4]),
    )
    return [[row(shift) for _ in range(n)] for shift, n in ((0, 300), (1, 170))]


def test_distances_equal_plain_python(spark, tables):
    names = ["ties", "spread", "empty"]
    frames = [spark.createDataFrame(rows, "label string, ties long, spread double, empty double") for rows in tables]
    found = {(r["feature"], r["label"]): r for r in feature_drift(*frames, names).collect()}
    assert set(found) == {(f, label) for f in names for label in (0, 1)}
    for (feature, label), r in found.items():
        own, other = ([x[1 + names.index(feature)] for x in rows if (x[0] == "ddos") == label] for rows in tables)
        own, other = ([v for v in side if v is not None and math.isfinite(v)] for side in (own, other))
        assert (r["main_n"], r["second_n"]) == (len(own), len(other))
        assert r["distance"] == (None if (expected := plain_distance(own, other)) is None else pytest.approx(expected))
    swapped = {(r["feature"], r["label"]): r["distance"] for r in feature_drift(*frames[::-1], names).collect()}
    assert swapped == {k: r["distance"] for k, r in found.items()}


def test_apart_equal_and_empty(spark):
    low, high = (spark.createDataFrame([("ddos", float(i)) for i in r], "label string, x double") for r in (range(9), range(9, 30)))
    distance = lambda a, b: [r["distance"] for r in feature_drift(a, b, ["x"]).orderBy("label").collect()]
    assert distance(low, high) == [None, 1.0] and distance(low, low.union(low)) == [None, 0.0] and distance(low, low.limit(0)) == [None, None]
