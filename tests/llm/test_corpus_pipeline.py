"""Stages of the corpus pipeline on made-up documents."""

from collections import Counter

import pytest

import corpus_pipeline
from flowsieve.llm import source_mix
from flowsieve.llm.queries import SOURCE_WEIGHTS

COLUMNS = "doc_id long, text string, source string"


def prose(n, word="w"):
    return " ".join(f"{word}{i}" for i in range(n))


def test_near_copies_of_four_fifths_go(spark):
    """Two changed words leave 86 of 106 five-word shingles in common (81%), but 89 of 105 four-word ones (under 85%)."""
    base = prose(100).split()
    changed = lambda *at: " ".join("new" if i in at else w for i, w in enumerate(base))
    rows = [(1, changed()), (2, changed(20, 40)), (3, changed(10, 30, 50, 70, 90)), (4, prose(100, "v"))]
    found = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame([(*r, "a") for r in rows], COLUMNS), "")
    assert sorted(r["doc_id"] for r in found.collect()) == [1, 3, 4]


@pytest.mark.parametrize("named", [True, False])
def test_sources_of_few_documents_reach_their_targets(spark, named):
    """With ids, or with the same id for many equal rows and none for the long documents."""
    rows = [(i if named else i % 90, prose(1 + i * 7 % 90), "ab"[i % 2]) for i in range(3000)] + [(5000 + i if named else None, prose(1200), "c") for i in range(40)]
    docs = spark.createDataFrame(rows, COLUMNS)
    targets = {r["source"]: r["target"] for r in source_mix.mix_sources(docs, source_mix.cyclic_weights(docs, SOURCE_WEIGHTS)).collect()}
    found = Counter()
    for r in corpus_pipeline.mix_sources(spark, docs, "").collect():
        found[r["source"]] += len(r["text"].split())
    assert all(abs(found[s] - t) <= 0.01 * t + 1200 * (s == "c") for s, t in targets.items()), (found, targets)


def test_one_row_of_each_group_stays_without_ids_and_with_equal_ones(spark):
    near = prose(100).replace("w50", "new")
    rows = [(None, prose(100)), (None, prose(100).upper()), (None, near), (None, prose(90, "a")), (7, prose(90, "b")), (7, prose(90, "b")), (8, prose(90, "c")), (9, prose(90, "c"))]
    docs = spark.createDataFrame([(*r, None) for r in rows], COLUMNS)
    firsts = lambda found: sorted((str(r["doc_id"]), r["text"].lower()[:2]) for r in found.collect())
    assert firsts(corpus_pipeline.drop_copies(spark, docs, "")) == [("7", "b0"), ("9", "c0"), ("None", "a0"), ("None", "w0"), ("None", "w0")]
    assert firsts(corpus_pipeline.drop_near_copies(spark, docs, "")) == [("7", "b0"), ("8", "c0"), ("None", "a0"), ("None", "w0")]
