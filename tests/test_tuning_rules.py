import pytest

from flowsieve.operators.clean import drop_flagged, dominant_flags, fit_cleaning, sparse_flags
from flowsieve.operators.features import selected_features
from flowsieve.operators.models import RANDOM_FOREST, fit
from flowsieve.operators.profile import approx_quantiles_by_label, distinct_counts
from flowsieve.plans.modelling import store_vectors


@pytest.fixture(scope="module")
def flows(spark, sf001):
    return spark.read.parquet(f"{sf001}/flow_records.parquet")


def test_stored_vectors_give_the_same_model(spark):
    rows = spark.createDataFrame([(i % 2, i % 5, [float(i % 7), float(i % 2 * 3 + i % 4)]) for i in range(200)], "label int, fold int, features array<double>").coalesce(1)
    stored = store_vectors(rows)
    try:
        assert stored.columns == ["label", "fold", "vector"] and store_vectors(stored).columns == stored.columns
        trees = [fit(RANDOM_FOREST, r).toDebugString.split("\n", 1)[1] for r in (rows, stored)]
        assert trees[0] == trees[1]
    finally:
        stored.unpersist()


def test_dropped_columns_are_left_out(spark):
    rows = spark.createDataFrame([(1, float(i) if i > 1 else None, i, "ddos") for i in range(20)], "same int, sparse double, every int, label string")
    assert drop_flagged(rows, dominant_flags(rows)).columns == ["sparse", "every", "label"]
    assert drop_flagged(rows, sparse_flags(rows)).columns == ["same", "every", "label"]


def test_reports_of_an_empty_table_have_all_their_rows(spark):
    none = spark.createDataFrame([], "a int, b double, label string")
    assert sorted(map(tuple, distinct_counts(none).collect())) == [(1, "a", 0, False), (2, "b", 0, False), (3, "label", 0, False)]
    assert sorted(map(tuple, dominant_flags(none).collect())) == [("a", None, False), ("b", None, False), ("label", None, False)]
    assert fit_cleaning(none).dropped == {}
    one = spark.createDataFrame([(1, 2.0)], "label int, x double")
    assert sorted(map(tuple, approx_quantiles_by_label(one, ["x"]).collect())) == [("x", 0, 0, *[None] * 5), ("x", 1, 1, *[2.0] * 5)]
