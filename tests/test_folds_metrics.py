import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from flowsieve.operators import folds
from flowsieve.operators.metrics import by_label, confusion_counts, metrics_long, metrics_wide


def test_folds_are_stable_disjoint_and_cover(spark):
    df = spark.range(3000).select((F.col("id") % 700).alias("a"), (F.col("id") % 3).alias("b"))
    one = folds.assign_folds(df.coalesce(1), 5, 404).groupBy("a", "b", "fold").count()
    four = folds.assign_folds(df.repartition(4), 5, 404).groupBy("a", "b", "fold").count()
    assert sorted(one.collect()) == sorted(four.collect())
    # identical rows share a fold: each distinct row appears with one fold only
    assert one.groupBy("a", "b").count().where("count > 1").count() == 0
    sizes = folds.train_test_sizes(spark, folds.assign_folds(df, 5, 404), 5).collect()
    assert sum(r["test_rows"] for r in sizes) == 3000 and all(r["train_rows"] + r["test_rows"] == 3000 for r in sizes)
    with pytest.raises(ValueError):
        folds.assign_folds(df, 1, 404)


def _preds(spark, cells):
    rows = [(0, lab, float(p)) for (lab, p), n in cells.items() for _ in range(n)]
    return spark.createDataFrame(rows, "fold int, label int, prediction double")


def test_confusion_metrics_match_the_evaluator(spark):
    preds = _preds(spark, {(0, 0): 5, (0, 1): 1, (1, 0): 2, (1, 1): 2})
    m = metrics_wide(confusion_counts(preds, ["fold"]), ["fold"]).first()
    assert m["accuracy"] == pytest.approx(0.7)
    assert m["weightedPrecision"] == pytest.approx(0.695238, abs=1e-6)
    assert m["weightedRecall"] == pytest.approx(0.7)
    assert m["weightedFMeasure"] == pytest.approx(0.690110, abs=1e-6)
    ev = preds.withColumn("label", F.col("label").cast("double"))
    for name in ("accuracy", "weightedFMeasure", "weightedPrecision", "weightedRecall"):
        assert m[name] == pytest.approx(MulticlassClassificationEvaluator(metricName=name).evaluate(ev))
    for metric in ("precisionByLabel", "recallByLabel", "fMeasureByLabel"):
        for c in (0, 1):
            want = MulticlassClassificationEvaluator(metricName=metric, metricLabel=c).evaluate(ev)
            assert m[f"{metric} - {c}"] == pytest.approx(want)


def test_degenerate_folds(spark):
    never = _preds(spark, {(0, 0): 1, (1, 0): 1})
    m = metrics_wide(confusion_counts(never, ["fold"]), ["fold"]).first()
    assert m["precisionByLabel - 1"] == 0.0 and m["recallByLabel - 1"] == 0.0 and m["fMeasureByLabel - 1"] == 0.0
    absent = _preds(spark, {(0, 0): 3})
    vals = {r["class"]: r["precision"] for r in by_label(confusion_counts(absent, ["fold"]), ["fold"], "precisionByLabel", "precision").collect()}
    assert vals == {0: 1.0, 1: None}
    long = {r["metric"]: r["value"] for r in metrics_long(confusion_counts(absent, ["fold"]), ["fold"]).collect()}
    assert len(long) == 10 and long["recallByLabel - 1"] is None and long["accuracy"] == 1.0


def test_negative_zero_prediction(spark):
    preds = spark.createDataFrame([(0, 0, 0.0), (0, 0, -0.0)], "fold int, label int, prediction double")
    cells = confusion_counts(preds, ["fold"]).collect()
    assert len(cells) == 1 and cells[0]["rows"] == 2


def test_weighted_recall_equals_accuracy_on_logged_runs(spark, sf001):
    log = spark.read.parquet(f"{sf001}/prediction_log.parquet")
    m = metrics_wide(confusion_counts(log, ["run_id", "fold"]), ["run_id", "fold"]).collect()
    assert m and all(r["weightedRecall"] == pytest.approx(r["accuracy"], abs=1e-12) for r in m)
