import pytest
from pyspark.sql import functions as F

from flowsieve.operators import profile, runs
from flowsieve.operators.models import LINEAR_SVC, RANDOM_FOREST
from flowsieve.plans import modelling
from flowsieve.session import new_work_dir
from flowsieve.sources.tables import table_path
from flowsieve.streaming import reports


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    flows = spark.read.parquet(table_path(sf001, "flow_records"))
    rows, names = modelling.modelling_rows(flows)
    return modelling.prepare_features(spark, rows, names)


def test_prepared_features_are_scaled_and_named(prepared):
    assert len(prepared.names) == 30
    stats = prepared.rows.select(F.explode("features").alias("v")).agg(F.min("v"), F.max("v")).first()
    assert stats[0] >= 0.0 and stats[1] <= 1.0


def test_both_models_beat_the_majority_class(prepared):
    folded = prepared.rows
    result = modelling.compare_models(folded, k=2, max_iter=30)
    acc = {(r["model"], r["fold"]): r["value"] for r in result.where("metric = 'accuracy'").collect()}
    counts = folded.groupBy("fold", "label").count().collect()
    for fold in (0, 1):
        n = {r["label"]: r["count"] for r in counts if r["fold"] == fold}
        majority = max(n.values()) / sum(n.values())
        for m in (LINEAR_SVC, RANDOM_FOREST):
            assert acc[(m, fold)] > majority
    means = result.where("fold IS NULL").collect()
    assert all(r["folds_averaged"] == 2 for r in means if r["value"] is not None)
    rec = {(r["model"], r["fold"]): r["value"] for r in result.where("metric = 'weightedRecall'").collect()}
    assert all(rec[k] == pytest.approx(v) for k, v in acc.items())


def test_holdout_prediction_follows_score(prepared):
    out = modelling.score_holdout(prepared.rows, LINEAR_SVC, 0, max_iter=20).collect()
    assert out and all((r["prediction"] == 1.0) == (r["score"] > 0) for r in out)


def test_k_below_two_is_rejected(prepared):
    with pytest.raises(ValueError):
        modelling.cross_validate(prepared.rows, LINEAR_SVC, k=1)


def test_streaming_missing_rates_equal_batch(spark, sf001):
    path = table_path(sf001, "flow_records")
    got = {r["column_name"]: (r["missing"], r["missing_share"]) for r in reports.missing_rates(spark, path, new_work_dir(spark, "t")).collect()}
    want = {r["column_name"]: (r["missing"], r["missing_share"]) for r in profile.missing_rates(spark.read.parquet(path)).collect()}
    assert got == want


def test_streaming_fold_metrics_ignore_redelivery(spark, sf001, tmp_path):
    src = spark.read.parquet(table_path(sf001, "prediction_log"))
    stream_dir = str(tmp_path / "log")
    # the same rows delivered twice, in two files
    src.write.parquet(stream_dir + "/part1")
    src.where("fold = 0").write.parquet(stream_dir + "/part2")
    merged = str(tmp_path / "flat")
    spark.read.parquet(stream_dir + "/part1", stream_dir + "/part2").write.parquet(merged)
    got = {(r["run_id"], r["fold"], r["metric"]): r["value"] for r in reports.fold_metrics(spark, merged, new_work_dir(spark, "t")).collect()}
    want = {(r["run_id"], r["fold"], r["metric"]): r["value"] for r in runs.fold_metrics(src, spark.createDataFrame([], "run_id bigint, model_name string, dataset string")).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v) if v is not None else got[k] is None


def test_streaming_hourly_counts_equal_batch(spark, sf001):
    from flowsieve.functions import binary_label, parse_capture_time

    path = table_path(sf001, "flow_records")
    got = {(r["window_start"], r["label"]): (r["flows"], r["bytes"]) for r in reports.hourly_label_counts(spark, path, new_work_dir(spark, "t")).collect()}
    df = spark.read.parquet(path)
    batch = df.groupBy(
        F.date_trunc("hour", parse_capture_time(F.col("timestamp"))).alias("w"), binary_label(F.col("label")).alias("label")
    ).agg(F.count("*").alias("flows"), F.sum(F.coalesce("totlen_fwd_pkts", F.lit(0)) + F.coalesce("totlen_bwd_pkts", F.lit(0))).alias("b"))
    want = {(r["w"], r["label"]): (r["flows"], r["b"]) for r in batch.collect()}
    assert got == want
