from pyspark.ml.classification import LinearSVCModel
from pyspark.sql import functions as F

from flowsieve.operators.models import score
from flowsieve.plans import jobs


def test_saved_svc_scores_better_than_the_majority(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    jobs.linear_svc(spark, folder, str(tmp_path / "svc")).collect()
    rows = score(LinearSVCModel.load(str(tmp_path / "svc")), jobs.prepare_features(spark, folder))
    right, attacks, n = rows.agg(F.avg((F.col("prediction") == F.col("label")).cast("int")), F.avg("label"), F.count("*")).first()
    assert n > 0 and right > max(attacks, 1 - attacks)


def test_folds_hold_every_flow(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    n = spark.read.parquet(f"{folder}/flow_records.parquet").count()
    sizes = jobs.train_test_folds(spark, folder).collect()
    assert sum(r["test_rows"] for r in sizes) == n and all(r["train_rows"] + r["test_rows"] == n for r in sizes)
