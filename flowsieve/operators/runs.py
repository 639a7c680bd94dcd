"""Reports over logged validation runs (a prediction log and a run register).

The prediction log can be large; every report first reduces it with a
partially-aggregated group-by (to confusion cells or per-fold counts) and only
then joins the small run register, so joins never touch raw prediction rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.times import wall_micros
from flowsieve.operators.metrics import confusion_counts, metrics_long, normalized_prediction

RUN_FOLD = ["run_id", "fold"]


def fold_metrics(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """All ten metrics of every fold of every run, with the run's model and dataset.

    Columns: run_id, model_name, dataset, fold, metric, value.
    """
    long = metrics_long(confusion_counts(predictions, RUN_FOLD), RUN_FOLD)
    reg = runs.select("run_id", "model_name", "dataset")
    return long.join(reg, "run_id", "left").select("run_id", "model_name", "dataset", "fold", "metric", "value")


def mean_fold_metrics(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Unweighted mean of each metric over a run's folds with a value.

    Columns: run_id, metric, mean, folds_averaged, folds_expected.
    """
    long = metrics_long(confusion_counts(predictions, RUN_FOLD), RUN_FOLD)
    means = long.groupBy("run_id", "metric").agg(
        F.avg("value").alias("mean"), F.count("value").cast("int").alias("folds_averaged")
    )
    reg = runs.select("run_id", F.col("folds").cast("int").alias("folds_expected"))
    return means.join(reg, "run_id", "left").select("run_id", "metric", "mean", "folds_averaged", "folds_expected")


def pooled_run_metrics(predictions: DataFrame) -> DataFrame:
    """Metrics of each run's pooled predictions beside the unweighted fold mean.

    The per-fold confusion cells are computed once; the pooled cells are their
    sums per run. Columns: run_id, metric, pooled, fold_mean, difference.
    """
    cells = confusion_counts(predictions, RUN_FOLD)
    per_fold = metrics_long(cells, RUN_FOLD)
    fold_mean = per_fold.groupBy("run_id", "metric").agg(F.avg("value").alias("fold_mean"))
    pooled_cells = cells.groupBy("run_id", "label", "prediction").agg(F.sum("rows").alias("rows"))
    pooled = metrics_long(pooled_cells, ["run_id"]).withColumnRenamed("value", "pooled")
    return pooled.join(fold_mean, ["run_id", "metric"], "left").select(
        "run_id", "metric", "pooled", "fold_mean", (F.col("pooled") - F.col("fold_mean")).alias("difference")
    )


def run_summary(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row per registered run: rows scored, folds seen, duration and completeness.

    Columns: run_id, model_name, dataset, folds, seed, rows_scored, folds_seen,
    duration_s, complete, accuracy.
    """
    correct = (F.col("label").cast("double") == normalized_prediction(F.col("prediction"))).cast("bigint")
    per_fold = predictions.groupBy(*RUN_FOLD).agg(F.count(F.lit(1)).alias("n"), F.sum(correct).alias("ok"))
    per_run = per_fold.groupBy("run_id").agg(
        F.sum("n").alias("rows_scored"),
        F.count(F.lit(1)).cast("int").alias("folds_seen"),
        F.sum("ok").alias("ok"),
    )
    out = runs.join(per_run, "run_id", "left")
    duration = wall_micros(F.col("finished_at")) - wall_micros(F.col("started_at"))
    folds_seen = F.coalesce(F.col("folds_seen"), F.lit(0)).cast("int")
    return out.select(
        "run_id",
        "model_name",
        "dataset",
        F.col("folds").cast("int").alias("folds"),
        F.col("seed").cast("bigint").alias("seed"),
        F.coalesce(F.col("rows_scored"), F.lit(0)).cast("bigint").alias("rows_scored"),
        folds_seen.alias("folds_seen"),
        (duration / F.lit(1_000_000.0)).alias("duration_s"),
        (F.col("finished_at").isNotNull() & (folds_seen == F.col("folds"))).alias("complete"),
        F.when(F.col("rows_scored") > 0, F.col("ok") / F.col("rows_scored")).alias("accuracy"),
    )


def fold_balance(predictions: DataFrame) -> DataFrame:
    """Class balance of every fold, flagging folds whose rows hold a single class.

    Columns: run_id, fold, rows, positives, positive_share, predicted_positive, single_class.
    """
    g = predictions.groupBy(*RUN_FOLD).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(normalized_prediction(F.col("prediction")) == 1.0).alias("predicted_positive"),
        F.min("label").alias("_lo"),
        F.max("label").alias("_hi"),
    )
    return g.select(
        *RUN_FOLD,
        "rows",
        "positives",
        (F.col("positives") / F.col("rows")).alias("positive_share"),
        "predicted_positive",
        (F.col("_lo") == F.col("_hi")).alias("single_class"),
    )


def scored_flow_coverage(predictions: DataFrame, runs: DataFrame, flow_tables: dict[str, DataFrame]) -> DataFrame:
    """How many scored flows of each run exist in its dataset's flow table.

    ``flow_tables`` maps a dataset name to its flow table. Predictions are first
    reduced to ``(run_id, flow_id) -> rows``, so a flow id scored many times is
    one join row per run; the flow tables are reduced to distinct
    ``(dataset, flow_id)`` keys. Columns: run_id, dataset, scored, matched, match_share.
    """
    per_flow = predictions.groupBy("run_id", "flow_id").agg(F.count(F.lit(1)).alias("n"))
    reg = runs.select("run_id", "dataset")
    keyed = per_flow.join(reg, "run_id", "left")
    known = None
    for name, table in flow_tables.items():
        ids = table.select(F.lit(name).alias("dataset"), "flow_id")
        known = ids if known is None else known.unionByName(ids)
    known = known.distinct().withColumn("_hit", F.lit(True))
    hit = keyed.join(known, ["dataset", "flow_id"], "left")
    per_run = hit.groupBy("run_id").agg(
        F.first("dataset", ignorenulls=True).alias("dataset"),
        F.sum("n").alias("scored"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("n"))), F.lit(0)).cast("bigint").alias("matched"),
    )
    return per_run.select(
        "run_id", "dataset", "scored", "matched", (F.col("matched") / F.col("scored")).alias("match_share")
    )


# Reference SQL (DuckDB) over ``prediction_log`` and ``validation_runs`` views.
FOLD_BALANCE_SQL = """
SELECT run_id, fold, count(*) AS rows,
       count(*) FILTER (WHERE label = 1) AS positives,
       CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) / count(*) AS positive_share,
       count(*) FILTER (WHERE prediction = 1.0) AS predicted_positive,
       min(label) = max(label) AS single_class
FROM prediction_log GROUP BY run_id, fold
"""

RUN_SUMMARY_SQL = """
WITH p AS (
    SELECT run_id, count(*) AS n, count(DISTINCT fold) AS folds_seen,
           sum(CASE WHEN CAST(label AS DOUBLE) = prediction THEN 1 ELSE 0 END) AS ok
    FROM prediction_log GROUP BY run_id
)
SELECT r.run_id, r.model_name, r.dataset, r.folds, r.seed,
       CAST(coalesce(p.n, 0) AS BIGINT) AS rows_scored,
       CAST(coalesce(p.folds_seen, 0) AS INTEGER) AS folds_seen,
       (epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1e6 AS duration_s,
       r.finished_at IS NOT NULL AND coalesce(p.folds_seen, 0) = r.folds AS complete,
       CASE WHEN p.n > 0 THEN CAST(p.ok AS DOUBLE) / p.n END AS accuracy
FROM validation_runs r LEFT JOIN p USING (run_id)
"""

SCORED_FLOW_COVERAGE_SQL = """
WITH p AS (SELECT run_id, flow_id, count(*) AS n FROM prediction_log GROUP BY run_id, flow_id),
k AS (
    SELECT DISTINCT 'main_capture' AS dataset, flow_id FROM flow_records
    UNION SELECT DISTINCT 'skewed_capture' AS dataset, flow_id FROM imbalanced_flows
),
j AS (
    SELECT p.run_id, r.dataset, p.n, k.flow_id IS NOT NULL AS hit
    FROM p LEFT JOIN validation_runs r USING (run_id)
    LEFT JOIN k ON k.dataset = r.dataset AND k.flow_id = p.flow_id
)
SELECT run_id, min(dataset) AS dataset, CAST(sum(n) AS BIGINT) AS scored,
       CAST(sum(CASE WHEN hit THEN n ELSE 0 END) AS BIGINT) AS matched,
       CAST(sum(CASE WHEN hit THEN n ELSE 0 END) AS DOUBLE) / sum(n) AS match_share
FROM j GROUP BY run_id
"""
