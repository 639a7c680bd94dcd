"""Classification metrics from one confusion-count aggregate.

Every metric of a group of predictions (a validation fold, a whole run) is a
function of its confusion counts, so predictions are aggregated once to
``(keys, label, prediction) -> rows`` and all ten metrics are derived from that
small table. For class c: tp counts rows with label = prediction = c, s rows
labelled c, p rows predicted c; N is the group's rows. The classes are the
label values present in the group.

- accuracy = sum tp / N; weightedRecall = sum s * (tp / s) / N (equal to accuracy)
- weightedPrecision = sum s * precision / N, precision = tp / p, 0 when p = 0
- weightedFMeasure = sum s * 2 tp / (s + p) / N
- by label for c in {0, 1}: precision (0 if never predicted), recall, F1; all
  three are null when c has no true row in the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHTED_METRICS = ["accuracy", "weightedFMeasure", "weightedPrecision", "weightedRecall"]
BY_LABEL_METRICS = ["precisionByLabel", "recallByLabel", "fMeasureByLabel"]
CLASSES = (0, 1)
METRIC_NAMES = WEIGHTED_METRICS + [f"{m} - {c}" for m in BY_LABEL_METRICS for c in CLASSES]


def normalized_prediction(col: Column) -> Column:
    """Prediction as double with -0.0 read as 0.0."""
    p = col.cast("double")
    return F.when(p == 0.0, F.lit(0.0)).otherwise(p)


def confusion_counts(
    predictions: DataFrame, keys: Sequence[str], label_col: str = "label", prediction_col: str = "prediction"
) -> DataFrame:
    """Rows per group, true label and predicted class: ``(*keys, label, prediction, rows)``.

    Map-side partial aggregation reduces each task's predictions to a handful of
    cells before the shuffle, so a hot group costs nothing extra.
    """
    return predictions.groupBy(
        *keys,
        F.col(label_col).alias("label"),
        normalized_prediction(F.col(prediction_col)).alias("prediction"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def class_stats(confusion: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group and class: ``(*keys, cls, s, tp, p)`` from confusion counts."""
    cls_true = F.struct(
        F.col("label").cast("double").alias("cls"),
        F.col("rows").alias("s"),
        F.when(F.col("label").cast("double") == F.col("prediction"), F.col("rows")).otherwise(0).alias("tp"),
        F.lit(0).cast("bigint").alias("p"),
    )
    cls_pred = F.struct(
        F.col("prediction").alias("cls"),
        F.lit(0).cast("bigint").alias("s"),
        F.lit(0).cast("bigint").alias("tp"),
        F.col("rows").alias("p"),
    )
    sides = confusion.select(*keys, F.inline(F.array(cls_true, cls_pred)))
    return sides.groupBy(*keys, "cls").agg(
        F.sum("s").alias("s"), F.sum("tp").alias("tp"), F.sum("p").alias("p")
    )


def _by_label(metric: str, s: Column, tp: Column, p: Column) -> Column:
    if metric == "precisionByLabel":
        value = F.when(p > 0, tp / p).otherwise(F.lit(0.0))
    elif metric == "recallByLabel":
        value = tp / s
    else:
        value = 2 * tp / (s + p)
    return F.when(s > 0, value.cast("double"))


def metrics_wide(confusion: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All ten metrics per group, one column each (named as in :data:`METRIC_NAMES`)."""
    stats = class_stats(confusion, keys)
    s, tp, p = F.col("s"), F.col("tp"), F.col("p")
    present = s > 0
    aggs = [
        F.sum("s").alias("_N"),
        F.sum(F.when(present, tp)).alias("_tp"),
        F.sum(F.when(present, s * F.when(p > 0, tp / p).otherwise(F.lit(0.0)))).alias("_wp"),
        F.sum(F.when(present, s * (2 * tp / (s + p)))).alias("_wf"),
    ]
    for c in CLASSES:
        is_c = F.col("cls") == F.lit(float(c))
        aggs += [
            F.coalesce(F.sum(F.when(is_c, s)), F.lit(0)).alias(f"_s{c}"),
            F.coalesce(F.sum(F.when(is_c, tp)), F.lit(0)).alias(f"_tp{c}"),
            F.coalesce(F.sum(F.when(is_c, p)), F.lit(0)).alias(f"_p{c}"),
        ]
    g = stats.groupBy(*keys).agg(*aggs)
    n = F.col("_N")
    cols = [
        (F.col("_tp") / n).alias("accuracy"),
        (F.col("_wf") / n).alias("weightedFMeasure"),
        (F.col("_wp") / n).alias("weightedPrecision"),
        (F.col("_tp") / n).alias("weightedRecall"),
    ]
    for m in BY_LABEL_METRICS:
        for c in CLASSES:
            cols.append(_by_label(m, F.col(f"_s{c}"), F.col(f"_tp{c}"), F.col(f"_p{c}")).alias(f"{m} - {c}"))
    return g.select(*keys, n.alias("rows"), *cols)


def metrics_long(confusion: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All ten metrics per group in long form: ``(*keys, metric, value)``."""
    wide = metrics_wide(confusion, keys)
    cells = [F.struct(F.lit(m).alias("metric"), F.col(f"`{m}`").cast("double").alias("value")) for m in METRIC_NAMES]
    return wide.select(*keys, F.inline(F.array(*cells)))


def by_label(confusion: DataFrame, keys: Sequence[str], metric: str, value_name: str) -> DataFrame:
    """One by-label metric for classes 0 and 1: ``(*keys, class, <value_name>)``."""
    wide = metrics_wide(confusion, keys)
    cells = [
        F.struct(F.lit(c).alias("class"), F.col(f"`{metric} - {c}`").alias(value_name)) for c in CLASSES
    ]
    return wide.select(*keys, F.inline(F.array(*cells)))


def _class_stats_sql(source: str) -> str:
    """Per run, fold and class of the prediction rows in ``source``: the counts s,
    tp and p, then the per-fold sums the metrics need (CTEs ``cls``, ``f``, ``bl``)."""
    return _CLASS_STATS_SQL.replace("{source}", source)


_CLASS_STATS_SQL = """
WITH cells AS (
    SELECT run_id, fold, label, prediction + 0.0 AS prediction, count(*) AS n
    FROM {source} GROUP BY run_id, fold, label, prediction + 0.0
),
cls AS (
    SELECT run_id, fold, c, sum(s) AS s, sum(tp) AS tp, sum(p) AS p FROM (
        SELECT run_id, fold, CAST(label AS DOUBLE) AS c, n AS s,
               CASE WHEN CAST(label AS DOUBLE) = prediction THEN n ELSE 0 END AS tp, 0 AS p FROM cells
        UNION ALL
        SELECT run_id, fold, prediction AS c, 0 AS s, 0 AS tp, n AS p FROM cells
    ) GROUP BY run_id, fold, c
),
f AS (
    SELECT run_id, fold, CAST(sum(s) AS DOUBLE) AS n,
           CAST(sum(CASE WHEN s > 0 THEN tp ELSE 0 END) AS DOUBLE) AS tp_sum,
           sum(CASE WHEN s > 0 THEN s * CASE WHEN p > 0 THEN CAST(tp AS DOUBLE) / p ELSE 0.0 END ELSE 0.0 END) AS wp,
           sum(CASE WHEN s > 0 THEN s * 2.0 * tp / (s + p) ELSE 0.0 END) AS wf
    FROM cls GROUP BY run_id, fold
),
k AS (SELECT * FROM (VALUES (0), (1)) AS t(c)),
bl AS (
    SELECT f.run_id, f.fold, CAST(k.c AS INTEGER) AS class, cls.s, cls.tp, cls.p
    FROM f CROSS JOIN k
    LEFT JOIN cls ON cls.run_id = f.run_id AND cls.fold = f.fold AND cls.c = k.c
)
"""

# Reference SQL (DuckDB) over ``prediction_log`` and ``validation_runs`` views.
FOLD_CLASS_STATS_SQL = _class_stats_sql("prediction_log")

CONFUSION_COUNTS_SQL = """
SELECT run_id, fold, label, prediction + 0.0 AS prediction, count(*) AS rows
FROM prediction_log GROUP BY run_id, fold, label, prediction + 0.0
"""

ACCURACY_SQL = FOLD_CLASS_STATS_SQL + "SELECT run_id, fold, tp_sum / n AS accuracy FROM f"
WEIGHTED_PRECISION_SQL = FOLD_CLASS_STATS_SQL + "SELECT run_id, fold, wp / n AS weighted_precision FROM f"
WEIGHTED_RECALL_SQL = FOLD_CLASS_STATS_SQL + "SELECT run_id, fold, tp_sum / n AS weighted_recall FROM f"
WEIGHTED_F1_SQL = FOLD_CLASS_STATS_SQL + "SELECT run_id, fold, wf / n AS weighted_f1 FROM f"
PRECISION_BY_LABEL_SQL = FOLD_CLASS_STATS_SQL + """
SELECT run_id, fold, class,
       CASE WHEN coalesce(s, 0) > 0 THEN CASE WHEN p > 0 THEN CAST(tp AS DOUBLE) / p ELSE 0.0 END END AS precision
FROM bl
"""
RECALL_BY_LABEL_SQL = FOLD_CLASS_STATS_SQL + """
SELECT run_id, fold, class, CASE WHEN coalesce(s, 0) > 0 THEN CAST(tp AS DOUBLE) / s END AS recall FROM bl
"""
F1_BY_LABEL_SQL = FOLD_CLASS_STATS_SQL + """
SELECT run_id, fold, class, CASE WHEN coalesce(s, 0) > 0 THEN 2.0 * tp / (s + p) END AS f1 FROM bl
"""

_METRICS_LONG_SQL = """,
long AS (
    SELECT run_id, fold, 'accuracy' AS metric, tp_sum / n AS value FROM f
    UNION ALL SELECT run_id, fold, 'weightedFMeasure', wf / n FROM f
    UNION ALL SELECT run_id, fold, 'weightedPrecision', wp / n FROM f
    UNION ALL SELECT run_id, fold, 'weightedRecall', tp_sum / n FROM f
    UNION ALL SELECT run_id, fold, 'precisionByLabel - ' || class,
        CASE WHEN coalesce(s, 0) > 0 THEN CASE WHEN p > 0 THEN CAST(tp AS DOUBLE) / p ELSE 0.0 END END FROM bl
    UNION ALL SELECT run_id, fold, 'recallByLabel - ' || class,
        CASE WHEN coalesce(s, 0) > 0 THEN CAST(tp AS DOUBLE) / s END FROM bl
    UNION ALL SELECT run_id, fold, 'fMeasureByLabel - ' || class,
        CASE WHEN coalesce(s, 0) > 0 THEN 2.0 * tp / (s + p) END FROM bl
)
"""

FOLD_METRICS_SQL = FOLD_CLASS_STATS_SQL + _METRICS_LONG_SQL + """
SELECT long.run_id, v.model_name, v.dataset, CAST(long.fold AS INTEGER) AS fold, metric, value
FROM long LEFT JOIN validation_runs v USING (run_id)
"""

MEAN_FOLD_METRICS_SQL = FOLD_CLASS_STATS_SQL + _METRICS_LONG_SQL + """
SELECT long.run_id, metric, avg(value) AS mean, CAST(count(value) AS INTEGER) AS folds_averaged,
       CAST(any_value(v.folds) AS INTEGER) AS folds_expected
FROM long LEFT JOIN validation_runs v USING (run_id)
GROUP BY long.run_id, metric
"""

_POOLED_SQL = _class_stats_sql("(SELECT run_id, 0 AS fold, label, prediction FROM prediction_log) AS pooled")

POOLED_RUN_METRICS_SQL = f"""
SELECT run_id, metric, p.value AS pooled, q.mean AS fold_mean, p.value - q.mean AS difference
FROM ({_POOLED_SQL + _METRICS_LONG_SQL} SELECT run_id, metric, value FROM long) AS p
JOIN ({FOLD_CLASS_STATS_SQL + _METRICS_LONG_SQL} SELECT run_id, metric, avg(value) AS mean FROM long GROUP BY run_id, metric) AS q
USING (run_id, metric)
"""
