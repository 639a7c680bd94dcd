"""Classifiers over prepared flow features (MLlib).

Both estimators keep MLlib's documented defaults, which are the settings the
validation jobs use: a linear support-vector classifier (at most 100 iterations,
no regularization, tolerance 1e-6, threshold 0, intercept and standardization on)
and a random forest (20 trees, depth 5, 32 bins, Gini, bootstrap, automatic
feature subsets) with a fixed seed so reruns agree.
"""

from __future__ import annotations

from pyspark.ml.classification import LinearSVC, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINEAR_SVC = "LinearSVC"
RANDOM_FOREST = "RandomForestClassifier"
MODEL_NAMES = (LINEAR_SVC, RANDOM_FOREST)
DEFAULT_SEED = 404


def make_estimator(model_name: str, seed: int = DEFAULT_SEED, max_iter: int = 100):
    """A fresh, unfitted estimator reading ``vector`` and ``label``."""
    if model_name == LINEAR_SVC:
        return LinearSVC(
            featuresCol="vector", labelCol="label", maxIter=max_iter, regParam=0.0, tol=1e-6,
            threshold=0.0, fitIntercept=True, standardization=True,
        )
    if model_name == RANDOM_FOREST:
        return RandomForestClassifier(
            featuresCol="vector", labelCol="label", numTrees=20, maxDepth=5, maxBins=32,
            impurity="gini", bootstrap=True, featureSubsetStrategy="auto", seed=seed,
        )
    raise ValueError(f"unknown model {model_name!r}; expected one of {MODEL_NAMES}")


def with_vector(df: DataFrame, column: str = "features") -> DataFrame:
    """``df`` with the MLlib ``vector`` column: its own if it has one, else built from a double-array feature column."""
    return df if "vector" in df.columns else df.withColumn("vector", array_to_vector(F.col(column)))


def fit(model_name: str, train: DataFrame, seed: int = DEFAULT_SEED, max_iter: int = 100, **settings):
    """Fit a classifier on rows with ``label`` and a ``features`` double array or their ``vector``; ``settings`` are MLlib parameters that differ from the usual ones."""
    return make_estimator(model_name, seed, max_iter).setParams(**settings).fit(with_vector(train))


def score(model, rows: DataFrame) -> DataFrame:
    """Predictions for ``rows``: their columns plus ``prediction`` (0.0 or 1.0) and
    ``score``, the raw margin for class 1 (SVC) or the class-1 vote share (forest).
    """
    scored = model.transform(with_vector(rows))
    raw = vector_to_array(F.col("rawPrediction"))
    if model.__class__.__name__.startswith("RandomForest"):
        value = vector_to_array(F.col("probability"))[1]
    else:
        value = raw[1]
    return scored.select(*rows.columns, F.col("prediction").cast("double").alias("prediction"), value.alias("score"))


def svc_weights(model, names: list[str], spark) -> DataFrame:
    """Per-feature weights of a fitted linear SVC in the input scale, plus '(intercept)'."""
    rows = [(n, float(w)) for n, w in zip(names, model.coefficients.toArray())]
    rows.append(("(intercept)", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, weight double")


def forest_importances(model, names: list[str], spark) -> DataFrame:
    """Per-feature importance of a fitted random forest (non-negative, summing to 1)."""
    imp = model.featureImportances.toArray()
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, imp)], "feature string, importance double")
