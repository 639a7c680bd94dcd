"""Modelling jobs: feature preparation, k-fold validation and model comparison.

The modelling table is built from a flow table in a few scans: light aggregates
to decide which columns cleaning drops, one moments aggregate (per class: count, mean,
variance, min, max of each feature) that yields both the min-max scaling and the
ANOVA ranking, and the projection that applies them. Folds are a seeded hash of
each row's label and unscaled features, so every job sees the same folds and a
fold never depends on partitioning.

Validation persists the prepared rows once, fits one fresh model per fold (each
fit is a distributed MLlib job), and measures all folds with a single
confusion-count aggregate over the union of their predictions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.operators import features as feat
from flowsieve.functions.cells import binary_label
from flowsieve.operators.clean import drop_incomplete_rows, find_dropped
from flowsieve.operators.folds import FOLD_COLUMN, fold_expr
from flowsieve.operators.metrics import confusion_counts, metrics_long
from flowsieve.operators.models import DEFAULT_SEED, MODEL_NAMES, fit, score, with_vector
from flowsieve.schema import FEATURE_COLUMNS, LABEL_COLUMN, quote

DEFAULT_K = 5
DEFAULT_TOP = 30
# Models fitted at the same time. Each MLlib fit runs many small jobs (one per
# optimizer step or tree level) that leave most task slots idle; fitting folds
# concurrently fills them, as MLlib's own CrossValidator does with `parallelism`.
# Ten covers both classifiers on five folds; every fit caches its own training
# blocks (memory and disk), so this also bounds the cached copies.
DEFAULT_PARALLELISM = 10


def run_parallel(tasks: list[Callable[[], DataFrame]], parallelism: int) -> list[DataFrame]:
    """Results of the tasks in order, up to ``parallelism`` of them worked on at a time."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


@dataclass
class PreparedFeatures:
    """Modelling rows ``(label, fold, features)``, the names of the selected features, and the range of every feature."""

    rows: DataFrame
    names: list[str]
    scores: DataFrame
    ranges: dict[str, tuple[float, float]]


def flow_fold(k: int = DEFAULT_K, seed: int = DEFAULT_SEED):
    """Fold of a flow row: a seeded hash of its class text and its 63 raw features.

    Computed on the flow table itself, before any column is dropped or scaled, so
    a flow keeps its fold in every job whatever feature subset that job uses.
    """
    return fold_expr([LABEL_COLUMN, *FEATURE_COLUMNS], k, seed)


def cleaned_columns(flows: DataFrame, predominance_threshold: float = 0.95, nan_threshold: float = 0.05) -> list[str]:
    """Columns that cleaning keeps of a flow table, the label always among them."""
    dropped = find_dropped(flows, predominance_threshold, nan_threshold)
    return [c for c in flows.columns if c not in dropped]


def modelling_rows(
    flows: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED, kept: Sequence[str] | None = None
) -> tuple[DataFrame, list[str]]:
    """Cleaned flows as ``label``, ``fold`` and the surviving feature columns, unscaled.

    ``kept`` names the columns that cleaning keeps (by default worked out from
    ``flows``); the features are those of the 63 among them, in order.
    """
    kept = list(kept if kept is not None else cleaned_columns(flows))
    folded = flows.select(*[quote(c) for c in kept], flow_fold(k, seed).alias(FOLD_COLUMN))
    return labelled_rows(drop_incomplete_rows(folded, kept))


def labelled_rows(cleaned: DataFrame) -> tuple[DataFrame, list[str]]:
    """A cleaned table as ``label``, ``fold`` (if it has one) and its feature columns, and their names."""
    names = [c for c in FEATURE_COLUMNS if c in set(cleaned.columns)]
    fold = [c for c in (FOLD_COLUMN,) if c in cleaned.columns]
    return cleaned.select(binary_label(F.col(quote(LABEL_COLUMN))).alias("label"), *fold, *[quote(c) for c in names]), names


def complete_modelling_rows(
    flows: DataFrame, names: Sequence[str] = FEATURE_COLUMNS, k: int = DEFAULT_K, seed: int = DEFAULT_SEED
) -> DataFrame:
    """``label``, ``fold`` and the features, keeping rows with no missing feature value."""
    rows = flows.select(
        binary_label(F.col(quote(LABEL_COLUMN))).alias("label"),
        flow_fold(k, seed).alias(FOLD_COLUMN),
        *[quote(c) for c in names],
    )
    return feat.complete_feature_rows(rows, names)


def _local_moments(spark: SparkSession, moments: DataFrame) -> DataFrame:
    """Materialize a small moments table (features x classes rows) once.

    The table is bounded by the number of features and classes, so it is
    gathered and re-created locally rather than recomputed from the scan by each
    consumer.
    """
    return spark.createDataFrame(moments.collect(), moments.schema)


def prepare_features(
    spark: SparkSession,
    rows: DataFrame,
    names: Sequence[str],
    top: int = DEFAULT_TOP,
    scaling: str = "minmax",
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
) -> PreparedFeatures:
    """Scale the features, keep the ``top`` by ANOVA F, and carry (or add) folds.

    ``scaling`` is 'minmax' ((x - min) / (max - min), 0.5 when constant),
    'standard' (x / sample standard deviation, not centred) or None. F is computed
    on unscaled values; scaling does not change it. The output ``features`` array
    holds the kept features in original column order and records their names in
    its column metadata.
    """
    names = list(names)
    moments = _local_moments(spark, feat.class_moments(rows, names))
    scores = feat.anova_scores(moments, grid=feat.feature_grid(spark, names))
    chosen = feat.top_features(scores, top)
    ranges = {r["feature"]: (r["lo"], r["hi"]) for r in moments.groupBy("feature").agg(
        F.min("vmin").alias("lo"), F.max("vmax").alias("hi")).collect()}
    if scaling == "minmax":
        exprs = [feat.minmax_expr(c, *ranges.get(c, (None, None))) for c in chosen]
    elif scaling == "standard":
        std = feat.fit_stddev(rows, chosen)
        exprs = [feat.stddev_expr(c, std[c]) for c in chosen]
    elif scaling is None:
        exprs = [F.col(quote(c)).cast("double") for c in chosen]
    else:
        raise ValueError(f"unknown scaling {scaling!r}")
    if FOLD_COLUMN not in rows.columns:
        rows = rows.withColumn(FOLD_COLUMN, fold_expr(["label", *names], k, seed))
    out = rows.select("label", FOLD_COLUMN, F.array(*exprs).alias("features", metadata={"features": chosen}))
    return PreparedFeatures(rows=out, names=chosen, scores=scores, ranges=ranges)


def store_vectors(prepared: DataFrame) -> DataFrame:
    """Modelling rows with a ``vector`` in place of ``features``, cached until they are unpersisted.

    Every fit reads its rows several times, so their vectors are built once for all fits.
    Rows that have their vectors already stay as they are.
    """
    return with_vector(prepared).drop("features").persist(StorageLevel.MEMORY_AND_DISK)


def _fold_task(model_name: str, data: DataFrame, i: int, seed: int, max_iter: int) -> Callable[[], DataFrame]:
    def task() -> DataFrame:
        train = data.where(F.col(FOLD_COLUMN) != i)
        test = data.where(F.col(FOLD_COLUMN) == i)
        model = fit(model_name, train, seed, max_iter)
        return score(model, test).select(
            F.lit(model_name).alias("model"), F.lit(i).alias(FOLD_COLUMN), "label", "prediction"
        )

    return task


def union_all(parts: list[DataFrame]) -> DataFrame:
    """The rows of all parts."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _fold_predictions(
    models: Sequence[str], data: DataFrame, k: int, seed: int, max_iter: int, parallelism: int
) -> DataFrame:
    """Union of every model's and fold's held-out predictions ``(model, fold, label, prediction)``."""
    tasks = [_fold_task(m, data, i, seed, max_iter) for m in models for i in range(k)]
    return union_all(run_parallel(tasks, parallelism))


def _metrics_with_size(predictions: DataFrame) -> DataFrame:
    keys = ["model", FOLD_COLUMN]
    cells = confusion_counts(predictions, keys)
    long = metrics_long(cells, keys)
    sizes = cells.groupBy(*keys).agg(F.sum("rows").alias("test_rows"))
    return long.join(sizes, keys).select(
        "model", F.col(FOLD_COLUMN).cast("int").alias(FOLD_COLUMN), "metric", "value",
        F.col("test_rows").cast("bigint").alias("test_rows"),
    )


def cross_validate(
    prepared: DataFrame,
    model_name: str,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    max_iter: int = 100,
    parallelism: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """k-fold validation of one classifier: ten metrics per fold.

    ``prepared`` holds ``label``, ``fold`` (0..k-1) and ``features`` or their ``vector``. Columns of the
    result: model, fold, metric, value, test_rows. The metric rows are computed
    eagerly (k fits), then returned as a small local table.
    """
    if k < 2:
        raise ValueError(f"k-fold validation needs at least 2 folds, got {k}")
    spark = prepared.sparkSession
    data = store_vectors(prepared)
    try:
        result = _metrics_with_size(_fold_predictions([model_name], data, k, seed, max_iter, parallelism))
        return spark.createDataFrame(result.collect(), result.schema)
    finally:
        data.unpersist()


def compare_models(
    prepared: DataFrame,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    models: Sequence[str] = MODEL_NAMES,
    max_iter: int = 100,
    parallelism: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """Validate each classifier on the same folds; every fold's metrics plus their means.

    Mean rows have a null fold; their value is the plain mean over folds with a
    value and ``folds_averaged`` counts those folds. Columns: model, fold, metric,
    value, folds_averaged.
    """
    if k < 2:
        raise ValueError(f"k-fold validation needs at least 2 folds, got {k}")
    spark = prepared.sparkSession
    data = store_vectors(prepared)
    try:
        per_fold = _metrics_with_size(_fold_predictions(models, data, k, seed, max_iter, parallelism))
        per_fold = spark.createDataFrame(per_fold.collect(), per_fold.schema)
    finally:
        data.unpersist()
    folds = per_fold.select("model", "fold", "metric", "value", F.lit(None).cast("int").alias("folds_averaged"))
    means = per_fold.groupBy("model", "metric").agg(
        F.avg("value").alias("value"), F.count("value").cast("int").alias("folds_averaged")
    ).select("model", F.lit(None).cast("int").alias("fold"), "metric", "value", "folds_averaged")
    return folds.unionByName(means)


def training_fold_moments(rows: DataFrame, names: Sequence[str], k: int) -> DataFrame:
    """Class moments of every training set (all folds but one), from one scan.

    Moments are computed per (fold, class), then each fold's moments are merged
    into the k - 1 training sets that contain it. Returns moments keyed by
    ``train_fold`` (the held-out fold).
    """
    spark = rows.sparkSession
    per_fold = _local_moments(spark, feat.class_moments(rows, list(names), keys=[FOLD_COLUMN]))
    spread = per_fold.withColumn(
        "train_fold",
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda x: x != F.col(FOLD_COLUMN))),
    ).drop(FOLD_COLUMN)
    return feat.merge_moments(spread, ["train_fold"])


def fold_feature_selection(rows: DataFrame, names: Sequence[str], k: int = DEFAULT_K, top: int = DEFAULT_TOP) -> DataFrame:
    """Features each training set keeps: ``(fold, feature, rank, f_value)`` for rank <= top."""
    grid = feat.feature_grid(rows.sparkSession, list(names), {"train_fold": range(k)})
    scores = feat.anova_scores(training_fold_moments(rows, names, k), keys=["train_fold"], grid=grid)
    return scores.where(F.col("rank") <= top).select(
        F.col("train_fold").cast("int").alias(FOLD_COLUMN), "feature", "rank", "f_value"
    )


def cross_validate_leak_free(
    rows: DataFrame,
    names: Sequence[str],
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    top: int = DEFAULT_TOP,
    models: Sequence[str] = MODEL_NAMES,
    max_iter: int = 100,
    parallelism: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """k-fold validation with min-max scaling and top-F selection refitted per training set.

    ``rows`` holds ``label``, ``fold`` and the unscaled feature columns ``names``.
    Columns: model, fold, metric, value.
    """
    if k < 2:
        raise ValueError(f"k-fold validation needs at least 2 folds, got {k}")
    spark = rows.sparkSession
    moments = training_fold_moments(rows, names, k)
    merged = _local_moments(spark, moments)
    grid = feat.feature_grid(spark, list(names), {"train_fold": range(k)})
    scores = feat.anova_scores(merged, keys=["train_fold"], grid=grid).where(F.col("rank") <= top).collect()
    ranges = merged.groupBy("train_fold", "feature").agg(F.min("vmin").alias("lo"), F.max("vmax").alias("hi")).collect()
    chosen = {i: sorted([r for r in scores if r["train_fold"] == i], key=lambda r: r["position"]) for i in range(k)}
    bounds = {(r["train_fold"], r["feature"]): (r["lo"], r["hi"]) for r in ranges}
    data = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tasks = []
        for i in range(k):
            cols = [r["feature"] for r in chosen[i]]
            scaled = data.select(
                "label", FOLD_COLUMN, F.array(*[feat.minmax_expr(c, *bounds[(i, c)]) for c in cols]).alias("features")
            )
            tasks += [_fold_task(m, scaled, i, seed, max_iter) for m in models]
        allp = union_all(run_parallel(tasks, parallelism))
        long = metrics_long(confusion_counts(allp, ["model", FOLD_COLUMN]), ["model", FOLD_COLUMN])
        result = long.select("model", F.col(FOLD_COLUMN).cast("int").alias(FOLD_COLUMN), "metric", "value")
        return spark.createDataFrame(result.collect(), result.schema)
    finally:
        data.unpersist()


def score_holdout(
    prepared: DataFrame, model_name: str, fold: int = 0, seed: int = DEFAULT_SEED, max_iter: int = 100
) -> DataFrame:
    """Train on all folds but ``fold`` and score its rows: label, features, prediction, score."""
    train = prepared.where(F.col(FOLD_COLUMN) != fold)
    test = prepared.where(F.col(FOLD_COLUMN) == fold).select("label", "features")
    model = fit(model_name, train, seed, max_iter)
    return score(model, test).select("label", "features", "prediction", "score")
