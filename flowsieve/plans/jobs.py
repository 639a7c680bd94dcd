"""Ready-to-run jobs over a folder of tables.

Each function takes the session and the folder holding the tables (stored as
``<name>.parquet``), reads what it needs, and returns the job's result as a
DataFrame. Jobs that write tables (cleaning, conversion, streaming state) write
under the cluster's shared folder (``spark.checkpoint.dir``): cleaned tables and
detectors where later jobs find them, everything else in a fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.operators import clean as clean_ops
from flowsieve.operators import drift
from flowsieve.operators import features as feat
from flowsieve.operators import folds as fold_ops
from flowsieve.operators import late_rows as late_ops
from flowsieve.operators import metrics as metric_ops
from flowsieve.operators import profile as prof
from flowsieve.operators import register as reg_ops
from flowsieve.operators import runs as run_ops
from flowsieve.operators import traffic as traffic_ops
from flowsieve.operators.models import DEFAULT_SEED, LINEAR_SVC, RANDOM_FOREST, fit, forest_importances, svc_weights
from flowsieve.plans import detectors, modelling
from flowsieve.plans.preparation import prepare_captures as prepare_all
from flowsieve.plans.rules import compare_rules
from flowsieve.plans.study import study_capture
from flowsieve.plans.tuning import tune_classifiers as tune_on
from flowsieve.schema import FEATURE_COLUMNS
from flowsieve.session import new_work_dir, result_dir
from flowsieve.sources import csv_lines
from flowsieve.sources.convert import convert_capture_csv as convert_dataset
from flowsieve.sources.convert import read_converted
from flowsieve.sources.tables import read_table, table_path
from flowsieve.streaming import reports as streams
from flowsieve.streaming.scores import score_stream

MAIN, SKEWED = "flow_records", "imbalanced_flows"
DATASET_TABLES = {"main_capture": MAIN, "skewed_capture": SKEWED}
RUN_FOLD = ["run_id", "fold"]


def _flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MAIN)


def _both(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {MAIN: read_table(spark, base_dir, MAIN), SKEWED: read_table(spark, base_dir, SKEWED)}


def _register(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "capture_files"), read_table(spark, base_dir, "flow_csv_lines")


def _predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "prediction_log")


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "validation_runs")


# Raw CSV lines and conversion ------------------------------------------------


def quarantine_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected raw lines of registered capture files, with the reason."""
    return csv_lines.quarantine_lines(*_register(spark, base_dir))


def reconcile_csv_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header, blank, valid and invalid line counts per registered file."""
    return csv_lines.reconcile_files(*_register(spark, base_dir))


def infer_csv_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column types a header-and-infer CSV scan would give, per registered file."""
    return csv_lines.infer_file_schema(*_register(spark, base_dir))


def convert_capture_csv(spark: SparkSession, base_dir: str, dataset: str = "main_capture") -> DataFrame:
    """Convert one dataset's registered files to Parquet; returns the converted rows."""
    out = new_work_dir(spark, f"{dataset}_parquet")
    convert_dataset(spark, *_register(spark, base_dir), dataset, out)
    return read_converted(spark, out)


def prepare_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Convert both captures' CSV files to Parquet, then clean both; sizes per dataset."""
    return prepare_all(spark, *_register(spark, base_dir), new_work_dir(spark, "captures"))


def late_flow_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines stamped more than an hour before the latest earlier line of their file."""
    return late_ops.late_rows(*_register(spark, base_dir))


def file_register_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations, sensor, upload delay, line count and suffix case per file."""
    return reg_ops.file_register_audit(*_register(spark, base_dir))


def sensor_daily_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files and raw lines per dataset, normalized sensor and capture day."""
    return reg_ops.sensor_daily_files(*_register(spark, base_dir))


# Profiling and cleaning ---------------------------------------------------------


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each flow table."""
    return traffic_ops.row_counts(_both(spark, base_dir))


def describe_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column count, column names in order and row count of the flow table."""
    return traffic_ops.describe_table(_flows(spark, base_dir))


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of every value of every column of the flow table."""
    return prof.value_counts(_flows(spark, base_dir))


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values per column, missing counting as one value."""
    return prof.distinct_counts(_flows(spark, base_dir))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct count, mode and mode share of every column, in one pass."""
    return prof.column_profile(_flows(spark, base_dir))


def column_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent value of each column."""
    return prof.column_mode(_flows(spark, base_dir))


def missing_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of missing cells per column."""
    return prof.missing_rates(_flows(spark, base_dir))


def missing_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls, NaNs and infinities per column of both flow tables."""
    parts = [
        prof.missing_breakdown(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in _both(spark, base_dir).items()
    ]
    return parts[0].unionByName(parts[1])


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of present distinct values per column."""
    return prof.approx_distinct_counts(_flows(spark, base_dir))


def approx_feature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles of every feature per binary label."""
    rows = feat.labelled_features(_flows(spark, base_dir))
    return prof.approx_quantiles_by_label(rows, FEATURE_COLUMNS)


def drop_dominant_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-constant column decisions (mode share >= 0.95), label kept."""
    return clean_ops.dominant_flags(_flows(spark, base_dir), 0.95)


def drop_sparse_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse column decisions (missing share > 0.05), label kept."""
    return clean_ops.sparse_flags(_flows(spark, base_dir), 0.05)


def drop_incomplete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flow rows with no missing cell in any column."""
    return clean_ops.drop_incomplete_rows(_flows(spark, base_dir))


def clean_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile and clean the flow table, write it, and report each column's decision.

    The cleaned table replaces that of an earlier run, in the results folder of these tables.
    """
    return clean_ops.clean_capture(spark, table_path(base_dir, MAIN), f"{result_dir(spark, base_dir)}/{MAIN}_cleaned")


def compare_capture_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both captures' missing share, mode and cleaning decision side by side."""
    both = _both(spark, base_dir)
    return clean_ops.compare_profiles(both[MAIN], both[SKEWED])


# Traffic reports ----------------------------------------------------------------


def daily_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily flows, attack share and distinct hosts of both captures."""
    return traffic_ops.daily_traffic(_both(spark, base_dir))


def top_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 destination hosts with most flows, with attack share."""
    return traffic_ops.top_destinations(_flows(spark, base_dir), 20)


def top_ports_per_protocol(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 busiest destination ports of each protocol."""
    return traffic_ops.top_ports_per_protocol(_flows(spark, base_dir), 5)


def flow_id_reuse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flow ids on several rows: exact re-exports versus reused port tuples."""
    return traffic_ops.flow_id_reuse(_flows(spark, base_dir))


def duplicate_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeated rows per flow table."""
    return traffic_ops.duplicate_exports(_both(spark, base_dir))


def label_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw class spelling of both tables with its binary label."""
    return traffic_ops.label_spellings(_both(spark, base_dir))


def scored_flow_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each run's scored flows found in its dataset's flow table."""
    tables = {ds: read_table(spark, base_dir, t) for ds, t in DATASET_TABLES.items()}
    return run_ops.scored_flow_coverage(_predictions(spark, base_dir), _runs(spark, base_dir), tables)


# Logged validation runs ---------------------------------------------------------


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per run, fold, true label and predicted class."""
    return metric_ops.confusion_counts(_predictions(spark, base_dir), RUN_FOLD)


def _fold_metric(spark: SparkSession, base_dir: str, metric: str, name: str) -> DataFrame:
    cells = metric_ops.confusion_counts(_predictions(spark, base_dir), RUN_FOLD)
    return metric_ops.metrics_wide(cells, RUN_FOLD).select(*RUN_FOLD, F.col(metric).alias(name))


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of each logged fold."""
    return _fold_metric(spark, base_dir, "accuracy", "accuracy")


def weighted_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support-weighted precision of each logged fold."""
    return _fold_metric(spark, base_dir, "weightedPrecision", "weighted_precision")


def weighted_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support-weighted recall of each logged fold (equal to accuracy)."""
    return _fold_metric(spark, base_dir, "weightedRecall", "weighted_recall")


def weighted_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support-weighted F1 of each logged fold."""
    return _fold_metric(spark, base_dir, "weightedFMeasure", "weighted_f1")


def _by_label(spark: SparkSession, base_dir: str, metric: str, name: str) -> DataFrame:
    cells = metric_ops.confusion_counts(_predictions(spark, base_dir), RUN_FOLD)
    return metric_ops.by_label(cells, RUN_FOLD, metric, name)


def precision_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision of classes 0 and 1 in each logged fold."""
    return _by_label(spark, base_dir, "precisionByLabel", "precision")


def recall_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recall of classes 0 and 1 in each logged fold."""
    return _by_label(spark, base_dir, "recallByLabel", "recall")


def f1_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """F1 of classes 0 and 1 in each logged fold."""
    return _by_label(spark, base_dir, "fMeasureByLabel", "f1")


def fold_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ten metrics of every logged fold, with the run's model and dataset."""
    return run_ops.fold_metrics(_predictions(spark, base_dir), _runs(spark, base_dir))


def mean_fold_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted mean of each metric over a run's folds."""
    return run_ops.mean_fold_metrics(_predictions(spark, base_dir), _runs(spark, base_dir))


def pooled_run_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled metrics of each run beside the unweighted fold mean."""
    return run_ops.pooled_run_metrics(_predictions(spark, base_dir))


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows scored, folds seen, duration and completeness of each registered run."""
    return run_ops.run_summary(_runs(spark, base_dir), _predictions(spark, base_dir))


def fold_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class balance of every logged fold, flagging single-class folds."""
    return run_ops.fold_balance(_predictions(spark, base_dir))


# Features -----------------------------------------------------------------------


def _complete(spark: SparkSession, base_dir: str) -> DataFrame:
    return modelling.complete_modelling_rows(_flows(spark, base_dir))


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 63 features of each flow as one array, with the binary label."""
    return feat.assemble_features(_flows(spark, base_dir))


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete flows with every feature divided by its sample standard deviation."""
    return feat.standard_scale(_complete(spark, base_dir).drop("fold"))


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete flows with every feature rescaled to [0, 1]."""
    return feat.minmax_scale(_complete(spark, base_dir).drop("fold"))


def class_feature_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and population variance of every feature per class."""
    m = feat.class_moments(_complete(spark, base_dir).drop("fold"), FEATURE_COLUMNS)
    return m.select("feature", "label", "n", "mean", "variance")


def anova_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """ANOVA F statistic and rank of every feature against the binary label."""
    moments = feat.class_moments(_complete(spark, base_dir).drop("fold"), FEATURE_COLUMNS)
    return feat.anova_scores(moments, grid=feat.feature_grid(spark, FEATURE_COLUMNS))


def _select(spark: SparkSession, base_dir: str, scaling: str | None) -> DataFrame:
    rows = _complete(spark, base_dir).drop("fold")
    prepared = modelling.prepare_features(spark, rows, FEATURE_COLUMNS, 30, scaling)
    return prepared.rows.select("label", "features")


def anova_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete flows with their 30 strongest features, unscaled."""
    return _select(spark, base_dir, None)


def standard_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete flows with their 30 strongest features divided by their standard deviation."""
    return _select(spark, base_dir, "standard")


def minmax_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete flows with their 30 strongest features rescaled to [0, 1]."""
    return _select(spark, base_dir, "minmax")


def _prepared(spark: SparkSession, base_dir: str) -> modelling.PreparedFeatures:
    rows, names = modelling.modelling_rows(_flows(spark, base_dir))
    return modelling.prepare_features(spark, rows, names)


def prepare_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The modelling table: label and the 30 best min-max scaled features of cleaned flows."""
    return _prepared(spark, base_dir).rows.select("label", "features")


def assign_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The modelling table with each row's fold (k = 5, seed 404)."""
    return _prepared(spark, base_dir).rows.select("label", "fold", "features")


def train_test_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test and training set sizes of each fold (k = 5, seed 404), over all flows of the table."""
    folded = _flows(spark, base_dir).select(modelling.flow_fold().alias(fold_ops.FOLD_COLUMN))
    return fold_ops.train_test_sizes(spark, folded, modelling.DEFAULT_K)


def fold_feature_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 30 features each training set keeps, with rank and F."""
    return modelling.fold_feature_selection(_complete(spark, base_dir), FEATURE_COLUMNS)


def attack_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attack flows against each host, grouped into episodes at most ten minutes apart."""
    return traffic_ops.attack_episodes(_flows(spark, base_dir))


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance between both captures' distributions of every feature, within each class."""
    return drift.feature_drift(_flows(spark, base_dir), read_table(spark, base_dir, SKEWED))


# Models and validation ----------------------------------------------------------


def linear_svc(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Weights of a linear SVC trained on the whole modelling table.

    The fitted model is saved in ``model_path`` for scoring (default: a new folder in the shared one).
    """
    prepared = _prepared(spark, base_dir)
    model = fit(LINEAR_SVC, prepared.rows)
    model.save(model_path or new_work_dir(spark, "linear_svc"))
    return svc_weights(model, prepared.names, spark)


def random_forest(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Feature importances of a random forest trained on the whole modelling table.

    The fitted model is saved in ``model_path`` for scoring (default: a new folder in the shared one).
    """
    prepared = _prepared(spark, base_dir)
    model = fit(RANDOM_FOREST, prepared.rows)
    model.save(model_path or new_work_dir(spark, "random_forest"))
    return forest_importances(model, prepared.names, spark)


def score_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions of a linear SVC trained on folds 1-4 for the rows of fold 0."""
    return modelling.score_holdout(_prepared(spark, base_dir).rows, LINEAR_SVC, 0)


def cross_validate_svc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold validation of the linear SVC: ten metrics per fold."""
    return modelling.cross_validate(_prepared(spark, base_dir).rows, LINEAR_SVC)


def cross_validate_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold validation of the random forest: ten metrics per fold."""
    return modelling.cross_validate(_prepared(spark, base_dir).rows, RANDOM_FOREST)


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both classifiers on the same folds: every fold's metrics and their means."""
    return modelling.compare_models(_prepared(spark, base_dir).rows)


def cross_validate_leak_free(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold validation with scaling and selection refitted inside each training set."""
    rows, names = modelling.modelling_rows(_flows(spark, base_dir))
    return modelling.cross_validate_leak_free(rows, names)


def study_capture_files(
    spark: SparkSession, base_dir: str, dataset: str = "main_capture", k: int = modelling.DEFAULT_K, seed: int = DEFAULT_SEED
) -> DataFrame:
    """From a capture's CSV lines to both classifiers' validation on its written cleaned table."""
    return study_capture(spark, *_register(spark, base_dir), dataset, new_work_dir(spark, "study"), result_dir(spark, base_dir), k, seed)


def score_second_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and save both classifiers' detectors on the main capture, and measure them on the second one."""
    paths = detectors.save_detectors(_flows(spark, base_dir), f"{result_dir(spark, base_dir)}/detectors")
    return detectors.measure_detectors(paths, read_table(spark, base_dir, SKEWED))


def tune_classifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank seven settings of both classifiers by five-fold validation, and save the best one's detector."""
    return tune_on(_flows(spark, base_dir), f"{result_dir(spark, base_dir)}/tuned_detector")


def reproduce_as_written(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both classifiers' results by the rules of earlier studies beside the intended ones."""
    return compare_rules(_flows(spark, base_dir))


# Streaming ----------------------------------------------------------------------


def stream_hourly_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly flows and bytes per class, maintained from the streamed flow table."""
    return streams.hourly_label_counts(spark, table_path(base_dir, MAIN), new_work_dir(spark, "hourly_counts"))


def stream_destination_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Destinations with at least 50 flows in a ten-minute window, from the stream."""
    return streams.destination_alerts(spark, table_path(base_dir, MAIN), new_work_dir(spark, "destination_alerts"))


def stream_fold_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold metrics maintained from the streamed prediction log."""
    return streams.fold_metrics(spark, table_path(base_dir, "prediction_log"), new_work_dir(spark, "fold_metrics"))


def stream_missing_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running missing shares of every column of the streamed flow table."""
    return streams.missing_rates(spark, table_path(base_dir, MAIN), new_work_dir(spark, "missing_rates"))


def stream_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running distinct count and mode of every column of the streamed flow table."""
    return streams.column_profile(spark, table_path(base_dir, MAIN), new_work_dir(spark, "column_profile"))


def stream_flow_scores(spark: SparkSession, base_dir: str, detector_path: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Classify the second capture's flows as they stream in, with a saved random forest.

    ``detector_path`` names the saved detector; without it, one is trained on the
    main capture and saved first. Name a ``work_dir`` to go on with a stream later.
    """
    work_dir = work_dir or new_work_dir(spark, "flow_scores")
    if not detector_path:
        detector_path = detectors.save_detectors(_flows(spark, base_dir), f"{work_dir}/detectors", [RANDOM_FOREST])[RANDOM_FOREST]
    return score_stream(spark, table_path(base_dir, SKEWED), detector_path, work_dir)
