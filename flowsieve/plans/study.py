"""The whole study of one capture, from its raw CSV lines to validated classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.operators.models import DEFAULT_SEED
from flowsieve.plans.modelling import DEFAULT_K, DEFAULT_TOP, compare_models, labelled_rows, prepare_features
from flowsieve.plans.preparation import cleaned_path, prepare_captures


def study_capture(
    spark: SparkSession, capture_files: DataFrame, lines: DataFrame, dataset: str, out_dir: str, cleaned_dir: str | None = None,
    k: int = DEFAULT_K, seed: int = DEFAULT_SEED, top: int = DEFAULT_TOP,
) -> DataFrame:
    """Convert and clean a capture's files, then validate both classifiers on the written cleaned table.

    The converted table goes to ``out_dir``, the cleaned one to ``cleaned_dir``
    (default: the same), where it replaces that of an earlier run and other jobs
    find it (see :func:`flowsieve.plans.preparation.cleaned_path`).

    Returns the rows of :func:`flowsieve.plans.modelling.compare_models`, each with
    ``rows_converted`` and ``rows_cleaned``. A capture of which cleaning leaves
    no row has none.
    """
    cleaned_dir = cleaned_dir or out_dir
    sizes = prepare_captures(spark, capture_files, lines, out_dir, [dataset], cleaned_dir=cleaned_dir).first()
    rows, names = labelled_rows(spark.read.parquet(cleaned_path(cleaned_dir, dataset)))
    prepared = prepare_features(spark, rows, names, top, k=k, seed=seed)
    compared = compare_models(prepared.rows, k, seed)
    return compared.withColumns({"rows_converted": F.lit(sizes["rows_in"]).cast("long"), "rows_cleaned": F.lit(sizes["rows_kept"]).cast("long")})
