"""Data preparation job: convert every capture's CSV files to Parquet, then clean each.

Each dataset is processed on its own, so no row or statistic of one capture
affects another. All conversions finish before any cleaning starts. The
datasets' conversions run concurrently, and then their cleanings do: each is a
chain of small Spark jobs, and running them side by side fills task slots that
one chain alone leaves idle. Outputs go
to ``<out_dir>/<dataset>_parquet`` and ``<out_dir>/<dataset>_parquet_cleaned``,
replacing earlier results, so a rerun gives the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.operators.clean import clean_table
from flowsieve.schema import LABEL_COLUMN, converted_columns
from flowsieve.sources.convert import convert_capture_csv, read_converted

DATASETS = ("main_capture", "skewed_capture")
REPORT_SCHEMA = "dataset string, rows_in bigint, columns_in int, columns_kept int, rows_kept bigint"


def converted_path(out_dir: str, dataset: str) -> str:
    return f"{out_dir.rstrip('/')}/{dataset}_parquet"


def cleaned_path(out_dir: str, dataset: str) -> str:
    return f"{converted_path(out_dir, dataset)}_cleaned"


def prepare_captures(
    spark: SparkSession,
    capture_files: DataFrame,
    lines: DataFrame,
    out_dir: str,
    datasets: Sequence[str] = DATASETS,
    predominance_threshold: float = 0.95,
    nan_threshold: float = 0.05,
    cleaned_dir: str | None = None,
) -> DataFrame:
    """Convert, then clean, every dataset; one report row per dataset.

    Cleaned tables go to ``cleaned_dir``, by default ``out_dir`` too.
    Columns: dataset, rows_in, columns_in, columns_kept, rows_kept.
    """
    def convert(ds: str) -> None:
        convert_capture_csv(spark, capture_files, lines, ds, converted_path(out_dir, ds))

    def clean(ds: str) -> tuple:
        path = converted_path(out_dir, ds)
        table = read_converted(spark, path)
        rows_in = table.count()
        cleaned, plan = clean_table(table, predominance_threshold, nan_threshold, keep=(LABEL_COLUMN,))
        written = cleaned_path(cleaned_dir or out_dir, ds)
        cleaned.write.mode("overwrite").parquet(written)
        rows_kept = spark.read.parquet(written).count()
        return (ds, rows_in, len(converted_columns()), len(plan.kept), rows_kept)

    datasets = list(datasets)
    with ThreadPoolExecutor(max_workers=max(1, len(datasets))) as pool:
        list(pool.map(convert, datasets))
        report = list(pool.map(clean, datasets))
    return spark.createDataFrame(report, REPORT_SCHEMA).orderBy(F.col("dataset"))
