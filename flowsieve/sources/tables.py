"""Reading Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of a converted capture that tell each row's source file, and the run that wrote it.
SOURCE_FILE_COLUMN = "source_file_id"
BATCH_COLUMN = "batch"


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_flow_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a flow table from Parquet.

    A capture converted by :func:`flowsieve.sources.convert.convert_capture_csv`
    also tells each row's source file and batch; those are no flow columns and
    are left out.
    """
    return spark.read.parquet(path).drop(SOURCE_FILE_COLUMN, BATCH_COLUMN)
