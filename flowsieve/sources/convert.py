"""Converting a capture's raw CSV lines to Parquet, resumably and for any number of files.

The rows that one run converts go to ``<output>/batch=<n>``, and an entry for
each of their files to ``<output>/_files/batch=<n>``. Only then is batch n
recorded as finished, by a single row in ``<output>/_finished``. A run takes the
registered files that no finished batch has, under the next number. So whatever
an interrupted run left is replaced by the next one, and no file is lost or
doubled. File ids stay in tables: the driver only learns how many batches there
are, and a batch has as many files as its tasks wrote, not one for each export.

Readers skip folders whose names start with ``_``, as Spark does.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.schema import converted_columns, flow_column_type, quote
from flowsieve.session import checkpoint
from flowsieve.sources.csv_lines import parse_data_rows, registered_files
from flowsieve.sources.tables import BATCH_COLUMN, SOURCE_FILE_COLUMN

FILES_DIR, FINISHED_DIR = "_files", "_finished"


def converted_schema() -> str:
    """DDL schema of a written batch: row index, the 84 flow columns, source file."""
    cols = [f"{quote(c)} {flow_column_type(c)}" for c in converted_columns()]
    return ", ".join([*cols, f"{SOURCE_FILE_COLUMN} bigint"])


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty if nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def finished_batches(spark: SparkSession, output_path: str) -> int:
    """How many batches of a conversion are finished; the next one has this number."""
    return _read(spark, f"{output_path.rstrip('/')}/{FINISHED_DIR}", f"{BATCH_COLUMN} int").agg(F.coalesce(F.max(BATCH_COLUMN) + 1, F.lit(0))).first()[0]


def read_converted(spark: SparkSession, output_path: str) -> DataFrame:
    """The converted capture at ``output_path``: row index plus the 84 flow columns, of finished batches only."""
    rows = _read(spark, output_path.rstrip("/"), f"{converted_schema()}, {BATCH_COLUMN} int")
    return rows.where(F.col(BATCH_COLUMN) < finished_batches(spark, output_path)).drop(SOURCE_FILE_COLUMN, BATCH_COLUMN)


def convert_capture_csv(spark: SparkSession, capture_files: DataFrame, lines: DataFrame, dataset: str, output_path: str) -> DataFrame:
    """Convert (or finish converting) one dataset's registered files to Parquet.

    Returns one row per distinct registered file of ``dataset``:
    ``(file_id, valid_rows, resumed)`` where ``valid_rows`` counts the file's rows
    in the finished table and ``resumed`` tells whether this run wrote it. A run
    after a complete one writes nothing. Two runs must not write to one
    ``output_path`` at the same time.
    """
    output_path = output_path.rstrip("/")
    batch = finished_batches(spark, output_path)
    done = lambda before: _read(spark, f"{output_path}/{FILES_DIR}", f"file_id bigint, valid_rows bigint, {BATCH_COLUMN} int").where(F.col(BATCH_COLUMN) < before)
    files = registered_files(capture_files, dataset).select("file_id")
    pending = checkpoint(files.join(done(batch), "file_id", "left_anti"))
    if not pending.isEmpty():
        written = f"{output_path}/{BATCH_COLUMN}={batch}"
        parse_data_rows(capture_files.join(pending, "file_id", "left_semi"), lines, dataset).write.mode("overwrite").parquet(written)
        counts = spark.read.schema(converted_schema()).parquet(written).groupBy(F.col(SOURCE_FILE_COLUMN).alias("file_id")).agg(F.count("*").alias("valid_rows"))
        entries = pending.join(counts, "file_id", "left").select("file_id", F.coalesce("valid_rows", F.lit(0)).alias("valid_rows"))
        entries.write.mode("overwrite").parquet(f"{output_path}/{FILES_DIR}/{BATCH_COLUMN}={batch}")
        # One row is one file, which appears whole or not at all.
        spark.range(1, numPartitions=1).select(F.lit(batch).alias(BATCH_COLUMN)).write.mode("append").parquet(f"{output_path}/{FINISHED_DIR}")
    return files.join(done(batch + 1), "file_id").select("file_id", "valid_rows", (F.col(BATCH_COLUMN) == batch).alias("resumed"))
