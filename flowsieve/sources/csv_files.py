"""Converting exported capture CSV files on disk to Parquet in one scan.

The exporter's layout is fixed (a row index, then the 84 flow columns), so the
files are read with a declared all-text schema instead of a schema-inference
pass, and each cell is typed with the same rules as the raw-line conversion:
empty cells are null, numbers are read with ``try_cast`` (every NaN and infinity
spelling), and unreadable numbers become null rather than failing the job.
Lines whose field count is not 85, or whose row index is not an integer, are
left out; the CSV reader skips blank lines and each file's header line.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.schema import converted_columns, quote
from flowsieve.sources.csv_lines import typed_cell

CORRUPT_COLUMN = "_corrupt_record"
# Optional sign and digits: the accepted form of the row-index field.
_INTEGER = r"^[+-]?[0-9]+$"


def default_output_path(input_path: str) -> str:
    """``input_path`` with a final ``.csv`` (any case) replaced by ``_parquet``.

    A path without that suffix gets ``_parquet`` appended, so the output never
    equals the input.
    """
    stripped = input_path.rstrip("/")
    return re.sub(r"\.csv$", "", stripped, flags=re.IGNORECASE) + "_parquet"


def read_capture_csv(spark: SparkSession, input_path: str) -> DataFrame:
    """Data rows of the capture CSV file(s) at ``input_path`` as typed flow columns.

    Returns ``row_index`` plus the 84 flow columns, typed as the flow tables store them.
    """
    names = converted_columns()
    schema = ", ".join(f"{quote(c)} string" for c in names) + f", {CORRUPT_COLUMN} string"
    raw = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .schema(schema)
        .csv(input_path)
    )
    index = F.col(quote(names[0]))
    valid = raw.where(
        F.col(CORRUPT_COLUMN).isNull() & index.rlike(_INTEGER) & index.try_cast("bigint").isNotNull()
    )
    return valid.select(*[typed_cell(F.col(quote(c)), c) for c in names])


def convert_csv(spark: SparkSession, input_path: str, output_path: str | None = None) -> str:
    """Convert the capture CSV file(s) at ``input_path`` to Parquet; returns the output path.

    The output (default: see :func:`default_output_path`) is replaced if present
    and must differ from the input.
    """
    if output_path is None:
        output_path = default_output_path(input_path)
    if output_path.rstrip("/") == input_path.rstrip("/"):
        raise ValueError("output path must differ from the input path")
    read_capture_csv(spark, input_path).write.mode("overwrite").parquet(output_path)
    return output_path
