"""Out-of-order rows within exported files.

A row is late when its timestamp lies more than ``lag`` before the latest
timestamp of the earlier valid rows of the same file. The running maximum is a
prefix scan per file; to keep one large file from landing in a single task, each
file is cut into chunks of consecutive line numbers. Chunk maxima are combined
into a carried-in maximum per chunk (a small table), and the running maximum
inside each chunk is a window over that chunk only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.times import parse_capture_time, wall_micros
from flowsieve.sources.csv_lines import data_lines

# 0-based field holding the capture timestamp on a data line.
TIMESTAMP_FIELD = 7


def late_rows(
    capture_files: DataFrame, lines: DataFrame, lag_seconds: int = 3600, chunk_lines: int = 1_000_000
) -> DataFrame:
    """Data rows stamped more than ``lag_seconds`` before the latest earlier row of their file.

    Columns: file_id, line_no, ts, seen_max, late_s. Rows whose timestamp cannot
    be read are skipped and do not raise the running maximum.
    """
    rows = (
        data_lines(capture_files, lines)
        .select("file_id", "line_no", parse_capture_time(F.get(F.col("fields"), TIMESTAMP_FIELD)).alias("ts"))
        .where(F.col("ts").isNotNull())
        .withColumn("chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)))
    )
    chunk_max = rows.groupBy("file_id", "chunk").agg(F.max("ts").alias("chunk_max"))
    before = Window.partitionBy("file_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select("file_id", "chunk", F.max("chunk_max").over(before).alias("carry"))
    inside = Window.partitionBy("file_id", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("run_max", F.max("ts").over(inside)).join(carried, ["file_id", "chunk"], "left")
    seen = F.greatest(F.col("run_max"), F.col("carry"))
    late_us = wall_micros(F.col("seen_max")) - wall_micros(F.col("ts"))
    out = scanned.select("file_id", "line_no", "ts", seen.alias("seen_max"))
    return out.where(late_us > F.lit(lag_seconds * 1_000_000)).select(
        "file_id", "line_no", "ts", "seen_max", F.floor(late_us / F.lit(1_000_000)).cast("bigint").alias("late_s")
    )
