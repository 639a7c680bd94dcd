"""Audits of the capture file register against the raw line table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.times import wall_micros


def normalized_sensor(col):
    """Sensor name trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(col))


def _lines_per_file(lines: DataFrame) -> DataFrame:
    # Partial aggregation reduces each task to one row per file before the shuffle.
    return lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))


def file_register_audit(capture_files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per distinct file: registrations, sensor, upload delay, line count, suffix case.

    Columns: file_id, dataset, capture_date, registrations, sensor, delay_h, lines, upper_suffix.
    """
    reg = capture_files.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.min("dataset").alias("dataset"),
        F.min("capture_date").alias("capture_date"),
        F.min(normalized_sensor(F.col("sensor"))).alias("sensor"),
        F.min("uploaded_at").alias("uploaded_at"),
        F.min("file_name").alias("file_name"),
    )
    out = reg.join(_lines_per_file(lines), "file_id", "left")
    start = F.col("capture_date").cast("timestamp_ntz")
    delay = (wall_micros(F.col("uploaded_at")) - wall_micros(start)) / F.lit(3.6e9)
    return out.select(
        "file_id",
        "dataset",
        "capture_date",
        "registrations",
        "sensor",
        delay.alias("delay_h"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.col("file_name").endswith(".CSV").alias("upper_suffix"),
    )


def sensor_daily_files(capture_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files and raw lines per dataset, normalized sensor and capture day.

    Columns: dataset, sensor, capture_date, files, lines.
    """
    files = capture_files.select(
        "file_id", "dataset", normalized_sensor(F.col("sensor")).alias("sensor"), "capture_date"
    ).distinct()
    with_lines = files.join(_lines_per_file(lines), "file_id", "left")
    return with_lines.groupBy("dataset", "sensor", "capture_date").agg(
        F.count_distinct("file_id").alias("files"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


# Reference SQL (DuckDB) over ``capture_files`` and ``flow_csv_lines`` views.
FILE_REGISTER_AUDIT_SQL = """
WITH reg AS (
    SELECT file_id, count(*) AS registrations, min(dataset) AS dataset, min(capture_date) AS capture_date,
           min(lower(trim(sensor))) AS sensor, min(uploaded_at) AS uploaded_at, min(file_name) AS file_name
    FROM capture_files GROUP BY file_id
),
l AS (SELECT file_id, count(*) AS lines FROM flow_csv_lines GROUP BY file_id)
SELECT reg.file_id, dataset, capture_date, registrations, sensor,
       (epoch_us(uploaded_at) - epoch_us(CAST(capture_date AS TIMESTAMP))) / 3.6e9 AS delay_h,
       CAST(coalesce(l.lines, 0) AS BIGINT) AS lines, suffix(file_name, '.CSV') AS upper_suffix
FROM reg LEFT JOIN l USING (file_id)
"""

SENSOR_DAILY_FILES_SQL = """
WITH f AS (SELECT DISTINCT file_id, dataset, lower(trim(sensor)) AS sensor, capture_date FROM capture_files),
l AS (SELECT file_id, count(*) AS lines FROM flow_csv_lines GROUP BY file_id)
SELECT dataset, sensor, capture_date, count(DISTINCT file_id) AS files,
       CAST(coalesce(sum(l.lines), 0) AS BIGINT) AS lines
FROM f LEFT JOIN l USING (file_id) GROUP BY dataset, sensor, capture_date
"""
