"""Streaming reports over flow rows and prediction rows.

All of them run with ``trigger(availableNow=True)`` by default, which processes
the input present and stops, and return the report's current state; with a
continuous trigger the same aggregates keep the sink current as files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.cells import binary_label, sql_is_missing
from flowsieve.functions.times import event_time_to_wall, parse_capture_time, wall_to_event_time
from flowsieve.operators.metrics import metrics_long, normalized_prediction
from flowsieve.operators.profile import key_text, value_cells
from flowsieve.schema import POSITIVE_CLASS
from flowsieve.streaming.sink import latest_state, run_update_query, stream_table

WATERMARK = "48 hours"


def _event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("_event_time", wall_to_event_time(parse_capture_time(F.col("timestamp"))))


def hourly_label_counts(spark: SparkSession, flows_path: str, work_dir: str, watermark: str = WATERMARK) -> DataFrame:
    """Flows and bytes per capture hour and binary class, tolerating late rows up to the watermark.

    Columns: window_start, label, flows, bytes (forward plus backward payload, nulls as 0).
    """
    src = _event_time(stream_table(spark, flows_path))
    agg = (
        src.withWatermark("_event_time", watermark)
        .groupBy(F.window("_event_time", "1 hour").alias("w"), binary_label(F.col("label")).alias("label"))
        .agg(
            F.count(F.lit(1)).alias("flows"),
            F.sum(F.coalesce(F.col("totlen_fwd_pkts"), F.lit(0)) + F.coalesce(F.col("totlen_bwd_pkts"), F.lit(0)))
            .cast("bigint").alias("bytes"),
        )
        .select(F.col("w.start").alias("window_start"), "label", "flows", "bytes")
    )
    run_update_query(agg, work_dir)
    state = latest_state(spark, work_dir, agg.schema, ["window_start", "label"])
    return state.select(event_time_to_wall(F.col("window_start")).alias("window_start"), "label", "flows", "bytes")


def destination_alerts(
    spark: SparkSession, flows_path: str, work_dir: str, threshold: int = 50, watermark: str = WATERMARK
) -> DataFrame:
    """Destinations receiving at least ``threshold`` flows in a ten-minute window.

    State is kept per (destination, window, source), so a heavily attacked host
    spreads over its sources instead of one ever-growing set; the alert table
    sums the current state per (destination, window). Columns: dst_ip,
    window_start, flows, ddos_flows, sources.
    """
    src = _event_time(stream_table(spark, flows_path))
    agg = (
        src.withWatermark("_event_time", watermark)
        .groupBy("dst_ip", F.window("_event_time", "10 minutes").alias("w"), "src_ip")
        .agg(
            F.count(F.lit(1)).alias("flows"),
            F.sum((F.col("label") == F.lit(POSITIVE_CLASS)).cast("bigint")).alias("ddos_flows"),
        )
        .select("dst_ip", F.col("w.start").alias("window_start"), "src_ip", "flows", "ddos_flows")
    )
    run_update_query(agg, work_dir)
    state = latest_state(spark, work_dir, agg.schema, ["dst_ip", "window_start", "src_ip"])
    alerts = state.groupBy("dst_ip", "window_start").agg(
        F.sum("flows").alias("flows"),
        F.coalesce(F.sum("ddos_flows"), F.lit(0)).cast("bigint").alias("ddos_flows"),
        F.count(F.lit(1)).alias("sources"),
    )
    return alerts.where(F.col("flows") >= threshold).select(
        "dst_ip", event_time_to_wall(F.col("window_start")).alias("window_start"), "flows", "ddos_flows", "sources"
    )


def fold_metrics(spark: SparkSession, predictions_path: str, work_dir: str) -> DataFrame:
    """Validation metrics of every fold, maintained from streamed prediction rows.

    A prediction delivered twice counts once (deduplicated on ``score_id`` in the
    checkpointed state); the state is the confusion cells per run and fold.
    Columns: run_id, fold, metric, value.
    """
    src = stream_table(spark, predictions_path)
    cells = (
        src.dropDuplicates(["score_id"])
        .groupBy("run_id", "fold", "label", normalized_prediction(F.col("prediction")).alias("prediction"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    run_update_query(cells, work_dir)
    state = latest_state(spark, work_dir, cells.schema, ["run_id", "fold", "label", "prediction"])
    return metrics_long(state, ["run_id", "fold"])


def missing_rates(spark: SparkSession, flows_path: str, work_dir: str) -> DataFrame:
    """Running missing-cell shares of every column: ``(column_name, rows, missing, missing_share)``."""
    src = stream_table(spark, flows_path)
    fields = src.schema.fields
    agg = src.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.expr(f"count_if({sql_is_missing(f.name, f.dataType)})").alias(f"m{i}") for i, f in enumerate(fields)],
    )
    run_update_query(agg, work_dir)
    state = latest_state(spark, work_dir, agg.schema, [])
    cells = [
        F.struct(F.lit(f.name).alias("column_name"), F.coalesce(F.col(f"m{i}"), F.lit(0)).alias("missing"))
        for i, f in enumerate(fields)
    ]
    return state.select("rows", F.inline(F.array(*cells))).select(
        "column_name", "rows", "missing", (F.col("missing") / F.col("rows")).alias("missing_share")
    )


def column_profile(spark: SparkSession, flows_path: str, work_dir: str) -> DataFrame:
    """Running distinct count and mode of every column.

    State is the frequency of every (column, value); the profile is derived from
    the current frequencies with the same rules as the batch profile. Columns:
    position, column_name, distinct_count, mode, mode_count, mode_share.
    """
    src = stream_table(spark, flows_path)
    fields = src.schema.fields
    freq = (
        value_cells(src)
        .groupBy("position", "i", "d", "s")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    run_update_query(freq, work_dir)
    state = latest_state(spark, work_dir, freq.schema, ["position", "i", "d", "s"])
    i, d, s = F.col("i"), F.col("d"), F.col("s")
    best = F.min(
        F.struct(
            (-F.col("count")).alias("neg"),
            (i.isNotNull() | d.isNotNull() | s.isNotNull()).alias("present"),
            d.alias("number"),
            key_text(i, d, s).alias("text"),
            F.col("count").alias("count"),
        )
    )
    prof = state.groupBy("position").agg(
        F.count(F.lit(1)).alias("distinct_count"), F.sum("count").alias("rows"), best.alias("best")
    )
    names = F.array(*[F.lit(f.name) for f in fields])
    return prof.select(
        F.col("position").cast("int").alias("position"),
        F.element_at(names, F.col("position")).alias("column_name"),
        "distinct_count",
        F.col("best.text").alias("mode"),
        F.col("best.count").alias("mode_count"),
        (F.col("best.count") / F.col("rows")).alias("mode_share"),
    )
