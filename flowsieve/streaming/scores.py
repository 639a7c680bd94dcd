"""Classify flows as they stream in, with a saved detector."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from flowsieve.plans.detectors import detect
from flowsieve.streaming.sink import stream_table

SCORE_COLUMNS = ("flow_id", "timestamp", "dst_ip", "prediction")
SCORE_SCHEMA = "flow_id string, timestamp string, dst_ip string, prediction double"


def score_stream(spark: SparkSession, flows_path: str, detector_path: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One row for every flow that has arrived, with its prediction (see :func:`flowsieve.plans.detectors.detect`).

    Scores go to ``<work_dir>/scores`` through Spark's file sink, whose log names
    the files of each finished batch. Called again with the same ``work_dir``,
    after a failure or when more flows have come, the job goes on where it
    stopped: a batch that was cut off is written anew, and what it had left
    behind is never read. Rows don't depend on each other, so neither their order
    nor the batches change a prediction.
    """
    scored = detect(PipelineModel.load(detector_path), stream_table(spark, flows_path, max_files_per_trigger)).select(*SCORE_COLUMNS)
    writer = scored.writeStream.format("parquet").option("checkpointLocation", f"{work_dir}/checkpoint")
    writer.trigger(availableNow=True).start(f"{work_dir}/scores").awaitTermination()
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{work_dir}/scores")
