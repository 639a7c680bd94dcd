"""Running a streaming aggregate into a keyed sink folder and reading its current state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch"


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of its files, with the table's own schema.

    A table stored as a single file is matched by a one-file pattern, since a
    streaming file source lists a folder or a pattern.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = path.rstrip("/")
    if source.endswith(".parquet"):
        source = source[:-1] + "[t]"
    return reader.parquet(source)


def run_update_query(agg: DataFrame, work_dir: str, available_now: bool = True):
    """Run an update-mode streaming aggregate into ``<work_dir>/sink``.

    Each micro-batch's changed rows are written to ``sink/batch=<id>``, replacing
    that folder if the batch is replayed after a failure, so the sink holds every
    batch exactly once. State and progress live in ``<work_dir>/checkpoint``.
    With ``available_now`` the query processes all input present and stops.
    """
    sink = f"{work_dir}/sink"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/{BATCH_COLUMN}={batch_id}")

    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def latest_state(spark: SparkSession, work_dir: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Current value of every key: the row of the latest batch that changed it.

    ``schema`` is the streaming aggregate's output schema. An empty sink gives an
    empty table.
    """
    sink = f"{work_dir}/sink"
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        rows = spark.read.schema(full).parquet(sink)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    if not keys:
        latest = rows.agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
        return latest.where(F.col("_v").isNotNull()).select("_v.*")
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, "_v.*")
