"""Where jobs write intermediate and output tables.

Jobs that write tables (cleaned captures, converted CSV, streaming sinks and
checkpoints) place them under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees them and they survive the loss
of any single machine.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def shared_dir(spark: SparkSession) -> str:
    """A folder that the driver and all executors share.

    It is the one named in ``spark.checkpoint.dir``. Where that is unset, it is a
    folder in the session's warehouse, and Spark's checkpoints go there too.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = f"{spark.conf.get(WAREHOUSE_CONF).rstrip('/')}/checkpoints"
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/flowsieve/{name}-{uuid.uuid4().hex[:12]}"


def result_dir(spark: SparkSession, base_dir: str) -> str:
    """The folder under the shared one for tables made from those in ``base_dir``, the same in every run."""
    return f"{shared_dir(spark)}/flowsieve/results-{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the shared folder, so no later step or lost executor computes them again."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
