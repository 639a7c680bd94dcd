"""Reproducible k-fold assignment.

A row's fold is a seeded 64-bit hash of its content modulo k. It depends only on
the seed and the row's values, so identical rows share a fold, and the split is
the same however the data is partitioned or ordered, with no shuffle or sort.
Fold sizes are binomial around N/k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.schema import quote

FOLD_COLUMN = "fold"


def fold_expr(columns: Sequence[str], k: int, seed: int):
    """Fold number in 0..k-1 from a seeded hash of ``columns``."""
    if k < 2:
        raise ValueError(f"k-fold validation needs at least 2 folds, got {k}")
    return F.pmod(F.xxhash64(F.lit(int(seed)), *[F.col(quote(c)) for c in columns]), F.lit(k)).cast("int")


def assign_folds(df: DataFrame, k: int = 5, seed: int = 404, columns: Sequence[str] | None = None) -> DataFrame:
    """``df`` with an integer ``fold`` column in 0..k-1 (hash of ``columns``, default all)."""
    cols = list(columns) if columns is not None else df.columns
    return df.withColumn(FOLD_COLUMN, fold_expr(cols, k, seed))


def train_test_sizes(spark: SparkSession, folded: DataFrame, k: int) -> DataFrame:
    """For each fold i in 0..k-1: rows in fold i (test) and in all other folds (train).

    One aggregate of k counts; the training size is the total minus the fold.
    """
    counts = folded.groupBy(FOLD_COLUMN).agg(F.count(F.lit(1)).alias("test_rows"))
    folds = spark.range(k).select(F.col("id").cast("int").alias(FOLD_COLUMN))
    sized = folds.join(counts, FOLD_COLUMN, "left").select(
        FOLD_COLUMN, F.coalesce(F.col("test_rows"), F.lit(0)).cast("bigint").alias("test_rows")
    )
    total = F.sum("test_rows").over(Window.partitionBy())
    return sized.select(FOLD_COLUMN, (total - F.col("test_rows")).cast("bigint").alias("train_rows"), "test_rows")
