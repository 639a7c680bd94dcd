"""How far the distribution of each feature differs between two captures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.operators.features import feature_cells, feature_grid, labelled_features
from flowsieve.schema import FEATURE_COLUMNS
from flowsieve.session import checkpoint

GROUP = ["position", "label"]


def feature_drift(main: DataFrame, second: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance of every feature within each class.

    It is the largest difference, over all values, between the shares of both
    captures' values up to that one. Missing cells (null, NaN, infinity) are left
    out one by one, so ``main_n`` and ``second_n`` differ between features. One
    row for each feature and label 0 and 1; ``distance`` is null if either capture
    has no value. Values are compared as doubles.

    Each value counts once for all its rows. The distinct values are then dealt
    out in ranges, and the running shares at the end of a range carried into the
    next, so that no task sorts a whole feature.
    """
    sides = [feature_cells(labelled_features(flows, features), features, ["label"]).withColumn("own", F.lit(own)) for flows, own in ((main, 1), (second, 0))]
    finite = sides[0].unionByName(sides[1]).where("x is not null and not isnan(x) and abs(x) <> double('inf')")
    value = F.when(F.col("x") == 0, F.lit(0.0)).otherwise(F.col("x"))
    counts = finite.groupBy(*GROUP, value.alias("x")).agg(F.sum("own").alias("main"), F.sum(1 - F.col("own")).alias("second"))
    ranged = checkpoint(counts.repartitionByRange(*GROUP, "x").withColumn("range", F.spark_partition_id()))

    sums = ranged.groupBy(*GROUP, "range").agg(F.sum("main").alias("main"), F.sum("second").alias("second"))
    earlier = Window.partitionBy(*GROUP).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*GROUP)
    carried = sums.select(
        *GROUP, "range",
        *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("main", "second")),
        *(F.sum(c).over(whole).alias(f"{c}_n") for c in ("main", "second")),
    )
    upto = Window.partitionBy(*GROUP, "range").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranged.select(*GROUP, "range", F.sum("main").over(upto).alias("main"), F.sum("second").over(upto).alias("second"))
    share = lambda c: F.try_divide(F.col(f"{c}_before") + F.col(c), F.col(f"{c}_n"))
    found = running.join(carried, [*GROUP, "range"]).groupBy(*GROUP).agg(
        F.first("main_n").alias("main_n"), F.first("second_n").alias("second_n"), F.max(F.abs(share("main") - share("second"))).alias("distance")
    )
    every = feature_grid(main.sparkSession, features, {"label": (0, 1)})
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return every.join(found, GROUP, "left").select("feature", "label", count("main_n"), count("second_n"), "distance")
