"""flowsieve: network-flow capture data from raw CSV lines to evaluated classifiers, on Spark.

Every public function takes and returns Spark DataFrames (or writes tables with
Spark); the work runs on the cluster, and only per-column statistics, model
parameters and other results bounded by the number of columns reach the driver.

Subpackages:
    sources     reading tables, parsing raw CSV lines, converting captures to Parquet
    functions   column expressions shared by the operators (missing cells, labels, times)
    operators   profiling, cleaning, features, folds, models, metrics, traffic reports
    plans       end-to-end jobs (prepare captures, validate models)
    streaming   Structured Streaming versions of the running reports
"""

__version__ = "0.1.0"
