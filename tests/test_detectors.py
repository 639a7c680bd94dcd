import shutil

import pytest

from flowsieve.operators.clean import find_dropped, fit_cleaning
from flowsieve.operators.metrics import METRIC_NAMES
from flowsieve.operators.models import  fit
from flowsieve.plans.preparation import cleaned_path
from flowsieve.plans.study import study_capture


@pytest.fixture(scope="module")
def captures(spark, sf001):
    return [spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("flow_records", "imbalanced_flows")]


def test_study_trains_on_the_written_cleaned_table(spark, data_dir, tmp_path):
    """Files of the other capture and unregistered ones change nothing, and a second run gives the same counts."""
    files, lines = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("capture_files", "flow_csv_lines"))
    out = str(tmp_path / "out")
    first = study_capture(spark, files.union(files.limit(3)), lines, "main_capture", str(tmp_path / "a"), out, k=2).collect()
    own = files.where("dataset = 'main_capture'")
    second = study_capture(spark, own, lines.join(own, "file_id", "left_semi"), "main_capture", str(tmp_path / "b"), out, k=2).collect()
    cleaned = spark.read.parquet(cleaned_path(out, "main_capture"))
    counts = {(r["rows_converted"], r["rows_cleaned"]) for r in first + second}
    assert len(counts) == 1 and counts.pop()[1] == cleaned.count() > 0
    assert len(first) == len(second) == 2 * 3 * len(METRIC_NAMES)


def test_sketched_decisions_equal_exact_ones(spark, captures, data_dir):
    odd = spark.createDataFrame(
        [(None if i < 95 else 1.0, 0.0 if i % 2 else -0.0, "a" if i > 4 else f"b{i}", "a" if i > 5 else f"b{i}", float("nan") if i < 6 else float(i), i, True, "x") for i in range(100)],
        "most_missing double, zeros double, usual string, less_usual string, sparse double, every int, same boolean, label string",
    )
    assert find_dropped(odd) == {"most_missing": "dominant", "zeros": "dominant", "usual": "dominant", "sparse": "sparse", "same": "dominant"}
    for table in (odd, *captures, odd.limit(0), spark.read.parquet(f"{data_dir}/odd/flow_records.parquet")):
        for limits in ((0.95, 0.05), (0.7, 0.001), (0.5, 0.2)):
            assert find_dropped(table, *limits) == fit_cleaning(table, *limits).dropped
