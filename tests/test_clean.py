import pytest
from pyspark.sql import functions as F

from flowsieve.operators import clean
from flowsieve.operators.clean import clean_table, fit_cleaning


def _boundary_table(spark):
    # 20 rows: `dom` is 95% zeros (the >= boundary), `gap` is exactly 5% missing
    # (the > boundary), `sparse` is 10% missing, `label` is one class 95% of the time.
    rows = []
    for i in range(20):
        rows.append((
            1 if i == 0 else 0,
            None if i == 1 else float(i),
            None if i in (2, 3) else i,
            "ddos" if i == 4 else "benign",
            i,
        ))
    return spark.createDataFrame(rows, "dom int, gap double, sparse bigint, label string, id bigint")


def test_threshold_boundaries_and_label_kept(spark):
    plan = fit_cleaning(_boundary_table(spark))
    assert plan.dropped == {"dom": "dominant", "sparse": "sparse"}
    assert plan.kept == ["gap", "label", "id"]


def test_keep_protects_only_listed_columns(spark):
    plan = fit_cleaning(_boundary_table(spark), keep=())
    assert plan.dropped["label"] == "dominant"


def test_cleaned_rows_are_complete_and_unchanged(spark):
    df = _boundary_table(spark)
    cleaned, plan = clean_table(df)
    rows = cleaned.collect()
    assert len(rows) == 19 and cleaned.columns == ["gap", "label", "id"]
    original = {r["id"]: r for r in df.collect()}
    for r in rows:
        assert r["gap"] == original[r["id"]]["gap"]


def test_non_finite_cells_are_missing_when_dropping_rows(spark):
    df = spark.createDataFrame([(1.0,), (float("inf"),), (float("nan"),), (None,)], "x double")
    assert clean.drop_incomplete_rows(df).count() == 1


def test_empty_table_drops_nothing(spark):
    df = spark.createDataFrame([], "a int, label string")
    plan = fit_cleaning(df)
    assert plan.dropped == {} and [r[1] for r in plan.report] == ["a", "label"]


def test_raising_threshold_never_drops_more(spark):
    df = _boundary_table(spark)
    low = {r["column_name"] for r in clean.dominant_flags(df, 0.9).where("dropped").collect()}
    high = {r["column_name"] for r in clean.dominant_flags(df, 0.99).where("dropped").collect()}
    assert high <= low


def test_sparse_flags_never_drop_complete_columns(spark):
    flags = {r["column_name"]: r["dropped"] for r in clean.sparse_flags(_boundary_table(spark)).collect()}
    assert flags == {"dom": False, "gap": False, "sparse": True, "label": False, "id": False}


def test_clean_job_writes_and_replaces(spark, tmp_path):
    src = str(tmp_path / "flows")
    _boundary_table(spark).write.parquet(src)
    report = clean.clean_capture(spark, src).collect()
    assert len(report) == 5
    clean.clean_capture(spark, src)  # a rerun replaces the earlier output
    out = spark.read.parquet(src + "_cleaned")
    assert out.count() == 19
    with pytest.raises(ValueError):
        clean.clean_capture(spark, src, src)


def test_compare_profiles_flags_differences(spark):
    a = _boundary_table(spark)
    b = a.withColumn("dom", F.col("id") % 2)
    cmp = {r["column_name"]: r for r in clean.compare_profiles(a, b).collect()}
    assert cmp["dom"]["main_decision"] == "dominant" and cmp["dom"]["skewed_decision"] == "keep"
    assert cmp["dom"]["differs"] and not cmp["id"]["differs"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cleaning_is_the_same_with_ansi_on_and_off(spark, ansi):
    # Made-up cells: text, NaN and infinities in a double column, a 64-bit
    # integer above 2^53, and nulls in every column.
    rows = [
        ("a", float("nan"), 2**60 + 1, None),
        ("a", float("inf"), 2**60 + 1, 1.5),
        (None, -float("inf"), None, 1.5),
        ("b", 0.0, 3, 1.5),
        ("b", -0.0, 3, None),
        ("c", 2.5, 4, 2.5),
    ]
    df = spark.createDataFrame(rows, "s string, d double, i bigint, e double")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        decisions = [tuple(r) for r in clean.column_decisions(df, 0.6, 0.2, keep=()).orderBy("position").collect()]
        cleaned, plan = clean_table(df, 0.6, 0.2, keep=())
        kept = sorted(tuple(r) for r in cleaned.collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    # Missing shares: s 1/6, d 3/6 (NaN and both infinities), i 1/6, e 2/6. The
    # largest mode share is d's missing group at 3/6, below the 0.6 threshold.
    assert [(d[1], d[-1]) for d in decisions] == [("s", "keep"), ("d", "sparse"), ("i", "keep"), ("e", "sparse")]
    assert plan.kept == ["s", "i"]
    assert kept == [("a", 2**60 + 1), ("a", 2**60 + 1), ("b", 3), ("b", 3), ("c", 4)]
