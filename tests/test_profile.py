import math

import duckdb
import pytest
from pyspark.sql import functions as F

from flowsieve.operators import profile
from flowsieve.sources.tables import table_path


def test_missing_markers_form_one_group(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),), (float("-inf"),), (1.0,)], "x double")
    rates = profile.missing_rates(df).collect()[0]
    assert rates["missing"] == 4 and rates["missing_share"] == pytest.approx(0.8)
    d = profile.distinct_counts(df).collect()[0]
    assert d["distinct_count"] == 2 and d["has_missing"]
    vc = {r["value"]: r["count"] for r in profile.value_counts(df).collect()}
    assert vc == {None: 4, "1.0": 1}


def test_negative_zero_equals_zero(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (2.0,)], "x double")
    p = profile.column_profile(df).collect()[0]
    assert p["distinct_count"] == 2 and p["mode"] == "0.0" and p["mode_count"] == 2


def test_mode_ties_go_to_smaller_text_and_empty_table_gives_no_rows(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",)], "s string")
    p = profile.column_profile(df).collect()[0]
    assert p["mode"] == "a" and p["mode_share"] == 0.5
    # a tie with the missing group goes to the missing group (null first)
    df2 = spark.createDataFrame([("b",), (None,)], "s string")
    assert profile.column_mode(df2).collect()[0]["mode"] is None
    empty = spark.createDataFrame([], "s string")
    assert profile.column_profile(empty).count() == 0


def test_double_ties_compare_as_numbers(spark):
    df = spark.createDataFrame([(10.0,), (9.0,)], "x double")
    assert profile.column_mode(df).collect()[0]["mode"] == "9.0"


def test_types_and_large_integers_are_preserved(spark):
    big = 2**53 + 1
    df = spark.createDataFrame(
        [(big, "NaN", True), (big, None, None)], "n bigint, t string, b boolean"
    )
    modes = {r["column_name"]: r for r in profile.column_profile(df).collect()}
    assert modes["n"]["mode"] == str(big)
    # the text 'NaN' is a value, not a missing cell
    rates = {r["column_name"]: r["missing"] for r in profile.missing_rates(df).collect()}
    assert rates == {"n": 0, "t": 1, "b": 1}


def test_names_with_spaces_and_slashes(spark):
    df = spark.createDataFrame([(1, 2)], "`Flow Byts/s` int, `a.b` int")
    names = [r["column_name"] for r in profile.column_profile(df).orderBy("position").collect()]
    assert names == ["Flow Byts/s", "a.b"]


def test_value_counts_sum_to_rows(spark, sf001):
    df = spark.read.parquet(table_path(sf001, "flow_records"))
    n = df.count()
    sums = profile.value_counts(df).groupBy("column_name").agg(F.sum("count").alias("s")).collect()
    assert len(sums) == len(df.columns) and all(r["s"] == n for r in sums)


def test_missing_rates_match_duckdb(spark, sf001):
    path = table_path(sf001, "flow_records")
    df = spark.read.parquet(path)
    got = {r["column_name"]: r["missing"] for r in profile.missing_rates(df).collect()}
    con = duckdb.connect()
    types = dict(con.execute(f"SELECT column_name, column_type FROM (DESCRIBE SELECT * FROM '{path}')").fetchall())
    for name, t in types.items():
        q = f'"{name}" IS NULL' + (f' OR isnan("{name}") OR isinf("{name}")' if t == "DOUBLE" else "")
        want = con.execute(f"SELECT count(*) FILTER (WHERE {q}) FROM '{path}'").fetchone()[0]
        assert got[name] == want, name


def test_breakdown_never_counts_nan_as_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),), (float("-inf"),)], "x double")
    r = profile.missing_breakdown(df).collect()[0]
    assert (r["nulls"], r["nans"], r["pos_inf"], r["neg_inf"], r["rows"]) == (1, 1, 1, 1, 4)


def test_approx_distinct_within_error(spark, sf001):
    df = spark.read.parquet(table_path(sf001, "flow_records"))
    exact = {r["column_name"]: r["distinct_count"] - int(r["has_missing"]) for r in profile.distinct_counts(df).collect()}
    approx = {r["column_name"]: r["approx_distinct"] for r in profile.approx_distinct_counts(df).collect()}
    for c, e in exact.items():
        if e <= 1:
            assert approx[c] == e
        else:
            assert abs(approx[c] - e) <= 0.10 * e


def test_quantiles_rank_error(spark):
    rows = [(i % 2, float(i)) for i in range(2000)] + [(0, float("nan")), (1, None)]
    df = spark.createDataFrame(rows, "label int, x double")
    q = {r["label"]: r for r in profile.approx_quantiles_by_label(df, ["x"]).collect()}
    assert q[0]["n"] == 1000 and q[1]["n"] == 1000
    values = sorted(float(i) for i in range(0, 2000, 2))
    rank = values.index(q[0]["q50"])
    assert abs(rank - 0.5 * 1000) <= math.ceil(0.001 * 1000) + 1
