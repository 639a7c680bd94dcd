import duckdb
import pytest
from pyspark.sql import functions as F

from flowsieve.operators import features as feat
from flowsieve.plans import modelling
from flowsieve.schema import FEATURE_COLUMNS
from flowsieve.sources.tables import table_path


def _small(spark):
    return spark.createDataFrame([(1, 7, 2, 0), (2, 7, 1, 0), (3, 7, 9, 1), (6, 7, 8, 1)], "a int, b int, c int, label int")


def test_scaling_values(spark):
    df = _small(spark)
    mm = {tuple(r["features"]) for r in feat.minmax_scale(df, ["a", "b", "c"]).collect()}
    assert (0.0, 0.5, 0.125) in mm
    st = feat.standard_scale(df, ["a", "b", "c"]).orderBy(F.col("features")[0]).first()["features"]
    assert st == pytest.approx([0.4629, 0.0, 0.4899], abs=1e-4)
    out = feat.minmax_scale(df, ["a", "b", "c"])
    assert feat.feature_names(out) == ["a", "b", "c"]


def test_best_feature_and_constant_last(spark):
    scores = {r["feature"]: r for r in feat.anova_scores(feat.class_moments(_small(spark), ["a", "b", "c"])).collect()}
    assert scores["c"]["rank"] == 1 and scores["b"]["rank"] == 3 and scores["b"]["f_value"] is None


def test_perfect_separator_ranks_first(spark):
    df = spark.createDataFrame([(0, 1.0, 5.0), (0, 1.0, 6.0), (1, 2.0, 100.0), (1, 2.0, 101.0)], "label int, sep double, x double")
    scores = {r["feature"]: r for r in feat.anova_scores(feat.class_moments(df, ["x", "sep"])).collect()}
    assert scores["sep"]["rank"] == 1 and scores["sep"]["f_value"] is None


def test_f_ranking_is_not_saturated(spark):
    # 5,000 made-up rows whose four features separate the classes with rising strength.
    df = spark.range(5000).select(
        (F.col("id") % 2).cast("int").alias("label"),
        *[((F.col("id") % 7) + m * (F.col("id") % 2)).cast("double").alias(f"x{i}") for i, m in enumerate((2, 4, 8, 50))],
    )
    names = ["x0", "x1", "x2", "x3"]
    top = feat.top_features(feat.anova_scores(feat.class_moments(df, names)), 2)
    assert top == ["x2", "x3"]


def test_selection_agrees_with_mllib_where_p_values_differ(spark):
    # 400 made-up rows: five features with a spread of small class shifts over
    # a deterministic noise term, so every p-value is well above underflow.
    from pyspark.ml.feature import UnivariateFeatureSelector, VectorAssembler

    shifts = (0.0, 0.02, 0.05, 0.09, 0.14)
    names = [f"x{i}" for i in range(len(shifts))]
    df = spark.range(400).select(
        (F.col("id") % 2).cast("int").alias("label"),
        *[(((F.col("id") * p + 13 * i) % 101) / 101.0 + s * (F.col("id") % 2)).alias(n)
          for i, (n, s, p) in enumerate(zip(names, shifts, (31, 37, 41, 43, 47)))],
    )
    vec = VectorAssembler(inputCols=names, outputCol="features").transform(df)
    for k in (1, 2, 3):
        selector = (
            UnivariateFeatureSelector(featuresCol="features", labelCol="label", selectionMode="numTopFeatures")
            .setFeatureType("continuous")
            .setLabelType("categorical")
            .setSelectionThreshold(k)
        )
        want = {names[j] for j in selector.fit(vec).selectedFeatures}
        assert set(feat.top_features(feat.anova_scores(feat.class_moments(df, names)), k)) == want


def test_f_matches_duckdb_on_flows(spark, sf001):
    path = table_path(sf001, "flow_records")
    rows = modelling.complete_modelling_rows(spark.read.parquet(path))
    got = {r["feature"]: r for r in feat.anova_scores(feat.class_moments(rows, FEATURE_COLUMNS)).collect()}
    con = duckdb.connect()
    conds = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}::DOUBLE) AND NOT isinf({c}::DOUBLE)" for c in FEATURE_COLUMNS)
    for c in FEATURE_COLUMNS[:12]:
        f = con.execute(f"""
            WITH r AS (SELECT CASE WHEN label = 'ddos' THEN 1 ELSE 0 END AS y, {c}::DOUBLE AS x FROM '{path}' WHERE {conds}),
            g AS (SELECT y, count(*) n, avg(x) m, var_pop(x) v FROM r GROUP BY y),
            t AS (SELECT sum(n) nn, count(*) gg, sum(n * m) / sum(n) mm FROM g)
            SELECT (sum(n * (m - mm) ^ 2) / (gg - 1)) / (sum(n * v) / (nn - gg)) FROM g, t GROUP BY gg, nn
        """).fetchone()[0]
        if f is None or got[c]["f_value"] is None:
            assert f is None or f != f or got[c]["f_value"] is None
        else:
            assert got[c]["f_value"] == pytest.approx(f, rel=1e-6)
    # F, unlike MLlib's p-values, does not saturate on these rows: ranks follow F strictly.
    ranked = sorted(got.values(), key=lambda r: r["rank"])
    finite = [r["f_value"] for r in ranked if r["f_value"] is not None]
    assert finite == sorted(finite, reverse=True)


def test_merged_training_moments_equal_direct(spark):
    df = spark.range(400).select(
        (F.col("id") % 2).cast("int").alias("label"),
        (F.col("id") % 5).cast("int").alias("fold"),
        (F.col("id") * 1.5 % 17).alias("x"),
    )
    merged = {
        (r["train_fold"], r["label"]): r
        for r in modelling.training_fold_moments(df, ["x"], 5).collect()
    }
    for i in range(5):
        direct = {r["label"]: r for r in feat.class_moments(df.where(F.col("fold") != i), ["x"]).collect()}
        for lab, d in direct.items():
            m = merged[(i, lab)]
            assert m["n"] == d["n"] and m["mean"] == pytest.approx(d["mean"]) and m["variance"] == pytest.approx(d["variance"])
            assert (m["vmin"], m["vmax"]) == (d["vmin"], d["vmax"])


def test_assemble_keeps_infinity_and_drops_nan(spark):
    df = spark.createDataFrame([(1.0, "ddos"), (float("inf"), "x"), (float("nan"), "x"), (None, "x")], "a double, label string")
    rows = feat.assemble_features(df, ["a"]).collect()
    assert sorted(r["features"][0] for r in rows) == [1.0, float("inf")]
    assert sorted(r["label"] for r in rows) == [0, 1]


def test_features_without_complete_rows_are_still_scored(spark):
    # Every made-up row misses one feature, so no row is complete.
    df = spark.createDataFrame([(0, None, 1.0), (1, 2.0, None)], "label int, a double, b double")
    rows = feat.complete_feature_rows(df, ["a", "b"])
    chosen, scores = feat.selected_features(rows, ["a", "b"], 1)
    got = sorted((r["feature"], r["f_value"], r["rank"]) for r in scores.collect())
    assert got == [("a", None, 1), ("b", None, 2)] and chosen == ["a"]
    prepared = modelling.prepare_features(spark, rows, ["a", "b"], top=1, scaling="standard")
    assert prepared.rows.schema["features"].dataType.simpleString() == "array<double>"
    assert prepared.rows.count() == 0
