"""Feature assembly, scaling and one-way ANOVA selection.

Statistics are computed by one aggregate over the rows and reach the driver
only as a few numbers per feature (like a fitted scaler's parameters); applying
them is a projection of built-in expressions that stays inside whole-stage code
generation.

ANOVA works from per-class moments (count, mean, population variance, min,
max). F = [sum n(m - M)^2 / (G - 1)] / [sum n v / (N - G)]. Moments of disjoint
row sets merge exactly, so the F scores of every k-fold training set come from
one scan of per-(fold, class) moments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from flowsieve.functions.cells import binary_label, sql_is_missing, sql_name, sql_string_literal
from flowsieve.schema import FEATURE_COLUMNS, LABEL_COLUMN, quote

MOMENT_COLUMNS = ["n", "mean", "variance", "vmin", "vmax"]


def labelled_features(
    df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, label_col: str = LABEL_COLUMN
) -> DataFrame:
    """``label`` (1 for exactly 'ddos', else 0) plus the feature columns, as they are."""
    return df.select(binary_label(F.col(quote(label_col))).alias("label"), *[quote(c) for c in features])


def complete_feature_rows(df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Rows with no missing value (null, NaN or infinity) in any feature; repeats kept."""
    types = {f.name: f.dataType for f in df.schema.fields}
    if not features:
        return df
    return df.where(" AND ".join(f"NOT {sql_is_missing(c, types[c])}" for c in features))


def _array(exprs: list[Column], names: Sequence[str]) -> Column:
    """Feature array column that records its feature names in the column metadata."""
    return F.array(*exprs).alias("features", metadata={"features": list(names)})


def feature_names(df: DataFrame, column: str = "features") -> list[str]:
    """Feature names recorded on an array column built by this module."""
    return list(df.schema[column].metadata.get("features", []))


def assemble_features(
    df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, label_col: str = LABEL_COLUMN
) -> DataFrame:
    """Pack features, in order, into one double array per row, with the binary label.

    Rows with a null or NaN feature are left out; infinities are kept as values.
    """
    rows = df.where(" AND ".join(
        f"CAST({sql_name(c)} AS DOUBLE) IS NOT NULL AND NOT isnan(CAST({sql_name(c)} AS DOUBLE))" for c in features
    )) if features else df
    return rows.select(
        binary_label(F.col(quote(label_col))).alias("label"),
        _array([F.col(quote(c)).cast("double") for c in features], features),
    )


def feature_cells(df: DataFrame, features: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Unpivot features to ``(*carry, position, x)`` rows, ``x`` as double, ``position`` 1-based.

    Per-feature statistics then group on a few primitive keys with a handful of
    aggregates, which keeps the aggregate inside whole-stage code generation and
    makes the plan's size independent of the feature count (one aggregate with
    several functions per feature would exceed the code generator's field limit).
    """
    values = ", ".join(f"CAST({sql_name(c)} AS DOUBLE)" for c in features)
    cells = df.selectExpr(*[sql_name(c) for c in carry], f"posexplode(array({values})) AS (_k, x)")
    return cells.selectExpr(*[sql_name(c) for c in carry], "CAST(_k + 1 AS INT) AS position", "x")


def _feature_name(position: Column, features: Sequence[str]) -> Column:
    return F.expr("array(" + ", ".join(sql_string_literal(c) for c in features) + ")")[position - 1]


def _per_feature(df: DataFrame, features: Sequence[str], aggs: list[Column]) -> dict[str, Row]:
    if not features:
        return {}
    rows = feature_cells(df, features).groupBy("position").agg(*aggs).collect()
    return {features[r["position"] - 1]: r for r in rows}


def fit_minmax(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of every feature, from one aggregate over the unpivoted cells."""
    stats = _per_feature(df, features, [F.min("x").alias("lo"), F.max("x").alias("hi")])
    return {c: (stats[c]["lo"], stats[c]["hi"]) if c in stats else (None, None) for c in features}


def minmax_expr(name: str, lo: float | None, hi: float | None) -> Column:
    """(x - min) / (max - min); 0.5 for a constant feature."""
    x = F.col(quote(name)).cast("double")
    if lo is None or hi is None or lo == hi:
        return F.when(x.isNotNull(), F.lit(0.5))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def fit_stddev(df: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
    """Sample standard deviation (divisor n - 1) of every feature, from one aggregate."""
    stats = _per_feature(df, features, [F.stddev_samp("x").alias("s")])
    return {c: stats[c]["s"] if c in stats else None for c in features}


def stddev_expr(name: str, s: float | None) -> Column:
    """x / s, not centred; 0 when s is 0 or undefined."""
    x = F.col(quote(name)).cast("double")
    if s is None or s != s or s == 0.0:
        return F.when(x.isNotNull(), F.lit(0.0))
    return x / F.lit(s)


def minmax_scale(df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Label plus every feature rescaled to [0, 1] over ``df``'s rows.

    ``df`` holds ``label`` and the feature columns (see :func:`labelled_features`).
    """
    stats = fit_minmax(df, features)
    return df.select("label", _array([minmax_expr(c, *stats[c]) for c in features], features))


def standard_scale(df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Label plus every feature divided by its sample standard deviation (not centred)."""
    stats = fit_stddev(df, features)
    return df.select("label", _array([stddev_expr(c, stats[c]) for c in features], features))


def class_moments(
    df: DataFrame,
    features: Sequence[str],
    label_col: str = "label",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Per class (and ``keys``): count, mean, population variance, min and max of each feature.

    Features are unpivoted (see :func:`feature_cells`) and grouped by (keys,
    class, feature); partial aggregation merges the moments map-side, so the
    shuffle carries one row per group and task. Returns one row per feature and
    class: ``(*keys, feature, position, label, n, mean, variance, vmin, vmax)``.
    """
    if not features:
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        schema = ", ".join([f"{sql_name(k)} {types[k]}" for k in keys] + [
            "feature string", "position int", f"label {types[label_col]}", "n bigint",
            "mean double", "variance double", "vmin double", "vmax double",
        ])
        return df.sparkSession.createDataFrame([], schema)
    cells = feature_cells(df.withColumnRenamed(label_col, "_label"), features, [*keys, "_label"])
    moments = cells.groupBy(*keys, "_label", "position").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mean"),
        F.var_pop("x").alias("variance"),
        F.min("x").alias("vmin"),
        F.max("x").alias("vmax"),
    )
    return moments.select(
        *keys, _feature_name(F.col("position"), features).alias("feature"), "position",
        F.col("_label").alias("label"), "n", "mean", "variance", "vmin", "vmax",
    )


def merge_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge moments of disjoint row sets into moments per ``keys``, feature and class.

    Uses the exact parallel formula: n = sum n_j, m = sum n_j m_j / n,
    v = sum n_j (v_j + (m_j - m)^2) / n.
    """
    group = [*keys, "feature", "position", "label"]
    w = Window.partitionBy(*group)
    n_tot = F.sum("n").over(w)
    with_mean = moments.withColumn("_N", n_tot).withColumn("_M", F.sum(F.col("n") * F.col("mean")).over(w) / F.col("_N"))
    return with_mean.groupBy(*group).agg(
        F.sum("n").alias("n"),
        F.first("_M").alias("mean"),
        (F.sum(F.col("n") * (F.col("variance") + (F.col("mean") - F.col("_M")) ** 2)) / F.sum("n")).alias("variance"),
        F.min("vmin").alias("vmin"),
        F.max("vmax").alias("vmax"),
    )


def feature_grid(spark, features: Sequence[str], keys: dict[str, Sequence[int]] | None = None) -> DataFrame:
    """Every (key values, feature, position) a score table must hold, built locally.

    Its size is the product of the feature count and the key values given (for
    example k training folds), so it never grows with the data.
    """
    rows = [(c, i + 1) for i, c in enumerate(features)]
    schema = "feature string, position int"
    for name, values in (keys or {}).items():
        rows = [(v, *r) for v in values for r in rows]
        schema = f"{name} int, {schema}"
    return spark.createDataFrame(rows, schema)


def anova_scores(moments: DataFrame, keys: Sequence[str] = (), grid: DataFrame | None = None) -> DataFrame:
    """F statistic and rank of each feature (per ``keys``) from class moments.

    F is null when the within-class sum of squares is 0. Rank 1 is the strongest:
    a perfect separator (zero within-class spread, classes apart) first, then F
    descending, then constants and undefined F last; ties go to the lower
    position. ``grid`` (see :func:`feature_grid`) lists every feature to score,
    so a feature with no complete rows still gets a row with a null F.
    Returns ``(*keys, feature, position, f_value, rank)``.
    """
    feat = [*keys, "feature", "position"]
    w = Window.partitionBy(*feat)
    grand = moments.withColumn("_M", F.sum(F.col("n") * F.col("mean")).over(w) / F.sum("n").over(w))
    per = grand.groupBy(*feat).agg(
        F.sum("n").alias("N"),
        F.count(F.lit(1)).alias("G"),
        F.sum(F.col("n") * (F.col("mean") - F.col("_M")) ** 2).alias("between"),
        F.sum(F.col("n") * F.col("variance")).alias("within"),
        F.bool_and(F.col("vmin") == F.col("vmax")).alias("flat_classes"),
        F.min("vmin").alias("lo"),
        F.max("vmax").alias("hi"),
    )
    if grid is not None:
        per = grid.join(per, feat, "left")
    constant = F.col("lo") == F.col("hi")
    f_value = F.when(
        ~F.col("flat_classes"),
        F.try_divide(
            F.try_divide(F.col("between"), (F.col("G") - 1).cast("double")),
            F.try_divide(F.col("within"), (F.col("N") - F.col("G")).cast("double")),
        ),
    )
    scored = per.select(
        *feat,
        f_value.alias("f_value"),
        F.when(F.col("flat_classes") & ~constant & (F.col("G") > 1), 0)
        .when(f_value.isNotNull(), 1)
        .otherwise(2)
        .alias("_cat"),
    )
    order = Window.partitionBy(*keys).orderBy(F.col("_cat"), F.col("f_value").desc(), F.col("position"))
    return scored.select(*feat, "f_value", F.row_number().over(order).cast("int").alias("rank"))


def top_features(scores: DataFrame, k: int) -> list[str]:
    """Names of the k best-ranked features, in original column order."""
    rows = scores.where(F.col("rank") <= k).select("feature", "position").collect()
    return [r["feature"] for r in sorted(rows, key=lambda r: r["position"])]


def selected_features(
    df: DataFrame, features: Sequence[str], k: int, label_col: str = "label"
) -> tuple[list[str], DataFrame]:
    """Top-k features by F over ``df``'s rows, and the full score table."""
    scores = anova_scores(class_moments(df, features, label_col), grid=feature_grid(df.sparkSession, features))
    return top_features(scores, k), scores


def _complete_rows_sql(table: str, features: Sequence[str]) -> str:
    conds = " AND ".join(f'"{c}" IS NOT NULL AND NOT isnan("{c}"::DOUBLE) AND NOT isinf("{c}"::DOUBLE)' for c in features)
    cols = ", ".join(f'"{c}"::DOUBLE AS "{c}"' for c in features)
    return f"SELECT CASE WHEN label = 'ddos' THEN 1 ELSE 0 END AS label, {cols} FROM {table} WHERE {conds}"


def _class_moments_sql(table: str, features: Sequence[str]) -> str:
    parts = [
        f"SELECT '{c}' AS feature, CAST({i} AS INTEGER) AS position, label, count(*) AS n, avg(\"{c}\") AS mean, "
        f"var_pop(\"{c}\") AS variance, min(\"{c}\") AS vmin, max(\"{c}\") AS vmax FROM r GROUP BY label"
        for i, c in enumerate(features, 1)
    ]
    return f"WITH r AS ({_complete_rows_sql(table, features)}),\nm AS (\n" + "\nUNION ALL ".join(parts) + "\n)\n"


def _anova_scores_sql(table: str, features: Sequence[str]) -> str:
    listed = ", ".join(f"('{c}', {i})" for i, c in enumerate(features, 1))
    return _class_moments_sql(table, features) + f""",
g AS (
    SELECT feature, sum(n) AS nn, count(*) AS gg, sum(n * mean) / sum(n) AS mm, min(vmin) AS lo, max(vmax) AS hi,
           bool_and(vmin = vmax) AS flat
    FROM m GROUP BY feature
),
s AS (
    SELECT g.feature, sum(m.n * (m.mean - g.mm) ^ 2) AS between_ss, sum(m.n * m.variance) AS within_ss
    FROM m JOIN g USING (feature) GROUP BY g.feature
),
f AS (
    SELECT l.feature, CAST(l.position AS INTEGER) AS position, g.flat, g.lo, g.hi, g.gg,
           CASE WHEN NOT g.flat AND g.gg > 1 AND g.nn > g.gg
                THEN (s.between_ss / (g.gg - 1)) / (s.within_ss / (g.nn - g.gg)) END AS f_value
    FROM (VALUES {listed}) AS l(feature, position)
    LEFT JOIN g USING (feature) LEFT JOIN s USING (feature)
)
SELECT feature, position, f_value,
       CAST(row_number() OVER (ORDER BY CASE WHEN flat AND lo <> hi AND gg > 1 THEN 0
                                             WHEN f_value IS NOT NULL THEN 1 ELSE 2 END,
                                        f_value DESC, position) AS INTEGER) AS rank
FROM f
"""


# Reference SQL (DuckDB) over a ``flow_records`` view: per-class moments and ANOVA
# F ranks of the 63 features over the rows complete in all of them.
CLASS_FEATURE_MOMENTS_SQL = _class_moments_sql("flow_records", FEATURE_COLUMNS) + (
    "SELECT feature, label, n, mean, variance FROM m"
)
ANOVA_SCORES_SQL = _anova_scores_sql("flow_records", FEATURE_COLUMNS)
