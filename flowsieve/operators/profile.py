"""Column profiling of wide tables in one scan.

All per-column statistics of a table (value frequencies, distinct counts, modes,
missing shares) come from a single plan: the table is unpivoted to
``(position, value)`` pairs, one typed unpivot per value kind (integral,
floating, text), and grouped once. Partial aggregation on the map side collapses
repeated values before the shuffle, so a dominant value or a hot column costs
one row per map task, not one per cell. Numbers are shuffled as 8-byte keys;
value text is produced after aggregation.

Missing cells (null; NaN or infinity in floating columns) form one group per
column whose value is null; -0.0 and 0.0 are one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsieve.functions.cells import (
    is_missing,
    is_non_finite_type,
    normalized_double,
    sql_is_missing,
    sql_name,
    sql_string_literal,
    sql_value,
)
from flowsieve.schema import FLOW_COLUMNS, quote

PROFILE_SCHEMA = "position int, column_name string"


def column_list(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: 1-based position and exact name (schema metadata only)."""
    rows = [(i, f.name) for i, f in enumerate(df.schema.fields, 1)]
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def _name_of(position: Column, names: list[str]) -> Column:
    lookup = F.expr("array(" + ", ".join(sql_string_literal(n) for n in names) + ")")
    return F.element_at(lookup, position)


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "i"
    if is_non_finite_type(dtype):
        return "d"
    return "s"


def _typed_cells(df: DataFrame, kind: str, fields: list[tuple[int, T.StructField]]) -> DataFrame:
    """Unpivot the columns of one value kind to ``(position, v)`` rows.

    One typed array per row is exploded, so the grouping key that follows is a
    single primitive column; the scan reads only these columns.
    """
    values = ", ".join(sql_value(f.name, f.dataType) for _, f in fields)
    positions = ", ".join(str(i) for i, _ in fields)
    cells = df.selectExpr(f"posexplode(array({values})) AS (k, v)")
    return cells.selectExpr(f"element_at(array({positions}), k + 1) AS position", "v")


def value_frequencies(df: DataFrame) -> DataFrame:
    """Frequency of every value in every column.

    Returns ``(position int, i bigint, d double, s string, count bigint)``: one of
    ``i`` (integral columns), ``d`` (floating columns, -0.0 read as 0.0) or ``s``
    (text and every other type, as text) holds the value; all three are null for
    the missing group. Columns are unpivoted per value kind, so each shuffle key is
    one primitive column and each kind's scan reads only its own columns.
    """
    groups: dict[str, list[tuple[int, T.StructField]]] = {"i": [], "d": [], "s": []}
    for i, f in enumerate(df.schema.fields, 1):
        groups[_kind(f.dataType)].append((i, f))
    types = {"i": "bigint", "d": "double", "s": "string"}
    out = None
    for kind, fields in groups.items():
        if not fields:
            continue
        counted = (
            _typed_cells(df, kind, fields)
            .groupBy("position", "v")
            .agg(F.count(F.lit(1)).alias("count"))
        )
        part = counted.select(
            "position",
            *[(F.col("v") if k == kind else F.lit(None)).cast(t).alias(k) for k, t in types.items()],
            "count",
        )
        out = part if out is None else out.unionByName(part)
    if out is None:
        return df.sparkSession.createDataFrame([], "position int, i bigint, d double, s string, count bigint")
    return out


def value_cells(df: DataFrame) -> DataFrame:
    """Every cell of ``df`` as ``(position, i, d, s)`` from a single unpivot of all columns.

    Used where one source must feed one aggregate (a stream); batch profiling
    unpivots per value kind instead.
    """
    cells = []
    for i, f in enumerate(df.schema.fields, 1):
        v = sql_value(f.name, f.dataType)
        kind = _kind(f.dataType)
        parts = {k: ("CAST(NULL AS BIGINT)" if k == "i" else "CAST(NULL AS DOUBLE)" if k == "d" else "CAST(NULL AS STRING)") for k in "ids"}
        parts[kind] = v
        cells.append(f"named_struct('position', {i}, 'i', {parts['i']}, 'd', {parts['d']}, 's', {parts['s']})")
    return df.selectExpr("inline(array(" + ", ".join(cells) + "))")


def key_text(i: Column, d: Column, s: Column) -> Column:
    """Text of a value held in one of the typed columns i, d, s (null when all are null)."""
    return F.coalesce(i.cast("string"), d.cast("string"), s)


def value_counts(df: DataFrame) -> DataFrame:
    """Frequency of every value of every column: ``(column_name, value, count)``.

    ``value`` is the value as text (integers in decimal, doubles as Spark prints
    them, text unchanged); the missing group is one row with a null value.
    """
    names = df.columns
    freq = value_frequencies(df)
    return freq.select(
        _name_of(F.col("position"), names).alias("column_name"),
        key_text(F.col("i"), F.col("d"), F.col("s")).alias("value"),
        F.col("count"),
    )


def _mode_order() -> Column:
    """Sort key whose minimum is the mode: highest count, then null first, then the
    smaller value (numerically for floating columns, as text otherwise)."""
    i, d, s = F.col("i"), F.col("d"), F.col("s")
    return F.struct(
        (-F.col("count")).alias("neg_count"),
        (i.isNotNull() | d.isNotNull() | s.isNotNull()).alias("present"),
        d.alias("number"),
        key_text(i, d, s).alias("text"),
        F.col("count").alias("count"),
    )


def profile_stats(df: DataFrame) -> DataFrame:
    """Per-column statistics from one frequency aggregate.

    Returns ``(position, rows, distinct_count, missing, has_missing, mode, mode_count)``
    with one row per column; those of an empty table have no ``rows`` and no mode.
    """
    freq = value_frequencies(df)
    absent = F.col("i").isNull() & F.col("d").isNull() & F.col("s").isNull()
    best = F.min(_mode_order()).alias("best")
    agg = freq.groupBy("position").agg(
        F.sum("count").alias("rows"),
        F.count(F.lit(1)).alias("distinct_count"),
        F.coalesce(F.sum(F.when(absent, F.col("count"))), F.lit(0)).cast("bigint").alias("missing"),
        best,
    )
    every = df.sparkSession.range(1, len(df.columns) + 1).select(F.col("id").cast("int").alias("position"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return every.join(agg, "position", "left").select(
        "position",
        "rows",
        count("distinct_count"),
        count("missing"),
        (F.coalesce("missing", F.lit(0)) > 0).alias("has_missing"),
        F.col("best.text").alias("mode"),
        F.col("best.count").alias("mode_count"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Distinct count, mode and mode share of every column, in one pass.

    Columns: position, column_name, distinct_count, mode, mode_count, mode_share.
    An empty table gives no rows, as its columns have no mode.
    """
    names = df.columns
    stats = profile_stats(df).where("rows is not null")
    return stats.select(
        F.col("position").cast("int").alias("position"),
        _name_of(F.col("position"), names).alias("column_name"),
        F.col("distinct_count").cast("bigint").alias("distinct_count"),
        "mode",
        F.col("mode_count").cast("bigint").alias("mode_count"),
        (F.col("mode_count") / F.col("rows")).alias("mode_share"),
    )


def column_mode(df: DataFrame) -> DataFrame:
    """Most frequent value of each column: ``(column_name, mode, mode_count)``."""
    return column_profile(df).select("column_name", "mode", "mode_count")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Distinct values per column, all missing cells counting as one value.

    Columns: position, column_name, distinct_count, has_missing.
    """
    names = df.columns
    stats = profile_stats(df)
    return stats.select(
        F.col("position").cast("int").alias("position"),
        _name_of(F.col("position"), names).alias("column_name"),
        F.col("distinct_count").cast("bigint").alias("distinct_count"),
        "has_missing",
    )


def _sql_wide_to_long(wide: DataFrame, names: list[str], fields: dict[str, list[str]]) -> DataFrame:
    """One row per column from a one-row aggregate whose columns are named in ``fields``."""
    structs = []
    for i, n in enumerate(names):
        parts = [f"'position', {i + 1}", f"'column_name', {sql_string_literal(n)}"]
        parts += [f"'{k}', {sql_name(cols[i])}" for k, cols in fields.items()]
        structs.append("named_struct(" + ", ".join(parts) + ")")
    return wide.selectExpr("inline(array(" + ", ".join(structs) + "))")


def missing_rates(df: DataFrame) -> DataFrame:
    """Share of missing cells per column, from one global aggregate (no unpivot).

    Columns: column_name, missing, missing_share (null for an empty table).
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.expr(f"count_if({sql_is_missing(f.name, f.dataType)})").alias(f"_m{i}") for i, f in enumerate(fields, 1)
    ]
    wide = df.agg(*aggs)
    long = _sql_wide_to_long(wide, df.columns, {"missing": [f"_m{i}" for i in range(1, len(fields) + 1)], "rows": ["_rows"] * len(fields)})
    return long.select(
        "column_name",
        "missing",
        F.when(F.col("rows") > 0, F.col("missing") / F.col("rows")).alias("missing_share"),
    )


def missing_breakdown(df: DataFrame) -> DataFrame:
    """Counts of each kind of missing or non-finite cell per column, in one aggregate.

    Columns: column_name, rows, nulls, nans, pos_inf, neg_inf. A NaN is never
    counted as null; the last three are 0 for non-floating columns.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    kinds: dict[str, list[str]] = {"rows": [], "nulls": [], "nans": [], "pos_inf": [], "neg_inf": []}
    for i, f in enumerate(fields, 1):
        c = sql_name(f.name)
        aggs.append(F.expr(f"count_if({c} IS NULL)").alias(f"_n{i}"))
        kinds["rows"].append("_rows")
        kinds["nulls"].append(f"_n{i}")
        if is_non_finite_type(f.dataType):
            aggs += [
                F.expr(f"count_if(isnan({c}))").alias(f"_nan{i}"),
                F.expr(f"count_if({c} = double('inf'))").alias(f"_pi{i}"),
                F.expr(f"count_if({c} = double('-inf'))").alias(f"_ni{i}"),
            ]
            kinds["nans"].append(f"_nan{i}")
            kinds["pos_inf"].append(f"_pi{i}")
            kinds["neg_inf"].append(f"_ni{i}")
        else:
            for k in ("nans", "pos_inf", "neg_inf"):
                kinds[k].append("_zero")
    wide = df.agg(*aggs).withColumn("_zero", F.lit(0).cast("bigint"))
    long = _sql_wide_to_long(wide, df.columns, kinds)
    return long.select("column_name", "rows", "nulls", "nans", "pos_inf", "neg_inf")


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct present values per column.

    Missing cells are not counted; -0.0 equals 0.0. Cells are unpivoted per value
    kind and sketched per column; sketches merge map-side, so the shuffle carries
    one sketch per column and task, never the values. Columns: column_name,
    approx_distinct.
    """
    names = df.columns
    groups: dict[str, list[tuple[int, T.StructField]]] = {"i": [], "d": [], "s": []}
    for i, f in enumerate(df.schema.fields, 1):
        groups[_kind(f.dataType)].append((i, f))
    out = None
    for kind, fields in groups.items():
        if not fields:
            continue
        part = _typed_cells(df, kind, fields).groupBy("position").agg(
            F.approx_count_distinct("v", rsd).alias("approx_distinct")
        )
        out = part if out is None else out.unionByName(part)
    # Every column appears even when the table is empty.
    listed = df.sparkSession.createDataFrame([(i,) for i in range(1, len(names) + 1)], "position int")
    return listed.join(out, "position", "left").select(
        _name_of(F.col("position"), names).alias("column_name"),
        F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct"),
    )


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_quantiles_by_label(
    df: DataFrame, features: list[str], label_col: str = "label", accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of each feature per class over present values.

    ``df`` holds the binary ``label`` and the features. Missing values (null, NaN,
    infinity) are ignored; the rank error is at most n / ``accuracy``. The
    quantile sketches merge map-side per class. One row for each feature and label
    0 and 1, with columns column_name, label, n, q01, q25, q50, q75, q99 (null for
    a class without values).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(features):
        v = F.when(~is_missing(F.col(quote(c)), types[c]), F.col(quote(c)).cast("double"))
        aggs += [F.count(v).alias(f"_n{i}"), F.percentile_approx(v, list(QUANTILES), accuracy).alias(f"_q{i}")]
    wide = df.groupBy(F.col(label_col).alias("_g_label")).agg(*aggs)
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("n"),
            *[F.col(f"_q{i}")[j].alias(name) for j, name in enumerate(("q01", "q25", "q50", "q75", "q99"))],
        )
        for i, c in enumerate(features)
    ]
    found = wide.select(F.col("_g_label").alias("label"), F.inline(F.array(*cells)))
    every = df.sparkSession.createDataFrame([(c, label) for c in features for label in (0, 1)], "column_name string, label int")
    return every.join(found, ["column_name", "label"], "left").select(
        "column_name", "label", F.coalesce("n", F.lit(0)).alias("n"), "q01", "q25", "q50", "q75", "q99"
    )


def _sql_missing(c: str) -> str:
    from flowsieve.schema import DOUBLE_COLUMNS

    return f'"{c}" IS NULL' + (f' OR isnan("{c}") OR isinf("{c}")' if c in DOUBLE_COLUMNS else "")


def _sql_key(c: str) -> str:
    """A cell as a grouping key: null for every missing cell, -0.0 read as 0.0."""
    from flowsieve.schema import DOUBLE_COLUMNS

    if c in DOUBLE_COLUMNS:
        return f'CASE WHEN {_sql_missing(c)} THEN NULL WHEN "{c}" = 0 THEN 0.0 ELSE "{c}" END'
    return f'"{c}"'


def _missing_rates_sql(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_sql_missing(c)}) AS missing, count(*) AS n FROM {table}"
        )
    body = "\nUNION ALL ".join(parts)
    return f"SELECT column_name, missing, CAST(missing AS DOUBLE) / n AS missing_share FROM (\n{body}\n)"


def _distinct_counts_sql(table: str, columns: list[str]) -> str:
    parts = []
    for i, c in enumerate(columns, 1):
        parts.append(
            f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, "
            f"count(DISTINCT {_sql_key(c)}) + CASE WHEN count_if({_sql_missing(c)}) > 0 THEN 1 ELSE 0 END AS distinct_count, "
            f"count_if({_sql_missing(c)}) > 0 AS has_missing FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


def _missing_breakdown_sql(tables: list[str], columns: list[str]) -> str:
    from flowsieve.schema import DOUBLE_COLUMNS

    parts = []
    for t in tables:
        for c in columns:
            if c in DOUBLE_COLUMNS:
                kinds = (f'count_if(isnan("{c}")) AS nans, count_if("{c}" = \'inf\'::DOUBLE) AS pos_inf, '
                         f'count_if("{c}" = \'-inf\'::DOUBLE) AS neg_inf')
            else:
                kinds = "0 AS nans, 0 AS pos_inf, 0 AS neg_inf"
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f'count_if("{c}" IS NULL) AS nulls, {kinds} FROM {t}'
            )
    return "\nUNION ALL ".join(parts)


def _sparse_columns_sql(table: str, columns: list[str], threshold: float, keep: str) -> str:
    return (
        f"SELECT column_name, missing_share, missing_share > {threshold} AND column_name <> '{keep}' AS dropped "
        f"FROM ({_missing_rates_sql(table, columns)})"
    )


def _dominant_columns_sql(table: str, columns: list[str], threshold: float, keep: str) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(max(k) AS DOUBLE) / sum(k) AS mode_share "
            f"FROM (SELECT count(*) AS k FROM {table} GROUP BY {_sql_key(c)})"
        )
    body = "\nUNION ALL ".join(parts)
    return (
        f"SELECT column_name, mode_share, mode_share >= {threshold} AND column_name <> '{keep}' AS dropped "
        f"FROM (\n{body}\n)"
    )


# Reference SQL (DuckDB) over ``flow_records`` and ``imbalanced_flows`` views:
# missing cells, distinct values (missing as one), each kind of non-finite cell,
# and the sparse (missing share > 0.05) and near-constant (mode share >= 0.95)
# column decisions, the label always kept.
MISSING_RATES_SQL = _missing_rates_sql("flow_records", FLOW_COLUMNS)
DISTINCT_COUNTS_SQL = _distinct_counts_sql("flow_records", FLOW_COLUMNS)
MISSING_BREAKDOWN_SQL = _missing_breakdown_sql(["flow_records", "imbalanced_flows"], FLOW_COLUMNS)
SPARSE_COLUMNS_SQL = _sparse_columns_sql("flow_records", FLOW_COLUMNS, 0.05, "label")
DOMINANT_COLUMNS_SQL = _dominant_columns_sql("flow_records", FLOW_COLUMNS, 0.95, "label")
