"""Cleaning: drop near-constant and sparse columns, then incomplete rows.

Cleaning is split into a *fit* step, which profiles every column in one scan
and decides which columns to drop, and a lazy *apply* step, which selects the
surviving columns and filters out rows with a missing cell. All shares are over
all rows, before anything is dropped.

A column is *dominant* when its most frequent value (all missing cells counting
as one value) covers at least ``predominance_threshold`` of the rows, and
*sparse* when its missing share exceeds ``nan_threshold``. Columns named in
``keep`` (the class label by default) are never dropped.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.cells import is_non_finite_type, sql_is_missing, sql_name, sql_value
from flowsieve.operators.profile import profile_stats
from flowsieve.schema import LABEL_COLUMN, quote

DECISION_SCHEMA = (
    "position int, column_name string, distinct_count bigint, mode string, "
    "mode_share double, missing_share double, dropped string"
)


@dataclass(frozen=True)
class CleaningPlan:
    """Column decisions of a fitted cleaning; ``report`` has one row per input column."""

    columns: list[str]
    dropped: dict[str, str]
    report: list[tuple]

    @property
    def kept(self) -> list[str]:
        return [c for c in self.columns if c not in self.dropped]


def dominant_flags(df: DataFrame, threshold: float = 0.95, keep: Iterable[str] = (LABEL_COLUMN,)) -> DataFrame:
    """Per column: mode share and whether it is near-constant (share >= threshold).

    Columns: column_name, mode_share, dropped. Columns in ``keep`` are never dropped.
    """
    names = df.columns
    keep = set(keep)
    stats = profile_stats(df)
    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("position"))
    share = F.col("mode_count") / F.col("rows")
    return stats.select(
        name.alias("column_name"),
        share.alias("mode_share"),
        F.coalesce((share >= F.lit(threshold)) & ~name.isin(*keep) if keep else share >= F.lit(threshold), F.lit(False)).alias("dropped"),
    )


def sparse_flags(df: DataFrame, threshold: float = 0.05, keep: Iterable[str] = (LABEL_COLUMN,)) -> DataFrame:
    """Per column: missing share and whether it exceeds the threshold (strictly).

    Columns: column_name, missing_share, dropped. Columns in ``keep`` are never dropped.
    """
    from flowsieve.operators.profile import missing_rates

    keep = set(keep)
    rates = missing_rates(df)
    flag = F.coalesce(F.col("missing_share") > F.lit(threshold), F.lit(False))
    if keep:
        flag = flag & ~F.col("column_name").isin(*keep)
    return rates.select("column_name", "missing_share", flag.alias("dropped"))


def drop_flagged(df: DataFrame, flags: DataFrame) -> DataFrame:
    """``df`` without the columns whose ``dropped`` flag is set; input order kept.

    Collects one name per dropped column (bounded by the column count).
    """
    dropped = {r["column_name"] for r in flags.where(F.col("dropped")).select("column_name").collect()}
    return df.select(*[quote(c) for c in df.columns if c not in dropped])


def fit_cleaning(
    df: DataFrame,
    predominance_threshold: float = 0.95,
    nan_threshold: float = 0.05,
    keep: Iterable[str] = (LABEL_COLUMN,),
) -> CleaningPlan:
    """Profile every column in one scan and decide which to drop.

    Returns a :class:`CleaningPlan`; an empty table drops nothing.
    """
    names = df.columns
    keep = set(keep)
    stats = {r["position"]: r for r in profile_stats(df).collect()}
    dropped: dict[str, str] = {}
    report = []
    for pos, name in enumerate(names, 1):
        r = stats[pos]
        if not r["rows"]:
            report.append((pos, name, 0, None, None, None, None))
            continue
        mode_share = r["mode_count"] / r["rows"]
        missing_share = r["missing"] / r["rows"]
        decision = None
        if name not in keep:
            if mode_share >= predominance_threshold:
                decision = "dominant"
            elif missing_share > nan_threshold:
                decision = "sparse"
        if decision:
            dropped[name] = decision
        report.append((pos, name, int(r["distinct_count"]), r["mode"], float(mode_share), float(missing_share), decision))
    return CleaningPlan(columns=list(names), dropped=dropped, report=report)


def find_dropped(
    df: DataFrame,
    predominance_threshold: float = 0.95,
    nan_threshold: float = 0.05,
    keep: Iterable[str] = (LABEL_COLUMN,),
) -> dict[str, str]:
    """The columns that :func:`fit_cleaning` drops, each with its reason, without counting every value.

    A value that fills most of a column comes out first in a sketch of a few
    dozen frequent values, which never counts it too low. Only columns whose
    first value may reach the threshold are then counted exactly. Needs a
    threshold of at least 0.6, below which a sketch may miss the value.
    """
    if predominance_threshold < 0.6:
        return fit_cleaning(df, predominance_threshold, nan_threshold, keep).dropped
    keep = set(keep)
    fields = [f for f in df.schema.fields if f.name not in keep]
    if not fields:
        return {}
    value = {f.name: sql_value(f.name, f.dataType) for f in fields}
    first = df.selectExpr(
        "count(*) AS n",
        *[f"get(approx_top_k({value[f.name]}, 1, 64), 0) AS top{i}" for i, f in enumerate(fields)],
        *[f"count_if({sql_is_missing(f.name, f.dataType)}) AS missing{i}" for i, f in enumerate(fields)],
    ).first()
    if not first["n"]:
        return {}
    least = predominance_threshold * first["n"]
    usual = {f.name: first[f"top{i}"]["item"] for i, f in enumerate(fields) if first[f"top{i}"] and first[f"top{i}"]["count"] >= least}
    counts = df.select(*[F.count_if(F.expr(value[c]).eqNullSafe(F.lit(v))).alias(c) for c, v in usual.items()]).first() if usual else {}
    dropped = {}
    for i, f in enumerate(fields):
        if f.name in usual and counts[f.name] / first["n"] >= predominance_threshold:
            dropped[f.name] = "dominant"
        elif first[f"missing{i}"] / first["n"] > nan_threshold:
            dropped[f.name] = "sparse"
    return dropped


def drop_incomplete_rows(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Rows with no missing cell (null; NaN or infinity in floating columns) in ``subset``.

    ``subset`` defaults to every column. Values are not changed.
    """
    subset = list(subset) if subset is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    if not subset:
        return df
    # One comparison covers null, NaN and infinity. Longer tests of wide tables make methods that Java doesn't compile.
    return df.where(" AND ".join(f"abs({sql_name(c)}) < double('inf')" if is_non_finite_type(types[c]) else f"{sql_name(c)} IS NOT NULL" for c in subset))


def apply_cleaning(df: DataFrame, plan: CleaningPlan) -> DataFrame:
    """Keep the surviving columns in input order and the rows complete in them."""
    kept = plan.kept
    return drop_incomplete_rows(df.select(*[quote(c) for c in kept]), kept)


def cleaning_report(spark: SparkSession, plan: CleaningPlan) -> DataFrame:
    """The plan's per-column decisions as a DataFrame (one row per input column)."""
    return spark.createDataFrame(plan.report, DECISION_SCHEMA)


def clean_table(
    df: DataFrame,
    predominance_threshold: float = 0.95,
    nan_threshold: float = 0.05,
    keep: Iterable[str] = (LABEL_COLUMN,),
) -> tuple[DataFrame, CleaningPlan]:
    """Fit and apply cleaning: returns the lazy cleaned table and its plan."""
    plan = fit_cleaning(df, predominance_threshold, nan_threshold, keep)
    return apply_cleaning(df, plan), plan


def clean_capture(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    predominance_threshold: float = 0.95,
    nan_threshold: float = 0.05,
    keep: Iterable[str] = (LABEL_COLUMN,),
) -> DataFrame:
    """Cleaning job: profile the Parquet table at ``input_path``, write the cleaned
    table to ``output_path`` (default ``<input>_cleaned``, replaced if present) and
    return the per-column report.

    Two scans in total: one profiling aggregate and one filtered write.
    """
    if output_path is None:
        output_path = input_path.rstrip("/") + "_cleaned"
    if output_path.rstrip("/") == input_path.rstrip("/"):
        raise ValueError("output path must differ from the input path")
    from flowsieve.sources.tables import read_flow_table

    df = read_flow_table(spark, input_path)
    cleaned, plan = clean_table(df, predominance_threshold, nan_threshold, keep)
    cleaned.write.mode("overwrite").parquet(output_path)
    return cleaning_report(spark, plan)


def column_decisions(
    df: DataFrame,
    predominance_threshold: float = 0.95,
    nan_threshold: float = 0.05,
    keep: Iterable[str] = (LABEL_COLUMN,),
) -> DataFrame:
    """Lazy per-column cleaning decision of a table, from its one-scan profile.

    Columns: position, column_name, missing_share, mode, mode_share, decision
    ('dominant', 'sparse' or 'keep').
    """
    names = df.columns
    keep = list(keep)
    stats = profile_stats(df)
    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("position"))
    mode_share = F.col("mode_count") / F.col("rows")
    missing_share = F.col("missing") / F.col("rows")
    decision = F.when(name.isin(*keep), F.lit("keep")) if keep else None
    rule = F.when(mode_share >= F.lit(predominance_threshold), F.lit("dominant")).when(
        missing_share > F.lit(nan_threshold), F.lit("sparse")
    ).otherwise(F.lit("keep"))
    decision = decision.otherwise(rule) if decision is not None else rule
    return stats.select(
        F.col("position").cast("int").alias("position"),
        name.alias("column_name"),
        missing_share.alias("missing_share"),
        "mode",
        mode_share.alias("mode_share"),
        decision.alias("decision"),
    )


def compare_profiles(main: DataFrame, skewed: DataFrame, **thresholds) -> DataFrame:
    """Side-by-side profile and cleaning decision of two tables with the same columns.

    Columns in ``main``'s order: column_name, main_/skewed_ missing_share, mode,
    mode_share and decision, and ``differs`` when the decisions differ.
    """
    a = column_decisions(main, **thresholds)
    b = column_decisions(skewed, **thresholds).drop("position")
    sides = {}
    for prefix, side in (("main", a), ("skewed", b)):
        sides[prefix] = side.select(
            *(["position"] if prefix == "main" else []),
            "column_name",
            *[F.col(c).alias(f"{prefix}_{c}") for c in ("missing_share", "mode", "mode_share", "decision")],
        )
    j = sides["main"].join(sides["skewed"], "column_name", "left")
    return j.orderBy("position").select(
        "column_name",
        "main_missing_share", "skewed_missing_share",
        "main_mode", "skewed_mode",
        "main_mode_share", "skewed_mode_share",
        "main_decision", "skewed_decision",
        (~F.col("main_decision").eqNullSafe(F.col("skewed_decision"))).alias("differs"),
    )
