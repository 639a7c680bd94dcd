"""Traffic reports over flow tables: daily volume, top talkers, repeats, class text.

Group-bys with distinct counts plan as a first aggregate on (group, value),
which spreads a hot group (an attacked host) over many tasks, followed by a
partial/final aggregate per group, so no single task receives a hot group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.cells import binary_label
from flowsieve.functions.times import parse_capture_time, wall_micros
from flowsieve.schema import FLOW_COLUMNS, POSITIVE_CLASS, quote


def _is_attack():
    return (F.col("label") == F.lit(POSITIVE_CLASS)).cast("bigint")


def tagged_union(tables: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Union of several flow tables' ``columns`` with a ``table_name`` column."""
    out = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("table_name"), *[quote(c) for c in columns])
        out = part if out is None else out.unionByName(part)
    return out


def daily_traffic(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and calendar day: flows, attack flows and share, distinct hosts, duration.

    Columns: table_name, day, flows, ddos_flows, ddos_share, sources, destinations, duration_sum.
    """
    u = tagged_union(tables, ["timestamp", "src_ip", "dst_ip", "flow_duration", "label"])
    g = u.groupBy("table_name", F.to_date(parse_capture_time(F.col("timestamp"))).alias("day")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum(_is_attack()).alias("ddos_flows"),
        F.count_distinct("src_ip").alias("sources"),
        F.count_distinct("dst_ip").alias("destinations"),
        F.sum("flow_duration").cast("bigint").alias("duration_sum"),
    )
    return g.select(
        "table_name", "day", "flows", F.coalesce("ddos_flows", F.lit(0)).alias("ddos_flows"),
        (F.coalesce("ddos_flows", F.lit(0)) / F.col("flows")).alias("ddos_share"),
        "sources", "destinations", "duration_sum",
    )


def top_destinations(df: DataFrame, k: int = 20) -> DataFrame:
    """The k destination hosts with most flows (ties by address), with attack share.

    Columns: rank, dst_ip, flows, ddos_flows, ddos_share, sources. The top k are
    taken with a bounded top-k (no global sort), then numbered.
    """
    g = df.groupBy("dst_ip").agg(
        F.count(F.lit(1)).alias("flows"),
        F.coalesce(F.sum(_is_attack()), F.lit(0)).alias("ddos_flows"),
        F.count_distinct("src_ip").alias("sources"),
    )
    top = g.orderBy(F.col("flows").desc(), F.col("dst_ip").asc_nulls_first()).limit(k)
    w = Window.orderBy(F.col("flows").desc(), F.col("dst_ip").asc_nulls_first())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "dst_ip",
        "flows",
        "ddos_flows",
        (F.col("ddos_flows") / F.col("flows")).alias("ddos_share"),
        "sources",
    )


def top_ports_per_protocol(df: DataFrame, k: int = 5) -> DataFrame:
    """Per protocol, the k destination ports with most flows (ties by port).

    Columns: protocol, rank, dst_port, flows, ddos_flows. Ports are first counted
    per (protocol, port); the per-protocol ranking then sees at most 65,536 rows
    per protocol, and Spark keeps only the top k per task before the shuffle.
    """
    g = df.groupBy("protocol", "dst_port").agg(
        F.count(F.lit(1)).alias("flows"), F.coalesce(F.sum(_is_attack()), F.lit(0)).alias("ddos_flows")
    )
    w = Window.partitionBy("protocol").orderBy(F.col("flows").desc(), F.col("dst_port").asc_nulls_first())
    ranked = g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("protocol", "rank", "dst_port", "flows", "ddos_flows")


def distinct_rows_with_counts(df: DataFrame) -> DataFrame:
    """Distinct full rows with their multiplicity (null equals null, NaN equals NaN)."""
    return df.groupBy(*[quote(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))


def flow_id_reuse(df: DataFrame) -> DataFrame:
    """Flow ids on more than one row, separating exact re-exports from reused tuples.

    Columns: flow_id, rows, distinct_rows, timestamps, exact_repeats. Rows are first
    collapsed to distinct full rows (shuffled on the whole row, so a hot flow id
    spreads over its distinct rows), then grouped per flow id.
    """
    d = distinct_rows_with_counts(df)
    g = d.groupBy("flow_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("timestamp").alias("timestamps"),
    )
    return g.where(F.col("rows") > 1).select(
        "flow_id", "rows", "distinct_rows", "timestamps", (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats")
    )


def duplicate_exports(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, rows occurring more than once, extra copies.

    Columns: table_name, rows, distinct_rows, repeated_groups, extra_copies.
    """
    out = None
    for name, df in tables.items():
        d = distinct_rows_with_counts(df)
        part = d.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("_copies") > 1).alias("repeated_groups"),
        ).select(
            F.lit(name).alias("table_name"), "rows", "distinct_rows", "repeated_groups",
            (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def label_spellings(tables: dict[str, DataFrame]) -> DataFrame:
    """Every raw class text per table with its count, share, binary label and normalized form.

    Columns: table_name, label_text, rows, share, label, normalized.
    """
    u = tagged_union(tables, ["label"])
    g = u.groupBy("table_name", F.col("label").alias("label_text")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("table_name"))
    return g.select(
        "table_name",
        "label_text",
        "rows",
        (F.col("rows") / total).alias("share"),
        binary_label(F.col("label_text")).alias("label"),
        F.lower(F.trim(F.col("label_text"))).alias("normalized"),
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table, repeats and rows with nulls included: ``(table_name, rows)``."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def describe_table(df: DataFrame) -> DataFrame:
    """One row per column in schema order: position, name, column count and row count.

    The row count is one aggregate; the column list is generated from it (no join).
    """
    names = df.columns
    cells = [F.struct(F.lit(i).alias("position"), F.lit(n).alias("column_name")) for i, n in enumerate(names, 1)]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(F.array(*cells)), F.lit(len(names)).alias("column_count"), "row_count").select(
        "position", "column_name", "column_count", "row_count"
    )


# Reference SQL (DuckDB) over ``flow_records`` and ``imbalanced_flows`` views.
ROW_COUNT_SQL = """
SELECT 'flow_records' AS table_name, count(*) AS rows FROM flow_records
UNION ALL SELECT 'imbalanced_flows' AS table_name, count(*) AS rows FROM imbalanced_flows
"""

LABEL_SPELLINGS_SQL = """
SELECT table_name, label AS label_text, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share,
       CASE WHEN label = 'ddos' THEN 1 ELSE 0 END AS label,
       lower(trim(label)) AS normalized
FROM (
    SELECT 'flow_records' AS table_name, label FROM flow_records
    UNION ALL SELECT 'imbalanced_flows' AS table_name, label FROM imbalanced_flows
) GROUP BY table_name, label
"""

TOP_DESTINATIONS_SQL = """
WITH g AS (
    SELECT dst_ip, count(*) AS flows, count(*) FILTER (WHERE label = 'ddos') AS ddos_flows,
           count(DISTINCT src_ip) AS sources
    FROM flow_records GROUP BY dst_ip
)
SELECT CAST(row_number() OVER (ORDER BY flows DESC, dst_ip ASC NULLS FIRST) AS INTEGER) AS rank,
       dst_ip, flows, ddos_flows, CAST(ddos_flows AS DOUBLE) / flows AS ddos_share, sources
FROM g QUALIFY rank <= 20
"""

TOP_PORTS_PER_PROTOCOL_SQL = """
WITH g AS (
    SELECT protocol, dst_port, count(*) AS flows, count(*) FILTER (WHERE label = 'ddos') AS ddos_flows
    FROM flow_records GROUP BY protocol, dst_port
)
SELECT protocol,
       CAST(row_number() OVER (PARTITION BY protocol ORDER BY flows DESC, dst_port ASC NULLS FIRST) AS INTEGER) AS rank,
       dst_port, flows, ddos_flows
FROM g QUALIFY rank <= 5
"""

DAILY_TRAFFIC_SQL = """
SELECT table_name, CAST(try_strptime(timestamp, '%d/%m/%Y %H:%M:%S') AS DATE) AS day,
       count(*) AS flows, count(*) FILTER (WHERE label = 'ddos') AS ddos_flows,
       CAST(count(*) FILTER (WHERE label = 'ddos') AS DOUBLE) / count(*) AS ddos_share,
       count(DISTINCT src_ip) AS sources, count(DISTINCT dst_ip) AS destinations,
       CAST(sum(flow_duration) AS BIGINT) AS duration_sum
FROM (
    SELECT 'flow_records' AS table_name, timestamp, label, src_ip, dst_ip, flow_duration FROM flow_records
    UNION ALL
    SELECT 'imbalanced_flows' AS table_name, timestamp, label, src_ip, dst_ip, flow_duration FROM imbalanced_flows
) GROUP BY ALL
"""

DESCRIBE_CAPTURE_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CAST(count(*) OVER () AS INTEGER) AS column_count,
       (SELECT count(*) FROM flow_records) AS row_count
FROM information_schema.columns WHERE table_name = 'flow_records'
"""

_ALL_COLUMNS = ", ".join(f'"{c}"' for c in FLOW_COLUMNS)

DUPLICATE_EXPORTS_SQL = f"""
WITH a AS (SELECT count(*) AS copies FROM flow_records GROUP BY {_ALL_COLUMNS}),
b AS (SELECT count(*) AS copies FROM imbalanced_flows GROUP BY {_ALL_COLUMNS})
SELECT 'flow_records' AS table_name, sum(copies) AS rows, count(*) AS distinct_rows,
       count_if(copies > 1) AS repeated_groups, sum(copies) - count(*) AS extra_copies FROM a
UNION ALL
SELECT 'imbalanced_flows', sum(copies), count(*), count_if(copies > 1), sum(copies) - count(*) FROM b
"""

FLOW_ID_REUSE_SQL = f"""
WITH d AS (SELECT flow_id, "timestamp", count(*) AS copies FROM flow_records GROUP BY {_ALL_COLUMNS})
SELECT flow_id, sum(copies) AS rows, count(*) AS distinct_rows, count(DISTINCT "timestamp") AS timestamps,
       sum(copies) - count(*) AS exact_repeats
FROM d GROUP BY flow_id HAVING sum(copies) > 1
"""


def attack_episodes(flows: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Group the attack flows against each host into episodes, in order of time.

    A flow more than ``gap_seconds`` after the one before it opens a new episode.
    Only a host's distinct seconds are put in order, so its window holds at most
    as many rows as the capture has seconds, however many flows hit it. Rows
    without a readable time are left out.

    Columns: dst_ip, started_at, ended_at, flows, sources, bytes.
    """
    size = F.coalesce("totlen_fwd_pkts", F.lit(0)) + F.coalesce("totlen_bwd_pkts", F.lit(0))
    attacks = flows.where(F.col("label") == POSITIVE_CLASS).select("dst_ip", "src_ip", parse_capture_time(F.col("timestamp")).alias("at"), size.alias("bytes"))
    per_source = attacks.where("at is not null").groupBy("dst_ip", "at", "src_ip").agg(F.count("*").alias("flows"), F.sum("bytes").alias("bytes"))
    order = Window.partitionBy("dst_ip").orderBy("at")
    moments = per_source.select("dst_ip", "at").distinct().withColumn("second", wall_micros(F.col("at")) / 1_000_000)
    opens = F.coalesce(F.col("second") - F.lag("second").over(order) > gap_seconds, F.lit(True))
    started = moments.withColumn("opened_at", F.when(opens, F.col("at"))).select("dst_ip", "at", F.max("opened_at").over(order).alias("started_at"))
    by_source = per_source.join(started, ["dst_ip", "at"]).groupBy("dst_ip", "started_at", "src_ip").agg(
        F.max("at").alias("ended_at"), F.sum("flows").alias("flows"), F.sum("bytes").alias("bytes")
    )
    return by_source.groupBy("dst_ip", "started_at").agg(
        F.max("ended_at").alias("ended_at"), F.sum("flows").alias("flows"), F.count("src_ip").alias("sources"), F.sum("bytes").alias("bytes")
    ).select("dst_ip", "started_at", "ended_at", "flows", "sources", "bytes")


# Episodes of attack flows by host, numbered by their gaps of over ten minutes.
ATTACK_EPISODES_SQL = """
WITH attacks AS (
    SELECT dst_ip, src_ip, try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') AS moment,
           coalesce(totlen_fwd_pkts, 0) + coalesce(totlen_bwd_pkts, 0) AS size
    FROM flow_records WHERE label = 'ddos'
), marked AS (
    SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY dst_ip ORDER BY moment) > INTERVAL 10 MINUTE, true) AS opens
    FROM attacks WHERE moment IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY dst_ip ORDER BY moment ROWS UNBOUNDED PRECEDING) AS episode FROM marked
)
SELECT dst_ip, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS flows,
       count(DISTINCT src_ip) AS sources, CAST(sum(size) AS BIGINT) AS bytes
FROM numbered GROUP BY dst_ip, episode
"""
