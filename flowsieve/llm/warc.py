"""Read web archive records, and give "not modified" ones the content that they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.llm.texts import filled, lower_ascii
from flowsieve.session import new_work_dir

LINE, BLANK = "\r\n", "\r\n\r\n"
VERSION = "WARC/1.1"

#: Headers of a "not modified" answer that replace those of the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")

#: Captures of one URL are searched in stretches of this many seconds, so none of them has to meet in one task.
STRETCH_SECONDS = 86_400


def read_records(spark: SparkSession, path: str, version: str = VERSION) -> DataFrame:
    """Records of uncompressed or gzipped archive files, one string ``record`` each, without the version line.

    All files must be of that ``version``, such as ``WARC/1.0``; a file of
    another one raises an error, as its records can't be told apart.
    """
    lines = spark.read.option("lineSep", f"{version}{LINE}").text(path)
    other = F.raise_error(F.concat(F.lit(f"expected records of {version}, found "), F.substring_index("value", LINE, 1)))
    return lines.where("value <> ''").select(F.when(F.col("value").startswith("WARC/"), other).otherwise(F.col("value")).alias("record"))


def headers_of(block: Column) -> Column:
    """Header lines as an array of (name in lower case, value), in order."""
    named = F.filter(F.split(block, LINE), lambda line: F.instr(line, ":") > 0)
    return F.transform(named, lambda line: F.struct(F.trim(F.lower(F.substring_index(line, ":", 1))).alias("name"), F.trim(line.substr(F.instr(line, ":") + 1, F.length(line))).alias("value")))


def header(headers: str | Column, name: str) -> Column:
    """Value of the first header of that name, or null."""
    return F.get(F.filter(headers, lambda h: h["name"] == name), F.lit(0))["value"]


def _after(text: Column, mark: str) -> Column:
    """What follows the first ``mark``; empty without one."""
    return F.when(F.instr(text, mark) > 0, text.substr(F.instr(text, mark) + len(mark), F.length(text))).otherwise("")


def parse_records(records: DataFrame, record: str = "record") -> DataFrame:
    """Split records into ``record_id``, ``kind``, ``url``, ``captured_at``, ``digest``, ``status``, ``headers`` and ``payload``.

    Fields that a record lacks are null; a null record gives nulls and no headers.
    """
    text = filled(record)
    parts = records.select(headers_of(F.substring_index(text, BLANK, 1)).alias("own"), _after(text, BLANK).alias("http"))
    parts = parts.select("own", F.substring_index("http", BLANK, 1).alias("answer"), _after(F.col("http"), BLANK).alias("body"))
    return parts.select(
        header("own", "warc-record-id").alias("record_id"),
        header("own", "warc-type").alias("kind"),
        header("own", "warc-target-uri").alias("url"),
        F.try_to_timestamp(header("own", "warc-date")).alias("captured_at"),
        header("own", "warc-payload-digest").alias("digest"),
        F.regexp_extract("answer", r"^HTTP/\S+ (\d{3})", 1).try_cast("int").alias("status"),
        headers_of(F.col("answer")).alias("headers"),
        F.when(F.endswith("body", F.lit(BLANK)), F.expr(f"left(body, length(body) - {len(BLANK)})")).otherwise(F.col("body")).alias("payload"),
    )


def canonical_url(url: str) -> Column:
    """The URL with scheme and host in lower case, sorted query parameters, and no fragment, user, default port or empty query."""
    bare = F.substring_index(F.col(url), "#", 1)
    scheme = lower_ascii(F.regexp_extract(bare, r"^([A-Za-z][\w+.-]*)://", 1))
    host = F.regexp_replace(lower_ascii(F.regexp_extract(bare, r"://(?:[^/?]*@)?([^/?]*)", 1)), r":(80|443)?$", "")
    path = F.regexp_extract(bare, r"://[^/?]*([^?]*)", 1)
    query = F.array_join(F.array_sort(F.filter(F.split(_after(bare, "?"), "&"), lambda p: p != "")), "&")
    full = F.concat(scheme, F.lit("://"), host, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))
    return F.when(bare.contains("://"), full).otherwise(bare)


def _same_content() -> Column:
    """Whether the validators of a revisit agree with those of the response ``found``; a revisit without any agrees."""
    strong = lambda tag: F.regexp_replace(tag, "^W/", "")
    pairs = (
        (strong(header("headers", "etag")), strong(header("found.headers", "etag"))),
        (header("headers", "last-modified"), header("found.headers", "last-modified")),
        (F.col("digest"), F.col("found.digest")),
    )
    return F.coalesce(*(F.when(own.isNotNull() & other.isNotNull(), own == other) for own, other in pairs), F.lit(True))


def _written_once(records: DataFrame) -> DataFrame:
    """The same rows, read from a table in the shared folder."""
    path = new_work_dir(records.sparkSession, "records")
    records.write.parquet(path)
    return records.sparkSession.read.schema(records.schema).parquet(path)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join every revisit to the latest response captured before it under the same canonical URL.

    ``records`` has the columns of :func:`parse_records`. Responses with a
    status of 200 to 299 are full. A revisit whose strongest validator that both
    have (entity tag, modification time, payload digest) agrees takes over the
    response's status, payload and headers, updated by its own where HTTP
    permits; of two responses of the same time, the one with the larger id counts.

    Returns one row per record: its id, kind, url, captured_at, ``source_id``
    (the response that the content is from), ``outcome`` (``full``,
    ``resolved``, ``changed`` if validators differ, ``missing`` without an
    earlier response, or ``other``), status, headers and payload. Revisits without
    url or time are missing; records repeated with their id count once as a source.

    The records are written once to the shared folder, so none is parsed again for
    each step that needs some of its columns.
    """
    is_full = (F.col("kind") == "response") & F.col("status").between(200, 299)
    keyed = records.withColumns({
        "is_full": F.coalesce(is_full, F.lit(False)),
        "is_revisit": F.coalesce(F.col("kind") == "revisit", F.lit(False)),
        "key": F.xxhash64(canonical_url("url")),
        "at": F.unix_micros("captured_at"),
    })
    keyed = _written_once(keyed)
    times = keyed.where("url is not null and at is not null and (is_full and record_id is not null or is_revisit)").select(
        "key", "at", "record_id", "is_revisit", F.floor(F.col("at") / (STRETCH_SECONDS * 1_000_000)).alias("stretch"), F.when(F.col("is_full"), F.struct("at", "record_id")).alias("full")
    )
    # The latest response of each stretch is carried into the later ones.
    stretches = times.groupBy("key", "stretch").agg(F.max("full").alias("latest"))
    earlier = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = stretches.select("key", "stretch", F.max("latest").over(earlier).alias("carried"))
    within = Window.partitionBy("key", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = times.withColumn("latest", F.max("full").over(within)).where("is_revisit").join(carried, ["key", "stretch"])
    found = found.select("key", "at", F.coalesce("latest", "carried")["record_id"].alias("source_id")).where("source_id is not null").distinct()

    sources = keyed.where("is_full").join(found.select(F.col("source_id").alias("record_id")).distinct(), "record_id", "left_semi")
    sources = sources.groupBy(F.col("record_id").alias("source_id")).agg(F.max_by(F.struct("status", "headers", "digest", "payload"), F.struct("at", F.xxhash64("payload"))).alias("found"))
    revisits = keyed.where("is_revisit").join(found, ["key", "at"], "left").join(sources, "source_id", "left")

    known = F.col("found").isNotNull()
    resolved = known & _same_content()
    permitted = F.filter("headers", lambda h: h["name"].isin(*UPDATED_HEADERS))
    rest = F.filter("found.headers", lambda h: ~F.exists(permitted, lambda own: own["name"] == h["name"]))
    own = ["record_id", "kind", "url", "captured_at"]
    answered = revisits.select(
        *own,
        F.when(resolved, F.col("source_id")).alias("source_id"),
        F.when(resolved, "resolved").when(known, "changed").otherwise("missing").alias("outcome"),
        F.when(resolved, F.col("found.status")).otherwise(F.col("status")).alias("status"),
        F.when(resolved, F.concat(rest, permitted)).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("found.payload")).alias("payload"),
    )
    plain = keyed.where("not is_revisit").select(
        *own, F.when(F.col("is_full"), F.col("record_id")).alias("source_id"), F.when(F.col("is_full"), "full").otherwise("other").alias("outcome"), "status", "headers", "payload"
    )
    return plain.unionByName(answered)
