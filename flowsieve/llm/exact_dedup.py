"""Find exact copies of texts by progressively finer keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.texts import filled, lower_ascii
from flowsieve.session import checkpoint


def text_digest(text: str = "text"):
    """SHA-256 (lower-case hex) of the text with A to Z lower-cased; null counts as empty."""
    return F.sha2(lower_ascii(text), 256)


def group_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", prefix: int = 200, digest: str | None = None) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A to Z.

    Rows are grouped by length, then by a hash of the first ``prefix``
    characters; only documents that still share a group have their whole text
    hashed. Group sizes are counted by aggregation and joined back, so a group
    with a large share of all rows is never gathered in one task.

    Returns one row per row of ``docs``: the id, ``keep_id`` (largest id of the
    group), ``group_size`` and ``kept``. Null texts count as empty, and are
    copies of each other. Rows repeated with their id are all marked as kept if
    theirs is the largest id; a group in which no row has an id keeps all rows.
    ``digest`` names a further column for every text's :func:`text_digest`.
    """
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    keys = texts.select("id", "text", F.octet_length(filled("text")).alias("length"), F.xxhash64(lower_ascii(F.substring("text", 1, prefix))).alias("head"))

    whole = F.unhex(text_digest())
    if digest:  # every text is hashed, so the texts themselves need not travel
        keys = checkpoint(keys.select("id", "length", "head", whole.alias("digest")))
        whole = F.col("digest")
    own = [F.lower(F.hex("digest")).alias("own")] if digest else []

    # Spark counts each length and head together in one pass, as the head costs no further read;
    # a length that occurs once can't have a head that occurs twice.
    same_length = keys.groupBy("length", "head").agg(F.count("*").alias("rows"))
    survivors = same_length.where("rows > 1").select("length", "head")
    single = keys.select("id", "length", "head", *own).join(survivors, ["length", "head"], "left_anti")
    shared = checkpoint(keys.join(survivors, ["length", "head"], "left_semi").select("id", "length", whole.alias("digest")))

    groups = shared.groupBy("length", "digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    found = shared.join(groups, ["length", "digest"]).select("id", "keep_id", "group_size", *own)
    return found.unionByName(single.select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), *(["own"] if digest else []))).select(
        F.col("id").alias(id), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), *([F.col("own").alias(digest)] if digest else [])
    )
