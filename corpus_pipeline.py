"""Prepare a text corpus for training: filter, deduplicate, mix and encode its documents.

Each stage reads what the one before it wrote. All but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm import byte_bpe, exact_dedup, jaccard_join, quality_rules, source_mix
from flowsieve.llm.queries import SOURCE_WEIGHTS, vocabulary_path
from flowsieve.session import new_work_dir
from flowsieve.sources.tables import read_table


#: Column that tells all rows apart, also those without id and repeated ones.
ROW = "row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key for each row, written so that the keys stay the same whenever they are read."""
    path = new_work_dir(docs.sparkSession, "keyed")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _only(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Documents whose row key is among ``chosen``."""
    return rows.join(chosen, ROW, "left_semi").drop(ROW)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_rules.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents with equal text: the one with the largest id."""
    rows = _keyed(docs)
    groups = exact_dedup.group_copies(rows.select(F.struct("doc_id", ROW).alias("id"), "text"), id="id")
    return _only(rows, groups.where("kept").select(f"id.{ROW}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group linked by similar text: at least 80% of five-word shingles in common."""
    rows = _keyed(docs)
    groups = jaccard_join.link_similar(rows, width=5, percent=80, id=ROW).join(rows.select(ROW, "doc_id"), ROW)
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW)).alias("first")
    return _only(rows, groups.groupBy("component_id").agg(first).select(f"first.{ROW}"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    rows = _keyed(docs)
    # Keys follow the order in storage; drawn by content, the mix is the same for the same documents.
    drawn = rows.select(F.xxhash64(*docs.columns).alias("content"), "text", "source", ROW)
    mixed = source_mix.mix_sources(drawn, source_mix.cyclic_weights(docs, SOURCE_WEIGHTS), id="content", carry=[ROW])
    times = source_mix.whole_documents(mixed, id="content").select(ROW, F.col("copies").cast("int").alias("times")).where("times > 0")
    named = rows.select(ROW, F.struct(*docs.columns).alias("row"))
    return named.join(times, ROW).select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as packed little-endian 32-bit integers."""
    encoded = byte_bpe.encode_texts(docs, byte_bpe.read_ranks(vocabulary_path()))
    return encoded.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
