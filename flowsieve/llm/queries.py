"""The corpus jobs over a folder of tables: each function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm import byte_bpe, exact_dedup, importance, jaccard_join, line_quality, piece_counts, quality_rules, source_mix, substring_dedup, suffix_dedup, url_rules
from flowsieve.sources.tables import read_table

#: Weights of the sources in order of name, in turn.
SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    url_rules.UrlRule("net/", "block"),
    url_rules.UrlRule("example.net/en/", "allow"),
    url_rules.UrlRule("example.com/de/", "block"),
    url_rules.UrlRule("org/fr/", "allow"),
)

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

#: Tokens that a model takes at once; longer documents have to be cut.
CONTEXT_TOKENS = 4096


def vocabulary_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of the sources, as large as all of them, takes from each document."""
    docs = read_table(spark, base_dir, "documents")
    return source_mix.mix_sources(docs, source_mix.cyclic_weights(docs, SOURCE_WEIGHTS))


def remove_repeated_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the 13-word windows that an earlier document holds."""
    cut = substring_dedup.remove_repeated_windows(read_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def remove_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the 50-byte strings that an earlier document holds."""
    cut = suffix_dedup.remove_repeated_bytes(read_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    return quality_rules.judge_quality(read_table(spark, base_dir, "documents"))


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(vocabulary_path())
    encoded = byte_bpe.decode_tokens(byte_bpe.encode_texts(read_table(spark, base_dir, "documents"), ranks), ranks)
    return encoded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document by a model of its lines, learned from three quarters of the labelled documents."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = line_quality.score_documents(docs, line_quality.fit_line_model(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def group_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with equal text, the one that stays, and every text's digest."""
    return exact_dedup.group_copies(read_table(spark, base_dir, "documents"), digest="text_sha256")


def link_similar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by similar sets of four-word shingles."""
    return jaccard_join.link_similar(read_table(spark, base_dir, "documents"))


def judge_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    return url_rules.judge_urls(read_table(spark, base_dir, "pages"), [*URL_RULES, *url_rules.PAGE_PATTERNS])


def resample_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark's texts."""
    return importance.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def count_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, and whether they are more than a model takes at once."""
    model = piece_counts.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    counted = piece_counts.count_tokens(read_table(spark, base_dir, "documents"), model)
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
