"""Quality rules, exact copies, encoding, mixing and URL rules against plain Python on made-up rows."""

import hashlib
import os
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from flowsieve.llm import byte_bpe, exact_dedup, quality_rules, queries, source_mix, url_rules
from flowsieve.llm.queries import URL_RULES, vocabulary_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def test_measures_match_plain_counts(odd_docs, odd_texts):
    def measures(text):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if often[w] > 1:
                covered |= set(range(i, i + 5))
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed

    found = quality_rules.judge_quality(odd_docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(((i, *measures(t)) for i, t in odd_texts), key=repr)
    kept = quality_rules.judge_quality(odd_docs).where("kept").count()
    assert quality_rules.keep_good(odd_docs).columns == odd_docs.columns and quality_rules.keep_good(odd_docs).count() == kept > 0


def test_stop_words_judge_only_languages_that_have_them_listed(spark):
    """Made-up words, none of them a stop word."""
    text = " ".join(f"слово{i}" for i in range(100))
    docs = spark.createDataFrame([(1, text, "ru"), (2, text, "en"), (3, text, "de-AT"), (4, text, None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["broken"] for r in quality_rules.judge_quality(docs).collect()}
    assert found == {1: [], 2: ["stop_words"], 3: ["stop_words"], 4: []}
    assert sorted(r["doc_id"] for r in quality_rules.keep_good(docs).collect()) == [1, 4]


def test_copies_match_plain_groups(odd_docs, odd_texts):
    groups = {}
    for i, t in odd_texts:
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    most = {k: max((i for i in ids if i is not None), default=None) for k, ids in groups.items()}
    expected = [(i, most[k], len(ids), i == most[k]) for k, ids in groups.items() for i in ids]
    assert sorted(map(tuple, exact_dedup.group_copies(odd_docs).collect()), key=repr) == sorted(expected, key=repr)


def test_every_row_has_its_group_and_digest(spark, odd_docs, odd_texts, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.group_copies(spark, str(tmp_path)).collect()
    digests = [(i, hashlib.sha256((t or "").translate(LOWER).encode()).hexdigest()) for i, t in odd_texts]
    assert sorted(((r["doc_id"], r["text_sha256"]) for r in found), key=repr) == sorted(digests, key=repr)
    assert sorted((tuple(r)[:4] for r in found), key=repr) == sorted(map(tuple, exact_dedup.group_copies(odd_docs).collect()), key=repr)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_tokens_match_the_reference_encoder(spark, odd_docs, odd_texts):
    ranks = byte_bpe.read_ranks(vocabulary_path())
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=byte_bpe.encoder(ranks).ranks, special_tokens={})
    extra = [(900, "a<|endoftext|>b  \n\n c's 12345 \u00a0日本語テキスト🙂🙂 \r\n" + "ab" * 700), (901, "\0 é\u0301 ﷺ" * 9)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    found = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, ranks), ranks).collect()
    digest = lambda i, ids, text: (i, hashlib.sha256(ids).hexdigest(), text)
    packed = lambda t: b"".join(x.to_bytes(4, "little") for x in own.encode_ordinary(t))
    expected = [digest(i, packed(t or ""), (t or "").encode()) for i, t in [*odd_texts, *extra]]
    assert sorted((digest(r["doc_id"], bytes(r["tokens"]), bytes(r["decoded"])) for r in found), key=repr) == sorted(expected, key=repr)


def test_sources_reach_their_targets(spark):
    rows = [(i, "word " * (i % 40), None if i % 10 == 0 else "a" if i % 10 < 7 else "bc"[i % 2]) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, None, "a"), (1, "word", "b")], "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(docs, source_mix.cyclic_weights(docs, (5, 2, 1)))
    found = mixed.collect()
    assert sorted(map(tuple, found), key=repr) == sorted(map(tuple, mixed.collect()), key=repr) and len(found) == docs.count()
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in found)
    targets, taken = {r["source"]: r["target"] for r in found}, Counter()
    for r in found:
        taken[r["source"]] += r["taken"]
    assert abs(sum(targets.values()) - sum(r["size"] for r in found)) < 1
    assert all(abs(taken[s] - t) <= 0.05 * t + 64 for s, t in targets.items())


def test_longest_url_rule_decides(spark):
    urls = {
        "http://A.example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"), "https://b.net/": ("b.net", "/", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), "x://w.example.com/de/1": ("w.example.com", "/de/1", "example.com/de/", "block"),
        "http://e.org/fr/a": ("e.org", "/fr/a", "org/fr/", "allow"), "http://b.net": ("b.net", "", None, "allow"), "http://e.org/cart/1": ("e.org", "/cart/1", None, "block"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate([*urls, *urls])], "page_id long, url string, host int")
    found = url_rules.judge_urls(pages, [*URL_RULES, *url_rules.PAGE_PATTERNS]).collect()
    listed = [*urls.values()] * 2
    assert len(found) == len(listed) and all((r["host"], r["path"], r["rule"], r["verdict"]) == listed[r["page_id"]] for r in found)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string, url string, page_id long")
    assert quality_rules.judge_quality(empty).collect() == exact_dedup.group_copies(empty).collect() == []
    assert source_mix.mix_sources(empty, source_mix.cyclic_weights(empty, (1,))).collect() == url_rules.judge_urls(empty, URL_RULES).collect() == []


def test_small_source_reaches_its_target(spark):
    """A hundred five-word documents beside a large source: every source takes its target, give or take a block."""
    rows = [(i, "word " * 5, "few") for i in range(100)] + [(1000 + i, "word " * 300, "many") for i in range(1500)] + [(9000, "word " * 40, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("few", 5.0), ("many", 2.0), (None, 1.0)], "source string, weight double")
    mixed = source_mix.mix_sources(docs, weights)
    for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max(F.expr("taken / size")).alias("most")).collect():
        assert abs(r["taken"] - r["target"]) <= 64 and r["most"] <= 3
