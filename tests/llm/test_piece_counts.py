import os

import pytest
import sentencepiece

from flowsieve.llm import piece_counts


@pytest.fixture(scope="module")
def model():
    return piece_counts.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


ODD = ["a", " ", "  ", " a", "a ", "a  b   ", "\n", "x\n\n  y\r\n", "▁x ▁", "<s> </s> <0x0A>", "ещё \U0001f600\U0001f600", "漢字かな" * 50, "w" * 3000, "\ta\0b", "é   　", "long" * 20 + " tail"]


def expected(model, rows):
    encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
    return sorted(((i, len((t or "").encode()), len(encode(t or ""))) for i, t in rows), key=repr)


@pytest.mark.parametrize("frequent", [1 << 16, 20, 0])
def test_counts_equal_whole_encodings(spark, odd_docs, odd_texts, model, monkeypatch, frequent):
    """Whether all, some or no pre-tokens are sent to the tasks."""
    monkeypatch.setattr(piece_counts, "FREQUENT", frequent)
    monkeypatch.setattr(piece_counts, "SLICE_BYTES", 900)
    rows = [*odd_texts, *((1000 + i % 9, t) for i, t in enumerate(ODD))]
    docs = odd_docs.select("doc_id", "text", "size").union(spark.createDataFrame([(i, t, 1) for i, t in rows[len(odd_texts) :]], "doc_id long, text string, size int"))
    found = piece_counts.count_tokens(docs, model)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected(model, rows)


def test_empty_table(spark, model):
    assert piece_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), model).collect() == []
