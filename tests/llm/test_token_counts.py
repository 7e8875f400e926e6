"""Token counts against tokenizing whole texts."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from signalgrid.llm.token_counts import count_tokens, document_tokens, read_tokenizer

ODD = ["", None, " ", "  ", "a", "a ", " a", "a  b", "a   ", "▁", "x▁y", "x▁ y", "▁ ▁", "a\tb\n\n c", "é é ́", "</s> <unk> <0x41>", "\x00 \x00", "日本語の文 です", "x" * 30_000, "a b " * 20_000]


@pytest.fixture(scope="module")
def tokenizer():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_counts_equal_those_of_whole_texts(spark, tokenizer):
    random.seed(11)
    texts = ODD + ["".join(random.choices(" ▁ab1é\n日", k=random.randint(1, 60))) for _ in range(2000)]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("tokens", F.lit("clashing name"))
    expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or ""))) for i, t in rows]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    for common in (1 << 19, 3):  # also with nearly all words joined
        found = count_tokens(docs, read_tokenizer(), limit=500, common=common).collect()
        assert sorted(((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in found), key=key) == sorted(expected, key=key)
        assert all(r["over_limit"] == (r["n_tokens"] > 500) for r in found)
    assert count_tokens(docs.limit(0), read_tokenizer()).count() == 0


def test_documents(spark, sf_small, tokenizer):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    found = document_tokens(spark, sf_small).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in found} == {i: len(tokenizer.encode(t or "")) for i, t in texts.items()}


def test_a_model_with_pieces_across_words_is_refused(monkeypatch):
    class AcrossWords:
        def __init__(self, model_file):
            pass

        get_piece_size = lambda self: 1
        id_to_piece = lambda self, i: "▁of▁the"

    monkeypatch.setattr(sentencepiece, "SentencePieceProcessor", AcrossWords)
    with pytest.raises(ValueError):
        read_tokenizer("any.model")
