"""Token counts of texts without tokenizing the texts: every distinct pre-token is tokenized once.

A pre-token is a run of spaces with the word behind it. No piece of the vocabulary reaches from a
word into the spaces after it, so the tokens of a text are those of its pre-tokens together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalgrid.llm.storage import stored
from signalgrid.llm.text_hashes import slices, utf8_bytes
from signalgrid.sources.tables import read_table

TOKEN_LIMIT = 4096
# Most used pre-tokens that every task gets with their counts; all others are joined.
COMMON = 1 << 19
MARK = "▁"
# Bytes of text looked at together; larger slices repeat fewer words.
SLICE_BYTES = 1 << 22
# At most this many pre-tokens, and bytes of them, are tokenized at a time.
TOKENIZED_AT_ONCE, TOKENIZED_BYTES = 10_000, 1 << 20


def read_tokenizer(path: str | None = None) -> bytes:
    """A SentencePiece model file, by default that of the folder TOKENIZER_DIR.

    Raises ValueError for a model whose pieces or text clean-up reach across words: its texts
    can't be counted word by word.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    if any(MARK in piece.lstrip(MARK) for piece in pieces) or model.normalize(" a  ﬁ ") != "▁▁a▁▁ﬁ▁":
        raise ValueError("tokens of this model can't be counted word by word")
    return model.serialized_model_proto()


def pre_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(pre-tokens of one slice of texts, offset of each text's first one).

    Every text gets the space that the tokenizer puts in front; the mark that stands for a space
    inside the tokenizer is one in texts too. An empty text has no pre-token.
    """
    texts = pc.replace_substring(pc.fill_null(texts, ""), MARK, " ")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    data, offsets = utf8_bytes(texts)
    space = data == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts, len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))), np.searchsorted(starts, offsets)


def _distinct_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow function: (text) to (pre_token, uses), added up by slice."""
    for batch in batches:
        for _, texts in slices(batch.column(0), SLICE_BYTES):
            coded = pre_tokens(texts)[0].dictionary_encode()
            uses = np.bincount(coded.indices.to_numpy(zero_copy_only=False), minlength=len(coded.dictionary))
            yield pa.RecordBatch.from_arrays([coded.dictionary, pa.array(uses, pa.int64())], ["pre_token", "uses"])


def _tokenize(model: bytes):
    """mapInArrow function: (pre_token, uses) to (pre_token, uses, tokens)."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for first, words in slices(batch.column(0), TOKENIZED_BYTES):
                for start in range(0, len(words), TOKENIZED_AT_ONCE):
                    part = words.slice(start, TOKENIZED_AT_ONCE)
                    # The tokenizer adds the first space itself, except to an empty text.
                    tokens = [len(ids) or 1 for ids in tokenizer.encode([w[1:] for w in part.to_pylist()], num_threads=1)]
                    rows = batch.slice(first + start, len(part))
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(tokens, pa.int64())], ["pre_token", "uses", "tokens"])

    return tokenize


def _add_up(common: pa.Table):
    """mapInArrow function: (id, text) to (id, n_bytes, tokens, rest).

    ``tokens`` counts the common pre-tokens; ``rest`` lists the others with their uses.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tokens = common["pre_token"].combine_chunks(), common["tokens"].to_numpy()
        for batch in batches:
            for first, texts in slices(batch.column(1), SLICE_BYTES):
                words, offsets = pre_tokens(texts)
                coded = words.dictionary_encode()
                code, text = coded.indices.to_numpy(zero_copy_only=False), np.repeat(np.arange(len(texts)), np.diff(offsets))
                place = pc.fill_null(pc.index_in(coded.dictionary, value_set=known), -1).to_numpy(zero_copy_only=False)[code]
                found = place >= 0
                sums = np.bincount(text[found], tokens[place[found]], len(texts)).astype(np.int64)
                rare, uses = np.unique(text[~found] * len(coded.dictionary) + code[~found], return_counts=True)
                rest = pa.StructArray.from_arrays(
                    [coded.dictionary.take(pa.array(rare % max(1, len(coded.dictionary)))), pa.array(uses, pa.int64())], ["pre_token", "uses"]
                )
                lists = np.searchsorted(rare, np.arange(len(texts) + 1) * len(coded.dictionary)).astype(np.int32)
                size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                ids = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [ids, size, pa.array(sums), pa.ListArray.from_arrays(pa.array(lists), rest)], ["id", "n_bytes", "tokens", "rest"]
                )

    return add_up


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", limit: int = TOKEN_LIMIT, common: int = COMMON) -> DataFrame:
    """One row per input row: id, n_bytes (UTF-8), n_tokens and over_limit, for the model of ``read_tokenizer``.

    Counts equal those of tokenizing each whole text, without begin and end tokens. Every task
    gets the ``common`` most used pre-tokens, a bounded list, and adds them up as it reads; the
    rare ones of each text are joined to their counts, so no join key is frequent.

    - A null or empty text has 0 bytes and 0 tokens.
    - Repeated rows and ids give a row each; an empty table gives none. Other columns are ignored.
    - A long run without spaces is one pre-token, tokenized whole.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    used = texts.select("text").mapInArrow(_distinct_pre_tokens, "pre_token string, uses long").groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    counts = stored(used.mapInArrow(_tokenize(model), "pre_token string, uses long, tokens long"), "pre-tokens")
    top = counts.orderBy(F.desc("uses"), "pre_token").limit(common).select("pre_token", "tokens").toArrow()
    id_type = texts.schema["id"].dataType.simpleString()
    summed = texts.mapInArrow(_add_up(top), f"id {id_type}, n_bytes long, tokens long, rest array<struct<pre_token:string,uses:long>>")
    rows = stored(summed.withColumn("row", F.monotonically_increasing_id()), "token-sums")
    rare = rows.select("row", F.inline("rest")).join(counts.select("pre_token", F.col("tokens").alias("each")), "pre_token")
    rare = rare.groupBy("row").agg(F.sum(F.col("uses") * F.col("each")).alias("more"))
    total = F.col("tokens") + F.coalesce("more", F.lit(0))
    return rows.drop("rest").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_bytes", total.alias("n_tokens"), (total > limit).alias("over_limit")
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every text of ``documents`` under the model file ``tokenizer``."""
    return count_tokens(read_table(spark, data_dir, "documents"), read_tokenizer(tokenizer))
