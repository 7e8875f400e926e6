"""Language identification with unigram piece models, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. The probability of
a word is the sum over all ways to cut it into pieces, found with the forward algorithm; a text's
is the product over its words. Pieces are learnt by expectation maximisation on labelled texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalgrid.llm.text_hashes import mix, slices
from signalgrid.sources.tables import read_table

UNKNOWN = "und"
FIT_TEXTS = 400
FIT_ROUNDS = 3
MAX_PIECE = 8
# A longer run of letters is cut into words of this length, all of which count.
MAX_WORD = 24
SLOT_BITS = 20
FLOOR = 1e-7
BASE = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(NamedTuple):
    """Pieces in an open hash table: the piece at a slot, or at the first free slot after it."""

    keys: np.ndarray
    ids: np.ndarray
    tries: int
    size: int


class Model(NamedTuple):
    vocabulary: Vocabulary
    chances: np.ndarray  # (pieces + 1, languages); row 0 stands for no piece
    languages: list[str]


def _letter_table() -> np.ndarray:
    global _LETTERS
    if _LETTERS is None:
        _LETTERS = np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)
    return _LETTERS


_LETTERS: np.ndarray | None = None


def read_vocabulary(path: str | None = None) -> list[str]:
    """Small-letter pieces of a SentencePiece model file, by default that of the folder TOKENIZER_DIR."""
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.isalpha() and len(p) <= MAX_PIECE)


def _piece_key(piece: str) -> int:
    key = 0
    for letter in piece:
        key = (key * int(BASE) + ord(letter)) & 0xFFFFFFFFFFFFFFFF
    return key


def build_vocabulary(pieces: list[str]) -> Vocabulary:
    size = 1 << SLOT_BITS
    keys, ids, tries = np.zeros(size + 64, np.uint64), np.zeros(size + 64, np.int32), 1
    hashes = np.array([_piece_key(p) for p in pieces], dtype=np.uint64)
    for number, (key, slot) in enumerate(zip(hashes, (mix(hashes) >> np.uint64(64 - SLOT_BITS)).tolist()), 1):
        step = 0
        while ids[slot + step]:
            step += 1
        keys[slot + step], ids[slot + step], tries = key, number, max(tries, step + 1)
    return Vocabulary(keys, ids, tries, len(pieces))


class Words(NamedTuple):
    letters: np.ndarray  # letters of the distinct words, longest word first
    starts: np.ndarray
    sizes: np.ndarray
    word: np.ndarray  # distinct word of each word of the texts
    text: np.ndarray  # text of each word


def _words(texts: pa.Array) -> Words:
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    codes = np.frombuffer(("\n".join(texts.to_pylist()) + "\n").encode("utf-32-le", "replace"), dtype=np.uint32)
    first = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False) + 1)])
    inside = _letter_table()[codes]
    begins = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    sizes = np.flatnonzero(~inside & np.concatenate([[False], inside[:-1]])) - begins
    parts = -(-sizes // MAX_WORD)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begins = np.repeat(begins, parts) + part * MAX_WORD
    sizes = np.minimum(np.repeat(sizes, parts) - part * MAX_WORD, MAX_WORD)
    key = np.zeros(len(begins), np.uint64)
    for k in range(int(sizes.max(initial=0))):
        live = sizes > k
        key[live] = key[live] * BASE + codes[begins[live] + k] + np.uint64(1)
    _, place, word = np.unique(key, return_index=True, return_inverse=True)
    order = np.argsort(-sizes[place], kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    place = place[order]
    length = sizes[place]
    starts = np.cumsum(length) - length
    letters = codes[np.arange(length.sum()) - np.repeat(starts - begins[place], length)]
    return Words(letters, starts, length, rank[word], np.searchsorted(first, begins, "right") - 1)


def _pieces(words: Words, vocabulary: Vocabulary) -> list[np.ndarray]:
    """For each length, the piece of that length that starts at each letter, or 0."""
    n = len(words.letters)
    padded = np.concatenate([words.letters.astype(np.uint64), np.zeros(MAX_PIECE, np.uint64)])
    hashes, found = np.zeros(n, np.uint64), []
    for length in range(1, MAX_PIECE + 1):
        hashes = hashes * BASE + padded[length - 1 : length - 1 + n]
        slot = (mix(hashes) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        piece = np.zeros(n, np.int32)
        for step in range(vocabulary.tries):
            piece = np.where(vocabulary.keys[slot + step] == hashes, vocabulary.ids[slot + step], piece)
        found.append(piece)
    return found


def _forward(words: Words, pieces: list[np.ndarray], chances: np.ndarray) -> np.ndarray:
    """(letters read, word, language): the summed chance of all segmentations of a word's beginning."""
    longest = int(words.sizes.max(initial=0))
    sums = np.zeros((longest + 1, len(words.sizes), chances.shape[1]))
    sums[0] = 1
    for end in range(1, longest + 1):
        live = np.searchsorted(-words.sizes, -end, "right")
        for length in range(1, min(end, MAX_PIECE) + 1):
            piece = pieces[length - 1][words.starts[:live] + end - length]
            chance = chances[piece]
            if length == 1:
                chance = np.maximum(chance, FLOOR)
            sums[end, :live] += sums[end - length, :live] * chance
    return sums


def _expected_pieces(words: Words, pieces: list[np.ndarray], chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Expected uses of every piece in ``counts`` (word, language) words."""
    ahead = _forward(words, pieces, chances)
    ranks = np.arange(len(words.sizes))
    total = ahead[words.sizes, ranks]
    behind = np.zeros_like(ahead)
    behind[words.sizes, ranks] = counts / np.maximum(total, 1e-300)
    uses = np.zeros_like(chances)
    for end in range(len(ahead) - 1, 0, -1):
        live = np.searchsorted(-words.sizes, -end, "right")
        for length in range(1, min(end, MAX_PIECE) + 1):
            piece = pieces[length - 1][words.starts[:live] + end - length]
            chance = np.maximum(chances[piece], FLOOR) if length == 1 else chances[piece]
            back = behind[end, :live] * chance
            behind[end - length, :live] += back
            share = back * ahead[end - length, :live]
            for language in range(chances.shape[1]):
                uses[:, language] += np.bincount(piece, share[:, language], len(chances))
    return uses


def fit_languages(labelled: DataFrame, pieces: list[str], id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", texts: int = FIT_TEXTS) -> Model:
    """Learn the pieces' probabilities from at most ``texts`` texts of each language, drawn by a hash of the id."""
    draw = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    drawn = rows.select("id", "lang").withColumn("draw", draw).where(F.col("draw") <= texts).select("id", "lang")
    sample = rows.join(F.broadcast(drawn), ["id", "lang"]).select("lang", "text").toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    vocabulary = build_vocabulary(pieces)
    languages = sorted(set(sample["lang"].to_pylist()))
    chances = np.full((vocabulary.size + 1, len(languages)), 1 / max(1, vocabulary.size))
    chances[0] = 0
    if not languages:
        return Model(vocabulary, chances, languages)
    words = _words(sample["text"].combine_chunks())
    lang = np.searchsorted(np.array(languages), np.array(sample["lang"].to_pylist()))[words.text]
    counts = np.bincount(words.word * len(languages) + lang, minlength=len(words.sizes) * len(languages)).reshape(-1, len(languages))
    found = _pieces(words, vocabulary)
    for _ in range(FIT_ROUNDS):
        uses = _expected_pieces(words, found, chances, counts) + 0.01
        uses[0] = 0
        chances = uses / uses.sum(axis=0)
    return Model(vocabulary, chances, languages)


def _predictor(model: Model):
    """mapInArrow function: (id, text) to (id, lang_pred, score)."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN])
        for batch in batches:
            for first, texts in slices(batch.column(1), 1 << 21):
                words = _words(texts)
                sums = _forward(words, _pieces(words, model.vocabulary), model.chances)
                per_word = np.log(np.maximum(sums[words.sizes, np.arange(len(words.sizes))], 1e-300))
                total = np.stack([np.bincount(words.text, per_word[words.word, k], len(texts)) for k in range(len(model.languages))], axis=1)
                known = np.bincount(words.text, minlength=len(texts)) > 0
                best = np.where(known, total.argmax(axis=1), len(model.languages))
                score = np.where(known, 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1), 0.0)
                ids = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(names[best]), pa.array(score)], ["id", "lang_pred", "score"])

    return predict


def predict_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, lang_pred, score (the language's share of all languages' likelihood).

    Whole texts count. A null text or one without letters is ``und`` with score 0, as is every
    text if the model has no language. Ties go to the first language by name.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if not model.languages:
        return texts.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return texts.mapInArrow(_predictor(model), schema).withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Language of every text of ``documents``, learnt from two thirds of them; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out), read_vocabulary(vocabulary))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
