"""Groups spelling variants: words one letter apart, found over a reduced alphabet.

Every letter is hashed to one of a few symbols. Words one edit apart then have reduced words at
most one edit apart, and over so few symbols all edits of a reduced word can be listed. Joining
these lists with the reduced vocabulary proposes pairs; the original words decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalgrid.llm.storage import stored
from signalgrid.llm.text_hashes import mix

LETTERS = "[A-Za-zÀ-ÿ]+"
SYMBOLS = 12
MIN_LENGTH = 6
MIN_COUNT = 5
# A word is a variant of a near word that is at least so many times as frequent.
DOMINANCE = 5
KEYS_AT_ONCE = 1 << 20
BASE = 0x9E3779B97F4A7C15


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word): every run of Latin letters of every text, A-Z in small letters. Null texts have none."""
    runs = F.explode(F.regexp_extract_all(F.col(text_col), F.lit(LETTERS), F.lit(0))).alias("word")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select(F.col(id_col).alias("id"), runs).select("id", F.translate("word", upper, upper.lower()).alias("word"))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, letters by word) for the words of each length."""
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        step = max(1, KEYS_AT_ONCE // (2 * SYMBOLS * max(1, int(size))))
        for part in np.split(rows, range(step, len(rows), step)):
            text = "".join(words.take(pa.array(part)).to_pylist()).encode("utf-32-le", "replace")
            yield part, np.frombuffer(text, dtype=np.uint32).reshape(len(part), size)


def _reduced(letters: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, powers, running key before each place and at the end) of words of one length."""
    codes = mix(letters.astype(np.uint64)) % np.uint64(symbols) + np.uint64(1)
    powers = np.full(letters.shape[1] + 1, BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.zeros((len(letters), letters.shape[1] + 1), dtype=np.uint64)
    np.cumsum(codes * powers[:-1], axis=1, out=sums[:, 1:])
    return codes, powers, sums


def _keys(symbols: int):
    """mapInArrow function: (id, word) to (id, key) of the reduced word."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows, dtype=np.uint64)
            for rows, letters in _by_length(batch.column(1)):
                out[rows] = _reduced(letters, symbols)[2][:, -1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out.view(np.int64))], ["id", "key"])

    return keys


def _neighbour_keys(symbols: int):
    """mapInArrow function: (id, word) to (id, key, same) for the reduced words at most one edit away.

    Each edit is listed from one of its two ends: the longer word, or the one whose replaced
    symbol is less. ``same`` marks the reduced word itself, which both ends list.
    """
    inverse = np.uint64(pow(BASE, -1, 1 << 64))
    every = np.arange(1, symbols + 1, dtype=np.uint64)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, letters in _by_length(batch.column(1)):
                codes, powers, sums = _reduced(letters, symbols)
                whole = sums[:, -1:]
                deleted = sums[:, :-1] + (whole - sums[:, 1:]) * inverse
                deleted.sort(axis=1)
                new = np.ones(deleted.shape, dtype=bool)
                new[:, 1:] = deleted[:, 1:] != deleted[:, :-1]
                replaced = whole[:, :, None] + (every - codes[:, :, None]) * powers[:-1, None]
                greater = every > codes[:, :, None]
                keys = np.concatenate([whole[:, 0], deleted[new], replaced[greater]])
                word = np.concatenate([ids[rows], np.repeat(ids[rows], new.sum(axis=1)), np.repeat(ids[rows], greater.sum(axis=(1, 2)))])
                same = np.arange(len(keys)) < len(rows)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(keys.view(np.int64)), pa.array(same)], ["id", "key", "same"])

    return neighbours


def near_words(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """(id, other): all ordered pairs of words of ``vocabulary`` (id, word) exactly one edit apart.

    An edit inserts, deletes or replaces one code point. ``other`` has all columns of the other word.
    """
    words = vocabulary.select("id", "word")
    reduced = words.mapInArrow(_keys(symbols), "id long, key long").withColumnRenamed("id", "b")
    listed = words.mapInArrow(_neighbour_keys(symbols), "id long, key long, same boolean").withColumnRenamed("id", "a")
    proposed = listed.join(reduced, "key").where(~F.col("same") | (F.col("a") < F.col("b"))).select("a", "b")
    for end in ("a", "b"):
        proposed = proposed.join(vocabulary.select(F.col("id").alias(end), F.struct("*").alias(f"{end}_word")), end)
    near = proposed.where(F.levenshtein("a_word.word", "b_word.word", 1) == 1)
    both = F.array(F.struct(F.col("a").alias("id"), F.col("b_word").alias("other")), F.struct(F.col("b").alias("id"), F.col("a_word").alias("other")))
    return near.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the last word reached from form to form.

    Each form is several times as frequent as the word before, so chains are short; every round
    halves them.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "variant-roots")
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "variant-roots")
        if moved.where("moved").isEmpty():
            return roots
        roots = moved.select("word", "root")


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """One row per distinct word: word, form, root, n, n_near and form_n, from one row per occurrence.

    ``words`` has a column word; words shorter than ``min_length`` or with fewer than
    ``min_count`` occurrences are left out, as are nulls. ``form`` is the most frequent word one
    edit away, the first in code-point order on ties, if it occurs at least ``dominance`` times
    as often; else null. ``root`` follows forms to the last one, and is the word itself without
    a form. ``n_near`` counts all words one edit away. An empty table gives no rows.
    """
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    vocabulary = stored(counts.withColumn("id", F.monotonically_increasing_id()), "variant-words")
    best = F.min(F.struct((-F.col("other.n")).alias("less"), F.col("other.word").alias("form")))
    near = near_words(vocabulary).groupBy("id").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= dominance * F.col("n")
    judged = stored(
        vocabulary.join(near, "id", "left").select(
            "word",
            F.when(frequent, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "variant-forms",
    )
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
