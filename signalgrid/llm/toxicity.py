"""Toxicity grades by cumulative-link ordinal regression on the words and word stems of a text.

The model has one weight a word, shared by all grades, and one threshold between each grade
and the next: P(grade <= k) = sigmoid(threshold[k] - score).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalgrid.llm.storage import stored
from signalgrid.llm.text_hashes import mix, shingle_hashes, slices, word_hashes
from signalgrid.sources.tables import read_table

FIT_ROWS = 10_000
MAX_WORDS = 500
RIDGE = 1.0
# Besides whole words the model sees their first bytes, which inflected forms share.
STEMS = (4, 5)


class Model(NamedTuple):
    words: np.ndarray  # sorted hashes of the words the model knows
    weights: np.ndarray  # one for each word, then one for having any word that raises the grade
    raising: np.ndarray  # words that raise the grade
    thresholds: np.ndarray  # between each grade and the next
    grades: np.ndarray  # the grade values, in order


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(grade, text) to (grade, sketch, distinct words); near copies mostly share the sketch."""
    for batch in batches:
        for first, texts in slices(batch.column(1)):
            hashes, offsets = word_hashes(texts, STEMS)
            shingles, starts = shingle_hashes(texts, 5)
            full = np.flatnonzero(np.diff(offsets))
            if not len(full):
                continue
            words = [np.unique(hashes[offsets[i] : offsets[i + 1]]) for i in full]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(texts)).take(pa.array(full)),
                    pa.array(np.minimum.reduceat(mix(shingles), starts[:-1][full]).view(np.int64)),
                    pa.array([w.view(np.int64) for w in words], pa.list_(pa.int64())),
                ],
                ["grade", "sketch", "words"],
            )


def _telling_words(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words whose presence says more about a grade above 0 than chance would for any word, and whether they raise it.

    Words are counted in Spark; at most MAX_WORDS reach the driver.
    """
    high = (F.col("grade") > 0).cast("int")
    texts, bad = sets.agg(F.count("*"), F.sum(high)).first()
    counts = stored(sets.select(high.alias("high"), F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum("high").alias("b")), "word-counts")
    n, b = F.col("n"), F.col("b")
    gain = F.lit(0.0)
    for cell, rows, having in ((b, bad, n), (bad - b, bad, texts - n), (n - b, texts - bad, n), (texts - bad - n + b, texts - bad, texts - n)):
        gain = gain + F.when(cell > 0, 2 * cell * F.log(cell * texts / (having * rows))).otherwise(0.0)
    best = counts.withColumn("gain", gain).where(F.col("gain") > 2 * math.log(max(counts.count(), 2)) + 8).orderBy(F.desc("gain"), "word").limit(MAX_WORDS)
    found = best.select("word", (b * (texts - bad) > (n - b) * bad).alias("raising")).collect()
    words = np.array([r["word"] for r in found], dtype=np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], np.array([r["raising"] for r in found], dtype=bool)[order]


def _features(owner: np.ndarray, words: np.ndarray, n: int, known: np.ndarray, raising: np.ndarray) -> np.ndarray:
    """Which known words each of n texts has, and whether any of them raises the grade."""
    x = np.zeros((n, len(known) + 1))
    if len(known):
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        hit = known[at] == words
        x[owner[hit], at[hit]] = 1
        x[:, -1] = x[:, :-1][:, raising].any(axis=1)
    return x


def _fit_weights(x: np.ndarray, y: np.ndarray, grades: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the penalised likelihood, which is concave, by turns in the weights and in each threshold."""
    share = np.clip(np.cumsum(np.bincount(y, minlength=grades))[:-1] / len(y), 1e-6, 1 - 1e-6)
    cuts = np.concatenate([[-30.0], np.log(share / (1 - share)), [30.0]])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        score = x @ weights
        high, low = _sigmoid(cuts[y + 1] - score), _sigmoid(cuts[y] - score)
        slope = x.T @ (1 - high - low) * -1 - RIDGE * weights
        curve = (x * (high * (1 - high) + low * (1 - low))[:, None]).T @ x + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step / max(1.0, np.abs(step).max())
        score = x @ weights
        for k in range(1, grades):
            below, above = score[y == k - 1], score[y == k]
            left, right = cuts[k - 1], cuts[k + 1]
            for _ in range(40):
                cut = (left + right) / 2
                rise = _share(cut, below, cuts[k - 1]) - _share(cut, above, cuts[k + 1])
                left, right = (cut, right) if rise > 0 else (left, cut)
            cuts[k] = (left + right) / 2
        if np.abs(step).max() < 1e-6:
            break
    return weights, cuts[1:-1]


def _share(cut: float, score: np.ndarray, other: float) -> float:
    """Slope of the log-likelihood of texts whose grade lies between ``cut`` and ``other``."""
    p = _sigmoid(cut - score)
    return float((p * (1 - p) / np.maximum(np.abs(p - _sigmoid(other - score)), 1e-12)).sum())


def fit_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade", rows: int = FIT_ROWS) -> Model:
    """Fit grades (integers, 0 is harmless) on at most ``rows`` labelled texts, drawn by a hash of the id.

    Rows without a grade or a text do not count, and of near copies mostly one does. With a
    single grade the model gives that grade to every text.
    """
    sample = (
        labelled.select(F.col(grade_col).cast("long").alias("grade"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("draw"))
        .dropna(subset=["grade", "text"])
        .orderBy("draw", "grade")
        .limit(rows)
        .select("grade", "text")
    )
    every = stored(sample.mapInArrow(_word_sets, "grade long, sketch long, words array<long>"), "word-sets")
    sets = stored(every.groupBy("sketch").agg(F.min(F.struct("grade", "words")).alias("x")).select("x.*"), "distinct-word-sets")
    nothing = np.zeros(0, np.uint64)
    grades = np.array(sorted(r["grade"] for r in sets.select("grade").distinct().collect()), dtype=np.int64)
    if len(grades) < 2:
        return Model(nothing, np.zeros(1), np.zeros(0, bool), np.zeros(0), grades if len(grades) else np.zeros(1, np.int64))
    known, raising = _telling_words(sets)
    seen = F.array_intersect("words", F.lit(known.view(np.int64).tolist()).cast("array<long>"))
    texts = sets.select("grade", seen.alias("words")).toArrow().combine_chunks()
    lists = texts["words"].combine_chunks()
    owner = np.repeat(np.arange(len(texts)), np.asarray(pa.compute.list_value_length(lists)))
    x = _features(owner, lists.flatten().to_numpy().view(np.uint64), len(texts), known, raising)
    weights, thresholds = _fit_weights(x, np.searchsorted(grades, texts["grade"].to_numpy()), len(grades))
    return Model(known, weights, raising, thresholds, grades)


def _grade(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Expected and median grade of each text of one slice."""
    hashes, offsets = word_hashes(texts, STEMS)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    x = _features(owner, hashes, len(texts), model.words, model.raising)
    below = _sigmoid(model.thresholds[None, :] - (x @ model.weights)[:, None])
    edges = np.hstack([np.zeros((len(texts), 1)), below, np.ones((len(texts), 1))])
    return np.diff(edges, axis=1) @ model.grades, model.grades[(edges[:, 1:] < 0.5).sum(axis=1)]


def _scorer(model: Model):
    """mapInArrow function: (id, text) to (id, severity, grade)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                severity, grade = _grade(texts, model)
                ids = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(severity), pa.array(grade)], ["id", "severity", "grade"])

    return score


def _keeper(model: Model, text: int):
    """mapInArrow function: the rows whose text, in column ``text``, has grade 0 or less."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(text)):
                yield batch.slice(first, len(texts)).filter(pa.array(_grade(texts, model)[1] <= 0))

    return keep


def toxicity_grades(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, severity (expected grade), grade (the median grade), toxic (grade above 0).

    Whole texts count. Null and empty texts have no words, so they get the severity of an
    unremarkable text. Repeated rows repeat their result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, severity double, grade long"
    scored = texts.mapInArrow(_scorer(model), schema)
    return scored.withColumn("toxic", F.col("grade") > 0).withColumnRenamed("id", id_col)


def graded_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with a grade: 0 harmless, 1 toxic, 2 toxic and of poor quality besides."""
    grade = F.when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1)).when(F.col("toxic") == 0, 0)
    drawn = labels.where("toxic is not null").select("doc_id", grade.alias("grade")).orderBy(F.xxhash64("doc_id"), "grade").limit(FIT_ROWS)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity and grade of every row of ``documents``, learnt from ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(graded_labels(docs, read_table(spark, data_dir, "labels")))
    return toxicity_grades(docs, model)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those graded toxic by a model learnt from the labelled ones among them."""
    model = fit_toxicity(graded_labels(docs, labels))
    # The grade is computed beside the whole row, so no row is shuffled or looked up again.
    return docs.mapInArrow(_keeper(model, docs.columns.index("text")), docs.schema)
