"""Classifier evaluation: ROC curves, exact and binned AUC, per-class and micro AUC, accuracy.

Scores are first reduced to one row per group and distinct score. Cumulative counts over the
scores in descending order are then built in two levels: the scores of a group are cut into
buckets, bucket totals are summed across buckets (a table of groups times buckets), and only the
scores within one bucket are ordered together. No task has to order all scores of a group, however
many rows share a split or a class. The cuts are approximate quantiles, but they are fixed before
they are used: any cuts give the same sums, as long as every task uses the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256
BINNED_BUCKETS = 1000


def score_counts(df: DataFrame, by: list[str], target: str, score: str) -> DataFrame:
    """Positives and negatives per group and distinct score."""
    t = F.col(target).cast("long")
    return df.groupBy(*by, F.col(score).alias("score")).agg(
        F.sum(t).alias("pos"), F.sum(1 - t).alias("neg")
    )


def _bucket_of(bounds: Column, score: Column, buckets: int) -> Column:
    """How many of the ascending ``bounds`` lie below ``score``, found by halving."""
    halves = [1 << i for i in reversed(range(buckets.bit_length()))]
    below = lambda at: F.coalesce(F.get(bounds, at - 1) < score, F.lit(False))
    step = lambda at, half: F.when(below(at + half), at + half).otherwise(at)
    return F.aggregate(F.array(*map(F.lit, halves)), F.lit(0), step)


def _bounds(df: DataFrame, by: list[str], score: str, buckets: int, accuracy: int = 10000) -> DataFrame:
    """Cuts between the buckets of each group, computed here and now.

    Left in the plan they would be computed again for each use and after the loss of an executor,
    perhaps with another result, and rows would miss their bucket's totals.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.groupBy(*by).agg(F.percentile_approx(score, probs, accuracy).alias("_bounds"))
    return df.sparkSession.createDataFrame(cuts.toArrow(), cuts.schema)


def cumulative_from_top(counts: DataFrame, by: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Adds ``tp`` and ``fp``: positives and negatives with a score at or above each score.

    ``counts`` has one row per group and distinct score (``score_counts``).
    """
    bounds = _bounds(counts, by, "score", buckets)
    tagged = counts.join(bounds, by, "left").withColumn(
        "_b", _bucket_of(F.col("_bounds"), F.col("score"), buckets)
    ).drop("_bounds")
    per_bucket = tagged.groupBy(*by, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.partitionBy(*by).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *by,
        "_b",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"),
    )
    within = Window.partitionBy(*by, "_b").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    joined = tagged.join(offsets, [*by, "_b"])
    return joined.select(
        *by,
        "score",
        "pos",
        "neg",
        (F.col("_op") + F.sum("pos").over(within)).alias("tp"),
        (F.col("_on") + F.sum("neg").over(within)).alias("fp"),
    )


def _rate(x: Column, d: Column) -> Column:
    return F.when(d == 0, F.lit(None)).otherwise(x.cast("double") / d.cast("double"))


def roc_curve(df: DataFrame, target: str, score: str, by: list[str]) -> DataFrame:
    """False and true positive rate at each distinct score, plus a start row per group.

    A rate is the share of rows of its class with a score at or above the threshold; it is
    NULL when the group has no row of that class. The start row has a NULL threshold.
    """
    counts = score_counts(df, by, target, score)
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    cum = cumulative_from_top(counts, by).join(totals, by)
    points = cum.select(
        *by,
        F.col("score").alias("threshold"),
        _rate(F.col("fp"), F.col("_N")).alias("fpr"),
        _rate(F.col("tp"), F.col("_P")).alias("tpr"),
    )
    start = totals.select(
        *by,
        F.lit(None).cast("double").alias("threshold"),
        _rate(F.lit(0), F.col("_N")).alias("fpr"),
        _rate(F.lit(0), F.col("_P")).alias("tpr"),
    )
    return points.unionByName(start)


def _trapezoid(cum: DataFrame, by: list[str]) -> DataFrame:
    """Area under the curve from cumulative counts; ties count one half."""
    area = F.sum(F.col("neg").cast("double") * (F.col("tp").cast("double") - F.col("pos").cast("double") / 2))
    agg = cum.groupBy(*by).agg(area.alias("_a"), F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    denom = F.col("positives").cast("double") * F.col("negatives").cast("double")
    auc = F.when(denom == 0, F.lit(None)).otherwise(F.col("_a") / denom)
    return agg.select(*by, auc.alias("auc"), F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"))


def roc_auc(df: DataFrame, target: str, score: str, by: list[str]) -> DataFrame:
    """Exact area under the ROC curve per group, with positive and negative counts.

    Equal to the chance that a random positive scores above a random negative, ties counting
    one half. NULL when a group lacks positives or negatives.
    """
    return roc_auc_of_counts(score_counts(df, by, target, score), by)


def roc_auc_of_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """``roc_auc`` from the positives (pos) and negatives (neg) of each group and distinct score."""
    return _trapezoid(cumulative_from_top(counts, by), by)


def binned_roc_auc(df: DataFrame, target: str, score: str, by: list[str], buckets: int = BINNED_BUCKETS) -> DataFrame:
    """Approximate AUC per group from ``buckets`` score bins at approximate row quantiles.

    Rows are counted per bin and the bins are treated as tied scores, so the work after one
    aggregate is a table of groups times bins. Pairs that share a bin are the only error, at
    most half the product of the bin's shares of positives and negatives.
    """
    bounds = _bounds(df, by, score, buckets)
    t = F.col(target).cast("long")
    binned = (
        df.join(bounds, by, "left")
        .withColumn("_b", _bucket_of(F.col("_bounds"), F.col(score), buckets))
        .groupBy(*by, "_b")
        .agg(F.sum(t).alias("pos"), F.sum(1 - t).alias("neg"))
    )
    down = Window.partitionBy(*by).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = binned.withColumn("tp", F.sum("pos").over(down))
    return _trapezoid(cum, by)


def explode_classes(df: DataFrame, probs: str, cls: str) -> DataFrame:
    """One row per row and class: ``k``, its probability ``p`` and target ``cls == k``."""
    return df.select("*", F.posexplode(probs).alias("k", "p")).withColumn(
        "hit", (F.col(cls) == F.col("k")).cast("int")
    )


def per_class_auc(df: DataFrame, probs: str, cls: str, by: list[str]) -> DataFrame:
    """One-against-rest AUC of each class's probability per group."""
    pairs = explode_classes(df, probs, cls)
    return roc_auc(pairs, "hit", "p", [*by, "k"]).select(*by, F.col("k").cast("int").alias("class"), "auc")


def micro_auc(df: DataFrame, probs: str, cls: str, by: list[str]) -> DataFrame:
    """AUC over all (row, class) pairs per group."""
    return roc_auc(explode_classes(df, probs, cls), "hit", "p", by).select(*by, "auc")


def accuracy(df: DataFrame, prediction: str, cls: str, by: list[str]) -> DataFrame:
    """Rows, correct predictions and their share per group."""
    right = (F.col(prediction) == F.col(cls)).cast("long")
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.sum(right).alias("correct"))
    return agg.select(*by, "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy"))
