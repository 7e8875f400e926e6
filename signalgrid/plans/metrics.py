"""Evaluation jobs on scores built from the tables.

The event score is a plain news-volume score, ``m / (m + 1)`` for ``m`` articles in the hour
before; the class probabilities come from a fixed rule on the hour and the previous hour's
class. Both need no fitted model, so the metrics can be checked on their own; the model jobs
use the same operators on fitted probabilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalgrid.functions.time import hour_literal, hours_between
from signalgrid.functions.values import argmax_class, event_target, movement_class
from signalgrid.operators import metrics
from signalgrid.operators.prices import GRID_START
from signalgrid.plans import news
from signalgrid.plans.common import Run
from signalgrid.plans.prices import split_prices

SPLIT = ["split"]


def event_scores(run: Run) -> DataFrame:
    """Per ticker and hour: split, event target and the news-volume score of the hour before."""
    rows = split_prices(run)
    per_hour = news.news_counts(run).groupBy("hour").agg(F.sum("articles").alias("m"))
    shifted = per_hour.select((F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), "m")
    m = F.coalesce(F.col("m"), F.lit(0)).cast("double")
    return rows.join(shifted, "hour", "left").select(
        "ticker", "hour", "split", event_target("label").alias("target"), (m / (m + 1)).alias("score")
    )


def class_scores(run: Run) -> DataFrame:
    """Per ticker and hour: split, class and rule-based probabilities of the three classes."""
    rows = split_prices(run).withColumn("class", movement_class("label"))
    h = hours_between(hour_literal(GRID_START), F.col("hour"))
    q = F.lag("class").over(Window.partitionBy("ticker").orderBy("hour"))
    weights = [
        (1 + (h * (7 + 4 * k)) % 10 + F.when(q == k, 3).otherwise(0)).cast("double") for k in range(3)
    ]
    with_w = rows.select("ticker", "hour", "split", "class", F.array(*weights).alias("_w"))
    total = F.aggregate("_w", F.lit(0.0), lambda acc, x: acc + x)
    probs = F.transform("_w", lambda x: x / total)
    out = with_w.select("ticker", "hour", "split", "class", probs.alias("probs"))
    return out.withColumn("prediction", argmax_class("probs"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the news-volume event score, per train and test set."""
    return metrics.roc_curve(event_scores(Run(spark, data_dir, "roc_curve")), "target", "score", SPLIT)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the news-volume event score, per train and test set."""
    return metrics.roc_auc(event_scores(Run(spark, data_dir, "roc_auc")), "target", "score", SPLIT)


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned approximate ROC AUC of the news-volume event score, per train and test set."""
    return metrics.binned_roc_auc(event_scores(Run(spark, data_dir, "binned_roc_auc")), "target", "score", SPLIT)


def per_class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-against-rest AUC of each movement class, per train and test set."""
    return metrics.per_class_auc(class_scores(Run(spark, data_dir, "per_class_auc")), "probs", "class", SPLIT)


def micro_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-averaged AUC over all row and class pairs, per train and test set."""
    return metrics.micro_auc(class_scores(Run(spark, data_dir, "micro_auc")), "probs", "class", SPLIT)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hours whose most probable class is the true one, per train and test set."""
    return metrics.accuracy(class_scores(Run(spark, data_dir, "accuracy")), "prediction", "class", SPLIT)
