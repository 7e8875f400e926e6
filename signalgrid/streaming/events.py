"""Event scores kept current as news and quotes land.

Per micro-batch of news: the new distinct (hour, keyword, article) rows update the hourly counts sink;
every grid hour within the next 24 hours of a changed hour is due; its lag vector is rebuilt from
the counts and scored with the saved event model. All instruments share the news, so the scores
sink holds one row per hour and micro-batch, of which the latest is current, and the score of hours
without news.

Per micro-batch of quotes: the first and last hour of each instrument in it. An instrument so has
scores from the first hour it was quoted to the last, whether new or known before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalgrid.functions.time import hour_from, hour_literal
from signalgrid.operators import news
from signalgrid.operators.boosting import EVENT, saved_scores
from signalgrid.operators.features import LAGS, dense_vectors, shared_lags
from signalgrid.sources.quotes import with_quote_ts
from signalgrid.streaming.news import keyword_counts_result, on_time_articles, read_article_stream
from signalgrid.streaming.sinks import batch_writer, latest_per_key, read_batches, run_available

QUOTE_SCHEMA = "ticker string, dtyyyymmdd int, time int"


def event_scores(
    spark: SparkSession,
    source: str,
    keywords: DataFrame,
    model_path: str,
    sink: str,
    checkpoint: str,
    start: str,
    end: str,
) -> None:
    """Processes the article files available under ``source`` and scores the hours they affect."""
    trees = spark.read.parquet(model_path)
    width = keywords.count()
    positions = keywords.select("keyword", "position")
    counts_sink, scores_sink = os.path.join(sink, "counts"), os.path.join(sink, "scores")
    rows = on_time_articles(read_article_stream(spark, source))
    firsts = news.title_keywords(rows.select("uuid", "title", "crawled_ts"), keywords).dropDuplicates(
        ["hour", "keyword", "uuid"]
    )
    lo, hi = hour_literal(start), hour_literal(end)

    def score(df: DataFrame, batch_id: int) -> None:
        increments = df.groupBy("hour", "keyword").agg(F.count(F.lit(1)).alias("articles"))
        batch_writer(counts_sink)(increments, batch_id)
        due = (
            increments.select(F.explode(F.sequence(F.lit(1), F.lit(LAGS))).alias("_lag"), "hour")
            .select((F.col("hour") + F.make_dt_interval(F.lit(0), F.col("_lag"))).alias("hour"))
            .filter(F.col("hour").between(lo, hi))
            .distinct()
        )
        counts = keyword_counts_result(spark, counts_sink).join(F.broadcast(positions), "keyword")
        sparse = counts.select("hour", (F.col("position") - 1).alias("k"), "articles")
        lagged = shared_lags(dense_vectors(sparse, "k", "articles", width), width, start, end).join(due, "hour", "right")
        zeros = F.array_repeat(F.lit(0.0), width * LAGS)
        quiet = spark.range(1).select(F.lit(None).cast("timestamp").alias("hour"), zeros.alias("features"))
        feats = lagged.select("hour", F.coalesce("features", zeros).alias("features")).unionByName(quiet)
        chances = saved_scores(feats, trees, EVENT).select("hour", F.col("probs")[1].alias("event_probability"))
        batch_writer(scores_sink)(chances, batch_id)

    run_available(firsts.writeStream.foreachBatch(score), checkpoint)


def quoted_hours(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Processes the quote files available under ``source`` into the hours each instrument is quoted."""
    stream = with_quote_ts(spark.readStream.schema(QUOTE_SCHEMA).parquet(source)).where("ts IS NOT NULL")

    def write(df: DataFrame, batch_id: int) -> None:
        spans = df.groupBy("ticker").agg(F.min(hour_from("ts")).alias("first"), F.max(hour_from("ts")).alias("last"))
        batch_writer(os.path.join(sink, "quoted"))(spans, batch_id)

    run_available(stream.writeStream.foreachBatch(write), checkpoint)


def event_scores_result(spark: SparkSession, sink: str, start: str, end: str) -> DataFrame:
    """The current score of every instrument and hour from its first quote to its last, within the grid.

    Both streams must have run once.
    """
    spans = read_batches(spark, os.path.join(sink, "quoted")).groupBy("ticker").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    spans = spans.select("ticker", F.greatest("first", hour_literal(start)).alias("first"), F.least("last", hour_literal(end)).alias("last"))
    hours = spans.where("first <= last").select("ticker", F.explode(F.expr("sequence(first, last, INTERVAL 1 HOUR)")).alias("hour"))
    current = latest_per_key(read_batches(spark, os.path.join(sink, "scores")), ["hour"])
    quiet = current.where("hour IS NULL").first()["event_probability"]
    return hours.join(current, "hour", "left").select("ticker", "hour", F.coalesce("event_probability", F.lit(quiet)).alias("event_probability"))
