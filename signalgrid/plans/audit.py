"""Faults of every feed, counted before models are trained on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalgrid.functions.time import hour_literal, is_open_order, order_timestamp, quote_timestamp
from signalgrid.operators.prices import GRID_END, GRID_START
from signalgrid.plans.common import Run
from signalgrid.sources.news import flatten_articles, is_on_time


def _listed(counts: DataFrame, feed: str) -> DataFrame:
    """One row of counts, named by problem, as (feed, problem, found) rows."""
    longs = counts.select([F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts.columns])
    return longs.unpivot([], counts.columns, "problem", "found").select(F.lit(feed).alias("feed"), "problem", "found")


def _repeated(rows: DataFrame, feed: str) -> DataFrame:
    """Rows beyond the first of each set of equal rows."""
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    return _listed(copies.agg(F.sum(F.col("n") - 1).alias("repeated")), feed)


def _rows(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def quote_faults(quotes: DataFrame, start: str = GRID_START, end: str = GRID_END) -> DataFrame:
    """Missing closes, corrected minutes, hours without a quote, and repeats.

    One row per minute and instrument is left after the first aggregate, so the second counts
    minutes and hours without another look at the bars.
    """
    minutes = quotes.groupBy("ticker", "dtyyyymmdd", "time").agg(
        _rows(F.col("close").isNull()).alias("null_close"), F.min("close").alias("low"), F.max("close").alias("high")
    )
    ts = quote_timestamp("dtyyyymmdd", "time")
    on_grid = ts.between(hour_literal(start), hour_literal(end)) & (F.col("time") % 10000 == 0) & F.col("low").isNotNull()
    tickers = minutes.groupBy("ticker").agg(
        F.sum("null_close").alias("null_close"), _rows(F.col("low") < F.col("high")).alias("corrected"), _rows(on_grid).alias("hours")
    )
    grid = F.size(F.sequence(hour_literal(start), hour_literal(end), F.expr("INTERVAL 1 HOUR")))
    found = tickers.agg(
        F.sum("null_close").alias("null_close"), F.sum("corrected").alias("corrected"), F.sum(grid - F.col("hours")).alias("missing_hour")
    )
    return _listed(found, "fx_quotes").unionByName(_repeated(quotes, "fx_quotes"))


def order_faults(orders: DataFrame) -> DataFrame:
    """Orders still open, open times that cannot be read, and repeats."""
    found = orders.agg(_rows(is_open_order("close_time")).alias("open"), _rows(order_timestamp("open_time").isNull()).alias("bad_time"))
    return _listed(found, "trade_orders").unionByName(_repeated(orders, "trade_orders"))


def news_faults(articles: DataFrame) -> DataFrame:
    """Articles without a title, fetched late, or fetched again."""
    found = flatten_articles(articles).agg(
        _rows(F.coalesce("title", F.lit("")) == "").alias("no_title"),
        _rows(~F.coalesce(is_on_time(), F.lit(False))).alias("late"),
        (F.count(F.lit(1)) - F.countDistinct("uuid")).alias("refetched"),
    )
    return _listed(found, "news_articles")


def interest_faults(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Days missing within a series, and hourly values that a later download replaces."""
    series = daily.groupBy("keyword", "geo").agg((F.datediff(F.max("day"), F.min("day")) + 1 - F.countDistinct("day")).alias("n"))
    downloads = hourly.groupBy("keyword", "geo", "date", "seq").agg(F.count(F.lit(1)).alias("n"))
    hours = downloads.groupBy("keyword", "geo", "date").agg((F.sum("n") - F.max_by("n", "seq")).alias("n"))
    return _listed(series.agg(F.sum("n").alias("missing_day")), "interest_daily").unionByName(
        _listed(hours.agg(F.sum("n").alias("replaced")), "interest_hourly")
    )


def audit_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults found in every feed: one row per feed and problem, 0 where there is none."""
    run = Run(spark, data_dir, "audit_feeds")
    return (
        quote_faults(run.table("fx_quotes"))
        .unionByName(order_faults(run.table("trade_orders")))
        .unionByName(news_faults(run.table("news_articles")))
        .unionByName(interest_faults(run.table("interest_daily"), run.table("interest_hourly")))
    )
