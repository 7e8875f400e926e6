"""Keyword research: terms in the news that the keyword list misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalgrid.functions.time import hour_ending
from signalgrid.operators.prices import GRID_END, GRID_START
from signalgrid.operators.terms import term_moves
from signalgrid.operators.text_match import match_terms
from signalgrid.operators.timeseries import chronological_split, hourly_grid
from signalgrid.plans import news
from signalgrid.plans.common import Run
from signalgrid.plans.prices import TEST_FRACTION, price_labels


def train_hour_moves(run: Run, start: str = GRID_START, end: str = GRID_END) -> DataFrame:
    """Each training hour of the grid, with the number of tickers that make a large move after it."""
    grid = chronological_split(hourly_grid(run.spark.range(1), start, end), ["id"], "hour", TEST_FRACTION)
    moves = price_labels(run, start, end).where("label <> 0").groupBy("hour").agg(F.count(F.lit(1)).alias("moves"))
    return grid.where("split = 'train'").join(moves, "hour", "left").select("hour", F.coalesce("moves", F.lit(0)).alias("moves"))


def suggest_keywords(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Words and word pairs of news titles without a listed keyword in them, and the moves that follow.

    A term is worth adding to the list where ``moves`` is well above ``expected``. Only training
    hours count, so that the choice can still be tested on later ones.
    """
    run = Run(spark, data_dir, "suggest_keywords", out_dir)
    hours = run.save(train_hour_moves(run), "hour_moves")
    articles = news.articles(run).select("uuid", hour_ending("crawled_ts").alias("hour"), "title")
    terms = run.save(term_moves(articles, hours), "terms")
    covered = match_terms(terms.select("term"), "term", news.keywords(run).select("keyword"), "keyword")
    return terms.join(covered.select("term"), "term", "left_anti").select("term", "articles", "hours", "moves", "expected")
