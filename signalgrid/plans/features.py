"""Design-matrix jobs for the event and movement models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalgrid.operators.features import MovementSignals, event_matrix, keyword_lags, movement_signals
from signalgrid.operators.news import keyword_totals, select_keywords
from signalgrid.operators.prices import GRID_END, GRID_START
from signalgrid.operators.reactions import keyword_reactions
from signalgrid.operators.timeseries import chronological_split
from signalgrid.plans import interest, news, orders
from signalgrid.plans.common import Run
from signalgrid.plans.prices import price_labels


def model_keywords(run: Run, counts: DataFrame, start: str, end: str, min_articles: int = 0) -> DataFrame:
    """The keywords the event model counts: those with at least ``min_articles`` articles over the grid."""
    every = news.keywords(run)
    return select_keywords(keyword_totals(counts, every, start, end), min_articles) if min_articles else every


def event_labels(run: Run, start: str = GRID_START, end: str = GRID_END) -> DataFrame:
    """Split and label per ticker and hour."""
    return chronological_split(price_labels(run, start, end).select("ticker", "hour", "label"), ["ticker"])


def event_lags(run: Run, start: str = GRID_START, end: str = GRID_END, min_articles: int = 0) -> DataFrame:
    """24 lags of every keyword's hourly article count, per hour."""
    counts = news.news_counts(run)
    return keyword_lags(counts, model_keywords(run, counts, start, end, min_articles), start, end)


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design matrix for the event model over the default grid."""
    run = Run(spark, data_dir, "event_features")
    return event_matrix(price_labels(run).select("ticker", "hour", "label"), event_lags(run))


def keyword_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often each instrument moves in the hour after a keyword is in the news."""
    run = Run(spark, data_dir, "keyword_price_reaction")
    return keyword_reactions(price_labels(run), news.news_counts(run), news.keywords(run))


def movement_design(
    run: Run, start: str = GRID_START, end: str = GRID_END, extra: DataFrame | None = None
) -> MovementSignals:
    """Label and 24 lags of return, interest scores and volumes (and ``extra``), per ticker and hour."""
    prices = price_labels(run, start, end)
    return movement_signals(prices, start, end, interest.scores(run), orders.trade_volume(run), extra)


def movement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design matrix for the movement model over the default grid."""
    return movement_design(Run(spark, data_dir, "movement_features")).matrix()
