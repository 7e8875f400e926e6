"""Loader jobs for news batches, the keyword list and the taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalgrid.plans.common import Run
from signalgrid.sources.news import clean_articles
from signalgrid.sources.terms import keyword_list, taxonomy


def load_news(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per article, category and fetch batch with UTC times, written as a table."""
    run = Run(spark, data_dir, "load_news", out_dir)
    return run.save(clean_articles(run.table("news_articles")), "articles")


def load_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The news model's keyword list: lower-cased, untrimmed, no blanks or repeats."""
    return keyword_list(Run(spark, data_dir, "load_keywords").table("news_terms")).drop("first_line")


def keyword_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-to-term table with display labels and term order."""
    return taxonomy(Run(spark, data_dir, "keyword_taxonomy").table("term_categories", stored_order=True))
