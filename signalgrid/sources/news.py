"""Fetched news article batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F

from signalgrid.functions.time import offset_to_utc

THREAD_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("site_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("domain_rank", T.IntegerType()),
    ]
)

# Layout of one fetched article, as in the article table and in fetched JSON batches.
ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("uuid", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("published", T.StringType()),
        T.StructField("crawled", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("thread", THREAD_SCHEMA),
        T.StructField("fetch_category", T.StringType()),
        T.StructField("batch_start", T.TimestampType()),
    ]
)

FETCH_KEY = ["uuid", "fetch_category", "batch_start"]


def read_news_batches(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """Reads fetched batches stored as files that each hold one JSON array of articles.

    Empty arrays add no rows; the schema is given, so no file is scanned twice.
    """
    return (
        spark.read.schema(ARTICLE_SCHEMA)
        .option("multiLine", True)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .json(path)
    )


def flatten_articles(raw: DataFrame) -> DataFrame:
    """UTC crawl and publish times and flat site fields; ``text`` is not carried."""
    return raw.select(
        "uuid",
        "fetch_category",
        "batch_start",
        "title",
        offset_to_utc("crawled").alias("crawled_ts"),
        offset_to_utc("published").alias("published_ts"),
        "language",
        F.col("thread.site").alias("site"),
        F.col("thread.site_type").alias("site_type"),
        F.col("thread.country").alias("country"),
    )


def clean_articles(raw: DataFrame) -> DataFrame:
    """One row per article, category and fetch batch; exact repeats collapse."""
    return flatten_articles(raw.dropDuplicates(FETCH_KEY))


def is_on_time(hours: int = 6, crawled: str = "crawled_ts") -> Column:
    """Whether a row was crawled less than ``hours`` before its fetch batch started."""
    return F.col(crawled) > F.col("batch_start") - F.make_dt_interval(F.lit(0), F.lit(hours))


def on_time(articles: DataFrame, hours: int = 6, crawled: str = "crawled_ts") -> DataFrame:
    """Rows that are on time; the others are late."""
    return articles.filter(is_on_time(hours, crawled))
