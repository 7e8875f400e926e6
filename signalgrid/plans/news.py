"""News jobs: keyword counts, searches, recent articles and article counts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalgrid.functions.time import hour_ending, offset_to_utc
from signalgrid.operators import news, topics
from signalgrid.operators.prices import GRID_END, GRID_START
from signalgrid.plans.common import Run
from signalgrid.sources.files import write_by_key
from signalgrid.sources.news import flatten_articles
from signalgrid.sources.terms import keyword_list

AS_OF = "2025-03-15 12:00:00"
# Sketches of 2 ** 14 buckets: an error of about 0.8% for large groups, next to none for small ones.
SKETCH_SIZE = 14
LOOK_BACK_HOURS = 6


def articles(run: Run) -> DataFrame:
    """Article rows with UTC times and flat site fields; repeats are left to the counting."""
    return flatten_articles(run.table("news_articles"))


def recent_articles(run: Run, as_of: str, hours: int) -> DataFrame:
    """Articles crawled in the ``hours`` up to ``as_of``.

    Crawl times are text in local time. No offset from UTC exceeds 18 hours, so the scan can
    skip all texts further away than that before any is parsed.
    """
    end = datetime.fromisoformat(as_of)
    low, high = end - timedelta(hours=hours + 18), end + timedelta(hours=18, minutes=1)
    near = F.col("crawled").between(low.isoformat()[:16], high.isoformat()[:16])
    return news.recent(flatten_articles(run.table("news_articles").where(near)), as_of, hours)


def keywords(run: Run) -> DataFrame:
    return keyword_list(run.table("news_terms"))


def news_counts(run: Run) -> DataFrame:
    """Distinct articles per keyword and crawl hour."""
    return news.keyword_counts(news.title_keywords(articles(run), keywords(run)))


def hourly_news_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct articles per keyword and crawl hour, keywords found as title substrings."""
    return news_counts(Run(spark, data_dir, "hourly_news_counts"))


def keyword_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article-by-keyword flags: which keywords occur in each article's title."""
    run = Run(spark, data_dir, "keyword_matches")
    return news.title_keywords(articles(run), keywords(run)).select("uuid", "keyword").distinct()


def keyword_totals(spark: SparkSession, data_dir: str, start: str = GRID_START, end: str = GRID_END) -> DataFrame:
    """Articles per keyword over the grid hours, 0 for keywords never seen; all are kept."""
    run = Run(spark, data_dir, "keyword_totals")
    totals = news.keyword_totals(news_counts(run), keywords(run), start, end)
    return news.select_keywords(totals, 0)


def category_news_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct articles per taxonomy category and crawl hour, by substring match."""
    run = Run(spark, data_dir, "category_news_counts")
    matches = news.category_matches(articles(run), run.table("term_categories"))
    return news.keyword_counts(matches, "category")


def search_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """English news articles from three countries naming a category's term, per category."""
    run = Run(spark, data_dir, "search_news")
    found = news.search_categories(news.searchable(articles(run)), run.table("term_categories"))
    return found.select("category", "uuid").distinct()


def recent_news(spark: SparkSession, data_dir: str, as_of: str = AS_OF, hours: int = LOOK_BACK_HOURS) -> DataFrame:
    """Articles crawled in the ``hours`` up to ``as_of``, with their first crawl and title."""
    run = Run(spark, data_dir, "recent_news")
    rows = recent_articles(run, as_of, hours)
    return news.first_seen(rows, ["uuid"])


def news_collection_batch(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, hours: int = LOOK_BACK_HOURS, out_dir: str | None = None
) -> DataFrame:
    """One run of the hourly collector: recent articles found per category, one file each."""
    run = Run(spark, data_dir, "news_collection_batch", out_dir)
    rows = news.searchable(recent_articles(run, as_of, hours))
    found = news.search_categories(rows, run.table("term_categories")).select("category", "uuid").distinct()
    out = run.save(found, "collected")
    batch = F.to_timestamp(F.lit(as_of)) - F.make_dt_interval(F.lit(0), F.lit(hours))
    write_by_key(out.withColumn("batch_start", batch), run.path("by_category"), ["category", "batch_start"], "json")
    return out


def article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct articles per fetch category, plus one overall row with a NULL category.

    One scan and one aggregate: the overall row is the rollup's grand total.
    """
    rows = Run(spark, data_dir, "article_counts").table("news_articles")
    return rows.rollup(F.col("fetch_category").alias("category")).agg(F.countDistinct("uuid").alias("articles"))


def approx_distinct_articles(spark: SparkSession, data_dir: str, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct articles per fetch category and UTC fetch day: one scan, one sketch a group."""
    rows = Run(spark, data_dir, "approx_distinct_articles").table("news_articles")
    sketch = F.hll_sketch_agg("uuid", sketch_size)
    return rows.groupBy("fetch_category", F.to_date("batch_start").alias("day")).agg(F.hll_sketch_estimate(sketch).alias("articles"))


def merged_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article store all batches leave behind, computed in one aggregate."""
    return news.article_store(articles(Run(spark, data_dir, "merged_articles")))


def news_topics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weight of 20 topics per crawl hour, learned from the whole texts of the English articles.

    Of an article's fetches the earliest counts. Writes the model, each topic's heaviest words
    and the hourly table.
    """
    run = Run(spark, data_dir, "news_topics", out_dir)
    rows = run.table("news_articles").where(F.col("language") == news.SEARCH_LANGUAGE)
    first = F.min_by(F.struct("crawled", "text"), F.struct("batch_start", "fetch_category")).alias("_a")
    each = rows.groupBy("uuid").agg(first).select("uuid", hour_ending(offset_to_utc("_a.crawled")).alias("hour"), "_a.text")
    each = run.save(each, "articles")
    model = topics.fit_topics(each)
    if model is not None:
        model.save(run.path("topic_model"))
    run.save(topics.topic_words(each, model), "topic_words")
    return run.save(topics.hourly_topics(topics.topic_shares(each, model)), "hourly_topics")
