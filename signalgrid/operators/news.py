"""News operators: keyword counts per crawl hour, article searches and article stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalgrid.functions.text import fold_case, fold_spaces
from signalgrid.functions.time import hour_ending, hour_literal
from signalgrid.operators.text_match import SUBSTRING, WORD, match_terms

# The search keeps English news sites in these countries.
SEARCH_LANGUAGE = "english"
SEARCH_SITE_TYPE = "news"
SEARCH_COUNTRIES = ("United States", "United Kingdom", "Australia")


def title_keywords(articles: DataFrame, keywords: DataFrame, time: str = "crawled_ts") -> DataFrame:
    """``(uuid, hour, keyword)`` for each article row whose lower-cased title has the keyword.

    Matching is by substring: 'war' is found in 'award', nested terms both match, and a
    keyword keeps its spaces. ``hour`` is the hour-ending bucket of ``time``.
    """
    docs = articles.select("uuid", hour_ending(time).alias("hour"), fold_case("title").alias("_text"))
    return match_terms(docs, "_text", keywords.select("keyword"), "keyword", SUBSTRING).drop("_text")


def keyword_counts(matches: DataFrame, key: str = "keyword") -> DataFrame:
    """Distinct articles per hour and ``key``; an article fetched many times counts once."""
    return matches.groupBy("hour", key).agg(F.countDistinct("uuid").alias("articles"))


def first_fetch_counts(articles: DataFrame, keywords: DataFrame) -> DataFrame:
    """Articles per keyword and the hour in which a fetch first brought them, which is when they became known."""
    fetched = title_keywords(articles, keywords, "batch_start")
    return keyword_counts(fetched.groupBy("uuid", "keyword").agg(F.min("hour").alias("hour")))


def keyword_totals(counts: DataFrame, keywords: DataFrame, start: str, end: str) -> DataFrame:
    """Articles per keyword over the grid hours; keywords never seen total 0."""
    in_grid = counts.filter(F.col("hour").between(hour_literal(start), hour_literal(end)))
    totals = in_grid.groupBy("keyword").agg(F.sum("articles").alias("total"))
    return keywords.join(totals, "keyword", "left").select(
        "keyword", "position", F.coalesce("total", F.lit(0)).cast("bigint").alias("total")
    )


def select_keywords(totals: DataFrame, min_total: int = 0) -> DataFrame:
    """Keywords whose total reaches ``min_total``; the default keeps every keyword."""
    return totals.filter(F.col("total") >= min_total)


def category_matches(articles: DataFrame, taxonomy: DataFrame, time: str = "crawled_ts") -> DataFrame:
    """``(uuid, hour, category)`` where the lower-cased title holds a category term as a substring."""
    docs = articles.select("uuid", hour_ending(time).alias("hour"), fold_case("title").alias("_text"))
    terms = taxonomy.select(F.lower("term").alias("term"), "category")
    return match_terms(docs, "_text", terms, "term", SUBSTRING, group="category").drop("_text")


def searchable(articles: DataFrame) -> DataFrame:
    """English news-site rows from the three search countries."""
    return articles.filter(
        (F.col("language") == SEARCH_LANGUAGE)
        & (F.col("site_type") == SEARCH_SITE_TYPE)
        & F.col("country").isin(*SEARCH_COUNTRIES)
    )


def search_categories(articles: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Article rows with each category whose term names the title as a whole word or phrase.

    Titles and terms are lower-cased with runs of white space as one space; terms are trimmed.
    A match must start and end at the title's ends or next to a character that is neither a
    letter nor a digit. Returns the article columns plus ``category``.
    """
    docs = articles.withColumn("_text", fold_spaces("title"))
    terms = taxonomy.select(F.trim(fold_spaces("term")).alias("term"), "category")
    return match_terms(docs, "_text", terms, "term", WORD, group="category").drop("_text")


def recent(articles: DataFrame, as_of: str, hours: int = 6, time: str = "crawled_ts") -> DataFrame:
    """Rows crawled in the ``hours`` up to ``as_of``: later than as_of - hours, not after as_of."""
    end = hour_literal(as_of)
    begin = end - F.make_dt_interval(F.lit(0), F.lit(hours))
    return articles.filter((F.col(time) > begin) & (F.col(time) <= end))


def first_seen(rows: DataFrame, keys: list[str], time: str = "crawled_ts") -> DataFrame:
    """Per ``keys``: earliest ``time`` and the title of the row with that time.

    Ties go to the earliest batch, then the smallest fetch category; a single aggregate.
    """
    order = F.struct(F.col(time), F.col("batch_start"), F.col("fetch_category"))
    picked = F.min_by(F.struct(F.col(time).alias(time), F.col("title").alias("title")), order).alias("_p")
    return rows.groupBy(*keys).agg(picked).select(*keys, F.col(f"_p.{time}").alias(time), "_p.title")


def article_store(rows: DataFrame) -> DataFrame:
    """One row per article over all fetches: first and last batch, fetch count, categories.

    Title and crawl time come from the latest batch, the smallest fetch category first on ties.
    This is the state that applying the batches in order as upserts leaves behind.
    """
    latest = F.min_by(
        F.struct("title", "crawled_ts"),
        F.struct((-F.unix_micros("batch_start")).alias("b"), F.col("fetch_category").alias("c")),
    )
    return rows.groupBy("uuid").agg(
        latest.alias("_l"),
        F.min("batch_start").alias("first_batch"),
        F.max("batch_start").alias("last_batch"),
        F.countDistinct("batch_start").alias("fetches"),
        F.sort_array(F.collect_set("fetch_category")).alias("categories"),
    ).select("uuid", "_l.title", "_l.crawled_ts", "first_batch", "last_batch", "fetches", "categories")
