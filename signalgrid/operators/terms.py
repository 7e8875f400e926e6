"""Terms of news titles: the words and phrases in them, and how prices move after them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalgrid.functions.text import fold_case


def title_terms(title: Column | str) -> Column:
    """The distinct words of a title and its pairs of neighbouring words, in small letters.

    Words are the longest runs of letters and digits; a pair is joined by one space. NULL has none.
    """
    words = F.regexp_extract_all(fold_case(title), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: p.isNotNull())))


def term_moves(articles: DataFrame, hours: DataFrame) -> DataFrame:
    """Per term of the titles: articles, hours, large moves in these hours, and moves expected by chance.

    ``articles`` has ``uuid``, ``hour`` and ``title``, ``hours`` one row per hour with its number of
    ``moves``; articles of other hours are left out. Articles fetched again collapse before
    their terms are listed, and a common term is counted in many tasks first. What a term keeps
    is at most every hour once.
    """
    rows = articles.dropna(subset=["title"]).distinct().join(hours.select("hour"), "hour")
    listed = rows.select("uuid", "hour", F.explode(title_terms("title")).alias("term"))
    found = listed.groupBy("term").agg(F.countDistinct("uuid").alias("articles"), F.collect_set("hour").alias("_hours"))
    each = found.select("term", "articles", F.explode("_hours").alias("hour")).join(hours, "hour")
    sums = each.groupBy("term", "articles").agg(F.count(F.lit(1)).alias("hours"), F.sum("moves").alias("moves"))
    rate = hours.agg((F.sum("moves") / F.count(F.lit(1))).alias("rate")).first()["rate"]
    return sums.withColumn("expected", F.col("hours") * F.lit(rate).cast("double"))
