"""Event study: how instruments move in hours with a keyword in the news and in all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyword_reactions(prices: DataFrame, counts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per ticker and keyword: hours, large moves and mean size of the return, with news and without.

    ``prices`` has one row per ticker and hour (label, ret_norm), ``counts`` one per hour and
    keyword in the news. Only hours with news are joined; the other hours are the ticker's
    totals less those. ``lift`` divides the shares of hours with a large move, and is null
    where a share has no hours or the other hours no moves.
    """
    size = F.abs("ret_norm")
    sums = lambda p: [
        F.count(F.lit(1)).alias(f"{p}_hours"), F.count(F.when(F.col("label") != 0, 1)).alias(f"{p}_moves"), F.sum(size).alias(f"{p}_sum"), F.count(size).alias(f"{p}_known")
    ]
    # A keyword list is a small dimension table; each ticker's totals are repeated for all of it.
    names = F.array(*[F.lit(r["keyword"]) for r in keywords.select("keyword").collect()]).cast("array<string>")
    every = prices.groupBy("ticker").agg(*sums("all")).withColumn("keyword", F.explode(names))
    news = counts.select("hour", "keyword").join(prices, "hour").groupBy("ticker", "keyword").agg(*sums("news"))
    both = every.join(news, ["ticker", "keyword"], "left").fillna(0)
    less = lambda name: F.col(f"all_{name}") - F.col(f"news_{name}")
    share = lambda moves, hours: F.try_divide(moves.cast("double"), hours)
    return both.select(
        "ticker",
        "keyword",
        "news_hours",
        "news_moves",
        F.try_divide("news_sum", "news_known").alias("news_size"),
        less("hours").alias("other_hours"),
        less("moves").alias("other_moves"),
        F.try_divide(less("sum"), less("known")).alias("other_size"),
        F.try_divide(share(F.col("news_moves"), F.col("news_hours")), share(less("moves"), less("hours"))).alias("lift"),
    )
