"""News streams: keyword counts, article counts, category search and the article store.

Each job reads fetched article batches from a folder as they land (one micro-batch may hold
several fetch batches), drops rows fetched more than the look-back after their crawl, and
keeps its result up to date in an exactly-once Parquet sink.

Whether a row is on time is decided by the row itself (crawl time against its batch start),
not by when it arrives, so no watermark drops rows: files may land in any order. Repeats
across fetches are removed by streaming de-duplication whose state is the set of distinct
keys seen, which the session's RocksDB state store keeps on disk.

For feeds that land in fetch order, ``closed_keyword_counts`` and ``category_search_in_order`` use a
watermark instead: their state holds the last hours only, however long they run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalgrid.operators import news
from signalgrid.sources.news import ARTICLE_SCHEMA, flatten_articles, on_time
from signalgrid.streaming.sinks import batch_writer, late_rows, latest_per_key, read_batches, run_available

LOOK_BACK_HOURS = 6
# An hour longer than the look-back, since hours are named by their end.
IN_ORDER_DELAY = "7 hours"


def read_article_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Article rows from Parquet files landing under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(ARTICLE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def on_time_articles(stream: DataFrame, hours: int = LOOK_BACK_HOURS) -> DataFrame:
    """Flat article rows crawled less than ``hours`` before their fetch."""
    return on_time(flatten_articles(stream), hours)


def keyword_counts(spark: SparkSession, source: str, keywords: DataFrame, sink: str, checkpoint: str) -> None:
    """Processes the article files available under ``source`` into hourly keyword counts.

    Each new distinct (hour, keyword, article) is written once; counts are their sum, so a
    restart from ``checkpoint`` neither double counts nor skips a batch.
    """
    rows = on_time_articles(read_article_stream(spark, source))
    matches = news.title_keywords(rows.select("uuid", "title", "crawled_ts"), keywords)
    firsts = matches.dropDuplicates(["hour", "keyword", "uuid"])

    def write(df: DataFrame, batch_id: int) -> None:
        batch_writer(sink)(df.groupBy("hour", "keyword").agg(F.count(F.lit(1)).alias("articles")), batch_id)

    run_available(firsts.writeStream.foreachBatch(write), checkpoint)


def closed_keyword_counts(spark: SparkSession, source: str, keywords: DataFrame, sink: str, checkpoint: str, delay: str = IN_ORDER_DELAY) -> int:
    """Hourly keyword counts of a feed in fetch order, each hour written once, when it is closed.

    An hour is closed once an article ``delay`` later has come; it then leaves the state. Returns the
    number of rows that came too late for their hour and were left out. Rows that come no later
    than the look-back after their crawl are never among them.
    """
    rows = on_time_articles(read_article_stream(spark, source))
    matches = news.title_keywords(rows.select("uuid", "title", "crawled_ts"), keywords).withWatermark("hour", delay)
    # The hour is one of the keys, so a repeat is always in time to meet the state of its first.
    hourly = matches.dropDuplicates(["hour", "keyword", "uuid"]).groupBy("hour", "keyword").agg(F.count(F.lit(1)).alias("articles"))
    return late_rows(run_available(hourly.writeStream.outputMode("append").foreachBatch(batch_writer(sink)), checkpoint))


def keyword_counts_result(spark: SparkSession, sink: str) -> DataFrame:
    """Current hourly keyword counts from the sink."""
    inc = read_batches(spark, sink)
    return inc.groupBy("hour", "keyword").agg(F.sum("articles").cast("bigint").alias("articles"))


def article_counts(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Processes available article files into distinct on-time articles per fetch category."""
    rows = on_time_articles(read_article_stream(spark, source)).select("fetch_category", "uuid", "crawled_ts")
    firsts = rows.dropDuplicates(["fetch_category", "uuid"])

    def write(df: DataFrame, batch_id: int) -> None:
        batch_writer(sink)(df.groupBy("fetch_category").agg(F.count(F.lit(1)).alias("articles")), batch_id)

    run_available(firsts.writeStream.foreachBatch(write), checkpoint)


def article_counts_result(spark: SparkSession, sink: str) -> DataFrame:
    inc = read_batches(spark, sink)
    return inc.groupBy("fetch_category").agg(F.sum("articles").cast("bigint").alias("articles"))


def category_search(spark: SparkSession, source: str, taxonomy: DataFrame, sink: str, checkpoint: str) -> None:
    """Processes available article files into on-time searched articles, written by category.

    One streaming aggregate per (category, article) keeps the counted row with the earliest
    batch start, then smallest fetch category. Each article and category is written once; only
    an earlier fetch that lands late writes it again, and the latest write is the current row.
    """
    rows = news.searchable(on_time_articles(read_article_stream(spark, source)))
    found = news.search_categories(rows.select("uuid", "title", "crawled_ts", "batch_start", "fetch_category"), taxonomy)
    # In a stream the current time is that of the micro-batch, also when it is replayed.
    found = found.withColumn("landed", F.current_timestamp())
    row = F.struct("title", F.col("crawled_ts").alias("crawled"), "landed")
    kept = found.groupBy("category", "uuid").agg(F.min_by(row, F.struct("batch_start", "fetch_category", "landed")).alias("_r"))
    new = kept.where(F.col("_r.landed") == F.current_timestamp()).select("category", "uuid", "_r.title", "_r.crawled")
    run_available(new.writeStream.outputMode("update").foreachBatch(batch_writer(sink, ["category"])), checkpoint)


def category_search_in_order(spark: SparkSession, source: str, taxonomy: DataFrame, sink: str, checkpoint: str, delay: str = IN_ORDER_DELAY) -> int:
    """``category_search`` for a feed in fetch order: each article and category is written at its first fetch.

    What was seen is forgotten ``delay`` after its fetch, when the look-back no longer repeats it.
    Returns the number of rows of fetches that came later than that and were left out.
    """
    rows = news.searchable(on_time_articles(read_article_stream(spark, source))).withWatermark("batch_start", delay)
    found = news.search_categories(rows.select("uuid", "title", "crawled_ts", "batch_start"), taxonomy)
    firsts = found.dropDuplicatesWithinWatermark(["category", "uuid"]).select("category", "uuid", "title", F.col("crawled_ts").alias("crawled"))
    return late_rows(run_available(firsts.writeStream.foreachBatch(batch_writer(sink, ["category"])), checkpoint))


def category_search_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(read_batches(spark, sink), ["category", "uuid"]).select("category", "uuid", "title", "crawled")


def merge_batches(spark: SparkSession, source: str, store: str, checkpoint: str) -> None:
    """Applies available fetch batches as upserts into an article store.

    The store is a log: a micro-batch appends its distinct fetches of each article, and readers
    merge them. Applying a batch so costs as much as the batch is large, whatever the store
    holds, and a restart from ``checkpoint`` resumes after the last applied batch.
    """
    fetches = flatten_articles(read_article_stream(spark, source)).select("uuid", "title", "crawled_ts", "batch_start", "fetch_category")

    def append(df: DataFrame, batch_id: int) -> None:
        batch_writer(store)(df.distinct(), batch_id)

    run_available(fetches.writeStream.foreachBatch(append), checkpoint)


def store_result(spark: SparkSession, store: str) -> DataFrame:
    """The article store as the batches applied so far leave it, later fetches replacing earlier ones."""
    return news.article_store(read_batches(spark, store))
