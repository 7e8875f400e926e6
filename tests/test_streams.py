"""News streams write each article once and survive replayed micro-batches."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from signalgrid.operators.boosting import EVENT, saved_scores
from signalgrid.operators.features import keyword_lags
from signalgrid.operators.news import keyword_counts, title_keywords
from signalgrid.operators.prices import GRID_END, GRID_START
from signalgrid.plans.common import Run
from signalgrid.plans.features import event_labels, event_lags
from signalgrid.plans.models import EventModel
from signalgrid.plans.reference_sql import reference_sql
from signalgrid.sources.news import ARTICLE_SCHEMA, flatten_articles, on_time
from signalgrid.sources.tables import read_table
from signalgrid.sources.terms import keyword_list
from signalgrid.streaming import events, news
from signalgrid.streaming.sinks import batch_writer, read_batches
from tests.compare import assert_same


def test_articles_landed_twice_are_written_once(spark, sf_small):
    d = tempfile.mkdtemp(prefix="stream-")
    rows = read_table(spark, sf_small, "news_articles").select(ARTICLE_SCHEMA.names)
    taxonomy = read_table(spark, sf_small, "term_categories")
    for wave in ("a", "b"):
        rows.write.parquet(os.path.join(d, "landing", wave))
        news.category_search(spark, f"{d}/landing/*", taxonomy, f"{d}/sink", f"{d}/checkpoint")
        news.merge_batches(spark, f"{d}/landing/*", f"{d}/store", f"{d}/store-checkpoint")
    written = spark.read.parquet(f"{d}/sink")
    assert written.count() == written.select("category", "uuid").distinct().count() > 0
    assert news.store_result(spark, f"{d}/store").count() == rows.select("uuid").distinct().count()


def test_replayed_batch_replaces_its_earlier_attempt(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="stream-"), "sink")
    write = batch_writer(path)
    write(spark.range(3), 0)
    write(spark.range(5), 1)
    write(spark.range(4), 0)
    counts = read_batches(spark, path).groupBy("batch_id").agg(F.count("*").alias("n")).collect()
    assert {r["batch_id"]: r["n"] for r in counts} == {0: 4, 1: 5}


def test_streams_in_fetch_order_forget_closed_hours(spark, sf_small):
    d = tempfile.mkdtemp(prefix="stream-")
    rows = read_table(spark, sf_small, "news_articles").select(ARTICLE_SCHEMA.names)
    keywords, taxonomy = keyword_list(read_table(spark, sf_small, "news_terms")), read_table(spark, sf_small, "term_categories")
    bounds = ["2000-01-01", "2025-03-01", "2025-05-01", "2100-01-01"]
    waves = [rows.where(F.col("batch_start").between(F.lit(a), F.lit(b)) & (F.col("batch_start") < F.lit(b))) for a, b in zip(bounds, bounds[1:])]
    late = []
    for i, wave in enumerate([*waves, waves[0]]):  # the first fetches land once more at the end
        wave.write.parquet(os.path.join(d, "landing", str(i)))
        late.append(
            (
                news.closed_keyword_counts(spark, f"{d}/landing/*", keywords, f"{d}/counts", f"{d}/counts-checkpoint"),
                news.category_search_in_order(spark, f"{d}/landing/*", taxonomy, f"{d}/found", f"{d}/found-checkpoint"),
            )
        )
    assert late[:3] == [(0, 0)] * 3 and min(late[3]) > 0
    counts = read_batches(spark, f"{d}/counts")
    closed = f"SELECT * FROM (SELECT *, max(hour) OVER () AS last FROM ({reference_sql('stream_keyword_counts')})) WHERE hour <= last - INTERVAL 7 HOUR"
    assert_same(counts.select("hour", "keyword", "articles"), closed, sf_small)
    assert_same(news.category_search_result(spark, f"{d}/found"), reference_sql("stream_news"), sf_small)


def test_streamed_event_scores_equal_batch_scores(spark, sf_small):
    d = tempfile.mkdtemp(prefix="stream-")
    run = Run(spark, sf_small, "event_stream_test")
    model = EventModel(run, event_labels(run), event_lags(run))
    model.fit(3)
    keywords, rows = keyword_list(run.table("news_terms")), run.table("news_articles").select(ARTICLE_SCHEMA.names)
    # News stops in March; the second instrument is quoted only later, and both beyond the last news.
    waves = [rows.where("batch_start < '2025-02-01'"), rows.where("batch_start >= '2025-02-01' AND batch_start < '2025-03-01'")]
    quotes = [[("AAABBB", 20250102, 3000)], [("AAABBB", 20250420, 0), ("CCCDDD", 20250210, 0), ("CCCDDD", 20250301, 120000)]]
    for i in range(2):
        waves[i].write.parquet(f"{d}/news/{i}")
        spark.createDataFrame(quotes[i], events.QUOTE_SCHEMA).write.parquet(f"{d}/quotes/{i}")
        events.event_scores(spark, f"{d}/news/*", keywords, model.path, f"{d}/sink", f"{d}/news-checkpoint", GRID_START, GRID_END)
        events.quoted_hours(spark, f"{d}/quotes/*", f"{d}/sink", f"{d}/quotes-checkpoint")
    got = {(r["ticker"], r["hour"]): r["event_probability"] for r in events.event_scores_result(spark, f"{d}/sink", GRID_START, GRID_END).collect()}
    counts = keyword_counts(title_keywords(on_time(flatten_articles(waves[0].unionByName(waves[1]))), keywords))
    lags = keyword_lags(counts, keywords, GRID_START, GRID_END)
    batch = {r["hour"]: r["probs"][1] for r in saved_scores(lags, spark.read.parquet(model.path), EVENT).collect()}
    assert len({round(p, 9) for p in got.values()}) > 1
    assert all(abs(p - batch[hour]) < 1e-9 for (_, hour), p in got.items())
    assert [sum(t == name for t, _ in got) for name in ("AAABBB", "CCCDDD")] == [108 * 24, 19 * 24 + 13]
