"""Approximate queries stay within their error bounds; gap filling matches a pandas expression."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signalgrid.operators.metrics import cumulative_from_top, score_counts
from signalgrid.operators.metrics import roc_auc as exact_auc
from signalgrid.operators.prices import label_prices
from signalgrid.plans import metrics, news
from signalgrid.plans.common import Run


def test_approx_distinct_articles_within_five_percent(spark, sf_mid):
    approx = news.approx_distinct_articles(spark, sf_mid)
    rows = Run(spark, sf_mid, "exact_distinct").table("news_articles")
    exact = rows.groupBy("fetch_category", F.to_date("batch_start").alias("day")).agg(F.countDistinct("uuid").alias("exact"))
    joined = exact.join(approx, ["fetch_category", "day"], "full").collect()
    assert joined and all(r["exact"] is not None and r["articles"] is not None for r in joined)
    assert all(r["articles"] >= 1 and abs(r["articles"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)


def test_binned_auc_close_to_exact(spark, sf_mid):
    exact = {r["split"]: r for r in metrics.roc_auc(spark, sf_mid).collect()}
    binned = {r["split"]: r for r in metrics.binned_roc_auc(spark, sf_mid).collect()}
    assert exact.keys() == binned.keys()
    for split, e in exact.items():
        b = binned[split]
        assert (b["positives"], b["negatives"]) == (e["positives"], e["negatives"])
        assert abs(b["auc"] - e["auc"]) <= 0.01


START = dt.datetime(2024, 1, 1)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.floats(0.5, 2.0)), min_size=2, max_size=30))
def test_interpolation_and_labels_match_pandas(spark, closes):
    hours = [START + dt.timedelta(hours=i) for i in range(len(closes))]
    known = [("T", h, c) for h, c in zip(hours, closes) if c is not None]
    quotes = spark.createDataFrame(known, "ticker string, ts timestamp, close double")
    keys = spark.createDataFrame([("T",)], "ticker string")
    end = hours[-1].strftime("%Y-%m-%d %H:%M:%S")
    got = label_prices(quotes, keys, "2024-01-01 00:00:00", end, 0.01).orderBy("hour").toPandas()

    s = pd.Series([np.nan if c is None else c for c in closes], dtype="float64").interpolate()
    ret = s.shift(-1) - s
    rng = ret.max() - ret.min()
    norm = ret / rng if rng and not np.isnan(rng) else ret * np.nan
    label = np.where(norm > 0.01, 1, np.where(norm < -0.01, -1, 0))
    assert np.allclose(got["close"].astype(float), s, equal_nan=True)
    assert np.allclose(got["ret_norm"].astype(float), norm, equal_nan=True)
    assert list(got["label"]) == list(label)


def test_cumulative_counts_do_not_depend_on_the_cuts(spark):
    # Made-up scores with many ties, a group of one score and a group without positives.
    rows = [(g, (i * i) % 97 / 97 if g else 0.5, int(i % 3 == 0 and g < 2)) for g in range(3) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, score double, y int")
    counts = score_counts(df, ["g"], "y", "score")
    expected = sorted((g, s, sum(y for h, t, y in rows if h == g and t >= s), sum(1 - y for h, t, y in rows if h == g and t >= s)) for g, s in {r[:2] for r in rows})
    for buckets in (2, 7, 256):
        found = cumulative_from_top(counts, ["g"], buckets)
        assert sorted((r["g"], r["score"], r["tp"], r["fp"]) for r in found.collect()) == expected
    assert exact_auc(df.limit(0), "y", "score", ["g"]).count() == 0
