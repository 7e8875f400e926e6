"""Worked examples on small rows built here, including odd ones (gaps, ties, repeats)."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from signalgrid.functions.values import argmax_class
from signalgrid.operators import metrics
from signalgrid.operators.news import keyword_counts, search_categories, title_keywords
from signalgrid.operators.orders import closed_orders, volume_by_side
from signalgrid.operators.prices import label_prices
from signalgrid.operators.text_match import SUBSTRING, WORD, match_terms
from signalgrid.operators.timeseries import chronological_split, lag_arrays
from signalgrid.sources.terms import keyword_list


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_price_labels_follow_sampling_interpolation_and_range(spark):
    closes = spark.createDataFrame(
        [("X", ts("2024-01-01 01:00:00"), 1.0), ("X", ts("2024-01-01 03:00:00"), 2.0), ("X", ts("2024-01-01 04:00:00"), 1.0)],
        "ticker string, ts timestamp, close double",
    )
    keys = spark.createDataFrame([("X",)], "ticker string")
    got = label_prices(closes, keys, "2024-01-01 00:00:00", "2024-01-01 06:00:00", 0.01).orderBy("hour").collect()
    assert [r["close"] for r in got] == [None, 1.0, 1.5, 2.0, 1.0, 1.0, 1.0]
    assert [r["label"] for r in got] == [0, 1, 1, -1, 0, 0, 0]
    assert got[1]["ret_pct"] == pytest.approx(100 / 3)
    assert got[3]["ret_norm"] == pytest.approx(-2 / 3)
    assert got[6]["ret"] is None and got[0]["ret_norm"] is None


def test_flat_series_has_no_normalised_return(spark):
    closes = spark.createDataFrame([("F", ts("2024-01-01 00:00:00"), 5.0)], "ticker string, ts timestamp, close double")
    keys = spark.createDataFrame([("F",)], "ticker string")
    got = label_prices(closes, keys, "2024-01-01 00:00:00", "2024-01-01 03:00:00").collect()
    assert all(r["ret_norm"] is None and r["label"] == 0 for r in got)


def test_order_volume_buckets_by_hour_ending_and_skips_open_orders(spark):
    raw = spark.createDataFrame(
        [
            (1, "S", "Buy", 0.5, "1/2/2024 9:15:00 AM", "1/2/2024 1:00:00 PM"),
            (2, "S", "Sell", 1.0, "1/2/2024 9:59:59 AM", "1/2/2024 1:00:00 PM"),
            (3, "S", "Buy", 0.25, "1/2/2024 10:00:00 AM", "1/2/2024 1:00:00 PM"),
            (4, "S", "Sell", 2.0, "1/2/2024 10:30:00 AM", "1/1/0001 12:00:00 AM"),
            (5, "S", "Sell", 0.5, "1/2/2024 7:30:00 AM", "1/2/2024 1:00:00 PM"),
        ],
        "order long, symbol string, command string, volume double, open_time string, close_time string",
    )
    got = {r["hour"]: (r["sell_volume"], r["buy_volume"]) for r in volume_by_side(closed_orders(raw)).collect()}
    assert got == {
        ts("2024-01-02 00:00:00"): (50000.0, None),
        ts("2024-01-02 02:00:00"): (100000.0, 50000.0),
        ts("2024-01-02 03:00:00"): (None, 25000.0),
    }


def _news(spark):
    return spark.createDataFrame(
        [
            ("a", "War award: war again", ts("2024-01-01 00:30:00")),
            ("b", "Fraud probe hits Europe", ts("2024-01-01 00:59:59")),
            ("c", "Crowds protest", ts("2024-01-01 01:00:00")),
            ("d", "Protest over award", ts("2024-01-01 01:10:00")),
            ("d", "Protest over award", ts("2024-01-01 01:10:00")),
            ("e", None, ts("2024-01-01 01:20:00")),
        ],
        "uuid string, title string, crawled_ts timestamp",
    )


def test_keyword_counts_match_substrings_once_per_article(spark):
    lines = spark.createDataFrame(
        [(1, "war"), (2, "AUD"), (3, "eur"), (4, "protest "), (5, "  "), (6, "flood"), (7, "War")],
        "line_no int, line string",
    )
    keywords = keyword_list(lines)
    assert [r["keyword"] for r in keywords.orderBy("position").collect()] == ["war", "aud", "eur", "protest ", "flood"]
    got = {(r["hour"].hour, r["keyword"]): r["articles"] for r in keyword_counts(title_keywords(_news(spark), keywords)).collect()}
    assert got == {(1, "war"): 1, (1, "aud"): 1, (1, "eur"): 1, (2, "war"): 1, (2, "protest "): 1}


@pytest.mark.parametrize("mode", [SUBSTRING, WORD])
def test_inline_and_joined_matching_agree(spark, mode):
    docs = spark.createDataFrame(
        [("1", "rate hike, then war"), ("2", "award-winning rate  hike"), ("3", "warsaw"), ("4", ""), ("5", None), ("6", "war")],
        "id string, t string",
    )
    terms = spark.createDataFrame([("war", "g1"), ("rate hike", "g2"), ("aw", "g1")], "term string, grp string")
    inline = match_terms(docs, "t", terms, "term", mode, group="grp").select("id", "grp").distinct()
    joined = match_terms(docs, "t", terms, "term", mode, group="grp", inline_limit=0).select("id", "grp").distinct()
    assert sorted(inline.collect()) == sorted(joined.collect())
    if mode == WORD:
        assert sorted((r["id"], r["grp"]) for r in inline.collect()) == [("1", "g1"), ("1", "g2"), ("6", "g1")]


def test_whole_word_search_folds_case_and_spaces(spark):
    rows = spark.createDataFrame(
        [("u1", "War, again"), ("u2", "An award"), ("u3", "Rate  Hike ahead"), ("u4", None)], "uuid string, title string"
    )
    taxonomy = spark.createDataFrame([("politics", "war "), ("policy", "rate hike")], "category string, term string")
    got = sorted((r["category"], r["uuid"]) for r in search_categories(rows, taxonomy).collect())
    assert got == [("policy", "u3"), ("politics", "u1")]


def test_roc_points_and_auc_with_ties(spark):
    df = spark.createDataFrame([("s", 0, 0.1), ("s", 0, 0.4), ("s", 1, 0.4), ("s", 1, 0.8)], "split string, target int, score double")
    points = sorted((r["fpr"], r["tpr"]) for r in metrics.roc_curve(df, "target", "score", ["split"]).collect())
    assert points == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    auc = metrics.roc_auc(df, "target", "score", ["split"]).first()
    assert auc["auc"] == pytest.approx(0.875) and auc["positives"] == 2 and auc["negatives"] == 2


def test_auc_equals_pair_counting_on_many_scores(spark):
    rows = [("s", int((i * 7) % 3 == 0), float((i * 37) % 101) / 101) for i in range(3000)]
    df = spark.createDataFrame(rows, "split string, target int, score double")
    pos = [s for _, t, s in rows if t == 1]
    neg = [s for _, t, s in rows if t == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    exact = metrics.roc_auc(df, "target", "score", ["split"]).first()["auc"]
    binned = metrics.binned_roc_auc(df, "target", "score", ["split"]).first()["auc"]
    assert exact == pytest.approx(want, abs=1e-12)
    assert abs(binned - want) <= 0.01


def test_argmax_lowest_wins_ties(spark):
    df = spark.createDataFrame([([0.4, 0.4, 0.2],), ([0.1, 0.2, 0.7],)], "p array<double>")
    assert [r[0] for r in df.select(argmax_class("p")).collect()] == [0, 2]


def test_chronological_split_and_lags(spark):
    df = spark.createDataFrame([("A", ts(f"2024-01-01 {h:02d}:00:00"), [float(h)]) for h in range(10)], "ticker string, hour timestamp, v array<double>")
    split = chronological_split(df, ["ticker"]).orderBy("hour").collect()
    assert [r["split"] for r in split].count("test") == math.ceil(0.15 * 10)
    lagged = df.select("hour", lag_arrays(["ticker"], "v", 1, 3).alias("f")).orderBy("hour").collect()
    assert lagged[0]["f"] == [0.0, 0.0, 0.0] and lagged[4]["f"] == [3.0, 2.0, 1.0]
