"""The own-past baseline against a plain computation, and topics of articles made up for the test."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from signalgrid.operators.prices import GRID_END, GRID_START, known_prices
from signalgrid.plans.news import news_topics
from signalgrid.plans.prices import baseline_time_series
from signalgrid.sources.quotes import hourly_bars
from signalgrid.sources.tables import read_table
from tests.conftest import data_root


def plain_errors(closes):
    """{split: (rows, model_rmse, walk_rmse)} of one ticker's hourly closes."""
    y = [None if a is None or not b else (b - a) / b * 100 for a, b in zip(closes, closes[1:] + [None])]
    x = np.array([[(y[i - k] or 0.0) if i >= k else 0.0 for k in range(1, 25)] for i in range(len(y))])
    cut = len(y) - math.ceil(0.15 * len(y))
    known = [i for i in range(len(y)) if y[i] is not None]
    train = [i for i in known if i < cut]
    if train:
        # The penalty as extra rows that ask each weight, but not the intercept, to be 0.
        left = np.vstack([np.hstack([np.ones((len(train), 1)), x[train]]), np.hstack([np.zeros((24, 1)), math.sqrt(0.001) * np.eye(24)])])
        b = np.linalg.lstsq(left, np.array([y[i] for i in train] + [0.0] * 24), rcond=None)[0]
    out = {}
    for split, rows in {"train": train, "test": [i for i in known if i >= cut]}.items():
        root = lambda errors: math.sqrt(np.mean(np.square(errors))) if rows else None
        out[split] = (len(rows), root([y[i] - b[0] - x[i] @ b[1:] for i in rows]) if train else None, root([y[i] for i in rows]))
    return out


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_baseline_equals_a_plain_fit(spark, which):
    data_dir = os.path.join(data_root(), which)
    if not os.path.isdir(data_dir):
        pytest.skip("no data")
    raw = read_table(spark, data_dir, "fx_quotes", stored_order=True)
    prices = known_prices(hourly_bars(raw, 20250101, 20250630), raw.select("ticker"), GRID_START, GRID_END)
    series = {}
    for r in prices.orderBy("ticker", "hour").collect():
        series.setdefault(r["ticker"], []).append(r["close"])
    got = {(r["ticker"], r["split"]): (r["rows"], r["model_rmse"], r["walk_rmse"]) for r in baseline_time_series(spark, data_dir).collect()}
    want = {(t, s): v for t, closes in series.items() for s, v in plain_errors(closes).items()}
    assert got.keys() == want.keys()
    for key, expected in want.items():
        assert all(a == b or (None not in (a, b) and math.isclose(a, b, rel_tol=1e-6)) for a, b in zip(got[key], expected)), (key, got[key], expected)


def test_topic_weights_sum_to_the_articles(spark, sf_small):
    rows = news_topics(spark, sf_small).groupBy("hour").agg(F.sum("weight").alias("w"), F.count("*").alias("n"), F.min("articles").alias("low"), F.max("articles").alias("high")).collect()
    assert rows and all(r["n"] == 20 and r["low"] == r["high"] == pytest.approx(r["w"], rel=1e-6) for r in rows)
