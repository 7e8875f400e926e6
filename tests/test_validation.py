"""Validation jobs on planted rows: signal sets, event settings, other tickers, and what a back-test may know."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from signalgrid.operators.orders import opened_orders
from signalgrid.operators.prices import known_prices, label_from_past

START, END = "2025-01-01 00:00:00", "2025-01-10 23:00:00"
HOURS = [datetime(2025, 1, 1) + timedelta(hours=i) for i in range(240)]
TICKERS = ("AUDUSD", "EURUSD")


@pytest.fixture(scope="module")
def prices(spark):
    # Made-up prices for the test: they rise by 1 an hour, fall every third hour, and stand still every fifth.
    step = lambda i: 0.0 if i % 5 == 0 else -1.0 if i % 3 == 0 else 1.0
    rows = [(t, h, float(100 + sum(map(step, range(i)))), step(i) if i < 239 else None) for t in TICKERS for i, h in enumerate(HOURS)]
    return spark.createDataFrame(rows, "ticker string, hour timestamp, close double, ret double")


@pytest.fixture(scope="module")
def labelled(prices):
    return label_from_past(prices, ["ticker"], "2025-01-09 00:00:00")


@pytest.fixture(scope="module")
def counts(spark):
    rows = [(h, k, 1 + i % 2) for i, h in enumerate(HOURS) for j, k in enumerate(("war", "oil", "gold")) if i % (3 * j + 3) == 0]
    return spark.createDataFrame(rows, "hour timestamp, keyword string, articles long")


@pytest.fixture(scope="module")
def keywords(spark):
    return spark.createDataFrame([("war", 1, 120), ("oil", 2, 60), ("gold", 3, 40), ("never", 4, 0)], "keyword string, position int, total long")


@pytest.fixture(scope="module")
def volume(spark):
    rows = [(t, h, float(i % 7), None) for t in TICKERS for i, h in enumerate(HOURS)]
    return spark.createDataFrame(rows, "symbol string, hour timestamp, buy_volume double, sell_volume double")


def test_missing_closes_take_the_last_known_one(spark):
    closes = spark.createDataFrame([("A", HOURS[1], 5.0), ("A", HOURS[3], 8.0), ("A", HOURS[4], None)], "ticker string, ts timestamp, close double")
    found = known_prices(closes, closes.select("ticker").distinct(), START, "2025-01-01 05:00:00").orderBy("hour").collect()
    assert [r["close"] for r in found] == [None, 5.0, 5.0, 8.0, 8.0, 8.0]
    assert [r["ret"] for r in found] == [None, 0.0, 3.0, 0.0, 0.0, None]


def test_open_orders_have_volume(spark):
    # Made-up orders: one still open, one without a readable time.
    raw = spark.createDataFrame([("EURUSD", "Buy", "1/2/2025 10:00:00 AM", "", 1.0), ("EURUSD", "Buy", "?", "", 1.0)], "symbol string, command string, open_time string, close_time string, volume double")
    assert [r["units"] for r in opened_orders(raw).collect()] == [100_000.0]
