"""The movement matrix takes any subset of signals."""

from __future__ import annotations

import datetime as dt

from signalgrid.operators.features import movement_matrix

HOURS = [dt.datetime(2025, 1, 1, h) for h in range(3)]
SPAN = ("2025-01-01 00:00:00", "2025-01-01 02:00:00")


def test_movement_matrix_with_any_signals(spark):
    prices = spark.createDataFrame([("EURUSD", h, 0, float(i + 1)) for i, h in enumerate(HOURS)], "ticker string, hour timestamp, label int, ret_norm double")
    scores = spark.createDataFrame([("war", "US", HOURS[1], 7), ("gdp", "US", HOURS[0], 5)], "keyword string, geo string, hour timestamp, score long")
    volume = spark.createDataFrame([("EURUSD", HOURS[1], 10.0, None)], "symbol string, hour timestamp, buy_volume double, sell_volume double")
    last = lambda **signals: movement_matrix(prices, *SPAN, lags=2, **signals).orderBy("hour").collect()[-1]["features"]
    assert last() == [2, 1]
    assert last(scores=scores) == [2, 0, 7, 1, 5, 0]
    assert last(volume=volume) == [2, 10, 0, 1, 0, 0]
    assert last(scores=scores, volume=volume) == [2, 0, 7, 10, 0, 1, 5, 0, 0, 0]
    assert last(scores=scores.limit(0)) == [2, 1]
