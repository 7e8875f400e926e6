"""Term matching returns the same rows whatever the size of the dictionary; ISO times parse in all their forms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from signalgrid.functions.time import offset_to_utc
from signalgrid.operators.text_match import SUBSTRING, WORD, match_terms


@pytest.mark.parametrize("mode", [SUBSTRING, WORD])
@pytest.mark.parametrize("group", [None, "category"])
def test_large_dictionaries_match_like_small_ones(spark, mode, group):
    # Made-up titles for the test, one of them repeated.
    titles = ["war and award", "award", "award", "no match", "rate cut rate cut", "", None, "a war, a rate"]
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(titles)], "id int, title string")
    few = [("war", "conflict"), ("award", "prize"), ("rate", "money"), ("rate cut", "money"), ("cut", "money")]
    many = few + [(f"filler{i}", "other") for i in range(700)]
    schema = "term string, category string"
    found = [
        sorted(match_terms(docs, "title", spark.createDataFrame(terms, schema), "term", mode, group).collect()) for terms in (few, many)
    ]
    assert found[0] == found[1] and found[0]


def test_iso_times_with_and_without_seconds(spark):
    texts = ["2024-01-01T00:59:59Z", "2024-01-01T02:59:59.000+02:00", "2024-01-01T00:59Z", "2023-12-31T19:59:59-05:00", "soon"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.date_format(offset_to_utc("t"), "yyyy-MM-dd HH:mm").alias("u"))
    assert [r["u"] for r in rows.collect()] == ["2024-01-01 00:59"] * 4 + [None]
