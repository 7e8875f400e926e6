"""Search-interest downloads: daily levels and hourly windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalgrid.functions.values import parse_interest

SERIES = ["keyword", "geo"]


def latest_hourly(raw: DataFrame) -> DataFrame:
    """One value per series and hour from the latest download (largest ``seq``).

    Overlapping weekly windows give many hours twice; the later download wins. An aggregate,
    so each task keeps only its latest row per hour before the shuffle.
    """
    latest = raw.groupBy(*SERIES, F.col("date").alias("hour")).agg(F.max_by("value", "seq").alias("value"))
    return latest.select(*SERIES, "hour", parse_interest("value").alias("value"))


def daily_levels(raw: DataFrame) -> DataFrame:
    """Daily interest with the text value parsed."""
    return raw.select(*SERIES, "day", parse_interest("value").alias("value"))
