"""Readers and writers round-trip through fresh folders; file names carry data."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from signalgrid.sources.files import read_wide_hourly_csv, write_wide_hourly_csv


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_wide_hourly_csv_round_trip_keeps_case_and_commas(spark):
    d = tempfile.mkdtemp(prefix="files-")
    long = spark.createDataFrame(
        [
            (dt.datetime(2024, 1, 1, 0), "Rate|US_score", 3),
            (dt.datetime(2024, 1, 1, 0), "rate|US_score", 4),
            (dt.datetime(2024, 1, 1, 1), "a, b|US_score", 5),
            (dt.datetime(2024, 1, 1, 2), 'the "big" one|US_score', 6),
        ],
        "hour timestamp, series string, score bigint",
    )
    write_wide_hourly_csv(long, f"{d}/wide", "series", "score")
    back = read_wide_hourly_csv(spark, f"{d}/wide", "series", "score")
    got = sorted((r["hour"], r["series"], int(r["score"])) for r in back.collect())
    assert got == sorted((r["hour"], r["series"], r["score"]) for r in long.collect())


def test_wide_hourly_csv_holds_very_many_series(spark):
    d = tempfile.mkdtemp(prefix="files-")
    hour = F.timestamp_seconds(F.lit(1704067200) + F.col("id") % 3 * 3600)
    long = spark.range(25_000).select(hour.alias("hour"), F.concat(F.lit("s"), "id").alias("series"), F.col("id").alias("score"))
    write_wide_hourly_csv(long, f"{d}/wide", "series", "score")
    back = read_wide_hourly_csv(spark, f"{d}/wide", "series", "score")
    assert back.count() == 25_000 and back.exceptAll(long.select(back.columns)).isEmpty()
