"""Search-interest jobs: merged downloads, hourly scores, alignment and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalgrid.functions.time import hour_literal
from signalgrid.operators.interest import (
    align_series as align,
    interest_scores,
    split_series_name,
    upsample_daily,
)
from signalgrid.plans.common import Run
from signalgrid.sources.files import read_wide_hourly_csv, write_by_key, write_wide_hourly_csv
from signalgrid.sources.interest import daily_levels, latest_hourly


def load_interest_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per keyword, region and hour; the later download wins."""
    return latest_hourly(Run(spark, data_dir, "load_interest_hourly").table("interest_hourly"))


def load_interest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily interest per keyword and region with values parsed."""
    return daily_levels(Run(spark, data_dir, "load_interest_daily").table("interest_daily"))


def upsample_daily_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's level carried hour by hour up to the last day's midnight."""
    return upsample_daily(daily_levels(Run(spark, data_dir, "upsample_daily_interest").table("interest_daily")))


def scores(run: Run) -> DataFrame:
    """Hourly interest scores of every (keyword, geo) series of the daily table."""
    return interest_scores(daily_levels(run.table("interest_daily")), latest_hourly(run.table("interest_hourly")))


def hourly_interest_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily level times the latest hourly value, per series and hour, written as a table."""
    run = Run(spark, data_dir, "hourly_interest_scores", out_dir)
    return run.save(scores(run), "interest_scores")


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score series over the union of their hours, NULL where a series has no value."""
    return align(scores(Run(spark, data_dir, "align_series")))


def interest_table_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores written as one wide CSV with a column per series, then read back to long form."""
    run = Run(spark, data_dir, "interest_table_round_trip", out_dir)
    long = run.save(scores(run), "interest_scores")
    named = long.select("hour", F.concat("keyword", F.lit("|"), "geo", F.lit("_score")).alias("series"), "score")
    path = run.path("interest_scores_wide")
    write_wide_hourly_csv(named, path, "series", "score")
    back = read_wide_hourly_csv(spark, path, "series", "score")
    keyword, geo = split_series_name(F.col("series"))
    return back.select(keyword.alias("keyword"), geo.alias("geo"), "hour", F.col("score").cast("bigint").alias("score"))


def select_interest(
    spark: SparkSession,
    data_dir: str,
    category: str = "monetary_policy",
    geo: str = "US",
    start: str = "2025-02-01 00:00:00",
    end: str = "2025-02-28 23:00:00",
    out_dir: str | None = None,
) -> DataFrame:
    """Hourly interest of one category's terms, one region and one time range.

    The region and time range reach the scan as pushed filters; the category's terms are a
    small broadcast side of a semi-join. The rows are written as one CSV per keyword.
    """
    run = Run(spark, data_dir, "select_interest", out_dir)
    terms = (
        run.table("term_categories")
        .filter(F.col("category") == category)
        .select(F.lower(F.trim("term")).alias("keyword"))
        .distinct()
    )
    hourly = run.table("interest_hourly").filter(
        (F.col("geo") == geo) & F.col("date").between(hour_literal(start), hour_literal(end))
    )
    picked = latest_hourly(hourly.join(F.broadcast(terms), "keyword", "left_semi"))
    out = run.save(picked, "selected_interest")
    write_by_key(out, run.path("by_keyword"), ["keyword"])
    return out
