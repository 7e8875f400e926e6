"""Hourly price labels: sample quotes on a grid, fill gaps, forward returns and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalgrid.functions.time import hour_literal
from signalgrid.functions.values import direction_label
from signalgrid.operators.timeseries import hour_index, hourly_grid, interpolate_linear

GRID_START = "2025-01-01 00:00:00"
GRID_END = "2025-06-30 23:00:00"
THRESHOLD = 0.01


def sample_on_grid(grid: DataFrame, closes: DataFrame, keys: list[str]) -> DataFrame:
    """Left-joins closes stamped exactly on each grid hour; off-hour quotes never match."""
    return grid.join(closes.withColumnRenamed("ts", "hour"), [*keys, "hour"], "left")


def forward_returns(df: DataFrame, keys: list[str]) -> DataFrame:
    """``ret`` = next close minus close; ``ret_pct`` = ret over the next close, in percent."""
    w = Window.partitionBy(*keys).orderBy("hour")
    nxt = F.lead("close").over(w)
    ret = F.col("_next") - F.col("close")
    pct = F.try_divide(ret, F.col("_next")) * F.lit(100.0)
    return df.withColumn("_next", nxt).select("*", ret.alias("ret"), pct.alias("ret_pct")).drop("_next")


def normalize_returns(df: DataFrame, keys: list[str]) -> DataFrame:
    """``ret_norm`` = ret over the key's range of returns (max - min), NULL for a flat range."""
    w = Window.partitionBy(*keys)
    rng = F.max("ret").over(w) - F.min("ret").over(w)
    return df.withColumn("ret_norm", F.try_divide(F.col("ret"), rng))


def label_prices(
    closes: DataFrame,
    keys: DataFrame,
    start: str = GRID_START,
    end: str = GRID_END,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Hourly close, returns and direction label for every key row of ``keys`` and grid hour.

    ``closes`` holds ``(ticker, ts, close)`` for bars on the hour. Missing closes are filled
    linearly by position; the label is 1 above ``threshold`` on the normalised return, -1
    below its negative, else 0 (also when the return is missing).
    """
    key_cols = keys.columns
    grid = hourly_grid(keys, start, end)
    sampled = sample_on_grid(grid, closes, key_cols).withColumn("_k", hour_index(start))
    filled = interpolate_linear(sampled, key_cols, "close", "_k").drop("_k")
    labelled = normalize_returns(forward_returns(filled, key_cols), key_cols)
    return labelled.select(
        *key_cols,
        "hour",
        "close",
        "ret",
        "ret_pct",
        "ret_norm",
        direction_label("ret_norm", threshold).alias("label"),
    )


def known_prices(closes: DataFrame, keys: DataFrame, start: str = GRID_START, end: str = GRID_END) -> DataFrame:
    """Hourly ``close`` as known at the time, and ``ret`` and ``ret_pct`` to the next hour's.

    A missing close is the last one before it, never a value between it and a later one; it is
    NULL before the first.
    """
    key_cols = keys.columns
    so_far = Window.partitionBy(*key_cols).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    sampled = sample_on_grid(hourly_grid(keys, start, end), closes, key_cols)
    filled = sampled.withColumn("close", F.last("close", ignorenulls=True).over(so_far))
    return forward_returns(filled, key_cols).select(*key_cols, "hour", "close", "ret", "ret_pct")


def label_from_past(prices: DataFrame, keys: list[str], since: str, threshold: float = THRESHOLD) -> DataFrame:
    """Adds ``ret_norm``, ``label`` and ``split`` (test from ``since`` on).

    Returns are divided by their range before ``since``, so no later price affects a label's scale.
    """
    new = F.col("hour") >= hour_literal(since)
    past = F.when(~new, F.col("ret"))
    w = Window.partitionBy(*keys)
    scaled = prices.withColumn("ret_norm", F.try_divide("ret", F.max(past).over(w) - F.min(past).over(w)))
    return scaled.withColumns({"label": direction_label("ret_norm", threshold), "split": F.when(new, "test").otherwise("train")})
