"""Hourly grids, sampling, gap filling, lags and chronological splits over keyed series.

Every window here is partitioned by the series keys and ordered by hour, so one task holds one
series of the grid: at most one row per hour of the span, whatever the size of the raw feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalgrid.functions.time import hour_literal, hours_between


def hourly_grid(keys: DataFrame, start: str, end: str) -> DataFrame:
    """Every hour from ``start`` to ``end`` inclusive (UTC text) for each distinct key row.

    A generator on each key row, not a join, so the grid is built where the keys are.
    """
    hours = F.sequence(hour_literal(start), hour_literal(end), F.expr("INTERVAL 1 HOUR"))
    return keys.distinct().select("*", F.explode(hours).alias("hour"))


def hour_index(start: str, hour: str = "hour") -> Column:
    """Whole hours from ``start`` to ``hour``: the row position in a dense hourly grid."""
    return hours_between(hour_literal(start), F.col(hour))


def interpolate_linear(df: DataFrame, keys: list[str], value: str, position: str) -> DataFrame:
    """Fills NULL ``value`` linearly by ``position`` between the nearest known values.

    Leading gaps stay NULL, trailing gaps take the last known value. The known neighbours come
    from two running frames, one ascending and one descending, so each row costs constant work
    (a frame to the end of the partition would be quadratic).
    """
    up = Window.partitionBy(*keys).orderBy(F.col(position).asc()).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*keys).orderBy(F.col(position).desc()).rowsBetween(Window.unboundedPreceding, 0)
    known = F.col(value).isNotNull()
    v, k = F.col(value), F.col(position)
    filled = (
        df.withColumn("_pv", F.last(F.when(known, v), ignorenulls=True).over(up))
        .withColumn("_pk", F.last(F.when(known, k), ignorenulls=True).over(up))
        .withColumn("_nv", F.last(F.when(known, v), ignorenulls=True).over(down))
        .withColumn("_nk", F.last(F.when(known, k), ignorenulls=True).over(down))
    )
    pv, pk, nv, nk = F.col("_pv"), F.col("_pk"), F.col("_nv"), F.col("_nk")
    line = (nv - pv) / (nk - pk).cast("double") * (k - pk).cast("double") + pv
    out = F.when(known, v).when(pk.isNull(), F.lit(None)).when(nk.isNull(), pv).otherwise(line)
    return filled.withColumn(value, out).drop("_pv", "_pk", "_nv", "_nk")


def dedupe_keep_last(df: DataFrame, keys: list[str], seq: str) -> DataFrame:
    """One row per ``keys``: the one with the largest ``seq``."""
    cols = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*cols), F.col(seq)).alias("_last")
    return df.groupBy(*keys).agg(picked).select(*keys, "_last.*")


def chronological_split(df: DataFrame, keys: list[str], order: str = "hour", test_fraction: float = 0.15) -> DataFrame:
    """Adds ``split``: per key, the last ``ceil(test_fraction * n)`` of its n rows are test.

    No shuffle of rows between sets: the test set is the most recent stretch of each series.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    cut = n - F.ceil(F.lit(test_fraction) * n)
    return df.withColumn("split", F.when(F.row_number().over(w) > cut, "test").otherwise("train"))


def lag_arrays(keys: list[str], vector: str, width: int, lags: int = 24, order: str = "hour") -> Column:
    """Lags 1..``lags`` of the array column ``vector`` joined into one array, lag-major.

    Rows before the first of a series, and NULL vectors, give ``width`` zeros. Lagging one
    array column costs ``lags`` window expressions whatever the number of signals in it.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    zeros = F.array_repeat(F.lit(0.0), width)
    return F.flatten(F.array(*[F.coalesce(F.lag(F.col(vector), i).over(w), zeros) for i in range(1, lags + 1)]))
