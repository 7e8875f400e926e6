"""Broker order exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalgrid.functions.time import is_open_order, order_timestamp
from signalgrid.sources.tables import STORED_ORDER, keep_last_stored

# Units in one lot.
LOT_SIZE = 100_000


def with_order_times(raw: DataFrame) -> DataFrame:
    """Adds UTC ``open_ts`` and ``close_ts``; ``close_ts`` is NULL for an order still open."""
    return raw.withColumn("open_ts", order_timestamp("open_time")).withColumn(
        "close_ts", F.when(is_open_order("close_time"), F.lit(None)).otherwise(order_timestamp("close_time"))
    )


def _unparsed(df: DataFrame) -> F.Column:
    return F.col("open_ts").isNull() | (F.col("close_ts").isNull() & ~is_open_order("close_time"))


def order_rejects(raw: DataFrame) -> DataFrame:
    """Orders whose open or close time does not parse."""
    timed = with_order_times(raw)
    return timed.filter(_unparsed(timed))


def clean_orders(raw: DataFrame) -> DataFrame:
    """One row per order ticket with UTC times, side, lots and units; the row stored last wins.

    ``raw`` must carry the stored position. Rows whose times do not parse are left to
    ``order_rejects``.
    """
    timed = with_order_times(raw)
    timed = timed.filter(~_unparsed(timed)).select(
        F.col("order").alias("order_id"),
        "symbol",
        F.lower("command").alias("side"),
        F.col("volume").alias("lots"),
        (F.col("volume") * F.lit(LOT_SIZE)).alias("units"),
        "open_ts",
        "close_ts",
        "open_price",
        "close_price",
        "profit",
        STORED_ORDER,
    )
    values = ["symbol", "side", "lots", "units", "open_ts", "close_ts", "open_price", "close_price", "profit"]
    return keep_last_stored(timed, ["order_id"], values)
