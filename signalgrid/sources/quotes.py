"""Minute quote bars: the vendor layout with a packed date and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalgrid.functions.time import hour_from, hour_literal, quote_timestamp
from signalgrid.sources.tables import STORED_ORDER, keep_last_stored

BAR_VALUES = ["open", "high", "low", "close", "vol"]


def with_quote_ts(raw: DataFrame) -> DataFrame:
    """Adds ``ts``, the bar's UTC minute, from ``dtyyyymmdd`` and ``time``."""
    return raw.withColumn("ts", quote_timestamp("dtyyyymmdd", "time"))


def quote_rejects(raw: DataFrame) -> DataFrame:
    """Bars that cannot be used: no close, or a date and time that do not form a timestamp."""
    return with_quote_ts(raw).filter(F.col("close").isNull() | F.col("ts").isNull())


def clean_quotes(raw: DataFrame) -> DataFrame:
    """One bar per ticker and minute among bars with a close; the bar stored last wins.

    ``raw`` must carry the stored position (``read_table(..., stored_order=True)``). Late
    corrections are stored after the original and so replace it; exact repeats collapse.
    """
    bars = with_quote_ts(raw).filter(F.col("close").isNotNull() & F.col("ts").isNotNull())
    out = keep_last_stored(bars.select("ticker", "ts", *BAR_VALUES, STORED_ORDER), ["ticker", "ts"], BAR_VALUES)
    return out.select(
        "ticker", "ts", "open", "high", "low", "close", F.col("vol").cast("bigint").alias("vol")
    )


def hourly_bars(raw: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Closes of bars stamped exactly on the hour, between two ``yyyyMMdd`` days inclusive.

    The day range and the on-the-hour test read the raw integer columns, so the day range
    reaches the Parquet scan as a pushed filter before any timestamp is built. Of several bars
    for one minute the one stored last wins, and its close may be NULL (a missing close).
    """
    on_hour = raw.filter(
        F.col("dtyyyymmdd").between(first_day, last_day) & ((F.col("time") % 10000) == 0)
    )
    bars = with_quote_ts(on_hour).filter(F.col("ts").isNotNull())
    return keep_last_stored(bars.select("ticker", "ts", "close", STORED_ORDER), ["ticker", "ts"], ["close"])


def latest_closes(raw: DataFrame, start: str, last_day: int) -> DataFrame:
    """``(ticker, hour, price)``: the close of the latest bar since the hour before, where there is one.

    Bars before ``start`` count for its hour. Bars without a close are left out; of several for
    one minute the one stored last wins. One aggregate, reduced in each task before the shuffle.
    """
    bars = with_quote_ts(raw.filter((F.col("dtyyyymmdd") <= last_day) & F.col("close").isNotNull())).filter("ts IS NOT NULL")
    hour = F.greatest(hour_from("ts"), hour_literal(start)).alias("hour")
    return bars.groupBy("ticker", hour).agg(F.max_by("close", F.struct("ts", STORED_ORDER)).alias("price"))
