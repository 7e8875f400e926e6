"""Order flow: hourly buy and sell volume and a first look at each symbol's orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalgrid.functions.time import hour_ending, hour_from, hour_literal, is_open_order, order_timestamp
from signalgrid.operators.timeseries import hourly_grid
from signalgrid.sources.orders import LOT_SIZE

BUY = "Buy"
SELL = "Sell"


def opened_orders(raw: DataFrame) -> DataFrame:
    """Orders of the raw export with UTC open time and units."""
    return raw.select(
        "symbol",
        "command",
        order_timestamp("open_time").alias("open_ts"),
        (F.col("volume") * F.lit(LOT_SIZE)).alias("units"),
    ).filter(F.col("open_ts").isNotNull())


def closed_orders(raw: DataFrame) -> DataFrame:
    """The opened orders that are closed by now.

    The still-open test reads the raw close-time text, so it runs before any parsing.
    """
    return opened_orders(raw.filter(~is_open_order("close_time")))


def volume_by_side(orders: DataFrame, buy: str = BUY, sell: str = SELL, key: str = "symbol") -> DataFrame:
    """Units per key and hour-ending bucket of the open time, per side.

    One aggregate with two conditional sums: the buy and sell sides need no join, and an
    absent side stays NULL. Partial sums are taken before the shuffle, so a symbol holding a
    large share of orders spreads over its hours and tasks.
    """
    hour = hour_ending("open_ts").alias("hour")
    return orders.groupBy(key, hour).agg(
        F.sum(F.when(F.col("command") == sell, F.col("units"))).alias("sell_volume"),
        F.sum(F.when(F.col("command") == buy, F.col("units"))).alias("buy_volume"),
    )


def earliest_orders(raw: DataFrame, n: int = 5) -> DataFrame:
    """Per symbol, the ``n`` earliest distinct orders by open time, then ticket.

    A rank filter: the optimizer keeps only each task's first ``n`` ranks per symbol before
    the shuffle, so a symbol with a large share of the orders sends few rows.
    """
    timed = raw.select(
        "symbol",
        F.col("order").alias("order_id"),
        order_timestamp("open_time").alias("open_ts"),
        "command",
        "volume",
    )
    w = Window.partitionBy("symbol").orderBy("open_ts", "order_id")
    ranked = timed.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= n)
    return ranked.drop("_r").distinct()


# Running sums add and take away the same amounts, which only decimals do without a rest.
EXACT = "decimal(28,10)"


def open_positions(orders: DataFrame, prices: DataFrame, start: str, end: str) -> DataFrame:
    """Per symbol and grid hour: orders open, units by side, latest price and unrealised gain.

    ``orders`` are cleaned orders, ``prices`` holds ``(ticker, hour, price)`` where the price is new.
    An order is open from its opening until before its closing. It adds its amounts in the
    first hour it is open and takes them away in the first it is not, so its cost doesn't grow with the
    time it is open; a running sum over the grid gives what is held. The gain is 0 without open
    orders, and NULL without a price.
    """
    first = F.greatest(hour_from("open_ts"), hour_literal(start))
    spans = orders.withColumns({"_first": first, "_gone": hour_from("close_ts")})
    spans = spans.filter((F.col("_first") <= hour_literal(end)) & (F.col("_gone").isNull() | (F.col("_gone") > F.col("_first"))))
    units = lambda side: F.when(F.col("side") == side, F.col("units")).otherwise(0.0)
    held = F.when(F.col("side") == "sell", -F.col("units")).otherwise(F.col("units"))
    amounts = {"open_orders": F.lit(1), "buy_units": units("buy"), "sell_units": units("sell"), "held": held, "paid": held * F.col("open_price")}
    names = list(amounts)
    ends = F.array(F.struct(F.col("_first").alias("hour"), F.lit(1).alias("sign")), F.struct(F.col("_gone").alias("hour"), F.lit(-1).alias("sign")))
    changes = spans.select("symbol", *[v.cast(EXACT).alias(n) for n, v in amounts.items()], F.explode(ends).alias("at"))
    changes = changes.groupBy("symbol", F.col("at.hour").alias("hour")).agg(*[F.sum(F.col(n) * F.col("at.sign")).cast("decimal(38,10)").alias(n) for n in names])
    so_far = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    grid = hourly_grid(orders.select("symbol"), start, end)
    rows = grid.join(changes, ["symbol", "hour"], "left").join(prices.withColumnRenamed("ticker", "symbol"), ["symbol", "hour"], "left")
    sums = {n: F.coalesce(F.sum(n).over(so_far), F.lit(0)).cast("double") for n in names}
    rows = rows.select("symbol", "hour", *[v.alias(n) for n, v in sums.items()], F.last("price", ignorenulls=True).over(so_far).alias("price"))
    gain = F.when(F.col("open_orders") == 0, 0.0).otherwise(F.col("held") * F.col("price") - F.col("paid"))
    return rows.select("symbol", "hour", F.col("open_orders").cast("bigint").alias("open_orders"), "buy_units", "sell_units", "price", gain.alias("gain"))
