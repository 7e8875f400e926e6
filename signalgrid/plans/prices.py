"""Price jobs: cleaned quotes, hourly labels, splits and label counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalgrid.operators import baseline
from signalgrid.operators.prices import GRID_END, GRID_START, THRESHOLD, known_prices, label_prices
from signalgrid.operators.timeseries import chronological_split as split_rows
from signalgrid.plans.common import Run, day_number
from signalgrid.sources.quotes import clean_quotes, hourly_bars, quote_rejects

SWEEP_THRESHOLDS = (0.005, 0.01, 0.02, 0.05)
TEST_FRACTION = 0.15


def load_quotes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned minute bars, one per ticker and minute, written as a table.

    Bars without a close are set aside in their own table; of the rest the bar stored last
    wins, so corrections replace originals.
    """
    run = Run(spark, data_dir, "load_quotes", out_dir)
    raw = run.table("fx_quotes", stored_order=True)
    run.save(quote_rejects(raw).drop("_stored"), "quote_rejects")
    return run.save(clean_quotes(raw), "quotes")


def price_labels(
    run: Run, start: str = GRID_START, end: str = GRID_END, threshold: float = THRESHOLD
) -> DataFrame:
    """Hourly labelled prices of every ticker of the quote table over one grid."""
    raw = run.table("fx_quotes", stored_order=True)
    closes = hourly_bars(raw, day_number(start), day_number(end))
    tickers = run.table("fx_quotes").select("ticker").distinct()
    return label_prices(closes, tickers, start, end, threshold)


def hourly_price_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and grid hour: sampled close, forward return and direction label."""
    return price_labels(Run(spark, data_dir, "hourly_price_labels"))


def split_prices(run: Run, start: str = GRID_START, end: str = GRID_END, threshold: float = THRESHOLD) -> DataFrame:
    """Labelled prices with ``split``: the last 15% of each ticker's hours are test."""
    return split_rows(price_labels(run, start, end, threshold), ["ticker"], "hour", TEST_FRACTION)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test for each ticker and hour, by time, without shuffling rows."""
    return split_prices(Run(spark, data_dir, "chronological_split")).select("ticker", "hour", "split")


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up, down and steady hours per ticker in its training and test sets."""
    rows = split_prices(Run(spark, data_dir, "label_balance"))
    return rows.groupBy("ticker", "split", "label").agg(F.count(F.lit(1)).alias("rows"))


def label_threshold_sweep(spark: SparkSession, data_dir: str, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Label counts per ticker under several thresholds on the same normalised returns.

    One pass over the hours: each threshold is a conditional count in the same aggregate.
    """
    prices = price_labels(Run(spark, data_dir, "label_threshold_sweep"))
    per = prices.select(
        "ticker",
        F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold"),
        "ret_norm",
    )
    t = F.col("threshold")
    up = F.col("ret_norm") > t
    down = F.col("ret_norm") < -t
    return per.groupBy("ticker", "threshold").agg(
        F.count(F.when(up, 1)).alias("up"),
        F.count(F.when(down, 1)).alias("down"),
        F.count(F.when(~(up | down) | F.col("ret_norm").isNull(), 1)).alias("steady"),
    )


def baseline_time_series(
    spark: SparkSession, data_dir: str, start: str = GRID_START, end: str = GRID_END, out_dir: str | None = None
) -> DataFrame:
    """Errors of a linear forecast of each ticker's next return from its last 24, beside a random walk's.

    Prices are those known at the hour. The coefficients are written as a table.
    """
    run = Run(spark, data_dir, "baseline_time_series", out_dir)
    closes = hourly_bars(run.table("fx_quotes", stored_order=True), day_number(start), day_number(end))
    known = known_prices(closes, run.table("fx_quotes").select("ticker").distinct(), start, end)
    rows = split_rows(baseline.own_lags(known, "ticker", "ret_pct"), ["ticker"], "hour", TEST_FRACTION)
    rows = run.save(rows.select("ticker", "split", "ret_pct", "x"), "rows")
    fitted = run.save(baseline.fit_linear(rows.where("split = 'train'"), "ticker", "ret_pct"), "coefficients")
    return baseline.forecast_errors(rows, fitted, "ticker", "ret_pct", ["ticker", "split"])
