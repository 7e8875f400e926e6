"""Design matrices: per key and hour, a label and 24 hourly lags of every signal in one array.

Signals are kept as arrays rather than one column per signal and lag: a matrix of 24 lags of
a hundred keywords is one array column, built by a few expressions, instead of thousands of
columns that the optimizer and code generator would each have to handle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalgrid.functions.time import hour_literal
from signalgrid.operators.boosting import Shared
from signalgrid.operators.timeseries import hour_index, hourly_grid, lag_arrays

LAGS = 24


def dense_vectors(sparse: DataFrame, index: str, value: str, width: int, time: str = "hour") -> DataFrame:
    """Per ``time``: an array of ``width`` doubles with ``value`` at 0-based ``index``, else 0.

    ``sparse`` has at most one row per time and index; the group per time is bounded by the
    width of the vector. Each value is written after the zeros since the one before it, so the
    work grows with the width and not with its square.
    """
    entry = F.struct(F.col(index).cast("int").alias("i"), F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("v"))
    per = sparse.groupBy(time).agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    zeros = lambda n: F.array_repeat(F.lit(0.0), n)
    before = lambda j: F.coalesce(F.get("_e", j - 1)["i"], F.lit(-1))
    filled = F.flatten(F.transform("_e", lambda x, j: F.concat(zeros(x["i"] - before(j) - 1), F.array(x["v"]))))
    return per.select(time, F.concat(filled, zeros(F.lit(width - 1) - F.element_at("_e", -1)["i"])).alias("vec"))


def shared_lags(vectors: DataFrame, width: int, start: str, end: str, lags: int = LAGS) -> DataFrame:
    """Lags 1..``lags`` of a per-hour vector shared by every key, as one lag-major array.

    Each hour's vector is sent to the ``lags`` later hours of the grid that it is a lag of and
    gathered there; lags before the grid start or without a vector are zeros. The gather per
    hour holds ``lags`` entries, so no task sees more than one hour's lags.
    """
    lo, hi = hour_literal(start), hour_literal(end)
    sent = vectors.filter(F.col("hour").between(lo, hi)).select(
        F.explode(F.sequence(F.lit(1), F.lit(lags))).alias("lag"), "hour", "vec"
    )
    sent = sent.withColumn("hour", F.col("hour") + F.make_dt_interval(F.lit(0), F.col("lag"))).filter(
        F.col("hour") <= hi
    )
    gathered = sent.groupBy("hour").agg(F.map_from_entries(F.collect_list(F.struct("lag", "vec"))).alias("_m"))
    zeros = F.array_repeat(F.lit(0.0), width)
    rows = F.transform(F.sequence(F.lit(1), F.lit(lags)), lambda i: F.coalesce(F.col("_m")[i], zeros))
    return gathered.select("hour", F.flatten(rows).alias("features"))


def keyword_lags(counts: DataFrame, keywords: DataFrame, start: str, end: str, lags: int = LAGS) -> DataFrame:
    """Per hour from ``start`` to ``end``: lags of every keyword's hourly article count.

    Position ``(i - 1) * K + (k - 1)`` holds the count at ``hour - i`` of the ``k``-th of the K
    keywords by ``position``, which may have gaps.
    """
    width = keywords.count()
    numbered = keywords.select("keyword", (F.row_number().over(Window.orderBy("position")) - 1).alias("k"))
    # The list has as many rows as each vector has values, so it fits wherever a vector does.
    sparse = counts.join(F.broadcast(numbered), "keyword").select("hour", "k", "articles")
    lagged = shared_lags(dense_vectors(sparse, "k", "articles", width), width, start, end, lags)
    hours = hourly_grid(counts.sparkSession.range(1), start, end).select("hour")
    zeros = F.array_repeat(F.lit(0.0), width * lags)
    return hours.join(lagged, "hour", "left").select("hour", F.coalesce("features", zeros).alias("features"))


def event_matrix(labels: DataFrame, lagged: DataFrame) -> DataFrame:
    """Each row of ``labels`` with the keyword lags of its hour, which all keys share."""
    return labels.join(lagged, "hour").select(*labels.columns, "features")


def series_index(scores: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct series of ``scores`` numbered from 0 in code-point order of ``keys``.

    The series list is a small dimension of the data; numbering it is one short window.
    """
    w = Window.orderBy(*keys)
    return scores.select(*keys).distinct().select(*keys, (F.row_number().over(w) - 1).alias("s"))


class MovementSignals(NamedTuple):
    """The movement matrix in two parts, which grow with the rows and with the series, not with both.

    ``rows`` has ticker, hour, label, at (the hour's number from 0) and features: the lags of the
    ticker's own signals. ``shared`` holds the ``series`` interest series, once an hour, and ``lagged``
    their lags.
    """

    rows: DataFrame
    lags: int
    own: int
    series: int
    shared: Shared | None
    lagged: DataFrame | None = None

    def matrix(self) -> DataFrame:
        """Ticker, hour, label and all features in one array, lag-major."""
        if self.shared is None:
            return self.rows.drop("at")
        # Rows meet their hour's lags in the last step, so only the two parts are shuffled.
        lagged = self.lagged.select("at", F.col("features").alias("_shared"))
        both = self.rows.join(lagged.hint("merge"), "at", "left")
        cut = lambda name, lag, width, first, size: F.slice(name, lag * width + first, size)
        zeros = F.array_repeat(F.lit(0.0), self.series)
        each = lambda lag: F.concat(
            cut("features", lag, self.own, 1, 1),
            F.when(F.col("_shared").isNull(), zeros).otherwise(cut("_shared", lag, self.series, 1, self.series)),
            cut("features", lag, self.own, 2, self.own - 1),
        )
        return both.select("ticker", "hour", "label", F.flatten(F.transform(F.sequence(F.lit(0), F.lit(self.lags - 1)), each)).alias("features"))


def movement_signals(
    prices: DataFrame,
    start: str,
    end: str,
    scores: DataFrame | None = None,
    volume: DataFrame | None = None,
    extra: DataFrame | None = None,
    lags: int = LAGS,
) -> MovementSignals:
    """Per ticker and hour: label and lags of the return and of every signal given.

    The signals of one hour are ``ret_norm``, the score of each interest series of ``scores``
    (shared by all tickers, in code-point order of keyword and geo), ``buy_volume`` and
    ``sell_volume`` of the ticker's symbol, then the value of each ``extra`` signal (columns
    other than ticker and hour). Missing values are 0. A ticker's own lags come from a window over
    one array column, so each task holds one ticker's hours; those of the series are gathered by hour.
    """
    rows = prices.select("ticker", "hour", "label", "ret_norm")
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    own = ["ret_norm"]
    if volume is not None:
        rows = rows.join(volume.select(F.col("symbol").alias("ticker"), "hour", "buy_volume", "sell_volume"), ["ticker", "hour"], "left")
        own += ["buy_volume", "sell_volume"]
    if extra is not None:
        rows = rows.join(extra, ["ticker", "hour"], "left")
        own += [c for c in extra.columns if c not in ("ticker", "hour")]
    vectors = rows.select("ticker", "hour", "label", F.array(*map(number, own)).alias("_sig"))
    at = hour_index(start).cast("int").alias("at")
    lagged = vectors.select("ticker", "hour", "label", at, lag_arrays(["ticker"], "_sig", len(own), lags).alias("features"))

    index = series_index(scores, ["keyword", "geo"]) if scores is not None else None
    series = index.count() if index is not None else 0
    if not series:
        return MovementSignals(lagged, lags, len(own), 0, None)
    # The index has as many rows as each vector has values, so it fits wherever a vector does.
    sparse = scores.join(F.broadcast(index), ["keyword", "geo"]).select("hour", "s", "score")
    vectors = dense_vectors(sparse.where(F.col("hour").between(hour_literal(start), hour_literal(end))), "s", "score", series)
    by_hour = shared_lags(vectors, series, start, end, lags)
    places = np.arange(lags * (len(own) + series)).reshape(lags, -1)[:, 1 : series + 1].ravel()
    shared = Shared(vectors.select(at, F.col("vec").alias("features")), places, range(1, lags + 1))
    return MovementSignals(lagged, lags, len(own), series, shared, by_hour.select(at, "features"))


def movement_matrix(prices: DataFrame, start: str, end: str, scores: DataFrame | None = None, volume: DataFrame | None = None, extra: DataFrame | None = None, lags: int = LAGS) -> DataFrame:
    """The signals of ``movement_signals`` as one array per ticker and hour, each lag's signals in their order."""
    return movement_signals(prices, start, end, scores, volume, extra, lags).matrix()


def movement_feature_names(series: list[tuple[str, str]], extra: list[str] = (), lags: int = LAGS, volume: bool = True) -> list[str]:
    """Names of the movement matrix positions: signal name, '_' and lag."""
    signals = ["ret_norm", *[f"{k}|{g}_score" for k, g in series], *(["buy_volume", "sell_volume"] if volume else []), *extra]
    return [f"{s}_{i}" for i in range(1, lags + 1) for s in signals]
