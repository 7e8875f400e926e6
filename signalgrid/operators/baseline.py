"""Linear forecasts of each series from its own past: the least that any other model must beat."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalgrid.operators.timeseries import lag_arrays

LAGS = 24
PENALTY = 0.001


def own_lags(rows: DataFrame, key: str, value: str, lags: int = LAGS) -> DataFrame:
    """Adds ``x``: the series' ``value`` 1 to ``lags`` hours earlier, 0 where it is missing."""
    return rows.withColumn("_v", F.array(F.coalesce(value, F.lit(0.0)))).withColumn("x", lag_arrays([key], "_v", 1, lags)).drop("_v")


def fit_linear(rows: DataFrame, key: str, target: str, penalty: float = PENALTY) -> DataFrame:
    """``(key, intercept, weights)`` of the penalised least-squares fit of ``target`` on ``x`` for each key.

    The penalty times the sum of squared weights is added to the squared errors; the intercept is
    free. Rows without a target are left out. A key's rows are the hours of one grid, so
    they fit one task however many ticks they come from.
    """

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        x, y = np.stack(group["x"].to_numpy()), group[target].to_numpy()
        middle = x.mean(axis=0)
        centred = x - middle
        weights = np.linalg.solve(centred.T @ centred + penalty * np.eye(x.shape[1]), centred.T @ (y - y.mean()))
        return pd.DataFrame({key: group[key].iloc[:1], "intercept": [y.mean() - middle @ weights], "weights": [weights]})

    known = rows.select(key, target, "x").dropna(subset=[key, target])
    return known.groupBy(key).applyInPandas(fit, f"{key} string, intercept double, weights array<double>")


def forecast_errors(rows: DataFrame, fitted: DataFrame, key: str, target: str, by: list[str]) -> DataFrame:
    """Per group: rows with a target, and the root mean squared error of the linear forecast and of always 0."""
    products = F.zip_with("x", "weights", lambda x, w: x * w)
    forecast = F.col("intercept") + F.aggregate(products, F.lit(0.0), lambda total, p: total + p)
    root = lambda error: F.sqrt(F.avg(error * error))
    return rows.join(fitted, key, "left").groupBy(*by).agg(
        F.count(target).alias("rows"), root(F.col(target) - forecast).alias("model_rmse"), root(F.col(target)).alias("walk_rmse")
    )
