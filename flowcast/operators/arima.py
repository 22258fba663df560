"""ARIMA fits, walk-forward checks and order search over every series in parallel.

Each series is one group of ``applyInPandas``, bounded by its time steps. All orders of a search
work on the same group, since they share the sums of the series.
"""

from __future__ import annotations

import itertools
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.functions.columns import HOUR_MS, epoch_to_ts, ts_to_epoch
from flowcast.operators import arima_model
from flowcast.session import ship_modules, spread_groups

# The search space: p 1-4, d 0-1, q 1-4, tried in this nested order.
GRID = list(itertools.product([1, 2, 3, 4], [0, 1], [1, 2, 3, 4]))


def _points(series: DataFrame, keys: list[str], value: str) -> DataFrame:
    ship_modules(arima_model, sys.modules[__name__])
    points = series.where(F.col(value).isNotNull()).select(
        *keys, ts_to_epoch("ds").alias("ds_ms"), F.col(value).cast("double").alias("y"))
    return spread_groups(points, keys)


def _typed(keys: list[str], columns: str) -> str:
    return ", ".join([*(f"{k} string" for k in keys), columns])


def arima_fit(series: DataFrame, keys: list[str], value: str = "y", order=(1, 1, 1),
              step_ms: int = HOUR_MS) -> DataFrame:
    """One-step predictions for every point plus a forecast row (``y`` NULL) per series.

    ``model`` is "arima", or "mean" for series that are too short for the order: these are
    predicted by the mean of their values.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds_ms")
        y, ds = pdf["y"].to_numpy(dtype=float), pdf["ds_ms"].to_numpy(dtype=np.int64)
        found = arima_model.fit(y, *order)
        fitted = np.full(len(y) + 1, y.mean()) if found is None else np.append(found[1], found[2])
        out = pd.DataFrame({"ds_ms": np.append(ds, ds[-1] + step_ms), "y": np.append(y, np.nan), "fitted": fitted,
                            "is_forecast": [False] * len(y) + [True], "model": "mean" if found is None else "arima"})
        return out.assign(**{k: pdf[k].iloc[0] for k in keys})[[*keys, *out.columns]]

    schema = _typed(keys, "ds_ms bigint, y double, fitted double, is_forecast boolean, model string")
    out = _points(series, keys, value).groupBy(*keys).applyInPandas(run, schema=schema)
    return out.select(*keys, epoch_to_ts("ds_ms").alias("ds"), "y", "fitted", "is_forecast", "model")


def walk_forward(series: DataFrame, keys: list[str], value: str = "y", orders=((1, 1, 1),),
                 train_share: float = 0.77) -> DataFrame:
    """Walk-forward error of each order per series, in the given order; NULL where a series is too short for it."""
    orders = [tuple(o) for o in orders]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("ds_ms")["y"].to_numpy(dtype=float)
        errors, size = arima_model.walk_forward(y, orders, train_share), int(len(y) * train_share)
        rows = [(*pdf[keys].iloc[0], *o, k, errors.get(o), size, len(y) - size) for k, o in enumerate(orders)]
        return pd.DataFrame(rows, columns=[*keys, "p", "d", "q", "order_index", "mse", "train_size", "test_size"])

    schema = _typed(keys, "p int, d int, q int, order_index int, mse double, train_size int, test_size int")
    return _points(series, keys, value).groupBy(*keys).applyInPandas(run, schema=schema)


def grid_search(series: DataFrame, keys: list[str], value: str = "y", train_share: float = 0.77) -> DataFrame:
    """Per series, the order with the lowest walk-forward error; the first of equal ones.

    ``orders_fitted`` counts the orders that the series is long enough for. If there are none, the
    order and its error are NULL.
    """
    scored = walk_forward(series, keys, value, GRID, train_share)
    known = F.col("mse").isNotNull()
    best = scored.groupBy(*keys).agg(F.min(F.when(known, F.struct("mse", "order_index", "p", "d", "q"))).alias("b"), F.count_if(known).alias("orders_fitted"))
    return best.select(*keys, "b.p", "b.d", "b.q", "b.mse", "orders_fitted")
