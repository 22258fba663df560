"""Trends and level shifts of every series at once.

Both look at one series' days together, so they run as grouped pandas functions; a group is
bounded by the days of its series, however much traffic they had.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from flowcast.session import ship_modules, spread_groups

#: |z| above which a trend is taken as real: 95 % of series without one stay below it.
Z95 = 1.96
#: Costs that differ by less than this share are equal.
TIE = 1e-9


def steady_trend(days: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """The median slope over all pairs of days, and the z value of the Mann-Kendall test."""
    i, j = np.triu_indices(len(y), 1)
    rise = y[j] - y[i]
    n, (_, equal) = len(y), np.unique(y, return_counts=True)
    variance = (n * (n - 1) * (2 * n + 5) - float((equal * (equal - 1) * (2 * equal + 5)).sum())) / 18
    score = float(np.sign(rise).sum())
    return float(np.median(rise / (days[j] - days[i]))), (score - np.sign(score)) / np.sqrt(variance) if score else 0.0


def level_starts(y: np.ndarray, shortest: int = 7) -> list[int]:
    """Where the levels of ``y`` begin.

    The segments have ``shortest`` values or more and the least total of distances from their
    medians, plus a penalty for each segment but the first that grows with the usual step from
    one value to the next. Of equal totals, the one with fewest segments counts, then the one
    whose boundaries come first.
    """
    n = len(y)
    if n < 2 * shortest:
        return [0]
    penalty = 2 * np.log(n) * np.median(np.abs(np.diff(y)))
    cost = np.full((n + 1, n + 1), np.inf)
    for length in range(shortest, n + 1):
        runs = sliding_window_view(y, length)
        first = np.arange(len(runs))
        cost[first, first + length] = np.abs(runs - np.median(runs, axis=1, keepdims=True)).sum(axis=1)
    # rest[k][i] is the least cost of y[i:] in k + 1 segments; penalties alone end the search
    rest = [cost[:, n]]
    least = rest[0][0]
    while len(rest) < n // shortest and len(rest) * penalty <= least * (1 + TIE):
        rest.append((cost + rest[-1]).min(axis=1) + penalty)
        least = min(least, rest[-1][0])
    more = next(k for k, r in enumerate(rest) if r[0] <= least * (1 + TIE))
    starts, spent, limit = [0], 0.0, max(least * (1 + TIE), rest[more][0] * (1 + TIE / 1000))
    for k in range(more, 0, -1):
        totals = spent + penalty + cost[starts[-1]] + rest[k - 1]
        following = int(np.argmax(totals <= limit))
        spent += penalty + cost[starts[-1], following]
        starts.append(following)
    return starts


def _per_series(series: DataFrame, keys: list[str], more_than: int, describe, columns: str) -> DataFrame:
    """``describe(days, y)`` of every series with over ``more_than`` values, in date order."""
    ship_modules(sys.modules[__name__])
    names = [c.split()[0] for c in columns.split(", ")]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) <= more_than:
            return pd.DataFrame({c: pd.Series(dtype=object) for c in keys + names})
        pdf = pdf.sort_values("ds")
        out = pd.DataFrame(describe(pdf["ds"].to_numpy("datetime64[D]"), pdf["y"].to_numpy(float)), columns=names)
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[keys + names]

    schema = ", ".join([f"{k} string" for k in keys] + [columns])
    return spread_groups(series.select(*keys, "ds", "y"), keys).groupBy(*keys).applyInPandas(run, schema)


def trends(series: DataFrame, keys: list[str], more_than: int = 60) -> DataFrame:
    """Slope, significance and monthly growth of every daily series ``ds, y`` with over ``more_than`` days."""
    def describe(days, y):
        slope, z = steady_trend(days.astype(int), y)
        middle = float(np.median(y))
        return [(len(y), slope, z, "up" if z > Z95 else "down" if z < -Z95 else "none", 30 * slope / middle if middle else None)]

    return _per_series(series, keys, more_than, describe, "days bigint, slope double, z double, trend string, monthly_growth double")


def levels(series: DataFrame, keys: list[str], more_than: int = 60, shortest: int = 7) -> DataFrame:
    """The levels that every daily series ``ds, y`` with over ``more_than`` days went through, one row each."""
    def describe(days, y):
        starts, found = level_starts(y, shortest), []
        for k, (start, end) in enumerate(zip(starts, starts[1:] + [len(y)])):
            level = float(np.median(y[start:end]))
            found.append((k + 1, days[start].item(), days[end - 1].item(), end - start, level, level / found[-1][4] if found and found[-1][4] else None))
        return found

    return _per_series(series, keys, more_than, describe, "segment int, first_day date, last_day date, days bigint, level double, ratio double")
