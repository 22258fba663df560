"""Time-series diagnostics of every series at once: ACF, PACF and the ADF test.

The ACF is built from window ``lag`` functions and one grouped sum, so it
stays on the JVM. PACF and ADF need least-squares fits per series and run
as grouped pandas functions; each group is one series' values, bounded by
its number of time steps.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.operators import stat_tests
from flowcast.session import ship_modules


def _ordered_values(series: DataFrame, keys: list[str], value: str) -> DataFrame:
    return series.where(F.col(value).isNotNull()).select(*keys, "ds", F.col(value).cast("double").alias("y"))


def acf(series: DataFrame, keys: list[str], value: str = "y", max_lag: int = 40) -> DataFrame:
    """Autocorrelation at lags 0..min(max_lag, n - 1) with the 1.96 / sqrt(n) band.

    Non-null values are taken in ``ds`` order as consecutive observations.
    A constant series has NULL autocorrelation at every lag.
    """
    pts = _ordered_values(series, keys, value)
    whole = Window.partitionBy(*keys)
    ordered = whole.orderBy("ds")
    centred = pts.withColumn("_d", F.col("y") - F.avg("y").over(whole))
    prods = [F.col("_d") * F.col("_d")] + [
        F.col("_d") * F.lag("_d", k).over(ordered) for k in range(1, max_lag + 1)]
    sums = (centred.select(*keys, "y", F.array(*prods).alias("_p"))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), (F.min("y") < F.max("y")).alias("varies"),
                                *[F.sum(F.col("_p")[k]).alias(f"s{k}") for k in range(max_lag + 1)]))
    lags = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"s{k}").alias("s")) for k in range(max_lag + 1)])
    long = sums.select(*keys, "n", "varies", "s0", F.explode(lags).alias("_l")).where(F.col("_l.lag") <= F.col("n") - 1)
    value_ = F.when(F.col("varies") & (F.col("s0") > 0), F.when(F.col("_l.lag") == 0, F.lit(1.0))
                    .otherwise(F.coalesce(F.col("_l.s"), F.lit(0.0)) / F.col("s0")))
    return long.select(*keys, F.col("_l.lag").cast("int").alias("lag"), value_.alias("acf"),
                       (F.lit(1.96) / F.sqrt(F.col("n"))).alias("band"))


def _grouped(series: DataFrame, keys: list[str], value: str, fn, schema: str) -> DataFrame:
    ship_modules(stat_tests, sys.modules[__name__])
    pts = _ordered_values(series, keys, value)
    return pts.groupBy(*keys).applyInPandas(fn, schema=schema)


def pacf(series: DataFrame, keys: list[str], value: str = "y", max_lag: int = 40) -> DataFrame:
    """Partial autocorrelation by least squares at lags 0..min(max_lag, n // 2 - 1)."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("ds")["y"].to_numpy(dtype=float)
        rows = stat_tests.pacf_ols(y, max_lag)
        out = pd.DataFrame({"lag": [r[0] for r in rows], "pacf": [r[1] for r in rows]})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[keys + ["lag", "pacf"]]

    schema = ", ".join([f"{k} string" for k in keys] + ["lag int", "pacf double"])
    return _grouped(series, keys, value, run, schema)


def adf(series: DataFrame, keys: list[str], value: str = "y") -> DataFrame:
    """Augmented Dickey-Fuller test (constant, no trend; lag by AIC) of every series."""
    names = ["statistic", "p_value", "used_lag", "n_obs", "crit_1", "crit_5", "crit_10"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("ds")["y"].to_numpy(dtype=float)
        res = stat_tests.adf_test(y)
        if res is None:
            return pd.DataFrame({c: pd.Series(dtype=object) for c in keys + names})
        out = pd.DataFrame({k: [pdf[k].iloc[0]] for k in keys})
        for n in names:
            out[n] = [res[n]]
        out["used_lag"] = out["used_lag"].astype("Int32")
        out["n_obs"] = out["n_obs"].astype("Int32")
        return out[keys + names]

    schema = ", ".join([f"{k} string" for k in keys] + [
        "statistic double", "p_value double", "used_lag int", "n_obs int",
        "crit_1 double", "crit_5 double", "crit_10 double"])
    return _grouped(series, keys, value, run, schema)
