"""Diagnostics, ARIMA and the regression jobs against brute force and known signals."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from flowcast.operators import stat_tests
from flowcast.operators.diagnostics import acf, adf, pacf

T0 = dt.datetime(2026, 6, 1)


def ar1(n, phi=0.7, seed=0):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n)
    y = np.zeros(n)
    for i in range(1, n):
        y[i] = phi * y[i - 1] + e[i]
    return y


def frame(spark, y, key="s"):
    rows = [(key, T0 + dt.timedelta(hours=i), float(v)) for i, v in enumerate(y)]
    return spark.createDataFrame(rows, "k string, ds timestamp, y double")


def test_acf_matches_brute_force(spark):
    y = ar1(200)
    got = acf(frame(spark, y), ["k"]).orderBy("lag").toPandas()
    d = y - y.mean()
    brute = [np.sum(d[k:] * d[:len(d) - k]) / np.sum(d * d) for k in range(41)]
    assert np.allclose(got.acf.to_numpy(), brute)
    assert got.band.iloc[0] == pytest.approx(1.96 / np.sqrt(200))


def test_constant_series_has_null_acf(spark):
    for value, n in ((3.0, 20), (0.1, 30)):
        got = acf(frame(spark, [value] * n), ["k"]).toPandas()
        assert got.acf.isna().all() and len(got) == n


def test_pacf_recovers_ar1(spark):
    got = pacf(frame(spark, ar1(3000)), ["k"]).orderBy("lag").toPandas()
    assert got.pacf.iloc[1] == pytest.approx(0.7, abs=0.05)
    assert np.all(np.abs(got.pacf.iloc[2:].to_numpy()) < 0.1)


def test_adf_separates_random_walk(spark):
    rng = np.random.default_rng(5)
    walk = np.cumsum(rng.normal(size=500))
    df = frame(spark, ar1(500), "stationary").unionByName(frame(spark, walk, "walk"))
    got = {r["k"]: r for r in adf(df, ["k"]).collect()}
    assert got["stationary"]["p_value"] < 0.01
    assert got["walk"]["p_value"] > 0.05
    assert got["walk"]["crit_1"] < got["walk"]["crit_5"] < got["walk"]["crit_10"]


def test_adf_critical_values_asymptote():
    assert stat_tests.adf_critical(10**9)["5%"] == pytest.approx(-2.86154, abs=1e-4)
