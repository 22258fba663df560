"""The trend-plus-seasonality model recovers known signals, alone and as a grouped Spark fit."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowcast.operators import trend_model
from flowcast.operators.forecast import fit_series, mean_model

H = 3_600_000
START = 1_780_272_000_000


def line_and_sine(n, offset=0):
    i = np.arange(offset, offset + n)
    return 100 + 0.05 * i + 20 * np.sin(2 * np.pi * i / 24)


def test_line_plus_daily_sine_continues():
    t = START + np.arange(1500) * H
    fit = trend_model.fit(t, line_and_sine(1500))
    future = t[-1] + np.arange(1, 49) * H
    truth = line_and_sine(48, 1500)
    assert np.max(np.abs(fit.predict(future) - truth) / truth) < 0.05


def test_noise_and_gaps_still_beat_the_mean():
    rng = np.random.default_rng(3)
    y = line_and_sine(1500) + rng.normal(0, 4, 1500)
    y[::37] = np.nan
    t = START + np.arange(1500) * H
    fit = trend_model.fit(t[:-48], y[:-48])
    err_model = np.nanmean((fit.predict(t[-48:]) - y[-48:]) ** 2)
    err_mean = np.nanmean((np.nanmean(y[:-48]) - y[-48:]) ** 2)
    assert err_model < err_mean
    band = fit.band(t[-48:])
    assert np.all(band > 0)


def test_constant_series():
    t = START + np.arange(50) * H
    fit = trend_model.fit(t, np.full(50, 7.0))
    assert np.allclose(fit.predict(t[-1] + np.arange(1, 5) * H), 7.0)


def _prepared(spark, n=300, delay=24):
    group = ["report", "profile", "source", "application", "target_address", "location"]
    ds = START + np.arange(n) * H
    y = line_and_sine(n)
    pdf = pd.DataFrame({"report": "p", "profile": "hourly", "source": "s", "application": None,
                        "target_address": None, "location": None, "ds_ms": ds, "y": y, "w": 1,
                        "y_fit": y, "y_train": np.where(np.arange(n) < n - delay, y, np.nan),
                        "is_test": np.arange(n) >= n - delay, "length": n, "_delay": delay, "_step_ms": H})
    schema = ", ".join([f"{g} string" for g in group]) + (
        ", ds_ms bigint, y double, w bigint, y_fit double, y_train double, is_test boolean, length bigint, "
        "_delay bigint, _step_ms bigint")
    return spark.createDataFrame(pdf, schema), group


def test_grouped_fit_forecasts_and_scores(spark):
    prepared, group = _prepared(spark)
    out = fit_series(prepared, group, {}, with_history=True).toPandas()
    fc = out[out.kind == "forecast"].sort_values("ds_ms")
    assert len(fc) == 24
    truth = line_and_sine(24, 300)
    assert np.max(np.abs(fc.yhat.to_numpy() - truth) / truth) < 0.05
    ev = out[out.kind == "eval"]
    assert len(ev) == 24 and np.all(np.isfinite(ev.yhat))
    hist = out[out.kind == "fitted"]
    assert len(hist) == 300 and np.all(hist.yhat_lower <= hist.yhat) and np.all(hist.yhat <= hist.yhat_upper)


def test_mean_model_predicts_train_mean(spark):
    prepared, group = _prepared(spark)
    ev = mean_model(prepared, group).where(F.col("kind") == "eval").toPandas()
    assert len(ev) == 24
    assert ev.yhat.iloc[0] == pytest.approx(np.mean(line_and_sine(276)))
