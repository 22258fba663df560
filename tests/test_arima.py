"""ARIMA estimates against known processes, plain refits and series that cannot be fitted."""

import datetime as dt
import itertools

import numpy as np
import pytest

from flowcast.operators import arima, arima_model

T0 = dt.datetime(2026, 6, 1)


def arma(n, ar, ma, seed):
    e = np.random.default_rng(seed).normal(size=n + 200)
    y = np.zeros(n + 200)
    for t in range(3, n + 200):
        y[t] = e[t] + sum(c * y[t - 1 - k] for k, c in enumerate(ar)) + sum(c * e[t - 1 - k] for k, c in enumerate(ma))
    return y[200:]


def frame(spark, series):
    rows = [(k, T0 + dt.timedelta(hours=i), None if v is None else float(v)) for k, y in series.items() for i, v in enumerate(y)]
    return spark.createDataFrame(rows, "k string, ds timestamp, y double")


@pytest.mark.parametrize(("ar", "ma"), [([0.7], [0.4]), ([0.5, -0.3], []), ([], [0.6])])
def test_short_series_show_their_coefficients(ar, ma):
    found = [arima_model.fit(5e5 + 1e4 * arma(80, ar, ma, seed), len(ar), 0, len(ma))[0] for seed in range(60)]
    assert np.allclose(np.mean(found, axis=0), ar + ma, atol=0.08)


def log_likelihood(x, ar, ma):
    """The Gaussian log-likelihood from the whole covariance matrix, at the best shock variance."""
    n, reach = len(x), 400
    weights = np.zeros(reach)
    for k in range(reach):
        weights[k] = (k == 0) + (ma if k == 1 else 0) + (ar * weights[k - 1] if k else 0)
    auto = np.array([weights[:reach - k] @ weights[k:] for k in range(n)])
    cov = auto[np.abs(np.subtract.outer(range(n), range(n)))]
    return -n / 2 * np.log(x @ np.linalg.solve(cov, x) / n) - np.linalg.slogdet(cov)[1] / 2


def test_estimates_have_the_greatest_exact_likelihood():
    y = arma(50, [0.6], [0.3], 9)
    x = (y - y.mean()) / y.std()
    ar, ma = arima_model.fit(y, 1, 0, 1)[0]
    best = log_likelihood(x, ar, ma)
    grid = itertools.product(np.arange(-0.95, 0.96, 0.05), np.arange(-0.95, 0.96, 0.05))
    assert best >= max(log_likelihood(x, a, m) for a, m in grid) - 1e-6


def refit(y, p, d, q, long):
    """One-step forecast by two regressions over the whole series."""
    x, lags = np.diff(y, n=d), long + q
    t = np.arange(lags, len(x))

    def past(values, at, n):
        return np.column_stack([np.ones(len(at)), *(values[at - k] for k in range(1, n + 1))])

    # the long regression uses the rows of the second one, so that orders can be compared
    shock = np.full(len(x), np.nan)
    c = np.linalg.lstsq(past(x, t, long), x[t], rcond=None)[0]
    every = np.arange(long, len(x))
    shock[every] = x[every] - past(x, every, long) @ c
    rows = np.column_stack([past(x, t, p), past(shock, t, q)[:, 1:]])
    coef = np.linalg.lstsq(rows, x[t], rcond=None)[0]
    ahead = np.concatenate([[1], x[:-p - 1:-1], shock[:-q - 1:-1]]) @ coef
    return y[-1] + ahead if d else ahead


@pytest.mark.parametrize("order", [(1, 0, 1), (2, 1, 3)])
def test_walk_forward_equals_full_refits(order):
    y = 1e6 + 1e5 * arma(150, [0.6], [0.3], 4)
    size = int(150 * 0.77)
    long = max(size // 10, order[0] + order[2])
    told = [refit(y[:t], *order, long) for t in range(size, 150)]
    assert arima_model.walk_forward(y, [order])[order] == pytest.approx(np.mean((told - y[size:]) ** 2), rel=1e-6)


def test_search_reports_ties_and_orders_that_do_not_fit(spark):
    series = {"constant": [7.0] * 80, "short": arma(39, [0.5], [], 1), "tiny": [1.0, 2.0], "long": arma(1500, [0.8], [0.5], 2)}
    rows = {r.k: r for r in arima.grid_search(frame(spark, series), ["k"]).collect()}
    assert (rows["constant"].p, rows["constant"].d, rows["constant"].q, rows["constant"].mse, rows["constant"].orders_fitted) == (1, 0, 1, 0.0, 32)
    assert (rows["tiny"].p, rows["tiny"].mse, rows["tiny"].orders_fitted) == (None, None, 0)
    assert 0 < rows["short"].orders_fitted < 32 and rows["short"].mse > 0
    assert rows["long"].orders_fitted == 32 and rows["long"].mse == pytest.approx(1, abs=0.15)


def test_every_series_is_fitted_or_says_why_not(spark):
    series = {"a": arma(200, [0.7], [0.2], 3), "b": [1.0, None, 3.0]}
    rows = arima.arima_fit(frame(spark, series), ["k"], order=(1, 1, 1)).collect()
    ahead = {r.k: r for r in rows if r.is_forecast}
    assert ahead["a"].model == "arima" and ahead["b"].model == "mean" and ahead["b"].fitted == 2.0
    assert ahead["a"].ds == T0 + dt.timedelta(hours=200) and ahead["a"].y is None and len(rows) == 201 + 3


def test_the_short_filter_equals_the_general_one():
    x, coefs = np.random.default_rng(5).normal(size=60), np.array([[0.7, 0.4], [-0.3, 0.9], [1.2, 0.1], [0.5, 1.5]])
    short = arima_model.filtered(x, coefs, 1, 1)
    general = arima_model.filtered(x, np.column_stack([coefs, np.zeros(4)]), 1, 2)
    for one, other in zip(short, general):
        np.testing.assert_allclose(one[:, :2], other[:, :2], atol=1e-7)
