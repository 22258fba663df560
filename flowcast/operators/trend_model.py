"""Trend-plus-seasonality model for one series, fitted inside a Spark task.

The model follows the additive form of Taylor and Letham, *Forecasting at
Scale* (2018): a piecewise-linear trend whose slope may change at up to 25
changepoints spread over the first 80% of the history, plus Fourier
seasonality (weekly order 3, daily order 4). The estimate is MAP: a
Laplace prior on slope changes (scale = changepoint prior), a normal prior
on seasonal coefficients (scale = seasonality prior), fitted by
iteratively reweighted least squares that alternates with the noise
variance. Values are scaled by their largest magnitude and time to [0, 1].
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DAY_MS = 86_400_000.0
# Two-sided 80% normal quantile, for the default uncertainty band.
Z80 = 1.2815515655446004


@dataclass
class TrendSeasonalFit:
    t0: float
    t_span: float
    y_scale: float
    changepoints: np.ndarray
    coef: np.ndarray
    sigma: float
    daily: bool
    weekly: bool
    mean_abs_delta: float
    t_end: float
    constant: float | None = None

    def _design(self, t_days: np.ndarray) -> np.ndarray:
        ts = (t_days - self.t0) / self.t_span
        cols = [np.ones_like(ts), ts]
        cols += [np.maximum(ts - s, 0.0) for s in self.changepoints]
        cols += _fourier(t_days, self.weekly, self.daily)
        return np.column_stack(cols)

    def predict(self, ds_ms: np.ndarray) -> np.ndarray:
        ds_ms = np.asarray(ds_ms, dtype=float)
        if self.constant is not None:
            return np.full(len(ds_ms), self.constant)
        return self._design(ds_ms / DAY_MS) @ self.coef * self.y_scale

    def band(self, ds_ms: np.ndarray, z: float = Z80) -> np.ndarray:
        """Half-width of the interval: noise plus, beyond the history, trend drift."""
        ds_ms = np.asarray(ds_ms, dtype=float)
        if self.constant is not None:
            return np.zeros(len(ds_ms))
        ahead = np.maximum(ds_ms / DAY_MS - self.t_end, 0.0) / self.t_span
        rate = max(len(self.changepoints), 1)
        drift = self.mean_abs_delta * np.sqrt(2.0 * rate * ahead) * ahead
        return z * np.sqrt(self.sigma ** 2 + drift ** 2) * self.y_scale


def _fourier(t_days: np.ndarray, weekly: bool, daily: bool) -> list[np.ndarray]:
    cols = []
    for on, period, order in ((weekly, 7.0, 3), (daily, 1.0, 4)):
        if not on:
            continue
        for k in range(1, order + 1):
            angle = 2.0 * np.pi * k * t_days / period
            cols += [np.sin(angle), np.cos(angle)]
    return cols


def fit(ds_ms, y, weight=None, changepoint_prior: float = 0.2, seasonality_prior: float = 10.0,
        daily: bool | None = None, weekly: bool | None = None, n_changepoints: int = 25,
        iterations: int = 40) -> TrendSeasonalFit | None:
    """Fit the model to the non-missing points; None if there is no point at all."""
    ds_ms = np.asarray(ds_ms, dtype=float)
    y = np.asarray(y, dtype=float)
    w = np.ones_like(y) if weight is None else np.asarray(weight, dtype=float)
    ok = ~np.isnan(y) & (w > 0)
    ds_ms, y, w = ds_ms[ok], y[ok], w[ok]
    if len(y) == 0:
        return None
    order = np.argsort(ds_ms, kind="stable")
    ds_ms, y, w = ds_ms[order], y[order], w[order]
    t_days = ds_ms / DAY_MS
    t0, t1 = t_days[0], t_days[-1]
    if len(np.unique(y)) == 1 or t1 == t0:
        c = float(np.average(y, weights=w))
        return TrendSeasonalFit(t0, 1.0, 1.0, np.array([]), np.array([]), 0.0, False, False, 0.0, t1, c)
    span = t1 - t0
    spacing = np.min(np.diff(np.unique(t_days)))
    if weekly is None:
        weekly = span >= 14.0 and spacing < 7.0
    if daily is None:
        daily = span >= 2.0 and spacing < 1.0
    y_scale = float(np.max(np.abs(y))) or 1.0
    ys = y / y_scale
    ts = (t_days - t0) / span
    hist = int(np.floor(len(ts) * 0.8))
    n_cp = max(0, min(n_changepoints, hist - 1))
    if n_cp > 0:
        idx = np.round(np.linspace(0, hist - 1, n_cp + 1)).astype(int)[1:]
        changepoints = np.unique(ts[idx])
        changepoints = changepoints[(changepoints > 0) & (changepoints < 1)]
    else:
        changepoints = np.array([])
    fit_ = TrendSeasonalFit(t0, span, y_scale, changepoints, np.array([]), 0.0, daily, weekly, 0.0, t1)
    X = fit_._design(t_days)
    n_cp = len(changepoints)
    n_season = X.shape[1] - 2 - n_cp
    cp_slice = slice(2, 2 + n_cp)
    base_prec = np.concatenate([np.full(2, 1.0 / 25.0), np.zeros(n_cp),
                                np.full(n_season, 1.0 / seasonality_prior ** 2)])
    XtW = X.T * w
    XtWX = XtW @ X
    XtWy = XtW @ ys
    coef = np.linalg.lstsq(XtWX + np.eye(X.shape[1]) * 1e-6, XtWy, rcond=None)[0]
    resid, share, prec = ys - X @ coef, w / w.sum(), base_prec
    s2 = max(float(share @ (resid * resid)), 1e-10)
    for _ in range(iterations):
        prec[cp_slice] = 1.0 / (changepoint_prior * np.maximum(np.abs(coef[cp_slice]), 1e-8))
        A = XtWX / s2
        A.flat[::len(A) + 1] += prec
        try:
            new = np.linalg.solve(A, XtWy / s2)
        except np.linalg.LinAlgError:
            new = np.linalg.lstsq(A, XtWy / s2, rcond=None)[0]
        resid = ys - X @ new
        s2 = max(float(share @ (resid * resid)), 1e-10)
        done = np.abs(new - coef).max() < 1e-9
        coef = new
        if done:
            break
    fit_.coef = coef
    fit_.sigma = float(np.sqrt(s2))
    fit_.mean_abs_delta = float(np.mean(np.abs(coef[cp_slice]))) if n_cp else 0.0
    return fit_
