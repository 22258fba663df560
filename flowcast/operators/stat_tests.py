"""Per-series statistics computed inside a Spark task: least-squares PACF and the ADF test.

Only numpy is used. The p-value follows MacKinnon (1994), "Approximate
asymptotic distribution functions for unit-root and cointegration tests";
critical values follow MacKinnon (2010), "Critical values for
cointegration tests", both for a regression with a constant and no trend.
"""

from __future__ import annotations

import math

import numpy as np

# MacKinnon (1994), constant, one variable: the statistic range, the switch
# point between the two polynomials, and the polynomial coefficients
# (lowest power first) of the normal quantile of the p-value.
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALL_P = [2.1659, 1.4412, 0.038269]
ADF_LARGE_P = [1.7339, 0.93202, -0.12745, -0.010368]

# MacKinnon (2010), constant, one variable: critical values at 1%, 5% and
# 10% as b0 + b1/n + b2/n^2 + b3/n^3.
ADF_CRIT = {
    "1%": [-3.43035, -6.5393, -16.786, -79.433],
    "5%": [-2.86154, -2.8903, -4.234, -40.040],
    "10%": [-2.56677, -1.5384, -2.809, 0.0],
}


def _norm_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def adf_p_value(stat: float) -> float:
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coef = ADF_SMALL_P if stat <= ADF_TAU_STAR else ADF_LARGE_P
    return _norm_cdf(sum(c * stat ** i for i, c in enumerate(coef)))


def adf_critical(n_obs: int) -> dict:
    return {k: sum(c / n_obs ** i for i, c in enumerate(v)) for k, v in ADF_CRIT.items()}


def _ols(X: np.ndarray, y: np.ndarray):
    coef, _, rank, _ = np.linalg.lstsq(X, y, rcond=None)
    return coef, rank


def pacf_ols(y: np.ndarray, max_lag: int = 40) -> list[tuple[int, float | None]]:
    """(lag, pacf) for lag 0..min(max_lag, n // 2 - 1): the last coefficient of
    y_t on a constant and y_{t-1}..y_{t-k}; None where that fit is singular."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    top = min(max_lag, n // 2 - 1)
    out = [(0, 1.0)]
    for k in range(1, top + 1):
        target = y[k:]
        X = np.column_stack([np.ones(n - k)] + [y[k - j:n - j] for j in range(1, k + 1)])
        coef, rank = _ols(X, target)
        out.append((k, float(coef[-1]) if rank == X.shape[1] else None))
    return out


def _adf_design(y: np.ndarray, lags: int, start: int):
    """Rows t = start..n-1 (0-based): dy_t on 1, y_{t-1}, dy_{t-1}..dy_{t-lags}."""
    dy = np.diff(y)
    rows = np.arange(start, len(y))
    cols = [np.ones(len(rows)), y[rows - 1]]
    cols += [dy[rows - 1 - j] for j in range(1, lags + 1)]
    return np.column_stack(cols), dy[rows - 1]


def adf_test(y: np.ndarray):
    """Augmented Dickey-Fuller test with a constant; the lag is chosen by AIC.

    Returns None when the series is too short for its maximum lag, and
    NULL statistics for a constant series.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    max_lag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    start = max_lag + 1
    if n - start <= max_lag + 2:
        return None
    if np.all(y == y[0]):
        return {"statistic": None, "p_value": None, "used_lag": None, "n_obs": None,
                "crit_1": None, "crit_5": None, "crit_10": None}
    best, best_aic = 0, math.inf
    for p in range(0, max_lag + 1):
        X, target = _adf_design(y, p, start)
        coef, _ = _ols(X, target)
        ssr = float(np.sum((target - X @ coef) ** 2))
        m = len(target)
        llf = -m / 2.0 * (math.log(2 * math.pi) + math.log(max(ssr, 1e-300) / m) + 1)
        aic = -2 * llf + 2 * X.shape[1]
        if aic < best_aic:
            best, best_aic = p, aic
    X, target = _adf_design(y, best, best + 1)
    coef, rank = _ols(X, target)
    m, k = X.shape
    resid = target - X @ coef
    sigma2 = float(resid @ resid) / (m - k)
    try:
        cov = sigma2 * np.linalg.inv(X.T @ X)
        stat = float(coef[1] / math.sqrt(cov[1, 1]))
    except (np.linalg.LinAlgError, ValueError):
        stat = None
    crit = adf_critical(m)
    return {"statistic": stat, "p_value": None if stat is None else adf_p_value(stat), "used_lag": best,
            "n_obs": m, "crit_1": crit["1%"], "crit_5": crit["5%"], "crit_10": crit["10%"]}
