"""ARIMA(p, d, q) for one series inside a task: exact likelihood fits, and errors of repeated refits.

``fit`` maximises the exact Gaussian likelihood, which a Kalman filter gives, also for short series.
``walk_forward`` refits before every step. It estimates by two regressions (Hannan and Rissanen,
1982): the residuals of a long autoregression stand in for the unknown shocks of the second one.
Both need nothing of the past but the sums of products of lagged values. A step adds one row to
these sums, and all orders share them, so the time is linear in the length of the series.
"""

from __future__ import annotations

import numpy as np

#: Refits solved together, which bounds the memory of a long series.
CHUNK = 512
#: Shares of the diagonal added to a search step's system; larger ones make smaller steps.
DAMPING = np.array([0, 0.01, 1, 100])


def scaled(x: np.ndarray, known: int) -> tuple[np.ndarray, float, float]:
    """The series with mean 0 and deviation 1 over its first ``known`` values; constant ones become 0."""
    mean, deviation = float(np.mean(x[:known])), float(np.std(x[:known]))
    return (x - mean) / (deviation or 1.0), mean, deviation or 1.0


def lagged(x: np.ndarray, lags: int) -> np.ndarray:
    """Rows ``1, x[t], x[t-1], ..., x[t-lags]`` for every t that has so many values before it."""
    return np.column_stack([np.ones(len(x) - lags), *(x[lags - k:len(x) - k] for k in range(lags + 1))])


def solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest least-squares solution of each system, so constant and periodic series have one too."""
    sizes, axes = np.linalg.eigh(a)
    counts = np.abs(sizes) > 1e-10 * np.abs(sizes).max(axis=-1, keepdims=True)
    along = (b[..., None, :] @ axes)[..., 0, :] * counts / np.where(counts, sizes, 1)
    return (axes @ along[..., None])[..., 0]


def regressors(shocks: np.ndarray, p: int, q: int, lags: int) -> np.ndarray:
    """The constant, p lagged values and q lagged shocks as sums of the columns of ``lagged``, for each refit.

    ``shocks`` holds the coefficients of the long autoregression, which turn values into shocks.
    """
    rows = np.zeros((len(shocks), 1 + p + q, lags + 2))
    rows[:, 0, 0] = 1
    for k in range(1, p + 1):
        rows[:, k, 1 + k] = 1
    for k in range(1, q + 1):
        rows[:, p + k, 0] = -shocks[:, 0]
        rows[:, p + k, 1 + k] = 1
        rows[:, p + k, 2 + k:1 + k + shocks.shape[1]] -= shocks[:, 1:]
    return rows


def estimates(sums: np.ndarray, long: int, p: int, q: int, lags: int) -> tuple[np.ndarray, np.ndarray]:
    """Regressors and their coefficients for each matrix of sums."""
    past = [0, *range(2, long + 2)]
    rows = regressors(solve(sums[:, past][:, :, past], sums[:, past, 1]), p, q, lags)
    return rows, solve(rows @ sums @ rows.transpose(0, 2, 1), (rows @ sums[:, :, 1:2])[..., 0])


def walk_forward(y, orders: list[tuple[int, int, int]], train_share: float = 0.77) -> dict[tuple[int, int, int], float]:
    """Mean squared error of one-step forecasts after the first ``train_share``, refitted before each step.

    Orders are compared on the same rows. Those with more than a coefficient to three rows of the
    training part fail and are left out.
    """
    y = np.asarray(y, dtype=float)
    size, errors = int(len(y) * train_share), {}
    for d in sorted({d for _, d, _ in orders}):
        here = [(p, q) for p, each, q in orders if each == d]
        long = min(20, max(size // 10, *(p + q for p, q in here)))
        lags = long + max(q for _, q in here)
        known = size - d - lags
        if size >= len(y) or known < 2 * (long + 1):
            continue
        x, _, scale = scaled(np.diff(y, n=d), size - d)
        rows = lagged(x, lags)
        sums, squares = rows[:known].T @ rows[:known], {o: 0.0 for o in here if known >= 3 * (1 + sum(o))}
        for at in range(known, len(rows), CHUNK):
            new = rows[at:at + CHUNK]
            after = sums + np.cumsum(new[:, :, None] * new[:, None, :], axis=0)
            before = np.concatenate([sums[None], after[:-1]])
            for p, q in squares:
                made, coef = estimates(before, long, p, q, lags)
                told = np.sum((made @ new[:, :, None])[..., 0] * coef, axis=1)
                squares[p, q] += float(np.sum((told - new[:, 1]) ** 2))
            sums = after[-1]
        errors |= {(p, d, q): total * scale ** 2 / (len(y) - size) for (p, q), total in squares.items()}
    return errors


def transitions(coefs: np.ndarray, p: int, q: int) -> tuple[np.ndarray, np.ndarray]:
    """State transition and shock loading of ARMA processes, one for each row of coefficients."""
    size = max(p, q + 1)
    move, load = np.zeros((len(coefs), size, size)), np.zeros((len(coefs), size))
    move[:, :p, 0] = coefs[:, :p]
    move[:, range(size - 1), range(1, size)] = 1
    load[:, 0], load[:, 1:q + 1] = 1, coefs[:, p:]
    return move, load


def filtered(x: np.ndarray, coefs: np.ndarray, p: int, q: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-step errors, their variances (in shocks) and the next state, for each row of coefficients.

    The filter starts from the stationary distribution. Once the variances have settled, only the
    state moves on. Processes that are not stationary get infinite errors.
    """
    if p == q == 1:
        return filtered_short(x, coefs)
    move, load = transitions(coefs, p, q)
    stable = np.max(np.abs(np.linalg.eigvals(move)), axis=1) < 0.9999
    move[~stable] = 0
    n, size = load.shape
    noise = load[:, :, None] * load[:, None, :]
    both = np.einsum("nij,nkl->nikjl", move, move).reshape(n, size ** 2, size ** 2)
    spread = np.linalg.solve(np.eye(size ** 2) - both, noise.reshape(n, -1, 1)).reshape(n, size, size)
    state, errors, variances, settled = np.zeros((n, size, 1)), np.empty((len(x), n)), np.ones((len(x), n)), False
    for t, value in enumerate(x):
        if not settled:
            variances[t] = spread[:, 0, 0]
            gain = move @ spread[:, :, :1] / variances[t][:, None, None]
            spread = move @ spread @ move.transpose(0, 2, 1) + noise - gain @ gain.transpose(0, 2, 1) * variances[t][:, None, None]
            settled = np.all(np.abs(variances[t] - 1) < 1e-9)
        errors[t] = value - state[:, 0, 0]
        state = move @ state + gain * errors[t][:, None, None]
    errors[:, ~stable] = np.inf
    return errors.T, variances.T, state[..., 0]


def filtered_short(x: np.ndarray, coefs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``filtered`` for one lagged value and one lagged shock, where the filter comes down to two scalars.

    These are the next prediction and its variance (Brockwell and Davis, 1991, section 5.3). On
    plain numbers a step costs far less than on small arrays.
    """
    values, errors, variances, state = x.tolist(), np.full((len(coefs), len(x)), np.inf), np.ones((len(coefs), len(x))), np.zeros((len(coefs), 2))
    for k, (past, shock) in enumerate(coefs.tolist()):
        if not abs(past) < 0.9999:
            continue
        square, told, missed, spreads = shock * shock, 0.0, [], []
        spread = (1 + 2 * past * shock + square) / (1 - past * past)
        for value in values:
            error = value - told
            missed.append(error)
            spreads.append(spread)
            told = past * value + shock * error / spread
            spread = 1 + square - square / spread
        errors[k], variances[k], state[k, 0] = missed, spreads, told
    return errors, variances, state


def deviations(x: np.ndarray, coefs: np.ndarray, p: int, q: int) -> np.ndarray:
    """Values whose sum of squares is least where the exact likelihood is greatest."""
    errors, variances, _ = filtered(x, coefs, p, q)
    return errors / np.sqrt(variances) * np.exp(np.mean(np.log(variances), axis=1) / 2)[:, None]


def first_guess(x: np.ndarray, p: int, q: int) -> np.ndarray:
    """Coefficients by the two regressions, drawn towards 0 until the process is stationary."""
    long = min(20, max(len(x) // 10, p + q))
    if len(x) < 3 * (long + q + 1):
        return np.zeros(p + q)
    rows = lagged(x, long + q)
    coef = estimates((rows.T @ rows)[None], long, p, q, long + q)[1][0, 1:]
    coef[p:] = np.clip(coef[p:], -0.9, 0.9)
    while p and np.max(np.abs(np.linalg.eigvals(transitions(coef[None], p, q)[0][0]))) >= 0.99:
        coef[:p] *= 0.95
    return coef


def likeliest(x: np.ndarray, p: int, q: int, rounds: int = 40) -> np.ndarray:
    """Maximum-likelihood coefficients by damped Gauss-Newton steps."""
    coef, step = first_guess(x, p, q), 1e-5
    if not len(coef):
        return coef
    now = deviations(x, coef[None], p, q)[0]
    for _ in range(rounds):
        slopes = (deviations(x, coef + step * np.eye(p + q), p, q) - now) / step
        if not np.all(np.isfinite(slopes)):
            break
        curve, pull = slopes @ slopes.T, slopes @ now
        tries = coef - solve(curve + np.diag(np.diag(curve)) * DAMPING[:, None, None], pull)
        found = deviations(x, tries, p, q)
        best = int(np.argmin(np.sum(found ** 2, axis=1)))
        gain = 1 - np.sum(found[best] ** 2) / max(np.sum(now ** 2), 1e-300)
        if gain > 0:
            coef, now = tries[best], found[best]
        if gain < 1e-7:
            break
    return coef


def fit(y, p: int, d: int, q: int, steps: int = 1, rounds: int = 40) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Coefficients, one-step predictions of every point and ``steps`` forecasts; None if the series is too short.

    The first ``d`` points have no prediction (NaN). ``rounds`` bounds the steps of the search.
    """
    y = np.asarray(y, dtype=float)
    if len(y) - d < 3 * (1 + p + q):
        return None
    x, mean, scale = scaled(np.diff(y, n=d), len(y) - d)
    coef = likeliest(x, p, q, rounds)
    errors, _, state = filtered(x, coef[None], p, q)
    move = transitions(coef[None], p, q)[0][0].T
    while len(state) < steps:  # twice as many steps each time
        state, move = np.concatenate([state, state @ move]), move @ move
    ahead = state[:steps, 0] * scale + mean
    for k in range(d - 1, -1, -1):
        ahead = np.diff(y, n=k)[-1] + np.cumsum(ahead)
    return coef, np.concatenate([np.full(d, np.nan), y[d:] - scale * errors[0]]), ahead
