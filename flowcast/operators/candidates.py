"""The forecasting models of one series behind one interface, and a blend of them.

Every model has ``predict`` and ``band`` (half the width of an 80% interval) for time stamps in
epoch milliseconds. The blend weighs the models by their errors in tests inside the history it
is given (Bates and Granger, 1969), so a model that extrapolates badly from a short history hardly counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from flowcast.operators import arima_model, trend_model

HOUR_MS = 3_600_000
MODELS = ["mean", "arima", "trend", "daily"]
#: Shares of the history after which the blend's tests start. Short histories are forecast further ahead
#: than they reach back, so the tests predict at least as much as they know.
TESTS = (1 / 3, 1 / 2)
ORDER = (1, 0, 1)
#: Steps of the search for its coefficients. On a near-random series more of them gain next to nothing.
ROUNDS = 5
#: Steps after which the forecast of an ARIMA process stays at its last value; it has reached the mean by then.
AHEAD = 1000


@dataclass
class Level:
    """A constant, or one value for each hour of the day."""
    values: np.ndarray
    error: float

    def predict(self, ds: np.ndarray) -> np.ndarray:
        return self.values[ds // HOUR_MS % len(self.values)]

    def band(self, ds: np.ndarray) -> np.ndarray:
        return np.full(len(ds), trend_model.Z80 * self.error)


def mean_level(ds, y, w) -> Level:
    mean = float(np.average(y, weights=w))
    return Level(np.array([mean]), float(np.sqrt(np.average((y - mean) ** 2, weights=w))))


def daily_level(ds, y, w) -> Level:
    """Means by hour of the day, each drawn towards the whole mean as if by one more value."""
    mean, hour = float(np.average(y, weights=w)), ds // HOUR_MS % 24
    values = (np.bincount(hour, w * y, 24) + mean) / (np.bincount(hour, w, 24) + 1)
    return Level(values, float(np.sqrt(np.average((y - values[hour]) ** 2, weights=w))))


class Arima:
    """An ARIMA(1, 0, 1) process over the points in order; missing ones are passed over."""

    def __init__(self, ds, y, w, step):
        self.ds, place = np.unique(ds, return_inverse=True)
        self.y, self.step = np.bincount(place, w * y) / np.bincount(place, w), step
        found = arima_model.fit(self.y, *ORDER, steps=AHEAD, rounds=ROUNDS)
        if found is None:
            raise ValueError("history too short")
        self.fitted, self.ahead = found[1:]

    def predict(self, ds):
        steps = ((ds - self.ds[-1]) // self.step).astype(int)
        return np.where(steps > 0, self.ahead[np.clip(steps, 1, AHEAD) - 1], np.interp(ds, self.ds, self.fitted))

    def band(self, ds):
        return np.full(len(ds), trend_model.Z80 * float(np.std(self.y - self.fitted)))


class Blend:
    """The mean of all models' forecasts, weighted by the inverse square of their mean squared test errors."""

    def __init__(self, ds, y, w, step, priors):
        errors = np.zeros(len(MODELS))
        for share in TESTS:
            start = np.unique(ds)[int(len(np.unique(ds)) * share)]
            old, new = ds < start, ds >= start
            for k, model in enumerate(MODELS):
                told = fit(model, ds[old], y[old], w[old], step, priors)[0].predict(ds[new])
                errors[k] += np.average((told - y[new]) ** 2, weights=w[new]) / len(TESTS)
        weights = 1 / np.maximum(errors / max(errors.min(), 1e-300), 1) ** 2
        self.parts = [(fit(m, ds, y, w, step, priors)[0], weight) for m, weight in zip(MODELS, weights / weights.sum())]
        self.error = float(np.sqrt(errors @ weights / weights.sum()))

    def predict(self, ds):
        return sum(weight * part.predict(ds) for part, weight in self.parts)

    def band(self, ds):
        return np.full(len(ds), trend_model.Z80 * self.error)


def fit(model: str, ds, y, w, step: int, priors: tuple[float, float]):
    """The fitted model and whether it is the wanted one.

    Points without a value are left out. A series that the model cannot be fitted to gets its
    mean, and one without any value gets None.
    """
    known = ~np.isnan(y) & (w > 0)
    ds, y, w = ds[known], y[known], w[known]
    if not len(y):
        return None, False
    try:
        if model == "trend":
            found = trend_model.fit(ds, y, w, *priors)
        elif model == "arima":
            found = Arima(ds, y, w, step)
        elif model == "blend":
            found = Blend(ds, y, w, step, priors) if len(np.unique(ds)) > 3 else mean_level(ds, y, w)
        else:
            found = {"mean": mean_level, "daily": daily_level}[model](ds, y, w)
        if np.all(np.isfinite(found.predict(ds[-1:] + step))):
            return found, True
    except (np.linalg.LinAlgError, ValueError, FloatingPointError):
        pass
    return mean_level(ds, y, w), False
