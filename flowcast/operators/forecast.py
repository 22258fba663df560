"""Grouped model fits: one pair of fits per series, in parallel.

``fit_series`` runs ``groupBy(series).applyInPandas``: each task receives
one series' prepared points (bounded by the number of time steps, since
repeated rows arrive folded into weights) and returns its backtest
predictions on the holdout, its forecast for the next ``delay`` steps and,
on request, its fitted history with an uncertainty band.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions.columns import epoch_to_ts, point_errors
from flowcast.operators import arima_model, candidates, trend_model
from flowcast.session import ship_modules, spread_groups

FIT_COLUMNS = [
    ("kind", "string"), ("ds_ms", "bigint"), ("y", "double"), ("yhat", "double"),
    ("yhat_lower", "double"), ("yhat_upper", "double"), ("length", "bigint"),
]

#: Model, changepoint prior and seasonality prior of series without settings of their own.
DEFAULT_SETTINGS = ("trend", 0.2, 10.0)


def _fit_schema(group: list[str]) -> str:
    return ", ".join([f"{g} string" for g in group] + [f"{n} {t}" for n, t in FIT_COLUMNS])


def make_fitter(group: list[str], settings: dict, with_history: bool = False, backtest: bool = True, ahead: bool = True):
    """Build the per-series function for ``applyInPandas``; without ``ahead`` it only does the backtest.

    ``settings`` maps (report, profile) to a model of ``candidates``, its changepoint prior and its
    seasonality prior; series without an entry use "trend", 0.2 and 10. A series that its model
    cannot be fitted to is forecast by its mean and leaves a row of kind "failed" as well.
    """
    out_cols = group + [n for n, _ in FIT_COLUMNS]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key = {g: pdf[g].iloc[0] for g in group}
        model, *priors = settings.get((key.get("report"), key.get("profile")), DEFAULT_SETTINGS)
        delay, step, length = (int(pdf[c].iloc[0]) for c in ("_delay", "_step_ms", "length"))
        ds = pdf["ds_ms"].to_numpy(dtype=np.int64)
        w = pdf["w"].to_numpy(dtype=float)
        y = pdf["y"].to_numpy(dtype=float)
        is_test = pdf["is_test"].to_numpy(dtype=bool)
        rows, whole = [], True

        def emit(kind, t, actual, fitted, reps=None):
            yhat, half = fitted.predict(t), fitted.band(t)
            reps = np.ones(len(t), dtype=int) if reps is None else reps.astype(int)
            rows.append(pd.DataFrame({
                "kind": np.repeat(kind, reps.sum()),
                "ds_ms": np.repeat(t, reps), "y": np.repeat(actual, reps),
                "yhat": np.repeat(yhat, reps), "yhat_lower": np.repeat(yhat - half, reps),
                "yhat_upper": np.repeat(yhat + half, reps), "length": length}))

        full, fits = candidates.fit(model, ds, pdf["y_fit"].to_numpy(dtype=float), w, step, priors) if ahead else (None, True)
        if full is not None:
            emit("forecast", ds.max() + step * np.arange(1, delay + 1, dtype=np.int64), np.full(delay, np.nan), full)
            if with_history:
                emit("fitted", ds, y, full, w)
        if backtest and is_test.any() and not is_test.all():
            part, whole = candidates.fit(model, ds[~is_test], pdf["y_train"].to_numpy(dtype=float)[~is_test], w[~is_test], step, priors)
            scored = is_test & on_grid(ds, ds[~is_test].max(), step, delay)
            if part is not None and scored.any():
                emit("eval", ds[scored], y[scored], part, w[scored])
        if not (fits and whole):
            rows.append(pd.DataFrame({"kind": ["failed"], "length": [length]}))
        out = pd.concat(rows, ignore_index=True) if rows else pd.DataFrame(columns=out_cols)
        return out.assign(**key).reindex(columns=out_cols)

    return run


def on_grid(ds: np.ndarray, last: int, step: int, delay: int) -> np.ndarray:
    """Whether a stamp is one of the ``delay`` steps after ``last``."""
    gap = ds - last
    return (gap > 0) & (gap % step == 0) & (gap <= step * delay)


def _fit_inputs(prepared: DataFrame, group: list[str], tasks: int | None = None):
    """The points that a fit needs, one group a series; sends the models' code along."""
    ship_modules(trend_model, arima_model, candidates, sys.modules[__name__])
    points = prepared.select(*group, "ds_ms", "y", "w", "y_fit", "y_train", "is_test", "length", "_delay", "_step_ms")
    return spread_groups(points, group, tasks).groupBy(*group)


def fit_series(prepared: DataFrame, group: list[str], settings: dict, with_history: bool = False,
               backtest: bool = True, ahead: bool = True, tasks: int | None = None) -> DataFrame:
    """Fit every series of ``prepared`` in parallel; one grouped pandas call per series.

    Series that are dealt to ``tasks`` tasks already stay where they are.
    """
    return _fit_inputs(prepared, group, tasks).applyInPandas(make_fitter(group, settings, with_history, backtest, ahead), schema=_fit_schema(group))


def compare_series(prepared: DataFrame, group: list[str], models: list[str], priors: tuple[float, float]) -> DataFrame:
    """Each model's predictions of the holdout (with the actual ``y``) and of the steps after the last point.

    ``yhat`` is NULL for series that a model cannot be fitted to. Series without a holdout point on the
    time grid have no rows.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        delay, step = (int(pdf[c].iloc[0]) for c in ("_delay", "_step_ms"))
        ds, w = pdf["ds_ms"].to_numpy(dtype=np.int64), pdf["w"].to_numpy(dtype=float)
        test = pdf["is_test"].to_numpy(dtype=bool)
        scored = test & on_grid(ds, ds[~test].max(initial=np.iinfo(np.int64).min // 2), step, delay)
        future, rows = ds.max() + step * np.arange(1, delay + 1, dtype=np.int64), []
        for model in models if scored.any() else []:
            for kind, known, values, t in (("eval", ~test, "y_train", ds[scored]), ("forecast", ds > 0, "y_fit", future)):
                found, fits = candidates.fit(model, ds[known], pdf[values].to_numpy(dtype=float)[known], w[known], step, priors)
                rows.append(pd.DataFrame({"model": model, "kind": kind, "ds_ms": t, "yhat": found.predict(t) if fits else np.nan,
                                          "y": pdf["y"].to_numpy(dtype=float)[scored] if kind == "eval" else np.nan}))
        out = pd.concat(rows, ignore_index=True) if rows else pd.DataFrame(columns=["model", "kind", "ds_ms", "yhat", "y"])
        return out.assign(**{g: pdf[g].iloc[0] for g in group})[[*group, "model", "kind", "ds_ms", "yhat", "y"]]

    schema = ", ".join([*(f"{g} string" for g in group), "model string, kind string, ds_ms bigint, yhat double, y double"])
    return _fit_inputs(prepared, group).applyInPandas(run, schema=schema)


def mean_model(prepared: DataFrame, group: list[str]) -> DataFrame:
    """The train-mean baseline in the same output form as ``fit_series``, with built-ins only.

    Backtest: every holdout point on the grid after the last training stamp
    is predicted by the weighted mean of the masked training values;
    forecast: the next ``delay`` steps get the mean of the masked history.
    """
    g = Window.partitionBy(*group)
    w = F.col("w")
    train_mean = (F.sum(F.col("y_train") * w).over(g)
                  / F.sum(F.when(F.col("y_train").isNotNull(), w)).over(g))
    fit_mean = F.sum(F.col("y_fit") * w).over(g) / F.sum(F.when(F.col("y_fit").isNotNull(), w)).over(g)
    last_train = F.max(F.when(~F.col("is_test"), F.col("ds_ms"))).over(g)
    df = (prepared.withColumn("_pred", train_mean).withColumn("_fmean", fit_mean)
          .withColumn("_last_train", last_train).withColumn("_last", F.max("ds_ms").over(g)))
    gap = F.col("ds_ms") - F.col("_last_train")
    on_grid = (F.col("is_test") & (gap > 0) & (gap % F.col("_step_ms") == 0)
               & (gap / F.col("_step_ms") <= F.col("_delay")) & F.col("_pred").isNotNull())
    scored = df.where(on_grid).withColumn("_rep", F.explode(F.array_repeat(F.lit(1), w.cast("int"))))
    nan = F.lit(None).cast("double")
    evals = scored.select(*group, F.lit("eval").alias("kind"), "ds_ms", "y", F.col("_pred").alias("yhat"),
                          F.col("_pred").alias("yhat_lower"), F.col("_pred").alias("yhat_upper"), "length")
    heads = (df.where(F.col("_fmean").isNotNull())
             .groupBy(*group).agg(F.max("_last").alias("_last"), F.max("_fmean").alias("_fmean"),
                                  F.max("_delay").alias("_delay"), F.max("_step_ms").alias("_step_ms"),
                                  F.max("length").alias("length")))
    fut = heads.select(*group, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_delay"))).alias("_k"),
                       "_last", "_fmean", "_step_ms", "length")
    forecasts = fut.select(*group, F.lit("forecast").alias("kind"),
                           (F.col("_last") + F.col("_k") * F.col("_step_ms")).alias("ds_ms"), nan.alias("y"),
                           F.col("_fmean").alias("yhat"), F.col("_fmean").alias("yhat_lower"),
                           F.col("_fmean").alias("yhat_upper"), "length")
    return evals.unionByName(forecasts)


def evaluation_rows(fitted: DataFrame, group: list[str]) -> DataFrame:
    """Scored holdout rows: keys, ds, y, yhat, error_test, APE and the series length."""
    ev = fitted.where(F.col("kind") == "eval")
    err, ape = point_errors(F.col("y"), F.col("yhat"))
    return ev.select(*group, epoch_to_ts("ds_ms").alias("ds"), "y", "yhat",
                     err.alias("error_test"), ape.alias("APE"), "length")


def forecast_rows(fitted: DataFrame, group: list[str], band: bool = False) -> DataFrame:
    """Forecast rows: keys, ds and yhat (plus the band on request)."""
    fc = fitted.where(F.col("kind") == "forecast")
    extra = ["yhat_lower", "yhat_upper"] if band else []
    return fc.select(*group, epoch_to_ts("ds_ms").alias("ds"), "yhat", *extra)
