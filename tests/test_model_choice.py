"""Models compared on one holdout, blended by their tests, and replaced by the mean where they cannot be fitted."""

import numpy as np
from pyspark.sql import functions as F

from flowcast.operators import candidates
from flowcast.operators.forecast import compare_series, fit_series
from flowcast.plans import analysis_jobs, report_jobs
from tests.test_forecast_model import H, START, _prepared, line_and_sine

PRIORS = (0.2, 10.0)


def blend(y, steps=48):
    ds = START + np.arange(len(y)) * H
    found, fits = candidates.fit("blend", ds, np.asarray(y, dtype=float), np.ones(len(y)), H, PRIORS)
    assert fits
    return found.predict(ds[-1] + np.arange(1, steps + 1) * H)


def test_blend_follows_whatever_model_suits():
    truth = line_and_sine(48, 500)
    assert np.max(np.abs(blend(line_and_sine(500)) - truth) / truth) < 0.05
    noise = np.random.default_rng(1).normal(50, 5, 42)
    assert np.sqrt(np.mean((blend(noise) - 50) ** 2)) < 3
    assert np.allclose(blend(np.full(42, 7.0)), 7.0) and np.allclose(blend([3.0, np.nan, 5.0]), 4.0)


def test_series_without_a_fit_get_their_mean_and_are_listed(spark):
    prepared, group = _prepared(spark, n=40)
    short = prepared.withColumn("y_train", F.when(F.col("ds_ms") < START + 3 * H, F.col("y_train")))
    rows = fit_series(short, group, {("p", "hourly"): ("arima", *PRIORS)}).toPandas()
    assert (rows.kind == "failed").sum() == 1 and (rows.kind == "forecast").sum() == 24
    assert np.allclose(rows[rows.kind == "eval"].yhat, line_and_sine(3).mean())


def test_holdout_values_change_no_prediction(spark):
    prepared, group = _prepared(spark)
    other = prepared.withColumn("y", F.when(F.col("is_test"), F.lit(-5.0)).otherwise(F.col("y")))

    def told(points):
        rows = compare_series(points, group, ["mean", "arima", "trend"], PRIORS).where("kind = 'eval'")
        return sorted((r.model, r.ds_ms, r.yhat) for r in rows.collect())

    assert told(prepared) == told(other) and len(told(prepared)) == 3 * 24


def test_each_series_has_one_best_model(spark, sf01):
    scores, ahead = analysis_jobs.compare_run(spark, sf01)
    rows = scores.toPandas()
    assert len(rows) and set(rows.groupby(["source", "application"]).best.sum()) == {1}
    assert set(rows.groupby(["source", "application"]).scored.nunique()) == {1}
    best = rows[rows.best].set_index(["source", "application"]).test_rmse
    assert (rows.groupby(["source", "application"]).test_rmse.min() == best).all()
    evaluation = report_jobs.run_profile(spark, sf01, "daily", ["p10"], model="mean").metrics.select("source", "application", "scored", "test_rmse", "test_mape").toPandas()
    mean = rows[rows.model == "mean"].merge(evaluation, on=["source", "application"], suffixes=("", "_report"))
    assert len(mean) == len(evaluation) and np.allclose(mean.test_rmse, mean.test_rmse_report) and (mean.scored == mean.scored_report).all()
    assert ahead.groupBy("source", "application").count().where("count != 30").isEmpty() and ahead.where("yhat is null").isEmpty()
    assert ahead.select("source", "application").distinct().count() == len(best)


def test_short_reports_err_no_more_than_the_mean(spark, sf01):
    errors = {m: report_jobs.run_profile(spark, sf01, "short48", model=m).metrics.agg(F.avg("test_mape"), F.count("test_mape")).first() for m in (None, "mean")}
    assert errors[None][1] == errors["mean"][1] > 50 and errors[None][0] <= errors["mean"][0]
