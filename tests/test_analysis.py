"""Predictions of response times and the comparison of a forecast with later traffic."""

import numpy as np
import pandas as pd
import pytest

from flowcast.operators import series as S
from flowcast.plans import analysis_jobs
from flowcast.sources.tables import read_facts


def test_lagged_values_predict_better_than_the_mean(spark, sf01):
    got = analysis_jobs.lagged_rsp_forecast(spark, sf01).toPandas()
    series = S.rsp_by_app(read_facts(spark, sf01)).toPandas().sort_values("ds")
    series["place"] = series.groupby(["source", "application"]).cumcount()
    newest = pd.to_datetime(read_facts(spark, sf01).agg({"time_stamp": "max"}).first()[0], unit="ms")
    late = series.ds > newest - pd.Timedelta(days=2)
    full = series.place >= 5
    assert len(got) == (late & full).sum() > 0
    assert np.isfinite(got.yhat).all()
    known_mean = series[~late & full].app_rsp_time.mean()
    assert (got.y - got.yhat).abs().mean() < (got.y - known_mean).abs().mean()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_monitor_flags_hours_outside_the_band(spark, request, which):
    got = analysis_jobs.forecast_monitor(spark, request.getfixturevalue(which)).toPandas()
    assert not got.duplicated(["source", "application", "ds"]).any()
    assert (got.groupby(["source", "application"]).size() == 48).all()
    assert (got.yhat_lower <= got.yhat).all() and (got.yhat <= got.yhat_upper).all()
    outside = (got.y < got.yhat_lower) | (got.y > got.yhat_upper)
    assert got.alert.isna().equals(got.y.isna())
    assert (got.alert[got.y.notna()].astype(bool) == outside[got.y.notna()]).all()
    assert which == "odd" or got.y.notna().any()
