"""Whole report runs with the train-mean model equal their SQL statement of gates, splits and masks."""

import pytest

from flowcast.plans import report_jobs
from flowcast.plans.sql import baseline_sql, baselines

from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", baselines())
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_mean_model_report(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    got = getattr(report_jobs, name)(spark, data_dir, model="mean")
    expected = duck(data_dir, baseline_sql(name))
    assert_same(got, expected)
