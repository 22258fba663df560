"""A replayed night equals the run that would have been made with the data of that night."""

import shutil
from collections import Counter

import pandas as pd
import pytest

from flowcast.plans import analysis_jobs, report_jobs
from flowcast.session import shared_dir
from flowcast.sources.tables import read_facts

KEYS = ["report", "source", "application", "location"]


def errors(rows):
    """Errors of a report's holdout rows by series."""
    got = rows.toPandas().fillna({k: "" for k in KEYS})
    return got.groupby(KEYS).agg(scored=("y", "size"), test_rmse=("error_test", lambda e: (e ** 2).mean() ** 0.5), test_mape=("APE", "mean")).sort_index()


def of_night(replayed, night):
    return replayed[replayed.run_date == night.date()].fillna({k: "" for k in KEYS}).set_index(KEYS).sort_index()


@pytest.mark.parametrize("back", [0, 1, 40])
def test_nights_equal_runs_on_older_data(spark, sf01, tmp_path, replayed, back):
    night = pd.Timestamp(max(replayed.run_date)) - pd.Timedelta(days=back)
    read_facts(spark, sf01).where(f"time_stamp < {night.value // 10**6}").write.parquet(str(tmp_path / "appid_datapoint.parquet"))
    for table in ("appid_attribute", "filter_db"):
        shutil.copy(f"{sf01}/{table}.parquet", tmp_path)
    expected, got = errors(report_jobs.report_short48(spark, str(tmp_path), ["p1", "p7", "p10"], model="mean")), of_night(replayed, night)
    assert len(got)
    pd.testing.assert_frame_equal(got[expected.columns], expected, check_dtype=False)
    assert (got.mean_rmse - got.test_rmse).abs().max() < 1e-6 * got.test_rmse.max()


@pytest.fixture(scope="module")
def replayed(spark, sf01):
    return analysis_jobs.replay_runs(spark, sf01, ["p1", "p7", "p10"], model="mean").toPandas()


def test_the_reports_own_model_is_replayed_by_default(spark, sf01, replayed):
    got = analysis_jobs.replay_runs(spark, sf01, ["p10"]).toPandas()
    same = replayed[replayed.report == "p10"]
    assert len(got) == len(same) and got.mean_rmse.sum() == pytest.approx(same.mean_rmse.sum())
    last = pd.Timestamp(max(got.run_date))
    expected = errors(report_jobs.report_short48(spark, sf01, ["p10"]))
    pd.testing.assert_frame_equal(of_night(got, last)[expected.columns], expected, check_dtype=False)


def test_runs_are_prepared_by_many_tasks(spark, replayed):
    files = spark.read.parquet(f"{shared_dir(spark)}/replayed-runs-*/points").inputFiles()
    assert min(Counter(f.rsplit("/", 1)[0] for f in files).values()) > 1
