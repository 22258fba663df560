"""Level shifts against all possible cuts, and forecasts that add up."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from flowcast.operators.levels import level_starts, levels, trends
from flowcast.plans import planning_jobs


def best_cut(y, shortest):
    """The starts of the cheapest segments, found by trying all."""
    n, penalty, found = len(y), 2 * np.log(len(y)) * np.median(np.abs(np.diff(y))), []
    for more in range(n // shortest):
        for inner in combinations(range(1, n), more):
            starts = [0, *inner, n]
            if min(np.diff(starts)) >= shortest:
                cost = sum(np.abs(y[a:b] - np.median(y[a:b])).sum() for a, b in zip(starts, starts[1:]))
                found.append((cost + more * penalty, more, starts[:-1]))
    least = min(found)[0]
    return min((more, starts) for cost, more, starts in found if cost <= least * (1 + 1e-9))[1]


@pytest.mark.parametrize("seed", range(40))
def test_levels_are_the_cheapest_cut(seed):
    rng = np.random.default_rng(seed)
    y = np.repeat(rng.integers(0, 12, 4), 4).astype(float) + rng.integers(0, 1 + seed % 3, 16) / 3
    assert level_starts(y, 3) == best_cut(y, 3)
    assert level_starts(y * 7.3, 3) == best_cut(y, 3)


def test_levels_and_trends_of_made_up_series(spark):
    days = pd.date_range("2026-01-01", periods=80).delete([5, 6])
    rows = [("s", "jump", d, 10.0 + 20 * (i >= 40) + i % 2) for i, d in enumerate(days)]
    rows += [("s", "still", d, 0.0) for d in days] + [(None, "short", d, 1.0) for d in days[:60]]
    series = spark.createDataFrame(pd.DataFrame(rows, columns=["source", "application", "ds", "y"]))
    got = levels(series, ["source", "application"]).toPandas().sort_values(["application", "segment"])
    assert got[["application", "segment", "days", "level"]].values.tolist() == [["jump", 1, 40, 10.5], ["jump", 2, 38, 30.5], ["still", 1, 78, 0.0]]
    assert got.first_day.iloc[1] == days[40].date() and got.last_day.iloc[0] == days[39].date()
    assert np.isclose(got.ratio.iloc[1], 30.5 / 10.5) and got.ratio.iloc[[0, 2]].isna().all()
    found = trends(series, ["source", "application"]).toPandas().set_index("application")
    assert found.trend.to_dict() == {"jump": "up", "still": "none"}
    assert found.z["still"] == 0 and pd.isna(found.monthly_growth["still"])


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_levels_cover_every_day_once(spark, request, which):
    folder = request.getfixturevalue(which)
    got = planning_jobs.level_shifts(spark, folder).toPandas()
    trend = planning_jobs.find_trends(spark, folder).toPandas()
    keys = ["source", "application"]
    assert got.groupby(keys).days.sum().to_dict() == trend.set_index(keys).days.to_dict()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_forecasts_add_up_and_beat_the_mean(spark, request, which):
    folder = request.getfixturevalue(which)
    got = planning_jobs.coherent_forecast(spark, folder).toPandas()
    levels = {name: rows for name, rows in got.groupby("level")}
    assert np.isfinite(got.yhat).all() and (got.yhat >= 0).all() and not got.duplicated(["level", "source", "application", "ds"]).any()
    for value in ("y", "yhat"):
        by_source = levels["application"].groupby(["source", "ds"])[value].sum()
        assert np.allclose(by_source, levels["source"].set_index(["source", "ds"])[value].reindex(by_source.index))
        total = by_source.groupby("ds").sum()
        assert np.allclose(total, levels["total"].set_index("ds")[value].reindex(total.index)) and len(total) == 48

    hours = planning_jobs.hourly_bytes(planning_jobs.read_facts(spark, folder)).toPandas()
    start = hours.hour.max() - 47
    means = hours[hours.hour < start].groupby(["source", "application"]).bytes.sum() / (start - hours.hour.min()) / 28800
    rows = levels["application"].join(means.rename("mean"), on=["source", "application"]).fillna({"mean": 0})
    assert len(rows) == 48 * len(hours[["source", "application"]].drop_duplicates())
    assert (rows.y - rows.yhat).abs().mean() < (rows.y - rows["mean"]).abs().mean()


def test_late_hours_do_not_change_the_forecast(spark):
    def expected(late):
        rows = [("s", "a", h, 100 * (h % 24 == 3)) for h in range(1000, 1400)] + [("s", "a", 1400 + h, late) for h in range(5)] + [("s", "new", 1402, late)]
        hours = spark.createDataFrame(rows, "source string, application string, hour bigint, bytes bigint")
        return planning_jobs.weekly_pattern_forecast(hours, 1000, 1400, 48).toPandas().sort_values(["application", "hour"]).reset_index(drop=True)

    got = expected(7)
    pd.testing.assert_frame_equal(got, expected(900))
    assert len(got) == 96 and (got.expected[got.application == "new"] == 0).all()
    busy = got[(got.application == "a") & (got.hour % 24 == 3)]
    assert (busy.expected > 80).all() and (got.expected[(got.application == "a") & (got.hour % 24 != 3)] < 2).all()


def test_outlook_follows_the_newest_hour(spark, sf01):
    known = planning_jobs.coherent_forecast(spark, sf01).toPandas()
    got = planning_jobs.coherent_outlook(spark, sf01).toPandas()
    assert got.ds.min() == known.ds.max() + pd.Timedelta(hours=1) and got.ds.nunique() == 48
    assert len(got) == len(known) and np.isfinite(got.yhat).all()


def test_a_host_that_returns_gets_a_new_period(spark, tmp_path):
    hosts = [(1, 10, "x"), (1, 20, "x"), (1, 30, None), (1, 40, "x"), (1, 40, "x"), (2, 5, "z")]
    spark.createDataFrame(hosts, "attribute_id long, time_stamp long, location string").selectExpr(
        "*", "'CLIENT' target_type").write.parquet(str(tmp_path / "appid_attribute.parquet"))
    facts = [(1, 3, 1), (1, 29, 2), (1, 30, 4), (1, 30, 4), (1, 99, None), (7, 1, 50), (None, 1, 50)]
    spark.createDataFrame(facts, "target_attribute_id long, time_stamp long, byte_count long").write.parquet(str(tmp_path / "appid_datapoint.parquet"))
    got = planning_jobs.host_history(spark, str(tmp_path)).orderBy("attribute_id", "valid_from").selectExpr(
        "attribute_id", "unix_millis(valid_from)", "unix_millis(valid_to)", "location", "fact_rows", "byte_count").collect()
    assert [tuple(r) for r in got] == [(1, 10, 30, "x", 2, 3), (1, 30, 40, None, 2, 8), (1, 40, None, "x", 1, 0), (2, 5, None, "z", 0, 0)]
