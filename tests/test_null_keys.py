"""Rows with NULL keys, stamps or measures keep their place in joins, ranks and repairs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowcast.operators.accuracy import rank_by_accuracy
from flowcast.plans import analysis_jobs, upkeep_jobs
from flowcast.schema import ACCURACY_COLUMNS, FACT_COLUMNS, HOST_COLUMNS, ddl
from flowcast.session import run_folder

T0 = int(dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
HOUR = 3_600_000


def write(spark, name, **tables):
    """Tables of a data folder from rows given as dictionaries; missing columns are NULL."""
    folder = run_folder(spark, name)
    columns = {"appid_datapoint": FACT_COLUMNS, "datapoint_backlog": FACT_COLUMNS, "appid_attribute": HOST_COLUMNS, "filter_db": [("source", "string"), ("location", "string")]}
    for table, declared in columns.items():
        rows = [tuple(r.get(c) for c, _ in declared) for r in tables.get(table, [])]
        spark.createDataFrame(rows, ddl(declared)).write.parquet(f"{folder}/{table}.parquet")
    return folder


def fact(hour, source=None, app="DNS", bytes_=8, **more):
    return {"time_stamp": None if hour is None else T0 + hour * HOUR, "source": source, "target_address": "h/", "application": app, "byte_count": bytes_, "app_rsp_time": 5, **more}


def test_peaks_of_a_collector_without_address(spark):
    data = write(spark, "t-peaks", appid_datapoint=[fact(1), fact(2, bytes_=9), fact(2, app="SMB", bytes_=1), fact(3, "s"), fact(None, bytes_=99)])
    got = [(r.source, r["rank"], r.application, r.bytes, r.share) for r in analysis_jobs.peak_contributors(spark, data).collect()]
    assert sorted(got, key=repr) == [("s", 1, "DNS", 8, 1.0), (None, 1, "DNS", 9, 0.9), (None, 2, "SMB", 1, 0.1)]


def test_forecasts_of_a_collector_without_address_meet_later_traffic(spark):
    history = [fact(h, bytes_=28800 * (10 + h % 24)) for h in range(120)]
    data = write(spark, "t-monitor", appid_datapoint=history, datapoint_backlog=[fact(h, bytes_=28800 * 20) for h in range(120, 135)])
    rows = analysis_jobs.forecast_monitor(spark, data).collect()
    assert len(rows) == 48 and [r.y for r in rows if r.y is not None] == [20.0] * 15


def test_repair_removes_repeated_rows_without_a_stamp(spark):
    data = write(spark, "t-repair", appid_datapoint=[fact(None), fact(None), fact(1), fact(1), fact(30)], datapoint_backlog=[fact(2), fact(None)])
    got = sorted((r.time_stamp or 0, r.added) for r in upkeep_jobs.repair_store(spark, data).collect())
    assert got == [(0, False), (T0 + HOUR, False), (T0 + 2 * HOUR, True), (T0 + 30 * HOUR, False)]


@pytest.mark.parametrize("values", [[None, 2.0, 1.0, 2.0, float("inf"), None]])
def test_series_without_mape_rank_last(spark, values):
    history = spark.createDataFrame([("p1", v) for v in values], "report string, test_mape double")
    rows = history.select(*[F.col(c) if c in history.columns else F.lit(None).cast(t).alias(c) for c, t in ACCURACY_COLUMNS])
    assert sorted((r.test_mape is None, r.test_mape or 0, r["rank"]) for r in rank_by_accuracy(rows).collect()) == [
        (False, 1.0, 1), (False, 2.0, 2), (False, 2.0, 2), (False, float("inf"), 4), (True, 0, 5), (True, 0, 5)]
