"""The shared folder comes from the session; tables by day survive reruns and stopped runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowcast.schema import FACT_COLUMNS
from flowcast.session import run_folder, shared_dir
from flowcast.sources.day_table import DayTable

DAY = 86_400_000
T0 = int(dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_shared_dir_is_the_checkpoint_dir(spark):
    assert shared_dir(spark).endswith(spark.sparkContext.getCheckpointDir().rsplit("/", 1)[-1])
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b and a.startswith(shared_dir(spark))


def _facts(spark, stamps):
    cols = ", ".join(f"{n} {t}" for n, t in FACT_COLUMNS)
    rows = [tuple([ts] + [None] * (len(FACT_COLUMNS) - 1)) for ts in stamps]
    return spark.createDataFrame(rows, cols).withColumn("source", F.lit("s"))


def table(spark, name):
    return DayTable(spark, f"{run_folder(spark, name)}/facts", FACT_COLUMNS)


def stamps(spark, days):
    """What any Parquet reader finds in the table's folder."""
    return sorted(r["time_stamp"] for r in spark.read.parquet(days.path).collect())


def test_append_takes_rows_above_the_mark_only(spark):
    days = table(spark, "t-append")
    assert days.high_water() is None and days.read().isEmpty()
    days.load(_facts(spark, [T0, T0 + DAY, T0 + DAY, None]))
    days.append(_facts(spark, [T0 + 5, T0 + DAY, T0 + DAY + 7, T0 + DAY + 7, T0 + 2 * DAY]))
    want = [T0, T0 + DAY, T0 + DAY, T0 + DAY + 7, T0 + DAY + 7, T0 + 2 * DAY]
    assert stamps(spark, days) == want and days.high_water() == T0 + 2 * DAY
    again = DayTable(spark, days.path, FACT_COLUMNS)
    again.append(_facts(spark, [T0 + 2 * DAY]))
    assert stamps(spark, again) == want


def test_retention_drops_old_days_and_trims_the_first_kept_one(spark):
    days = table(spark, "t-retained")
    days.load(_facts(spark, [T0, T0 + DAY, T0 + DAY + 9, T0 + 2 * DAY, T0 + 4 * DAY]))
    for oldest, want in ((T0 + DAY + 1, [T0 + DAY + 9, T0 + 2 * DAY, T0 + 4 * DAY]), (T0, [T0 + DAY + 9, T0 + 2 * DAY, T0 + 4 * DAY]), (T0 + 3 * DAY - 1, [T0 + 4 * DAY])):
        DayTable(spark, days.path, FACT_COLUMNS).retain(oldest)
        assert stamps(spark, days) == want
    assert days.high_water() == T0 + 4 * DAY


@pytest.mark.parametrize("stop", ["before the days", "between the days", "before the mark"])
def test_stopped_append_is_repaired_by_the_next(spark, monkeypatch, stop):
    days, new = table(spark, "t-stopped"), [T0 + 1, T0 + DAY, T0 + 2 * DAY]
    days.load(_facts(spark, [T0]))
    whole = DayTable.write_days

    def part(self, rows):
        if stop == "between the days":
            whole(self, rows.where(F.col("time_stamp") >= T0 + 2 * DAY))
        elif stop == "before the mark":
            whole(self, rows)
        raise KeyboardInterrupt

    with monkeypatch.context() as changed:
        changed.setattr(DayTable, "write_days", part)
        with pytest.raises(KeyboardInterrupt):
            days.append(_facts(spark, new))
    assert days.high_water() == T0
    days.append(_facts(spark, new))
    assert stamps(spark, days) == [T0, *new]


def test_load_replaces_its_days_only(spark):
    days = table(spark, "t-replaced")
    days.load(_facts(spark, [T0, T0 + DAY, T0 + 2 * DAY]))
    days.load(_facts(spark, [T0 + 5, T0 + DAY + 5]))
    assert stamps(spark, days) == [T0 + 5, T0 + DAY + 5, T0 + 2 * DAY] and days.high_water() == T0 + 2 * DAY
