"""Masks, gates, holdout split and accuracy measures on small hand-built series."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowcast.operators.accuracy import series_metrics
from flowcast.operators.windows import mask_outliers, rolling_stats, tail_points
from flowcast.plans.prepare import expand, prepare

T0 = dt.datetime(2026, 6, 1)


def series(spark, values, key="s"):
    rows = [(key, T0 + dt.timedelta(hours=i), float(v) if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, ds timestamp, y double")


@pytest.mark.parametrize("values, median, q75", [
    ([10, 10, 10, 20, 29], [10, 10, 10, 20, 29], [10, 10, 10, 20, 29]),
    ([10, 10, 10, 20, 30], [10, 10, 10, None, None], [10, 10, 10, 20, 30]),
    ([10, 10, 10, 20, 49], [10, 10, 10, None, None], [10, 10, 10, 20, 49]),
    ([10, 10, 10, 20, 50], [10, 10, 10, None, None], [10, 10, 10, 20, None]),
    ([0, 0, 0, 0, 5], [None] * 5, [None] * 5),
])
def test_mask_rules(spark, values, median, q75):
    for rule, expected in (("median", median), ("q75", q75)):
        out = mask_outliers(series(spark, values), ["k"], rule).orderBy("ds").toPandas()
        got = [None if v != v else v for v in out["y_masked"].tolist()]
        assert got == [None if e is None else float(e) for e in expected], rule


def test_metrics_formula(spark):
    # made-up actuals and predictions with APE 10, 10, 20, 40
    rows = [("s", T0 + dt.timedelta(hours=i), y, p) for i, (y, p) in
            enumerate([(100.0, 90.0), (200.0, 220.0), (50.0, 60.0), (100.0, 60.0)])]
    ev = (spark.createDataFrame(rows, "k string, ds timestamp, y double, yhat double")
          .withColumn("error_test", F.col("y") - F.col("yhat"))
          .withColumn("APE", F.abs(F.lit(100.0) * F.col("error_test") / F.col("y")))
          .withColumn("length", F.lit(4).cast("bigint")))
    m = series_metrics(ev, ["k"]).first()
    assert m["test_rmse"] == pytest.approx(23.452079, rel=1e-6)
    assert m["test_mape"] == pytest.approx(20.0)
    assert m["std_mape"] == pytest.approx(12.247449, rel=1e-6)
    assert (m["min_error_rate"], m["median_error_rate"], m["max_error_rate"]) == pytest.approx((0.10, 0.15, 0.40))
    assert m["test_mape_98"] == pytest.approx(13.333333, rel=1e-6)


def test_rolling_needs_full_window(spark):
    out = rolling_stats(series(spark, list(range(1, 15))), ["k"], "y", 12).orderBy("ds").toPandas()
    assert out["roll_mean"].isna().sum() == 11
    assert out["roll_mean"].iloc[11] == pytest.approx(6.5)


def test_tail_drops_short_series(spark):
    long = series(spark, range(100), "a")
    short = series(spark, range(50), "b")
    out = tail_points(long.unionByName(short), ["k"], 90)
    assert out.groupBy("k").count().collect() == [("a", 90)] or out.groupBy("k").count().first()["count"] == 90
    assert out.where(F.col("k") == "b").count() == 0


def _prepared_input(spark, values, weights, limit, delay):
    rows = [("r", "hourly", "s", None, None, None, T0 + dt.timedelta(hours=i), float(v), int(w))
            for i, (v, w) in enumerate(zip(values, weights))]
    df = spark.createDataFrame(rows, "report string, profile string, source string, application string, "
                                     "target_address string, location string, ds timestamp, y double, w bigint")
    return df.select("*", F.lit(limit).cast("bigint").alias("_limit"), F.lit(delay).cast("bigint").alias("_delay"),
                     F.lit(3_600_000).cast("bigint").alias("_step_ms"), F.lit(None).cast("bigint").alias("_tail"),
                     F.lit(None).cast("bigint").alias("_min_valid"), F.lit(None).cast("string").alias("_mask_train"),
                     F.lit(None).cast("string").alias("_mask_fit"))


def test_gate_is_strict(spark):
    assert prepare(_prepared_input(spark, range(10), [1] * 10, 10, 3)).count() == 0
    assert prepare(_prepared_input(spark, range(11), [1] * 11, 10, 3)).count() == 11


def test_holdout_splits_repeated_rows(spark):
    # the newest point holds 2 copies, the one before 3: a holdout of 4 rows takes 2 + 2
    out = expand(prepare(_prepared_input(spark, [1, 2, 3, 4], [5, 5, 3, 2], 0, 4)))
    tests = out.where("is_test").groupBy("y").count().orderBy("y").collect()
    assert [(r["y"], r["count"]) for r in tests] == [(3.0, 2), (4.0, 2)]
    assert out.count() == 15
