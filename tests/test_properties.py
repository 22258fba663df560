"""Properties: masks and accuracy measures equal brute force; results ignore row order and partitioning."""

import datetime as dt
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowcast.operators.accuracy import series_metrics
from flowcast.operators.series import bw_by_app, users_by_location
from flowcast.operators.windows import mask_outliers
from flowcast.sources.tables import read_facts, read_hosts

T0 = dt.datetime(2026, 6, 1)
values = st.lists(st.one_of(st.none(), st.integers(0, 60).map(float)), min_size=1, max_size=30)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_mask(ys, rule):
    vals = np.array([v for v in ys if v is not None], dtype=float)
    if len(vals) == 0:
        return ys
    med, q75, mx = np.quantile(vals, 0.5), np.quantile(vals, 0.75), vals.max()
    bound = 2 * med if rule == "median" else 2 * q75
    if mx - med >= bound:
        return [None if v is not None and v >= bound else v for v in ys]
    return ys


@SETTINGS
@given(ys=values, rule=st.sampled_from(["median", "q75"]))
def test_mask_matches_brute_force(spark, ys, rule):
    rows = [("s", T0 + dt.timedelta(hours=i), v) for i, v in enumerate(ys)]
    df = spark.createDataFrame(rows, "k string, ds timestamp, y double")
    got = [r["y_masked"] for r in mask_outliers(df, ["k"], rule).orderBy("ds").collect()]
    assert got == brute_mask(ys, rule)


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(0, 50).map(float), st.integers(1, 80).map(float)), min_size=1, max_size=25))
def test_metrics_match_brute_force(spark, pairs):
    rows = [("s", T0 + dt.timedelta(hours=i), y, p) for i, (y, p) in enumerate(pairs)]
    ev = (spark.createDataFrame(rows, "k string, ds timestamp, y double, yhat double")
          .withColumn("error_test", F.col("y") - F.col("yhat"))
          .withColumn("APE", F.when(F.col("y") != 0, F.abs(F.lit(100.0) * F.col("error_test") / F.col("y"))))
          .withColumn("length", F.lit(len(pairs)).cast("bigint")))
    m = series_metrics(ev, ["k"]).first()
    y = np.array([a for a, _ in pairs])
    p = np.array([b for _, b in pairs])
    assert math.isclose(m["test_rmse"], float(np.sqrt(np.mean((y - p) ** 2))), rel_tol=1e-9, abs_tol=1e-9)
    ape = np.array([abs(100 * (a - b) / a) for a, b in pairs if a != 0])
    if len(ape) == 0:
        assert m["test_mape"] is None and m["test_mape_98"] is None
        return
    assert math.isclose(m["test_mape"], float(ape.mean()), rel_tol=1e-9)
    assert math.isclose(m["std_mape"], float(ape.std()), rel_tol=1e-9, abs_tol=1e-9)
    assert math.isclose(m["median_error_rate"], float(np.median(ape)) / 100, rel_tol=1e-9)
    below = ape[ape < np.quantile(ape, 0.98)]
    if len(below):
        assert math.isclose(m["test_mape_98"], float(below.mean()), rel_tol=1e-9)
    else:
        assert m["test_mape_98"] is None


def test_builders_ignore_order_and_partitioning(spark, odd):
    facts = read_facts(spark, odd)
    shuffled = facts.orderBy(F.rand(7)).repartition(13)
    for build in (bw_by_app,):
        assert build(facts).exceptAll(build(shuffled)).count() == 0
        assert build(shuffled).exceptAll(build(facts)).count() == 0
    hosts = read_hosts(spark, odd)
    a, b = users_by_location(facts, hosts), users_by_location(shuffled, hosts.repartition(5))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def brute_prepare(points, delay, rule):
    """Row-level reference: expand repeats, split the newest ``delay`` rows, mask with numpy quantiles."""
    rows = sorted([(ds, y) for ds, y, w in points for _ in range(w)], key=lambda r: r[0])
    n = len(rows)
    test = [i >= n - delay for i in range(n)]

    def masked(ys, stats):
        vals = np.array([v for v in stats], dtype=float)
        if rule is None or len(vals) == 0:
            return list(ys)
        med, q75, mx = np.quantile(vals, 0.5), np.quantile(vals, 0.75), vals.max()
        bound = 2 * med if rule == "median" else 2 * q75
        return [None if (mx - med >= bound and v >= bound) else v for v in ys]

    ys = [y for _, y in rows]
    fit = masked(ys, ys)
    train_stats = [y for y, t in zip(ys, test) if not t]
    train = [None if t else v for v, t in zip(masked(ys, train_stats), test)]
    return sorted(zip([d for d, _ in rows], ys, fit, train, test), key=repr)


@SETTINGS
@given(pts=st.lists(st.tuples(st.integers(0, 40).map(float), st.integers(1, 3)), min_size=3, max_size=20),
       delay=st.integers(1, 6), rule=st.sampled_from([None, "median", "q75"]))
def test_weighted_prepare_matches_row_level(spark, pts, delay, rule):
    from flowcast.plans.prepare import expand, prepare

    points = [(T0 + dt.timedelta(hours=i), y, w) for i, (y, w) in enumerate(pts)]
    rows = [("r", "hourly", "s", None, None, None, ds, y, w) for ds, y, w in points]
    df = spark.createDataFrame(rows, "report string, profile string, source string, application string, "
                                     "target_address string, location string, ds timestamp, y double, w bigint")
    df = df.select("*", F.lit(0).cast("bigint").alias("_limit"), F.lit(delay).cast("bigint").alias("_delay"),
                   F.lit(3_600_000).cast("bigint").alias("_step_ms"), F.lit(None).cast("bigint").alias("_tail"),
                   F.lit(None).cast("bigint").alias("_min_valid"), F.lit(rule).cast("string").alias("_mask_train"),
                   F.lit(rule).cast("string").alias("_mask_fit"))
    got = expand(prepare(df)).select("ds", "y", "y_fit", "y_train", "is_test").collect()
    got = sorted([(r["ds"], r["y"], r["y_fit"], r["y_train"], r["is_test"]) for r in got], key=repr)
    assert got == brute_prepare(points, delay, rule)
