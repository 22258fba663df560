"""Jobs that explain traffic and response times: peaks, daily patterns and expected values."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowcast.functions.columns import DAY_MS, epoch_to_ts, point_errors, ts_to_epoch, utc_day
from flowcast.operators import series as S
from flowcast.operators.forecast import compare_series, evaluation_rows, fit_series, forecast_rows
from flowcast.operators.joins import join_on
from flowcast.plans import presets as P
from flowcast.plans.prepare import prepare
from flowcast.plans.report_jobs import fit_preset, prepared_points
from flowcast.plans.series_sets import GROUP, series_for
from flowcast.session import run_folder, spread_groups
from flowcast.sources.tables import read_deny_list, read_facts, read_hosts, read_table

PAIR = ["source", "application"]


def peak_contributors(spark, data_dir, k: int = 10):
    """The ``k`` hosts and applications with most bytes in the busiest hour of each collector and day."""
    facts = read_facts(spark, data_dir).where(F.col("byte_count").isNotNull() & F.col("time_stamp").isNotNull())
    hours = facts.groupBy("source", "time_stamp").agg(F.sum("byte_count").alias("total"))
    busiest = F.max(F.struct("total", (-F.col("time_stamp")).alias("earliest"))).alias("peak")
    peaks = hours.groupBy("source", utc_day(epoch_to_ts("time_stamp")).alias("day")).agg(busiest).select(
        "source", "day", (-F.col("peak.earliest")).alias("time_stamp"), "peak.total")
    shares = join_on(facts, peaks, ["source", "time_stamp"]).groupBy("source", "day", "time_stamp", "total", "target_address", "application").agg(
        F.sum("byte_count").alias("bytes"))
    order = Window.partitionBy("source", "day").orderBy(F.desc("bytes"), "target_address", "application")
    return shares.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "source", "day", epoch_to_ts("time_stamp").alias("peak_ds"), "rank", "target_address", "application", "bytes",
        (F.col("bytes") / F.nullif("total", F.lit(0))).alias("share"))


def decompose_series(spark, data_dir, period: int = 24):
    """Each bandwidth series as trend, repeating daily pattern and remainder; at least two periods long.

    The trend is the mean over one period around a point, the pattern the mean distance from it at
    each place of the period, moved so that the pattern adds up to 0.
    """
    half, series = period // 2, Window.partitionBy(*PAIR)
    in_order = series.orderBy("ds")
    near = F.sum("y").over(in_order.rowsBetween(-half, half)) - (F.lag("y", half).over(in_order) + F.lead("y", half).over(in_order)) / 2
    points = (S.bw_by_app(read_facts(spark, data_dir)).where(F.col("bw").isNotNull()).withColumnRenamed("bw", "y")
              .withColumn("t", F.row_number().over(in_order) - 1).withColumn("n", F.count("y").over(series)).where(F.col("n") >= 2 * period)
              .withColumn("trend", near / period).withColumn("place", F.col("t") % period))
    pattern = points.withColumn("pattern", F.avg(F.col("y") - F.col("trend")).over(Window.partitionBy(*PAIR, "place")))
    middle = F.avg(F.when(F.col("t") < period, F.col("pattern"))).over(series)
    return pattern.withColumn("seasonal", F.col("pattern") - middle).select(
        *PAIR, "ds", "y", "trend", "seasonal", (F.col("y") - F.col("trend") - F.col("seasonal")).alias("resid"))


def lagged_rsp_forecast(spark, data_dir, lags: int = 5, days: int = 2):
    """Response times of the last ``days`` predicted from the ``lags`` values before each of them.

    One linear model learns from all earlier points of all series. Without such points, the
    prediction is the value before.
    """
    facts = read_facts(spark, data_dir)
    newest = facts.agg(F.max("time_stamp")).first()[0]
    before = [F.lag("y", k).over(Window.partitionBy(*PAIR).orderBy("ds")).alias(f"lag_{k}") for k in range(1, lags + 1)]
    series = S.rsp_by_app(facts).withColumnRenamed("app_rsp_time", "y").select(*PAIR, "ds", "y", *before)
    folder = run_folder(spark, "lagged-values")
    series.where(F.col(f"lag_{lags}").isNotNull()).write.parquet(folder)
    points = VectorAssembler(inputCols=[f"lag_{k}" for k in range(1, lags + 1)], outputCol="lags").transform(spark.read.parquet(folder))
    late = ts_to_epoch("ds") > F.lit(newest).cast("bigint") - days * DAY_MS
    known, new = points.where(~late), points.where(late)
    if known.isEmpty():
        return new.select(*PAIR, "ds", "y", F.col("lag_1").alias("yhat"))
    model = LinearRegression(featuresCol="lags", labelCol="y", predictionCol="yhat").fit(known)
    return model.transform(new).select(*PAIR, "ds", "y", "yhat")


def forecast_monitor(spark, data_dir):
    """The 48-hour bandwidth forecast beside the traffic that came later, which the backlog holds.

    ``alert`` marks hours outside the forecast's band; it is NULL for hours without traffic.
    """
    fit, spec = fit_preset(spark, data_dir, "p10", P.SHORT48)
    expected = forecast_rows(fit, GROUP, band=True).select(*PAIR, "ds", "yhat", "yhat_lower", "yhat_upper")
    later = read_table(spark, data_dir, "datapoint_backlog")
    actual = series_for([spec], later, read_hosts(spark, data_dir), read_deny_list(spark, data_dir), weighted=False)
    return join_on(expected, actual.select(*PAIR, "ds", "y"), [*PAIR, "ds"], "left").select(
        *PAIR, "ds", "y", "yhat", "yhat_lower", "yhat_upper", (~F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper"))).alias("alert"))


def compare_run(spark, data_dir, models=("mean", "arima", "trend")):
    """Errors of every model on the holdouts of the daily bandwidth series, and forecasts by each series' best.

    All models learn from the same masked training days. The best has the smallest error; of
    equal ones, the first.
    """
    points, spec = prepared_points(spark, data_dir, "p10", P.DAILY)
    folder = run_folder(spark, "compared-models")
    compare_series(points, GROUP, list(models), (spec.changepoint_prior, spec.seasonality_prior)).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    error, share = point_errors(F.col("y"), F.col("yhat"))
    place = F.array_position(F.array(*[F.lit(m) for m in models]), F.col("model"))
    order = Window.partitionBy(*PAIR).orderBy(F.col("test_rmse").asc_nulls_last(), place)
    scores = rows.where("kind = 'eval'").withColumns({"error": error, "share": share}).groupBy(*PAIR, "model").agg(
        F.count("*").alias("scored"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("test_rmse"), F.avg("share").alias("test_mape"))
    scores.withColumn("best", F.row_number().over(order) == 1).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    ahead = join_on(rows.where("kind = 'forecast'"), scores.where("best").select(*PAIR, "model"), [*PAIR, "model"], "left_semi")
    return scores, ahead.select(*PAIR, epoch_to_ts("ds_ms").alias("ds"), "yhat", "model")


def compare_models(spark, data_dir):
    """Which of the mean, ARIMA and trend models predicts the last 30 days of each bandwidth series best."""
    return compare_run(spark, data_dir)[0]


def best_model_forecast(spark, data_dir):
    """The next 30 days of each daily bandwidth series by the model that predicted its last 30 best."""
    return compare_run(spark, data_dir)[1]


def replay_runs(spark, data_dir, reports=None, model: str | None = None):
    """Errors that each night's run of the short-history reports had, as if made with the data of that night.

    The series are built once. A point belongs to the runs from the night after it until as many
    newer points have come as a run looks at, so all runs are prepared and fitted side by side.
    """
    specs, facts = P.presets(P.SHORT48, reports), read_facts(spark, data_dir)
    folder, group = run_folder(spark, "replayed-runs"), [*GROUP, "run_date"]
    newest = F.timestamp_millis(F.lit(facts.agg(F.max("time_stamp")).first()[0]).cast("bigint"))
    built = series_for(specs, facts, read_hosts(spark, data_dir), read_deny_list(spark, data_dir), spec_columns=True)
    built.write.parquet(f"{folder}/series")
    series = spread_groups(spark.read.parquet(f"{folder}/series"), GROUP)  # few bytes here, but each point comes back in many runs
    pushed_out = F.lead("ds", specs[0].tail).over(Window.partitionBy(*GROUP).orderBy("ds"))
    nights = series.where("ds is not null").withColumn("first", F.date_add(utc_day("ds"), 1)).withColumn(
        "last", F.coalesce(utc_day(pushed_out), F.date_add(utc_day(newest), 1)))
    runs = nights.where("first <= last").withColumn("run_date", F.explode(F.sequence("first", "last").cast("array<string>"))).drop("first", "last")
    prepare(runs, group).write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    fit_series(points, group, P.fit_settings(specs, model), ahead=False).write.parquet(f"{folder}/fits")
    means = points.groupBy(*group).agg(F.avg("y_train").alias("mean"))
    scored = join_on(evaluation_rows(spark.read.parquet(f"{folder}/fits"), group), means, group)

    def rmse(error):
        return F.sqrt(F.avg(error * error))

    keys = ["source", "application", "location"]
    return scored.groupBy("run_date", "report", *keys).agg(
        F.count("*").alias("scored"), rmse(F.col("error_test")).alias("test_rmse"), F.avg("APE").alias("test_mape"),
        rmse(F.col("y") - F.col("mean")).alias("mean_rmse")).withColumn("run_date", F.to_date("run_date"))
