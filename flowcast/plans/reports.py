"""Run report presets end to end: series, gates and masks, fits, scores, published tables.

All chosen presets run as one job: one union of series, one partitioned
prepare pass, one grouped fit. The fit output is written once to the run
folder and read back, so the four published tables (evaluation, metrics,
forecast, history) cost one fit and a lost executor never forces a refit.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.operators.accuracy import series_metrics
from flowcast.operators.candidates import MODELS
from flowcast.operators.forecast import evaluation_rows, fit_series, forecast_rows, mean_model
from flowcast.operators.joins import join_on
from flowcast.plans.prepare import expand, prepare
from flowcast.plans.presets import ReportSpec, fit_settings
from flowcast.plans.series_keys import Key
from flowcast.plans.series_sets import GROUP, series_for
from flowcast.session import spread_groups, tasks_for

REPORT_COLUMNS = ["report", "source", "application", "target_address", "location", "ds", "y", "yhat",
                  "error_test", "APE"]
METRIC_COLUMNS = ["length", "test_rmse", "test_mape", "std_mape", "min_error_rate", "max_error_rate",
                  "median_error_rate", "test_mape_98"]


@dataclass
class ReportRun:
    """The tables of one run: every DataFrame is read back from the run folder."""
    evaluation: DataFrame
    metrics: DataFrame
    forecast: DataFrame
    history: DataFrame
    fitted: DataFrame
    failed: DataFrame
    folder: str
    minutes: float


def run_reports(spark: SparkSession, specs: list[ReportSpec], facts: DataFrame, hosts: DataFrame,
                deny: DataFrame, folder: str, run_date: str, model: str | None = None,
                with_history: bool = False, chosen: list[Key] | None = None) -> ReportRun:
    """Fit and score every series of ``specs``; write the run's tables under ``folder``.

    The series table is built once and written; the history, the gates and
    masks and the fits all read that copy. ``chosen`` lists keys of the
    series to build (see ``series_keys``). Each report uses its
    preset's model unless ``model`` names another. Series that it could not be fitted to are
    forecast by their mean and listed in the run's ``failed`` table.
    """
    started = time.time()
    built = series_for(specs, facts, hosts, deny, weighted=True, spec_columns=True, chosen=chosen)
    built.write.mode("overwrite").parquet(f"{folder}/series")
    series = spark.read.parquet(f"{folder}/series")
    history = expand(series.select(*GROUP, "ds", "y", "w"))
    gated = long_enough(series, f"{folder}/long")
    tasks = tasks_for(spark, spark.read.parquet(f"{folder}/long").agg(F.sum("points")).first()[0] or 0)
    prepared = prepare(spread_groups(gated, GROUP, tasks))
    if model == "mean":
        fitted = mean_model(prepared, GROUP)
    elif model in (None, "blend", *MODELS):
        fitted = fit_series(prepared, GROUP, fit_settings(specs, model), with_history=with_history, tasks=tasks)
    else:
        raise ValueError(f"unknown model {model!r}")
    fitted.write.mode("overwrite").parquet(f"{folder}/fit")
    fit = spark.read.parquet(f"{folder}/fit")
    minutes = (time.time() - started) / 60.0
    stamp = F.to_date(F.lit(run_date))
    evaluation = evaluation_rows(fit, GROUP)
    metrics = (series_metrics(evaluation, GROUP)
               .withColumn("total_run_time", F.lit(minutes)).withColumn("run_date", stamp))
    forecast = forecast_rows(fit, GROUP, band=True).withColumn("run_date", stamp)
    evaluation.write.mode("overwrite").parquet(f"{folder}/evaluation")
    metrics.write.mode("overwrite").parquet(f"{folder}/metrics")
    forecast.write.mode("overwrite").parquet(f"{folder}/forecast")
    fit.where(F.col("kind") == "failed").select(*GROUP, "length").write.mode("overwrite").parquet(f"{folder}/failed")
    read = spark.read.parquet
    return ReportRun(read(f"{folder}/evaluation"), read(f"{folder}/metrics"), read(f"{folder}/forecast"),
                     history, fit, read(f"{folder}/failed"), folder, minutes)


def long_enough(series: DataFrame, folder: str) -> DataFrame:
    """The points of series that pass their length gate, so that no others are moved to be fitted.

    The keys of these series are written, with how many points each has, to ``folder``: Spark then knows how few they are.
    """
    sizes = series.groupBy(*GROUP, "_limit", "_tail").agg(F.sum("w").alias("n"), F.count("*").alias("points"))
    sizes.where(F.coalesce(F.col("n") >= F.col("_tail"), F.col("n") > F.col("_limit"))).select(*GROUP, "points").write.mode("overwrite").parquet(folder)
    return join_on(series, series.sparkSession.read.parquet(folder).select(*GROUP), GROUP, "left_semi")


def append_ledger(spark: SparkSession, ledger_path: str, specs: list[ReportSpec], run_date: str,
                  minutes: float) -> DataFrame:
    """Append one ledger row per report run: report name, minutes taken, run date."""
    rows = [(s.ledger_name, float(max(minutes, 1e-6))) for s in specs]
    df = (spark.createDataFrame(rows, "report string, run_time double")
          .withColumn("run_date", F.to_date(F.lit(run_date))))
    df.select("report", "run_date", "run_time").write.mode("append").parquet(ledger_path)
    return df.select("report", "run_date", "run_time")
