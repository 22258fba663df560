"""Report jobs: the four report profiles, series preparation, baselines, forecasts and bundles.

Every job reads the tables under ``data_dir``, writes its run's tables to a
fresh folder under the session's shared folder (``spark.checkpoint.dir``)
and returns the rows its caller asked for.
"""

from __future__ import annotations

import time
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.functions.columns import epoch_to_ts
from flowcast.operators.accuracy import series_metrics
from flowcast.operators.forecast import evaluation_rows, fit_series, forecast_rows, mean_model
from flowcast.operators.windows import last_n_dates
from flowcast.plans import presets as P
from flowcast.plans import publish as pub
from flowcast.plans.prepare import expand, prepare
from flowcast.plans.reports import REPORT_COLUMNS, append_ledger, run_reports
from flowcast.plans.series_sets import GROUP, series_for, with_spec_columns
from flowcast.schema import ACCURACY_COLUMNS, SERIES_KEYS
from flowcast.session import path_exists, run_folder, shared_dir, tasks_for
from flowcast.sources.tables import read_accuracy, read_deny_list, read_facts, read_hosts

DEFAULT_RUN_DATE = "2026-08-30"
PAIR = ["source", "application"]


def _inputs(spark, data_dir):
    return read_facts(spark, data_dir), read_hosts(spark, data_dir), read_deny_list(spark, data_dir)


def ledger_path(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/ledger"


def run_profile(spark, data_dir, profile: str, reports: list[str] | None = None, run_date: str = DEFAULT_RUN_DATE,
                model: str | None = None, folder: str | None = None):
    """Run and publish one profile's reports; returns the run's tables."""
    specs = P.presets(profile, reports)
    facts, hosts, deny = _inputs(spark, data_dir)
    run = run_reports(spark, specs, facts, hosts, deny, folder or run_folder(spark, f"report-{profile}"),
                      run_date, model=model)
    append_ledger(spark, ledger_path(spark), specs, run_date, run.minutes)
    return run


def _report(spark, data_dir, profile, report, run_date, model):
    reports = [report] if isinstance(report, str) else report
    run = run_profile(spark, data_dir, profile, reports, run_date, model)
    return run.evaluation.select(*REPORT_COLUMNS)


def report_hourly(spark, data_dir, report=None, run_date: str = DEFAULT_RUN_DATE, model: str | None = None):
    """Hourly reports p1-p9 (all by default): holdout rows of every series over 1,400 points."""
    return _report(spark, data_dir, P.HOURLY, report, run_date, model)


def report_hourly48(spark, data_dir, report=None, run_date: str = DEFAULT_RUN_DATE, model: str | None = None):
    """Reports p3 and p10 with a 48-hour horizon over the tracked applications."""
    return _report(spark, data_dir, P.HOURLY48, report, run_date, model)


def report_daily(spark, data_dir, report=None, run_date: str = DEFAULT_RUN_DATE, model: str | None = None):
    """Daily-peak reports p1-p3 and p6-p10: 30 days ahead from over 60 days."""
    return _report(spark, data_dir, P.DAILY, report, run_date, model)


def report_short48(spark, data_dir, report=None, run_date: str = DEFAULT_RUN_DATE, model: str | None = None):
    """Short-history reports: 48 hours ahead from the last 90 hourly points."""
    return _report(spark, data_dir, P.SHORT48, report, run_date, model)


def all_report_series(spark, data_dir):
    """Input history of all 27 presets, tagged by report and profile."""
    facts, hosts, deny = _inputs(spark, data_dir)
    series = series_for(P.presets(), facts, hosts, deny, weighted=False)
    return series.select("report", *SERIES_KEYS, "profile", "ds", "y")


def _spec(report: str, profile: str, limit=None, delay=None, mask="preset"):
    spec = P.preset(report, profile)
    changes = {}
    if limit is not None:
        changes["limit"] = limit
    if delay is not None:
        changes["delay"] = delay
    if mask != "preset":
        changes["mask"] = mask
    return replace(spec, **changes) if changes else spec


def prepared_points(spark, data_dir, report="p10", profile=P.HOURLY48, limit=None, delay=None, mask="preset"):
    """Weighted prepared points of one preset (internal form, with ``w``)."""
    spec = _spec(report, profile, limit, delay, mask)
    facts, hosts, deny = _inputs(spark, data_dir)
    series = series_for([spec], facts, hosts, deny, weighted=True, spec_columns=False)
    return prepare(with_spec_columns(series, spec)), spec


def prepare_series(spark, data_dir, limit: int = 1400, delay: int = 48, mask: str | None = "q75"):
    """Gate, mask and split the p10 tracked-application bandwidth series for fitting."""
    points, spec = prepared_points(spark, data_dir, "p10", P.HOURLY48, limit, delay, mask)
    keys = list(spec.keys)
    return expand(points).select(*keys, "ds", "y", "y_fit", "y_train", "is_test")


def mean_baseline(spark, data_dir, limit: int = 1400, delay: int = 48, mask: str | None = "q75"):
    """Train-mean forecast of each prepared series, scored on its holdout with the eight measures."""
    points, spec = prepared_points(spark, data_dir, "p10", P.HOURLY48, limit, delay, mask)
    keys = list(spec.keys)
    evaluation = evaluation_rows(mean_model(points, GROUP), GROUP)
    m = series_metrics(evaluation, GROUP, extra=[F.max("yhat").alias("train_mean")])
    return m.select(*keys, "length", "scored", "train_mean", "test_rmse", "test_mape", "std_mape",
                    "min_error_rate", "median_error_rate", "max_error_rate", "test_mape_98")


def fit_preset(spark, data_dir, report: str = "p10", profile: str = P.HOURLY48, with_history: bool = False):
    """The written fits of one preset's series on their whole history, and the preset."""
    points, spec = prepared_points(spark, data_dir, report, profile)
    folder = run_folder(spark, "forecast")
    fit_series(points, GROUP, P.fit_settings([spec]), with_history=with_history, backtest=False).write.parquet(folder)
    return spark.read.parquet(folder), spec


def forecast(spark, data_dir):
    """48 hours of forecast after each eligible p10 tracked bandwidth series' last point."""
    fit, spec = fit_preset(spark, data_dir)
    return forecast_rows(fit, GROUP).select(*spec.keys, "ds", "yhat")


def forecast_fitted(spark, data_dir):
    """Fitted history and 48-hour forecast with an 80% band for every eligible series."""
    fit, spec = fit_preset(spark, data_dir, with_history=True)
    rows = fit.where(F.col("kind").isin("fitted", "forecast"))
    return rows.select(*spec.keys, epoch_to_ts("ds_ms").alias("ds"), "y", "yhat", "yhat_lower", "yhat_upper")


def publish_latest_forecast(spark, data_dir, run_date: str = DEFAULT_RUN_DATE, path: str | None = None):
    """Publish the forecast so that only this run's rows remain in the table."""
    path = path or f"{run_folder(spark, 'published')}/forecast"
    return pub.publish_latest(spark, path, forecast(spark, data_dir), run_date).select(
        "source", "application", "ds", "yhat", "run_date")


def publish_metrics_history(spark, data_dir, run_date: str = DEFAULT_RUN_DATE, reset: bool = False,
                            path: str | None = None):
    """Append the baseline's metrics (p10 hourly48) to the accuracy history, keeping earlier runs."""
    if path is None:
        path = f"{run_folder(spark, 'published')}/accuracy_history"
        pub.seed_accuracy_store(spark, path, read_accuracy(spark, data_dir))
    started = time.time()
    scratch = run_folder(spark, "baseline")
    mean_baseline(spark, data_dir).write.parquet(scratch)
    metrics = spark.read.parquet(scratch)
    minutes = (time.time() - started) / 60.0
    rows = (metrics.withColumn("report", F.lit("p10")).withColumn("profile", F.lit(P.HOURLY48))
            .withColumn("target_address", F.lit(None).cast("string"))
            .withColumn("location", F.lit(None).cast("string"))
            .withColumn("run_date", F.to_date(F.lit(run_date)))
            .withColumn("total_run_time", F.lit(minutes)))
    rows = rows.select(*[c for c, _ in ACCURACY_COLUMNS])
    return pub.publish_metrics(spark, path, rows, reset=reset, runs=[("p10", P.HOURLY48, run_date)])


def export_csv(spark, data_dir, path: str | None = None):
    """Write the baseline metrics as headered CSV and read them back with their types."""
    path = path or f"{run_folder(spark, 'export')}/metrics_csv"
    return pub.export_csv(spark, mean_baseline(spark, data_dir), path)


def _on_demand_spec(spec):
    changes = {"catalog": None}
    if spec.catalog == "sources_top_targets":
        changes["bytes"] = True
    return replace(spec, **changes)


def forecast_on_demand_run(spark, data_dir, report=None, keys=None, model: str | None = None):
    """Forecast, evaluation, metrics and history for caller-chosen series of p1-p9.

    ``keys`` is a list of dicts mapping key column to value (None: every series); only traffic
    of these keys is read. No catalog, top-k or source limit applies.
    """
    reports = [report] if isinstance(report, str) else report
    specs = [_on_demand_spec(s) for s in P.presets(P.HOURLY, reports)]
    facts, hosts, deny = _inputs(spark, data_dir)
    folder = run_folder(spark, "on-demand")
    run = run_reports(spark, specs, facts, hosts, deny, folder, DEFAULT_RUN_DATE, model=model, chosen=keys)
    bundles(run).write.parquet(f"{folder}/bundles")
    return run


def bundles(run):
    """One JSON document per series of a run: evaluation rows, metrics, forecast and history."""
    key = ["report", "profile", *SERIES_KEYS]
    return pub.json_bundles(
        key, tasks_for(run.history.sparkSession, run.history.count()),
        eval_df=run.evaluation.select(*key, "ds", "y", "yhat", "error_test", "APE"),
        analysis_df=run.metrics.drop("run_date", "total_run_time"),
        forecast_df=run.forecast.select(*key, "ds", "yhat"),
        data=run.history.select(*key, "ds", "y"))


def forecast_on_demand(spark, data_dir, report=None, keys=None):
    """Forecast rows of the requested series of p1-p9; short series get history only."""
    run = forecast_on_demand_run(spark, data_dir, report, keys)
    return run.forecast.select("report", *SERIES_KEYS, "ds", "yhat")


def export_json_bundle(spark, data_dir, report=None, keys=None):
    """One JSON document per series: evaluation rows, metrics, forecast and history."""
    run = forecast_on_demand_run(spark, data_dir, report, keys)
    return spark.read.parquet(f"{run.folder}/bundles")


def publish_run(spark, data_dir, home: str, report: str, profile: str, run_date: str = DEFAULT_RUN_DATE,
                model: str | None = None) -> None:
    """Run one report and publish it to the standing tables under ``home``.

    ``metrics`` starts with the accuracy history of ``data_dir`` and keeps every run date; the
    other tables hold the newest run of each report and profile.
    """
    specs = P.presets(profile, [report])
    run = run_reports(spark, specs, *_inputs(spark, data_dir), run_folder(spark, "report"), run_date, model=model)
    stamp = F.to_date(F.lit(run_date))
    inputs = expand(prepare(spark.read.parquet(f"{run.folder}/series"))).select(*GROUP, "ds", "y")
    pub.publish_results(spark, home, report, profile, evaluation=run.evaluation.withColumn("run_date", stamp),
                        forecast=run.forecast, history=inputs.withColumn("run_date", stamp))
    if not path_exists(spark, f"{home}/metrics"):
        pub.seed_accuracy_store(spark, f"{home}/metrics", read_accuracy(spark, data_dir))
    pub.publish_metrics(spark, f"{home}/metrics", run.metrics, runs=[(report, profile, run_date)])


def publish_report(spark, data_dir, report: str = "p7", profile: str = P.SHORT48, run_date: str = DEFAULT_RUN_DATE,
                   home: str | None = None, model: str | None = None):
    """Run and publish one report; returns how many rows each standing table holds per run."""
    home = home or run_folder(spark, "published")
    publish_run(spark, data_dir, home, report, profile, run_date, model)
    tables = {name: pub.read_results(spark, home, name) for name in pub.RESULTS}
    tables["metrics"] = pub.read_accuracy_store(spark, f"{home}/metrics")
    counts = [t.groupBy("report", "profile", "run_date").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("result_table"), "report", "profile", "run_date", "row_count") for name, t in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def _published(spark, data_dir, home, report, profile, *names):
    """The standing tables of one report; without ``home``, the report is published to a new place first."""
    if home is None:
        home = run_folder(spark, "published")
        publish_run(spark, data_dir, home, report, profile)
    chosen = (F.col("report") == report) & (F.col("profile") == profile)
    return home, [pub.read_results(spark, home, name).where(chosen) for name in names]


def evaluation_view(spark, data_dir, n: int = 7, report: str = "p10", profile: str = P.DAILY, home: str | None = None):
    """Per series: the last ``n`` history dates before the holdout, the holdout's actual and
    predicted values, and the newest published RMSE and MAPE.

    ``home`` is the place that ``publish_report`` published to; nothing is fitted or written then.
    """
    home, (evaluation, history) = _published(spark, data_dir, home, report, profile, "evaluation", "history")
    start = evaluation.groupBy(*GROUP).agg(F.min("ds").alias("_start"))
    cond = [history[k].eqNullSafe(start[k]) for k in GROUP]
    before = history.join(start, cond).where(history["ds"] < start["_start"]).select(
        *[history[k] for k in GROUP], history["ds"], history["y"])
    recent = last_n_dates(before, GROUP, n).select(*GROUP, F.lit("history").alias("part"), "ds", "y",
                                                   F.lit(None).cast("double").alias("yhat"))
    rows = recent.unionByName(evaluation.select(*GROUP, F.lit("holdout").alias("part"), "ds", "y", "yhat"))
    latest = (pub.read_accuracy_store(spark, f"{home}/metrics").groupBy(*GROUP)
              .agg(F.max(F.struct("run_date", "test_rmse", "test_mape")).alias("_m"))
              .select(*GROUP, F.bround("_m.test_rmse", 2).alias("test_rmse"), F.bround("_m.test_mape", 2).alias("test_mape")))
    cond = [rows[k].eqNullSafe(latest[k]) for k in GROUP]
    return rows.join(latest, cond, "left").select(*[rows[k] for k in GROUP], "part", "ds", "y", "yhat",
                                                  "test_rmse", "test_mape")


def forecast_view(spark, data_dir, n: int = 7, report: str = "p10", profile: str = P.DAILY, home: str | None = None):
    """Per series: the last ``n`` dates of history followed by the published forecast (``home`` as in ``evaluation_view``)."""
    _, (ahead, history) = _published(spark, data_dir, home, report, profile, "forecast", "history")
    recent = last_n_dates(history, GROUP, n).select(*GROUP, F.lit("history").alias("part"), "ds", "y",
                                                    F.lit(None).cast("double").alias("yhat"))
    return recent.unionByName(ahead.select(*GROUP, F.lit("forecast").alias("part"), "ds",
                                           F.lit(None).cast("double").alias("y"), "yhat"))


def run_suite(spark, data_dir, run_date: str = "2026-08-30", home: str | None = None, model: str | None = None):
    """Nightly entry point over the tables: ingest, trim, run and publish the 16 daily-profile reports."""
    from flowcast.plans.suite import nightly
    from flowcast.sources.tables import read_table

    home = home or run_folder(spark, "nightly-home")
    return nightly(
        spark, home, read_table(spark, data_dir, "nsoptions"),
        read_table(spark, data_dir, "datapoint_backlog"), read_table(spark, data_dir, "attribute_backlog"),
        read_deny_list(spark, data_dir), run_date,
        seed_facts=read_facts(spark, data_dir), seed_hosts=read_hosts(spark, data_dir), model=model)
