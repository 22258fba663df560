"""Single steps of the report plans exposed as jobs over the tables.

Each job runs one step (a filter, a gate, a split, a scalar function, a
score) on the telemetry tables, so it can be inspected or reused on its
own; the reports compose the same operators.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Window
from pyspark.sql import functions as F

from flowcast.functions.columns import DAY_MS, HOUR_MS, epoch_to_ts
from flowcast.functions.columns import bandwidth as bw_expr
from flowcast.functions.columns import threshold_flag as flag, ts_to_epoch
from flowcast.operators import catalog as cat
from flowcast.operators import series as S
from flowcast.operators.accuracy import series_metrics
from flowcast.operators.forecast import evaluation_rows, fit_series, mean_model
from flowcast.operators.joins import exclude_denied, restrict_to_catalog as semi_join
from flowcast.plans import presets as P
from flowcast.plans import report_jobs as RJ
from flowcast.plans.prepare import expand, prepare
from flowcast.plans.reports import append_ledger, run_reports
from flowcast.plans.series_sets import GROUP, series_for, with_spec_columns
from flowcast.session import run_folder
from flowcast.sources.exports import INTEGER, TSV_NULL
from flowcast.sources.tables import read_deny_list, read_facts, read_hosts, read_table

PAIR = ["source", "application"]
KEY = ["source", "application", "target_address"]


def filter_measured(spark, data_dir):
    """Fact rows whose response time and byte count are both measured (neither NULL nor 0)."""
    return S.measured_bytes(S.measured_rsp(read_facts(spark, data_dir)))


def filter_tracked_apps(spark, data_dir):
    """Fact rows of the tracked applications."""
    return S.tracked(read_facts(spark, data_dir))


def filter_series_key(spark, data_dir, source: str | None = None, application: str | None = None,
                      target_address: str | None = None):
    """Fact rows of one series key (exact match); by default the smallest key in key order."""
    facts = read_facts(spark, data_dir)
    if source is None and application is None and target_address is None:
        first = cat.distinct_keys(facts).orderBy(*KEY).limit(1).first()
        if first is None:
            return facts.limit(0)
        source, application, target_address = first["source"], first["application"], first["target_address"]
    return facts.where((F.col("source") == source) & (F.col("application") == application)
                       & (F.col("target_address") == target_address))


def filter_nonzero_aggregate(spark, data_dir):
    """p10 bandwidth points whose hourly sum is neither 0 nor NULL."""
    out = S.bw_by_app(read_facts(spark, data_dir))
    return out.where(F.col("bw").isNotNull() & (F.col("bw") != 0))


def project_rename(spark, data_dir):
    """Fact rows in the published naming: host as ``target``, stamp as ``ds``, the report measures only."""
    facts = read_facts(spark, data_dir)
    return facts.select("source", "application", F.col("target_address").alias("target"),
                        epoch_to_ts("time_stamp").alias("ds"), "byte_count", "app_rsp_time")


def restrict_to_catalog(spark, data_dir, limit: int = 1400):
    """Fact rows whose series key is in the hourly reports' catalog."""
    facts = read_facts(spark, data_dir)
    catalog = cat.series_catalog(facts, read_deny_list(spark, data_dir), limit)
    return semi_join(facts, catalog, KEY, bound=100)


def min_length_gate(spark, data_dir, limit: int = 1400):
    """p10 bandwidth points of the series that have strictly more than ``limit`` points."""
    series = S.bw_by_app(read_facts(spark, data_dir))
    n = F.count(F.lit(1)).over(Window.partitionBy(*PAIR))
    return series.withColumn("_n", n).where(F.col("_n") > limit).drop("_n")


def _prepared(spark, data_dir, report, profile, **changes):
    spec = replace(P.preset(report, profile), **changes)
    facts, hosts, deny = read_facts(spark, data_dir), read_hosts(spark, data_dir), read_deny_list(spark, data_dir)
    series = series_for([spec], facts, hosts, deny, weighted=True, spec_columns=False)
    return prepare(with_spec_columns(series, spec)), spec


def min_valid_gate(spark, data_dir, min_valid: int = 10):
    """Daily p1 points of the series that keep at least ``min_valid`` values after masking,
    in the whole history and in the training part."""
    points, spec = _prepared(spark, data_dir, "p1", P.DAILY, min_valid=min_valid)
    return expand(points).select(*spec.keys, "ds", "y", "y_fit", "y_train", "is_test")


def holdout_split(spark, data_dir, limit: int = 1400, delay: int = 48):
    """p10 tracked bandwidth points of eligible series, the last ``delay`` rows flagged as test."""
    points, spec = _prepared(spark, data_dir, "p10", P.HOURLY48, limit=limit, delay=delay, mask=None)
    return expand(points).select(*spec.keys, "ds", "y", "is_test")


def order_series(spark, data_dir):
    """p10 bandwidth series in time order, with each point's position in its series."""
    series = S.bw_by_app(read_facts(spark, data_dir))
    pos = F.row_number().over(Window.partitionBy(*PAIR).orderBy("ds"))
    return series.withColumn("position", pos.cast("int")).orderBy(*PAIR, "ds")


def limit_keys(spark, data_dir, n: int = 100):
    """The first ``n`` series keys in key order."""
    return cat.distinct_keys(read_facts(spark, data_dir)).select(*KEY).orderBy(*KEY).limit(n)


def eligible_series(spark, data_dir, report: str = "p10", profile: str = P.DAILY, deny: bool = True):
    """Keys of a preset's series with more than its limit of points, minus denied sources."""
    spec = P.preset(report, profile)
    facts, hosts, deny_list = read_facts(spark, data_dir), read_hosts(spark, data_dir), read_deny_list(spark, data_dir)
    series = series_for([spec], facts, hosts, deny_list, weighted=False)
    keys = list(spec.keys)
    counts = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("points")).where(F.col("points") > spec.limit)
    if deny and "source" in keys:
        counts = exclude_denied(counts, deny_list, "source")
    return counts


def _trend_p10(spark, data_dir):
    points, spec = _prepared(spark, data_dir, "p10", P.HOURLY48)
    folder = run_folder(spark, "backtest")
    fit_series(points, GROUP, P.fit_settings([spec])).write.parquet(folder)
    return evaluation_rows(spark.read.parquet(folder), GROUP), spec


def backtest(spark, data_dir):
    """Holdout predictions of the p10 tracked bandwidth series by the model refitted on the train part."""
    ev, spec = _trend_p10(spark, data_dir)
    return ev.select(*spec.keys, "ds", "y", "yhat", "error_test", "APE")


def align_actual_forecast(spark, data_dir):
    """Holdout actuals matched to the backtest predictions on time; unmatched points dropped."""
    return backtest(spark, data_dir).select(*PAIR, "ds", "y", "yhat")


def forecast_metrics(spark, data_dir):
    """The eight accuracy measures of every p10 tracked bandwidth series' backtest."""
    ev, spec = _trend_p10(spark, data_dir)
    m = series_metrics(ev, GROUP)
    return m.select(*spec.keys, "length", "scored", "test_rmse", "test_mape", "std_mape", "min_error_rate",
                    "median_error_rate", "max_error_rate", "test_mape_98")


def point_errors(spark, data_dir):
    """Error and absolute percentage error of the train-mean forecast on every scored holdout point."""
    points, spec = _prepared(spark, data_dir, "p10", P.HOURLY48)
    ev = evaluation_rows(mean_model(points, GROUP), GROUP)
    return ev.select(*spec.keys, "ds", "y", "yhat", "error_test", "APE")


def union_results(spark, data_dir, run_date: str = RJ.DEFAULT_RUN_DATE):
    """Evaluation rows of the daily and short-history reports stacked by name, tagged by
    report, profile and run date."""
    specs = P.presets(P.DAILY) + P.presets(P.SHORT48)
    facts, hosts, deny = read_facts(spark, data_dir), read_hosts(spark, data_dir), read_deny_list(spark, data_dir)
    run = run_reports(spark, specs, facts, hosts, deny, run_folder(spark, "union"), run_date)
    return run.evaluation.drop("length").withColumn("run_date", F.to_date(F.lit(run_date)))


def run_ledger(spark, data_dir, run_date: str = RJ.DEFAULT_RUN_DATE):
    """Run the 48-hour reports and return the ledger rows appended for them."""
    specs = P.presets(P.HOURLY48)
    facts, hosts, deny = read_facts(spark, data_dir), read_hosts(spark, data_dir), read_deny_list(spark, data_dir)
    folder = run_folder(spark, "ledger-run")
    run = run_reports(spark, specs, facts, hosts, deny, folder, run_date)
    append_ledger(spark, f"{folder}/ledger", specs, run_date, run.minutes)
    return spark.read.parquet(f"{folder}/ledger")


def bandwidth(spark, data_dir):
    """Every fact row's bandwidth: bytes over 8 * 3600."""
    facts = read_facts(spark, data_dir)
    return facts.select(*KEY, "time_stamp", "byte_count", bw_expr("byte_count").alias("bw"))


def epoch_conversion(spark, data_dir):
    """Each distinct stamp as a timestamp, back to epoch ms, one hour and one day later, and its midnight."""
    stamps = read_facts(spark, data_dir).select("time_stamp").where(F.col("time_stamp").isNotNull()).distinct()
    ds = epoch_to_ts("time_stamp")
    return stamps.select("time_stamp", ds.alias("ds"), ts_to_epoch(ds).alias("back_ms"),
                         epoch_to_ts(F.col("time_stamp") + HOUR_MS).alias("plus_1h"),
                         epoch_to_ts(F.col("time_stamp") + DAY_MS).alias("plus_1d"),
                         F.date_trunc("day", ds).alias("midnight"))


def parse_timestamps(spark, data_dir):
    """The stamp field of every TSV export line, read as epoch ms or as date-time text."""
    lines = read_table(spark, data_dir, "export_lines").where(F.col("file_name").endswith(".tsv"))
    raw = F.element_at(F.split("line", "\t", -1), 1)
    as_ms = F.when(raw.rlike(INTEGER), epoch_to_ts(F.expr("try_cast(element_at(split(line, '\\t', -1), 1) AS BIGINT)")))
    as_text = F.try_to_timestamp(raw, F.lit("yyyy-MM-dd HH:mm:ss"))
    parsed = F.when(raw == F.lit(TSV_NULL), F.lit(None)).otherwise(F.coalesce(as_ms, as_text))
    return lines.select("file_name", "line_no", raw.alias("raw"), parsed.alias("ds"))


def threshold_flag(spark, data_dir, limit: int = 1400):
    """Measured rows per series key with ``count_flag`` 1 above the limit, else 0."""
    counts = (S.measured_rsp(read_facts(spark, data_dir)).groupBy(*KEY)
              .agg(F.count(F.lit(1)).alias("count")))
    return counts.select("count", *KEY, flag("count", limit).alias("count_flag"))
