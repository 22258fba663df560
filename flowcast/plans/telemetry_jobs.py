"""Jobs over the stored traffic fact: scans, series builders, filters, joins and catalogs.

Each job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame; ``data_dir`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.functions.columns import epoch_to_ts
from flowcast.operators import catalog as cat
from flowcast.operators import series as S
from flowcast.operators import windows as W
from flowcast.operators.joins import deny_values
from flowcast.operators.joins import exclude_denied as _exclude_denied
from flowcast.operators.joins import join_location as _join_location
from flowcast.session import path_exists, shared_dir
from flowcast.sources.tables import check_types, read_deny_list, read_facts, read_hosts


def scan_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored traffic fact as declared; fails at once if it or the host dimension is stored with other types."""
    for name in ("appid_datapoint", "appid_attribute"):
        check_types(spark, data_dir, name)
    return read_facts(spark, data_dir)


def rsp_by_target(spark, data_dir):
    return S.rsp_by_target(read_facts(spark, data_dir))


def rsp_by_app(spark, data_dir):
    return S.rsp_by_app(read_facts(spark, data_dir))


def apps_by_source(spark, data_dir):
    return S.apps_by_source(read_facts(spark, data_dir))


def users_by_app(spark, data_dir):
    return S.users_by_app(read_facts(spark, data_dir))


def bw_by_target(spark, data_dir):
    return S.bw_by_target(read_facts(spark, data_dir))


def bw_by_target_app(spark, data_dir):
    return S.bw_by_target_app(read_facts(spark, data_dir))


def users_by_location(spark, data_dir):
    return S.users_by_location(read_facts(spark, data_dir), read_hosts(spark, data_dir))


def bw_by_location(spark, data_dir):
    return S.bw_by_location(read_facts(spark, data_dir), read_hosts(spark, data_dir))


def users_by_source(spark, data_dir):
    return S.users_by_source(read_facts(spark, data_dir))


def bw_by_source(spark, data_dir):
    return S.bw_by_source(read_facts(spark, data_dir))


def bw_by_app(spark, data_dir):
    return S.bw_by_app(read_facts(spark, data_dir))


def resample_peak(spark, data_dir):
    """Daily peak of each p10 bandwidth series (source, application)."""
    return S.resample_peak(S.bw_by_app(read_facts(spark, data_dir)), ["source", "application"], "bw")


def join_location(spark, data_dir, newest: bool = False):
    return _join_location(read_facts(spark, data_dir), read_hosts(spark, data_dir), newest)


def exclude_denied(spark, data_dir):
    return _exclude_denied(read_facts(spark, data_dir), read_deny_list(spark, data_dir), "source")


def exclude_denied_locations(spark, data_dir):
    """Location variant: facts whose host has a location, none of them on the deny list."""
    facts = read_facts(spark, data_dir)
    placed = read_hosts(spark, data_dir).where("attribute_id is not null and location is not null")
    denied = placed.join(F.broadcast(deny_values(read_deny_list(spark, data_dir), "location")), F.col("location") == F.col("_deny"), "left_semi")
    for hosts, how in ((placed, "left_semi"), (denied, "left_anti")):
        facts = facts.join(hosts.select(F.col("attribute_id").alias("target_attribute_id")).distinct(), "target_attribute_id", how).select(*facts.columns)
    return facts


def filter_time_range(spark, data_dir, t: int | None = None, mode: str = "before"):
    """Replay (rows before ``t``) or snapshot (rows at ``t``); ``t`` defaults to the newest stamp."""
    facts = read_facts(spark, data_dir)
    if t is None:
        t = cat.high_water(facts)
    if t is None:
        return facts.limit(0)
    return cat.filter_time_range(facts, int(t), mode)


def _catalog_folder(spark, data_dir: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/catalogs/{tag}"


def series_catalog(spark, data_dir, limit: int = 1400, path: str | None = None):
    """The hourly reports' catalog; built and stored only if no catalog exists at ``path``."""
    path = path or f"{_catalog_folder(spark, data_dir)}/series_catalog_{limit}"
    if not path_exists(spark, path):
        built = cat.series_catalog(read_facts(spark, data_dir), read_deny_list(spark, data_dir), limit)
        built.write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


def tracked_catalog(spark, data_dir, limit: int = 1400, path: str | None = None):
    """The tracked-application catalog, replaced on every run."""
    path = path or f"{_catalog_folder(spark, data_dir)}/tracked_catalog_{limit}"
    cat.tracked_catalog(read_facts(spark, data_dir), limit).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def series_role_counts(spark, data_dir):
    return cat.series_role_counts(read_facts(spark, data_dir), read_hosts(spark, data_dir))


def distinct_keys(spark, data_dir):
    return cat.distinct_keys(read_facts(spark, data_dir))


def value_counts(spark, data_dir, column: str = "application"):
    return cat.value_counts(read_facts(spark, data_dir), column)


def grain_check(spark, data_dir):
    return cat.grain_check(read_facts(spark, data_dir))


def key_strings(spark, data_dir):
    return cat.key_strings(read_facts(spark, data_dir))


def calendar_features(spark, data_dir):
    return cat.calendar_features(read_facts(spark, data_dir))


def time_coverage(spark, data_dir):
    return cat.time_coverage(read_facts(spark, data_dir))


def top_targets(spark, data_dir, n: int = 100):
    return cat.top_targets(read_facts(spark, data_dir), n)


def sample_keys_per_app(spark, data_dir, n: int = 12):
    return cat.sample_keys_per_app(read_facts(spark, data_dir), n)


def mask_outliers_median(spark, data_dir):
    series = S.bw_by_app(read_facts(spark, data_dir)).withColumnRenamed("bw", "y")
    return W.mask_outliers(series, ["source", "application"], "median")


def mask_outliers_q75(spark, data_dir):
    series = S.bw_by_app(read_facts(spark, data_dir)).withColumnRenamed("bw", "y")
    return W.mask_outliers(series, ["source", "application"], "q75")


def rolling_stats(spark, data_dir, size: int = 12):
    series = S.bw_by_app(read_facts(spark, data_dir)).withColumnRenamed("bw", "y")
    return W.rolling_stats(series, ["source", "application"], "y", size)


def tail_points(spark, data_dir, n: int = 90):
    return W.tail_points(S.bw_by_app(read_facts(spark, data_dir)), ["source", "application"], n)


def last_n_dates(spark, data_dir, n: int = 1):
    return W.last_n_dates(resample_peak(spark, data_dir), ["source", "application"], n)


def future_grid(spark, data_dir, delay: int = 24, step: str = "hour"):
    facts = read_facts(spark, data_dir).where(F.col("time_stamp").isNotNull())
    points = facts.select("source", "application", epoch_to_ts("time_stamp").alias("ds"))
    return W.future_grid(points, ["source", "application"], delay, step)


def _bw_series(spark, data_dir):
    return S.bw_by_app(read_facts(spark, data_dir)).withColumnRenamed("bw", "y")


def acf(spark, data_dir, max_lag: int = 40):
    """Autocorrelation of every p10 bandwidth series up to ``max_lag``."""
    from flowcast.operators.diagnostics import acf as run

    return run(_bw_series(spark, data_dir), ["source", "application"], "y", max_lag)


def pacf(spark, data_dir, max_lag: int = 40):
    """Least-squares partial autocorrelation of every p10 bandwidth series."""
    from flowcast.operators.diagnostics import pacf as run

    return run(_bw_series(spark, data_dir), ["source", "application"], "y", max_lag)


def adf_test(spark, data_dir):
    """Augmented Dickey-Fuller test of every p10 bandwidth series."""
    from flowcast.operators.diagnostics import adf

    return adf(_bw_series(spark, data_dir), ["source", "application"], "y")


def arima_fit(spark, data_dir, p: int = 1, d: int = 1, q: int = 1):
    """ARIMA(p, d, q) one-step predictions and the next value of every p10 bandwidth series."""
    from flowcast.operators.arima import arima_fit as run

    return run(_bw_series(spark, data_dir), ["source", "application"], "y", (p, d, q))


def arima_walk_forward(spark, data_dir, p: int = 1, d: int = 1, q: int = 1, train_share: float = 0.77):
    """Walk-forward MSE of ARIMA(p, d, q) per p10 bandwidth series."""
    from flowcast.operators.arima import walk_forward

    return walk_forward(_bw_series(spark, data_dir), ["source", "application"], "y", [(p, d, q)], train_share).drop("order_index")


def arima_grid_search(spark, data_dir, train_share: float = 0.77):
    """Best ARIMA order (p 1-4, d 0-1, q 1-4) per p10 bandwidth series by walk-forward MSE."""
    from flowcast.operators.arima import grid_search

    return grid_search(_bw_series(spark, data_dir), ["source", "application"], "y", train_share)
