"""Jobs over the usage rollup and the published accuracy history."""

from __future__ import annotations

from flowcast.operators import accuracy as A
from flowcast.operators import profile as P
from flowcast.sources.tables import read_accuracy, read_usage


def clean_usage_rows(spark, data_dir):
    return P.clean_usage_rows(read_usage(spark, data_dir))


def describe_numeric(spark, data_dir):
    return P.describe_numeric(read_usage(spark, data_dir))


def correlation_matrix(spark, data_dir):
    return P.correlation_matrix(read_usage(spark, data_dir))


def histogram(spark, data_dir, bins: int = 10):
    """Equal-width bins of application response time over host rows of the usage rollup."""
    return P.histogram(P.without_rollups(read_usage(spark, data_dir)), "app_rsp_time", bins)


def totals_by_time(spark, data_dir):
    return P.totals_by_time(read_usage(spark, data_dir))


def accuracy_summary(spark, data_dir, start: str = "2000-01-01", end: str = "2100-01-01"):
    return A.accuracy_summary(read_accuracy(spark, data_dir), start, end)


def accuracy_trend(spark, data_dir):
    return A.accuracy_trend(read_accuracy(spark, data_dir))


def latest_run_metrics(spark, data_dir):
    return A.latest_run_metrics(read_accuracy(spark, data_dir))


def report_mean_accuracy(spark, data_dir):
    return A.report_mean_accuracy(read_accuracy(spark, data_dir))


def rank_by_accuracy(spark, data_dir):
    return A.rank_by_accuracy(read_accuracy(spark, data_dir))


def error_profile(spark, data_dir):
    return A.error_profile(read_accuracy(spark, data_dir))

