"""Per-series accuracy metrics and summaries of the published accuracy history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.schema import ACCURACY_METRICS, SERIES_KEYS

RUN_KEYS = ["report", "profile", "run_date"]


def finite(c):
    """The value where it is a finite number, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)


def is_infinite(c):
    col = F.col(c) if isinstance(c, str) else c
    return F.abs(col) == F.lit(float("inf"))


def series_metrics(evaluation: DataFrame, keys: list[str], extra: list | None = None) -> DataFrame:
    """The eight accuracy measures per series from its scored holdout rows.

    ``evaluation`` holds one row per scored point with ``y``, ``yhat``,
    ``error_test``, ``APE`` and the series ``length``. RMSE uses every
    scored row; the APE measures skip NULL APE (zero actuals). The trimmed
    MAPE averages the APE values strictly below their interpolated 98th
    percentile. Holdouts are short, so each group's APE list is small.
    """
    g = evaluation.groupBy(*keys).agg(
        F.max("length").alias("length"),
        F.count(F.lit(1)).alias("scored"),
        F.sqrt(F.avg(F.col("error_test") * F.col("error_test"))).alias("test_rmse"),
        F.avg("APE").alias("test_mape"),
        F.stddev_pop("APE").alias("std_mape"),
        (F.min("APE") / 100).alias("min_error_rate"),
        (F.percentile("APE", 0.5) / 100).alias("median_error_rate"),
        (F.max("APE") / 100).alias("max_error_rate"),
        F.percentile("APE", 0.98).alias("_p98"),
        F.collect_list("APE").alias("_apes"),
        *(extra or []),
    )
    below = F.filter(F.col("_apes"), lambda x: x < F.col("_p98"))
    mape_98 = F.when(F.size(below) > 0,
                     F.aggregate(below, F.lit(0.0), lambda acc, x: acc + x) / F.size(below))
    return g.withColumn("test_mape_98", mape_98).drop("_p98", "_apes")


def accuracy_summary(history: DataFrame, start: str, end: str) -> DataFrame:
    """Statistics of each metric per report, profile and run date, ``start <= run_date < end``.

    NULL and infinite values are left out; a metric without values keeps
    its row with n = 0.
    """
    h = history.where((F.col("run_date") >= F.to_date(F.lit(start))) & (F.col("run_date") < F.to_date(F.lit(end))))
    long = h.select(*RUN_KEYS, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), finite(F.col(m).cast("double")).alias("v")) for m in ACCURACY_METRICS
    ])).alias("_m")).select(*RUN_KEYS, "_m.metric", "_m.v")
    return long.groupBy(*RUN_KEYS, "metric").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"),
        F.when(F.count("v") >= 2, F.stddev_samp("v")).alias("std"),
        F.min("v").alias("min"), F.percentile("v", 0.25).alias("q25"),
        F.percentile("v", 0.5).alias("q50"), F.percentile("v", 0.75).alias("q75"),
        F.max("v").alias("max"))


def accuracy_trend(history: DataFrame) -> DataFrame:
    """Every history row's MAPE and RMSE, sorted by report, profile, keys and run date."""
    cols = ["report", "profile", *SERIES_KEYS, "run_date"]
    return history.select(*cols, "test_mape", "test_rmse").orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def latest_run_metrics(history: DataFrame) -> DataFrame:
    """Each series' newest RMSE and MAPE, rounded half-even to two places.

    A rerun date holding several rows yields the row with the largest RMSE
    (then MAPE), so repeated runs give the same answer.
    """
    keys = ["report", "profile", *SERIES_KEYS]
    newest = history.groupBy(*keys).agg(F.max(F.struct("run_date", "test_rmse", "test_mape")).alias("_n"))

    def rounded(c):
        return F.when(is_infinite(c) | F.isnan(c), c).otherwise(F.bround(c, 2))

    return newest.select(*keys, F.col("_n.run_date").alias("run_date"),
                         rounded(F.col("_n.test_rmse")).alias("test_rmse"),
                         rounded(F.col("_n.test_mape")).alias("test_mape"))


def report_mean_accuracy(history: DataFrame) -> DataFrame:
    """Mean MAPE, trimmed MAPE and RMSE across the series of each report run."""
    return history.groupBy(*RUN_KEYS).agg(
        F.count(F.lit(1)).alias("series"), F.avg("test_mape").alias("mean_mape"),
        F.avg("test_mape_98").alias("mean_mape_98"), F.avg("test_rmse").alias("mean_rmse"))


def rank_by_accuracy(history: DataFrame) -> DataFrame:
    """Rank of every series within its run by MAPE, best first; ties share a rank, series without one come last."""
    w = Window.partitionBy(*RUN_KEYS).orderBy(F.col("test_mape").asc_nulls_last())
    return history.select("report", "profile", *SERIES_KEYS, "run_date", "test_mape", "test_mape_98",
                          F.rank().over(w).cast("int").alias("rank"))


def error_profile(history: DataFrame) -> DataFrame:
    """Per report and profile: the most frequent MAPE (ties to the smallest), largest finite, infinities."""
    keys = ["report", "profile"]
    freq = history.groupBy(*keys, "test_mape").agg(F.count(F.lit(1)).alias("_c"))
    return freq.groupBy(*keys).agg(
        F.min(F.when(F.col("test_mape").isNotNull(),
                     F.struct((-F.col("_c")).alias("neg"), F.col("test_mape").alias("v")))).alias("_mode"),
        F.max(finite("test_mape")).alias("max_finite"),
        F.sum(F.when(is_infinite("test_mape"), F.col("_c")).otherwise(F.lit(0))).cast("bigint").alias("n_infinite"),
    ).select(*keys, F.col("_mode.v").alias("mode"), "max_finite", "n_infinite")
