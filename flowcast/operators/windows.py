"""Per-series window steps: outlier masks, gates, holdout split, tails and rolling stats.

Every window is partitioned by the series key only, after the series has
been aggregated, so a partition holds one series' points (bounded by the
time range, not by the volume of raw rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions.columns import DAY_MS, HOUR_MS, epoch_to_ts, ts_to_epoch


def _series(keys: list[str]) -> Window:
    return Window.partitionBy(*keys)


def mask_expr(y: Column, rule: str | None, stats_of: Column, weight: Column, window: Window) -> Column:
    """``y`` with spikes blanked by the median or upper-quartile rule.

    Statistics come from ``stats_of`` (the values a series is judged by)
    with multiplicity ``weight``: med = median, mx = maximum. Median rule:
    if mx - med >= 2 * med, values >= 2 * med become NULL. q75 rule: if
    mx - med >= 2 * q75, values >= 2 * q75 become NULL.
    """
    if rule is None:
        return y
    w_pos = F.when(stats_of.isNotNull(), weight)
    med = F.percentile(stats_of, 0.5, w_pos).over(window)
    mx = F.max(stats_of).over(window)
    if rule == "median":
        bound = F.lit(2.0) * med
    elif rule == "q75":
        bound = F.lit(2.0) * F.percentile(stats_of, 0.75, w_pos).over(window)
    else:
        raise ValueError(f"unknown mask rule {rule!r}")
    spiky = (mx - med) >= bound
    return F.when(spiky & (y >= bound), F.lit(None).cast("double")).otherwise(y)


def mask_outliers(series: DataFrame, keys: list[str], rule: str, value: str = "y",
                  out: str = "y_masked") -> DataFrame:
    """Add ``out``: the series' values with spikes blanked by ``rule``; every row stays."""
    w = _series(keys)
    y = F.col(value).cast("double")
    return series.withColumn(out, mask_expr(y, rule, y, F.lit(1), w))


def rolling_stats(series: DataFrame, keys: list[str], value: str = "y", size: int = 12) -> DataFrame:
    """Trailing ``size``-point mean and sample std; NULL until the window holds ``size`` values."""
    w = Window.partitionBy(*keys).orderBy("ds").rowsBetween(-(size - 1), 0)
    full = F.count(F.col(value)).over(w) == size
    return (series.withColumn("roll_mean", F.when(full, F.avg(value).over(w)))
            .withColumn("roll_std", F.when(full, F.stddev_samp(value).over(w))))


def tail_points(series: DataFrame, keys: list[str], n: int = 90) -> DataFrame:
    """The last ``n`` points of each series by ``ds``; shorter series are dropped."""
    latest = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    return (series.withColumn("_rn", F.row_number().over(latest))
            .withColumn("_n", F.count(F.lit(1)).over(_series(keys)))
            .where((F.col("_rn") <= n) & (F.col("_n") >= n)).drop("_rn", "_n"))


def last_n_dates(series: DataFrame, keys: list[str], n: int = 1) -> DataFrame:
    """Rows whose UTC date is among the series' ``n`` newest dates with data."""
    d = F.to_date("ds")
    w = Window.partitionBy(*keys).orderBy(d.desc())
    return series.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= n).drop("_r")


def future_grid(series: DataFrame, keys: list[str], delay: int = 24, step: str = "hour") -> DataFrame:
    """The next ``delay`` steps (hours or days) after each series' last point."""
    step_ms = HOUR_MS if step == "hour" else DAY_MS
    last = series.where(F.col("ds").isNotNull()).groupBy(*keys).agg(ts_to_epoch(F.max("ds")).alias("_last"))
    return last.select(*keys, "_last", F.explode(F.sequence(F.lit(1), F.lit(delay))).alias("_k")).select(
        *keys, epoch_to_ts(F.col("_last") + F.col("_k") * F.lit(step_ms)).alias("ds"))
