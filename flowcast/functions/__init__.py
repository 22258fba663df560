"""Column expressions shared by the operators."""

from flowcast.functions.columns import (
    BANDWIDTH_DIVISOR, DAY_MS, HOUR_MS, bandwidth, epoch_to_ts, point_errors, threshold_flag,
    ts_to_epoch, utc_day, weekday_monday0,
)

__all__ = [
    "BANDWIDTH_DIVISOR", "DAY_MS", "HOUR_MS", "bandwidth", "epoch_to_ts", "point_errors",
    "threshold_flag", "ts_to_epoch", "utc_day", "weekday_monday0",
]
