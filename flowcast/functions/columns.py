"""Scalar column expressions: bandwidth, epoch conversion, calendar fields, errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
# Bytes per hour are divided by 8 * 3600, the bandwidth formula the reports publish.
BANDWIDTH_DIVISOR = 8 * 3600


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bandwidth(byte_count, divisor: float = BANDWIDTH_DIVISOR) -> Column:
    """Bandwidth of an hour's byte count, as a double."""
    return _col(byte_count).cast("double") / F.lit(float(divisor))


def epoch_to_ts(millis) -> Column:
    """Epoch milliseconds to a timestamp (shown in the session's UTC zone)."""
    return F.timestamp_millis(_col(millis))


def ts_to_epoch(ts) -> Column:
    """Timestamp back to epoch milliseconds."""
    return F.unix_millis(_col(ts))


def utc_day(ts) -> Column:
    """Calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(_col(ts))


def weekday_monday0(ts) -> Column:
    """Weekday with Monday as 0 and Sunday as 6."""
    return F.weekday(_col(ts))


def threshold_flag(c, limit) -> Column:
    """1 where the value is above the limit, else 0."""
    return F.when(_col(c) > F.lit(limit), F.lit(1)).otherwise(F.lit(0)).cast("int")


def point_errors(y, yhat) -> tuple[Column, Column]:
    """(error_test, APE): y - yhat and |100 * error / y|; APE is NULL where y is 0."""
    err = _col(y) - _col(yhat)
    ape = F.abs(F.try_divide(F.lit(100.0) * err, F.when(_col(y) != 0, _col(y))))
    return err, ape
