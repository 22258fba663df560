"""Ingest from the source database into the tables partitioned by day, and retention.

The source is any DataFrame over the source tables (a JDBC read with a
partition column, or Parquet exports). Filters on ``time_stamp`` are
literals computed from the table's high-water mark, so they reach the
source scan as pushed predicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.sources.day_table import DayTable

RETENTION_MS = 90 * 86_400_000


def midnight_ms(run_date: str) -> int:
    d = dt.date.fromisoformat(run_date)
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp() * 1000)


def backfill_window(source: DataFrame, run_date: str, days: int = 90) -> DataFrame:
    """Source rows of the ``days`` days before the run date's midnight (UTC)."""
    end = midnight_ms(run_date)
    start = end - days * 86_400_000
    return source.where((F.col("time_stamp") >= F.lit(start)) & (F.col("time_stamp") < F.lit(end)))


def backfill(table: DayTable, source: DataFrame, run_date: str, days: int = 90) -> None:
    """First load: store the window's rows; a rerun replaces the same days."""
    table.load(backfill_window(source, run_date, days))


def ingest_incremental(table: DayTable, source: DataFrame, run_date: str | None = None, days: int = 90) -> None:
    """Add source rows above the table's high-water mark; backfill an empty table."""
    if table.high_water() is not None:
        table.append(source)
    elif run_date is None:
        raise ValueError("an empty table needs run_date for its backfill")
    else:
        backfill(table, source, run_date, days)


def retain(table: DayTable, retention_ms: int = RETENTION_MS) -> DataFrame:
    """Trim the table to ``retention_ms`` before its newest stamp; returns what remains."""
    newest = table.high_water()
    if newest is not None:
        table.retain(newest - retention_ms)
    return table.read()
