"""Relational database reads and writes through Spark's JDBC source.

Reads split on a numeric column into parallel ranges (rows whose column is
NULL are read by the first range, so nothing is lost), or into explicit
predicates for paged reads. Writes replace or append whole tables; a
report run can publish only its metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict):
    """(min, max) of a column, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row[0], row[1]


def read_ranges(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                properties: dict, lower: int | None = None, upper: int | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``column``.

    Spark's range reader gives the first range ``column < b1 OR column IS
    NULL`` and the last ``column >= bn``, so bounds only shape the split:
    every row is read exactly once whatever the bounds.
    """
    if lower is None or upper is None:
        lower, upper = column_bounds(spark, url, table, column, properties)
    if lower is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lower), upperBound=int(upper) + 1,
                           numPartitions=partitions, properties=properties)


def read_pages(spark: SparkSession, url: str, table: str, predicates: list[str], properties: dict) -> DataFrame:
    """Read one partition per predicate; the predicates must cover every row exactly once."""
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties)


def hour_predicates(column: str, start_ms: int, end_ms: int, hours_per_page: int = 24) -> list[str]:
    """Half-open time pages ``[t, t + page)`` from start to end, plus the rows outside or NULL."""
    step = hours_per_page * 3_600_000
    preds = [f"{column} >= {t} AND {column} < {min(t + step, end_ms)}" for t in range(start_ms, end_ms, step)]
    preds.append(f"{column} < {start_ms} OR {column} >= {end_ms} OR {column} IS NULL")
    return preds


def write_table(df: DataFrame, url: str, table: str, mode: str, properties: dict) -> None:
    """Replace (``overwrite``) or add to (``append``) a database table."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    df.write.jdbc(url, table, mode=mode, properties=properties)


def publish_tables(tables: dict[str, DataFrame], url: str, properties: dict, mode: str = "append",
                   metrics_only: bool = False) -> list[str]:
    """Write a run's tables; with ``metrics_only`` only the ``metrics`` table is written."""
    written = []
    for name, df in tables.items():
        if metrics_only and name != "metrics":
            continue
        write_table(df, url, name, mode, properties)
        written.append(name)
    return written
