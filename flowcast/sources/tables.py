"""Read the telemetry tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowcast.schema import TABLE_COLUMNS, ddl
from flowcast.session import pin_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema.

    Declared types mean a file written with drifting inferred types fails
    loudly instead of silently changing a report.
    """
    pin_utc(spark)
    reader = spark.read
    if name in TABLE_COLUMNS:
        reader = reader.schema(ddl(TABLE_COLUMNS[name]))
    return reader.parquet(table_path(data_dir, name))


def check_types(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if the table lacks a declared column or stores it with another type."""
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(data_dir, name)).schema}
    declared = read_table(spark, data_dir, name).schema
    wrong = [f"{f.name} {f.dataType.simpleString()}" for f in declared if stored.get(f.name) != f.dataType]
    if wrong:
        raise TypeError(f"{name} is not stored as declared: {', '.join(wrong)}")


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "appid_datapoint")


def read_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "appid_attribute")


def read_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_usage_default")


def read_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accuracy_history")


def read_deny_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filter_db")
