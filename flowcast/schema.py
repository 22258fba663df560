"""Declared schemas of the telemetry tables. Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

# The traffic fact, in stored column order.
FACT_COLUMNS = [
    ("time_stamp", "bigint"), ("source", "string"), ("zone", "string"),
    ("target_address", "string"), ("application", "string"), ("applicationgroup", "string"),
    ("target_attribute_id", "bigint"), ("byte_count", "bigint"), ("tx_byte_count", "bigint"),
    ("rx_byte_count", "bigint"), ("flow_count", "bigint"), ("tx_flow_count", "bigint"),
    ("rx_flow_count", "bigint"), ("tcp_rsp_time", "bigint"), ("app_rsp_time", "bigint"),
    ("user_data", "string"),
]

# The host dimension (append-only; ids repeat across versions).
HOST_COLUMNS = [
    ("attribute_id", "bigint"), ("time_stamp", "bigint"), ("source", "string"),
    ("target_address", "string"), ("target_type", "string"), ("location", "string"),
    ("detailed_location", "string"), ("device_type", "string"), ("profile", "string"),
    ("username", "string"), ("user_data1", "string"), ("user_data2", "string"),
]

# The hourly usage rollup per collector and target.
USAGE_COLUMNS = [
    ("time_stamp", "bigint"), ("source", "string"), ("target", "string"), ("subtarget", "string"),
    ("target_type", "string"), ("user_data", "string"), ("zone", "string"),
    ("application_count", "bigint"), ("client_count", "bigint"), ("server_count", "bigint"),
    ("byte_count", "bigint"), ("rx_byte_count", "bigint"), ("tx_byte_count", "bigint"),
    ("flow_count", "bigint"), ("rx_flow_count", "bigint"), ("tx_flow_count", "bigint"),
    ("tcp_rsp_time", "bigint"), ("app_rsp_time", "bigint"),
]

# Numeric usage measures (everything but the time stamp).
USAGE_MEASURES = [
    "application_count", "client_count", "server_count", "byte_count", "rx_byte_count",
    "tx_byte_count", "flow_count", "rx_flow_count", "tx_flow_count", "tcp_rsp_time", "app_rsp_time",
]

# Published per-series accuracy of report runs.
ACCURACY_COLUMNS = [
    ("report", "string"), ("profile", "string"), ("source", "string"), ("application", "string"),
    ("target_address", "string"), ("location", "string"), ("run_date", "date"), ("length", "bigint"),
    ("test_rmse", "double"), ("test_mape", "double"), ("std_mape", "double"),
    ("min_error_rate", "double"), ("max_error_rate", "double"), ("median_error_rate", "double"),
    ("test_mape_98", "double"), ("total_run_time", "double"),
]

ACCURACY_METRICS = [
    "length", "test_rmse", "test_mape", "std_mape", "min_error_rate", "median_error_rate",
    "max_error_rate", "test_mape_98", "total_run_time",
]

DENY_COLUMNS = [("source", "string"), ("location", "string")]
OPTION_COLUMNS = [("optionkey", "string"), ("optionvalue", "string")]
EXPORT_LINE_COLUMNS = [("file_name", "string"), ("line_no", "bigint"), ("line", "string")]

# Series keys used by every report; a report lacking a key leaves it NULL.
SERIES_KEYS = ["source", "application", "target_address", "location"]


_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "double": T.DoubleType(),
          "date": T.DateType(), "int": T.IntegerType(), "timestamp": T.TimestampType(),
          "boolean": T.BooleanType()}


def struct(columns) -> T.StructType:
    """StructType from (name, sql type) pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


def ddl(columns) -> str:
    """DDL text from (name, sql type) pairs."""
    return ", ".join(f"{n} {t}" for n, t in columns)


TABLE_COLUMNS = {
    "appid_datapoint": FACT_COLUMNS,
    "datapoint_backlog": FACT_COLUMNS,
    "appid_attribute": HOST_COLUMNS,
    "attribute_backlog": HOST_COLUMNS,
    "application_usage_default": USAGE_COLUMNS,
    "accuracy_history": ACCURACY_COLUMNS,
    "filter_db": DENY_COLUMNS,
    "nsoptions": OPTION_COLUMNS,
    "export_lines": EXPORT_LINE_COLUMNS,
}
