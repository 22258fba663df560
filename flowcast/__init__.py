"""flowcast: network telemetry series, forecasts and accuracy reports on Spark.

Every public operator takes and returns DataFrames. Job functions in
:mod:`flowcast.plans` take ``(spark, data_dir)`` and read the telemetry
tables stored as ``<data_dir>/<table>.parquet``.
"""

__version__ = "0.1.0"
