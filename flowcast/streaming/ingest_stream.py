"""Incremental ingest as a Structured Streaming job.

New source files (Parquet exports of the source database) are read as a stream, and each batch
is appended to a table partitioned by day, as the batch ingest does: only rows above the table's
high-water mark are taken. A batch that is repeated after a stop therefore adds no row twice.
``availableNow`` takes all waiting files as one batch and stops, so the job can run on the same
schedule as the batch ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowcast.schema import ddl
from flowcast.sources.day_table import DayTable


def stream_source(spark: SparkSession, source_glob: str, columns) -> DataFrame:
    return spark.readStream.schema(ddl(columns)).parquet(source_glob)


def start_ingest(table: DayTable, source_glob: str, checkpoint: str):
    """Start the stream and return its query handle."""
    def append(rows: DataFrame, batch_id: int) -> None:
        table.append(rows)

    return (stream_source(table.spark, source_glob, table.columns).writeStream.foreachBatch(append)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_ingest(table: DayTable, source_glob: str, checkpoint: str) -> DataFrame:
    """Run the stream to completion and return the table's rows."""
    query = start_ingest(table, source_glob, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return table.read()
