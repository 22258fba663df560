"""Ingest jobs over the telemetry tables: backlog report, backfill, incremental ingest, retention.

``appid_datapoint`` and ``appid_attribute`` stand for the store, and the
``*_backlog`` tables for the source database's recent rows. Each job builds
its stores in a fresh folder under the session's shared folder unless a
``store_dir`` is given.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from flowcast.schema import FACT_COLUMNS, HOST_COLUMNS
from flowcast.session import run_folder
from flowcast.sources import ingest as I
from flowcast.sources.day_table import DayTable
from flowcast.sources.tables import read_table


def stores(spark, folder: str | None) -> tuple[str, DayTable, DayTable]:
    """The traffic and the host table of a store, and the folder they lie in (a new one by default)."""
    folder = folder or run_folder(spark, "store")
    return folder, DayTable(spark, f"{folder}/appid_datapoint", FACT_COLUMNS), DayTable(spark, f"{folder}/appid_attribute", HOST_COLUMNS)


def ingest_backlog(spark, data_dir):
    """Stored rows, the high-water mark and how many distinct stamps wait above it."""
    store = read_table(spark, data_dir, "appid_datapoint")
    stats = store.agg(F.count(F.lit(1)).alias("n"), F.max("time_stamp").alias("hw")).first()
    backlog = read_table(spark, data_dir, "datapoint_backlog")
    if stats["hw"] is None:
        pending = backlog.agg(F.count_distinct("time_stamp")).first()[0]
    else:
        pending = backlog.where(F.col("time_stamp") > F.lit(int(stats["hw"]))).agg(
            F.count_distinct("time_stamp")).first()[0]
    return spark.createDataFrame([(int(stats["n"]), stats["hw"], int(pending))],
                                 "stored_rows bigint, high_water bigint, pending_hours bigint")


def ingest_backfill(spark, data_dir, run_date: str = "2026-08-29", store_dir: str | None = None):
    """First load of the 90 days before ``run_date``'s midnight into day-partitioned stores."""
    _, facts, hosts = stores(spark, store_dir)
    I.backfill(facts, read_table(spark, data_dir, "appid_datapoint"), run_date)
    I.backfill(hosts, read_table(spark, data_dir, "appid_attribute"), run_date)
    return facts.read()


def newest_stamp(table) -> int | None:
    return table.agg(F.max("time_stamp")).first()[0]


def ingest_incremental(spark, data_dir, store_dir: str | None = None, run_date: str = "2026-08-29"):
    """Append backlog rows above the store's high-water mark to the fact and host stores.

    Returns the rows above the stored table's high-water mark: those that this ingest brought
    in. With ``store_dir``, a standing store is kept there, which starts as a copy of the stored
    tables; running again appends nothing and returns the same rows. Without it, only the new
    days are written, beside the stored tables.
    """
    _, facts, hosts = stores(spark, store_dir)
    for table, name, source in ((hosts, "appid_attribute", "attribute_backlog"), (facts, "appid_datapoint", "datapoint_backlog")):
        stored = read_table(spark, data_dir, name)
        if table.high_water() is None:
            if store_dir is not None:
                table.load(stored)
            else:
                table.note(newest_stamp(stored))
        I.ingest_incremental(table, read_table(spark, data_dir, source), run_date)
    before = newest_stamp(read_table(spark, data_dir, "appid_datapoint"))
    return facts.read() if before is None else facts.read().where(F.col("time_stamp") > F.lit(before))


def retain_recent(spark, data_dir, store_dir: str | None = None):
    """Incremental ingest, then trim the fact store to 90 days before its newest stamp."""
    _, facts, _ = stores(spark, store_dir)
    for name in ("appid_datapoint", "datapoint_backlog"):
        rows = read_table(spark, data_dir, name)
        if facts.high_water() is None:
            facts.load(rows)
        elif name == "datapoint_backlog":
            facts.append(rows)
    return I.retain(facts)


def scan_csv(spark, data_dir):
    """Headered CSV host-record exports, malformed lines dropped, integer columns as bigint."""
    from flowcast.sources.exports import scan_csv as parse

    return parse(read_table(spark, data_dir, "export_lines"))


def dump_to_parquet(spark, data_dir, out_dir: str | None = None):
    """TSV fact dumps parsed with the fact schema, saved as Parquet; bad lines quarantined."""
    from flowcast.sources.exports import dump_to_parquet as dump

    result = dump(read_table(spark, data_dir, "export_lines"), out_dir or run_folder(spark, "dump"))
    return result.rows


def ingest_stream(spark, data_dir, store_dir: str | None = None):
    """Backlog rows above the stored high-water mark, appended by a Structured Streaming job.

    The store is the same as that of the batch ingest, so both can take turns on one
    ``store_dir``; a second run writes nothing new.
    """
    from flowcast.streaming.ingest_stream import run_ingest

    folder, facts, _ = stores(spark, store_dir)
    before = newest_stamp(read_table(spark, data_dir, "appid_datapoint"))
    if facts.high_water() is None:
        facts.note(before)
    run_ingest(facts, f"{data_dir.rstrip('/')}/datapoint_backlog*.parquet", f"{folder}/_checkpoint")
    return facts.read() if before is None else facts.read().where(F.col("time_stamp") > F.lit(before))
