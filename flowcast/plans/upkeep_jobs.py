"""Jobs that look after the traffic store: repair, outages of collectors and the usage rollup."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions.columns import HOUR_MS
from flowcast.operators.joins import join_on
from flowcast.schema import FACT_COLUMNS
from flowcast.session import run_folder, spread_groups
from flowcast.sources.day_table import with_day
from flowcast.sources.tables import read_facts, read_hosts, read_table

FACT_KEY = ["time_stamp", "source", "target_address", "application"]
VOLUMES = ["byte_count", "rx_byte_count", "tx_byte_count", "flow_count", "rx_flow_count", "tx_flow_count"]
TIMES = ["tcp_rsp_time", "app_rsp_time"]
ROLES = ["CLIENT", "SERVER"]


def by_key(rows, *found):
    """``found`` of the rows of each key and day.

    Rows of a key meet before anything is sorted or summed, since keys hardly repeat: what a task
    holds then depends on the number of tasks, not on how large the files are.
    """
    return rows.repartition(*FACT_KEY).groupBy("day", *FACT_KEY).agg(*found)


def repair_store(spark, data_dir):
    """The traffic store with late backlog rows added and repeated rows removed.

    Late rows are those at or below the store's newest stamp, which an incremental ingest passes
    over. Only days with late or repeated rows are written anew; all others are read as stored.
    """
    facts = read_facts(spark, data_dir)
    newest = facts.agg(F.max("time_stamp")).first()[0]
    backlog = read_table(spark, data_dir, "datapoint_backlog").where(F.col("time_stamp") <= F.lit(newest).cast("bigint"))
    stored = with_day(facts).withColumn("added", F.lit(False))
    rows = stored.unionByName(with_day(backlog).withColumn("added", F.lit(True)))
    copies = by_key(rows, F.count_if(~F.col("added")).alias("n"))
    folder = run_folder(spark, "repaired")
    copies.where("n != 1").select("day").distinct().write.parquet(f"{folder}/days")
    days = F.broadcast(spark.read.parquet(f"{folder}/days"))  # one row a day at most

    values = [c for c, _ in FACT_COLUMNS if c not in FACT_KEY]
    repaired = by_key(join_on(rows, days, ["day"], "left_semi"), F.min(F.struct("added", *values)).alias("row"))
    repaired.select("day", *FACT_KEY, "row.*").write.partitionBy("day").parquet(f"{folder}/appid_datapoint")
    columns = [c for c, _ in FACT_COLUMNS] + ["added"]
    schema = repaired.select(*FACT_KEY, "row.*", "day").schema
    written = spark.read.schema(schema).parquet(f"{folder}/appid_datapoint")
    return join_on(stored, days, ["day"], "left_anti").select(*columns).unionByName(written.select(*columns))


def collector_outages(spark, data_dir):
    """Runs of hours in which a collector delivered no traffic, up to the newest hour of any collector."""
    stamps = [read_table(spark, data_dir, t).select("source", "time_stamp") for t in ("appid_datapoint", "datapoint_backlog")]
    hour = F.col("time_stamp") - F.pmod("time_stamp", F.lit(HOUR_MS))
    present = stamps[0].unionByName(stamps[1]).select("source", hour.alias("hour")).distinct()
    newest = present.agg(F.max("hour")).first()[0]
    following = F.lead("hour").over(Window.partitionBy("source").orderBy("hour"))
    gaps = present.withColumn("next", following).withColumn("until", F.coalesce("next", F.lit(newest).cast("bigint") + HOUR_MS))
    return gaps.where(F.col("until") - F.col("hour") > HOUR_MS).select(
        "source", F.timestamp_millis(F.col("hour") + HOUR_MS).alias("outage_start"),
        F.timestamp_millis(F.col("until") - HOUR_MS).alias("outage_end"),
        F.expr(f"(until - hour) div {HOUR_MS} - 1").alias("hours"), F.col("next").isNull().alias("ongoing"))


def usage_rollup(spark, data_dir):
    """Usage per hour and collector: by host and application, by host, by role and in total.

    The traffic is dealt out once, by hour and collector. Each level is summed from the one below
    it where the rows already are, so no distinct values have to be counted across tasks.
    """
    hour = ["time_stamp", "source"]
    roles = read_hosts(spark, data_dir).groupBy(F.col("attribute_id").alias("target_attribute_id")).agg(
        F.max(F.struct("time_stamp", "target_type"))["target_type"].alias("role"))
    known = read_facts(spark, data_dir).join(roles, "target_attribute_id", "left").select(
        *hour, "target_address", "application", "role", *VOLUMES, *[F.nullif(c, F.lit(0)).alias(c) for c in TIMES])
    sums = [F.sum(c).alias(c) for c in [*VOLUMES, *TIMES, *[f"{c}_n" for c in TIMES]]]
    measured = [F.sum(c).alias(c) for c in [*VOLUMES, *TIMES]] + [F.count(c).alias(f"{c}_n") for c in TIMES]
    pairs = spread_groups(known, hour).groupBy(*hour, "target_address", "application", "role").agg(*measured)
    hosts = pairs.groupBy(*hour, "target_address", "role").agg(F.count("application").alias("applications"), *sums)
    # Hosts bring the sums and applications only their names, so both can be counted as plain rows.
    parts = hosts.drop("applications").unionByName(known.select(*hour, "role", "application").distinct(), allowMissingColumns=True)
    by_role = parts.groupBy(*hour, "role").agg(F.count("application").alias("applications"), F.count("target_address").alias("hosts"), *sums)

    def having(role, n):
        return F.when(F.col("role") == role, n).otherwise(F.lit(0))

    in_total = parts.groupBy(*hour).agg(
        F.count_distinct("application").alias("applications"), *[F.count(F.when(F.col("role") == r, F.col("target_address"))).alias(r) for r in ROLES], *sums)

    def level(rows, name, target, subtarget, role, applications, counts):
        means = [F.coalesce(F.col(c) / F.nullif(f"{c}_n", F.lit(0)), F.lit(-1.0)).alias(c) for c in TIMES]
        return rows.select(
            F.lit(name).alias("level"), *hour, target.alias("target"), subtarget.alias("subtarget"), role.alias("target_type"),
            applications.cast("bigint").alias("application_count"), *[n.cast("bigint").alias(f"{r.lower()}_count") for r, n in zip(ROLES, counts)],
            *VOLUMES, *means)

    host, every, role, found = F.col("target_address"), F.lit("ALL"), F.col("role"), F.col("applications")
    one = [having(r, host.isNotNull().cast("int")) for r in ROLES]
    levels = [level(pairs, "application", host, F.col("application"), role, F.col("application").isNotNull(), one),
              level(hosts, "host", host, every, role, found, one),
              level(by_role, "role", F.lit("TOTAL"), every, role, found, [having(r, F.col("hosts")) for r in ROLES]),
              level(in_total, "source", F.lit("FULL-TOTAL"), every, every, found, [F.col(r) for r in ROLES])]
    return reduce(DataFrame.unionByName, levels)
