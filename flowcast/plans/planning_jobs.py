"""Jobs for capacity planning: trends, level shifts, moved hosts and forecasts that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions.columns import HOUR_MS, bandwidth, epoch_to_ts
from flowcast.operators import levels as L
from flowcast.plans.telemetry_jobs import resample_peak
from flowcast.sources.tables import read_facts, read_hosts

PAIR = ["source", "application"]
WEEK = 7 * 24


def find_trends(spark, data_dir):
    """Which bandwidth series grow or shrink steadily, and by which share of their usual peak a month."""
    return L.trends(resample_peak(spark, data_dir), PAIR)


def level_shifts(spark, data_dir):
    """The levels of each bandwidth series' daily peaks, with the days on which it moved to a new one."""
    return L.levels(resample_peak(spark, data_dir), PAIR)


def host_history(spark, data_dir):
    """The periods in which each host kept its site and role, with the traffic of each.

    Traffic from before a host's first record counts in its first period. Facts are summed by
    host and time stamp, so the window over one host is bounded by its hours, not its rows.
    """
    state = ["location", "target_type"]
    by_time = Window.partitionBy("attribute_id").orderBy("time_stamp")
    records = read_hosts(spark, data_dir).where("attribute_id is not null").groupBy("attribute_id", "time_stamp").agg(F.min(F.struct(*state)).alias("state"))
    begins = (records.withColumn("before", F.lag("state").over(by_time)).where("before is null or not before <=> state")
              .select("attribute_id", "time_stamp", F.struct("state.*", F.lead("time_stamp").over(by_time).alias("until")).alias("period")))
    sums = read_facts(spark, data_dir).groupBy(F.col("target_attribute_id").alias("attribute_id"), "time_stamp").agg(
        F.count("*").alias("fact_rows"), F.sum("byte_count").alias("byte_count"))
    start = F.when(F.col("period").isNotNull(), F.col("time_stamp"))
    rows = begins.unionByName(sums.where("attribute_id is not null"), allowMissingColumns=True).withColumn(
        "valid_from", F.coalesce(F.last(start, True).over(by_time), F.min(start).over(Window.partitionBy("attribute_id"))))
    periods = rows.where("valid_from is not null").groupBy("attribute_id", "valid_from").agg(
        F.first("period", True).alias("period"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("fact_rows", "byte_count")])
    return periods.select("attribute_id", epoch_to_ts("valid_from").alias("valid_from"), epoch_to_ts("period.until").alias("valid_to"),
                          *[f"period.{c}" for c in state], "fact_rows", "byte_count")


def hourly_bytes(facts: DataFrame) -> DataFrame:
    """``source, application, hour, bytes``, with hours counted from the epoch."""
    return facts.where("time_stamp is not null").groupBy(*PAIR, F.floor(F.col("time_stamp") / HOUR_MS).alias("hour")).agg(
        F.coalesce(F.sum("byte_count"), F.lit(0)).alias("bytes"))


def weekly_pattern_forecast(hours: DataFrame, first: int, start: int, ahead: int) -> DataFrame:
    """Bytes that each series of ``hours`` is expected to have in the ``ahead`` hours from ``start``.

    An hour is expected to be like the same hour of earlier weeks. This mean is drawn towards that
    of the same hour of all days, and that towards the mean of all hours, each as if by one more
    value. Hours from ``first`` on without traffic count as 0; those from ``start`` on teach nothing.
    """
    def seen(place, period):
        """How many of the hours from ``first`` to ``start`` stand at this place of the period."""
        return F.floor((F.lit(start - 1) - place) / period) - F.floor((F.lit(first - 1) - place) / period)

    known = F.when(F.col("hour") < start, F.col("bytes")).otherwise(0)
    sums = hours.groupBy(*PAIR, F.pmod("hour", F.lit(WEEK)).alias("place")).agg(F.sum(known).alias("bytes"))
    series = sums.groupBy(*PAIR).agg(F.map_from_entries(F.collect_list(F.struct("place", "bytes"))).alias("week"), F.sum("bytes").alias("all"))
    grid = series.withColumn("hour", F.explode(F.sequence(F.lit(start), F.lit(start + ahead - 1)).cast("array<bigint>")))
    place, time = F.pmod("hour", F.lit(WEEK)), F.pmod("hour", F.lit(24))
    at_time = sum(F.coalesce(F.try_element_at("week", time + 24 * day), F.lit(0)) for day in range(7))
    usual = F.col("all") / max(start - first, 1)
    daily = (at_time + usual) / (seen(time, 24) + 1)
    return grid.select(*PAIR, "hour", ((F.coalesce(F.try_element_at("week", place), F.lit(0)) + daily) / (seen(place, WEEK) + 1)).alias("expected"))


def added_up(rows: DataFrame, *columns: str) -> DataFrame:
    """Hourly ``columns`` of bytes as bandwidth by application, by collector and in total."""
    levels = [("hour", "source", "application"), ("hour", "source"), ("hour",)]
    name = F.when(F.grouping_id() == 0, "application").when(F.grouping_id() == 1, "source").otherwise("total")
    sums = rows.groupingSets(levels, *levels[0]).agg(name.alias("level"), *[bandwidth(F.sum(c)).alias(c) for c in columns])
    return sums.select("level", *PAIR, epoch_to_ts(F.col("hour") * HOUR_MS).alias("ds"), *columns)


def _span(hours: DataFrame) -> tuple[int, int]:
    first, newest = hours.agg(F.min("hour"), F.max("hour")).first()
    return first or 0, newest or 0


def coherent_forecast(spark, data_dir, ahead: int = 48):
    """The last ``ahead`` hours' bandwidth beside what earlier hours let expect, by application, collector and in total.

    The sums are those of the applications' forecasts, so the levels never contradict each other.
    """
    hours = hourly_bytes(read_facts(spark, data_dir))
    first, newest = _span(hours)
    start = newest - ahead + 1
    expected = weekly_pattern_forecast(hours, first, start, ahead).withColumnRenamed("expected", "yhat").withColumn("y", F.lit(0))
    actual = hours.where(F.col("hour") >= start).select(*PAIR, "hour", F.lit(0.0).alias("yhat"), F.col("bytes").alias("y"))
    return added_up(expected.unionByName(actual), "y", "yhat")


def coherent_outlook(spark, data_dir, ahead: int = 48):
    """Bandwidth expected in the next ``ahead`` hours by application, collector and in total; the levels add up."""
    hours = hourly_bytes(read_facts(spark, data_dir))
    first, newest = _span(hours)
    return added_up(weekly_pattern_forecast(hours, first, newest + 1, ahead).withColumnRenamed("expected", "yhat"), "yhat")
