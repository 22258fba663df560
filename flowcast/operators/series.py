"""Series builders: facts to keyed hourly series ``(keys..., ds, measure)``.

Each builder groups by its keys and the raw ``time_stamp`` (so an off-hour
stamp is a point of its own) and converts the stamp to a UTC timestamp
after aggregating. Grouping keeps map-side partial aggregation, so a hot
key costs one partial row per task and hour, never one task for all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.functions.columns import bandwidth, epoch_to_ts
from flowcast.operators.joins import join_location

# Applications the tracked-application reports follow.
TRACKED_APPLICATIONS = ["DNS", "DHCP", "Radius", "LDAP", "Kerberos"]


def is_measured(column: str) -> Column:
    """Whether a measure is neither NULL nor 0 (0 means not measured)."""
    return F.col(column).isNotNull() & (F.col(column) != 0)


def is_tracked(applications: list[str] | None = None) -> Column:
    """Whether the application is a tracked one (exact, case-sensitive match)."""
    return F.col("application").isin(list(applications or TRACKED_APPLICATIONS))


def measured_rsp(df: DataFrame) -> DataFrame:
    return df.where(is_measured("app_rsp_time"))


def measured_bytes(df: DataFrame) -> DataFrame:
    return df.where(is_measured("byte_count"))


def tracked(df: DataFrame, applications: list[str] | None = None) -> DataFrame:
    return df.where(is_tracked(applications))


def _by_stamp(df: DataFrame, keys: list[str], measure) -> DataFrame:
    out = df.groupBy(*keys, "time_stamp").agg(measure)
    return out.select(*keys, epoch_to_ts("time_stamp").alias("ds"), *[c for c in out.columns
                                                                    if c not in keys and c != "time_stamp"])


def rsp_by_target(facts: DataFrame) -> DataFrame:
    """Raw measured response time per source, application and target (p1 hourly)."""
    return measured_rsp(facts).select(
        "source", "application", "target_address", epoch_to_ts("time_stamp").alias("ds"),
        F.col("app_rsp_time").cast("double").alias("app_rsp_time"))


def rsp_by_app(facts: DataFrame) -> DataFrame:
    """Mean response time per source, application and stamp; zero or NULL means dropped."""
    out = _by_stamp(facts, ["source", "application"],
                    F.avg(F.col("app_rsp_time").cast("double")).alias("app_rsp_time"))
    return out.where(F.col("app_rsp_time").isNotNull() & (F.col("app_rsp_time") != 0))


def apps_by_source(facts: DataFrame) -> DataFrame:
    """Distinct applications per source and stamp (p2)."""
    return _by_stamp(facts, ["source"], F.count_distinct("application").alias("app_count"))


def users_by_app(facts: DataFrame) -> DataFrame:
    """Distinct hosts per source, application and stamp (p3)."""
    return _by_stamp(facts, ["source", "application"], F.count_distinct("target_address").alias("user_count"))


def bw_by_target(facts: DataFrame) -> DataFrame:
    """Bandwidth per source, target and stamp (p4)."""
    return _by_stamp(facts, ["source", "target_address"], bandwidth(F.sum("byte_count")).alias("bw"))


def bw_by_target_app(facts: DataFrame) -> DataFrame:
    """Raw per-row bandwidth per source, application and target (p5)."""
    return facts.where(F.col("byte_count").isNotNull()).select(
        "source", "application", "target_address", epoch_to_ts("time_stamp").alias("ds"),
        bandwidth("byte_count").alias("bw"))


def users_by_location(facts: DataFrame, hosts: DataFrame) -> DataFrame:
    """Distinct hosts per host location and stamp (p6); unmatched facts form the NULL location."""
    once = facts.select("time_stamp", "target_address", "target_attribute_id").distinct()
    joined = join_location(once, hosts)
    return _by_stamp(joined, ["location"], F.count_distinct("target_address").alias("user_count"))


def bw_by_location(facts: DataFrame, hosts: DataFrame) -> DataFrame:
    """Bandwidth per host location and stamp (p7); repeated host ids multiply bytes."""
    summed = facts.groupBy("time_stamp", "target_attribute_id").agg(F.sum("byte_count").alias("byte_count"))
    joined = join_location(summed, hosts)
    return _by_stamp(joined, ["location"], bandwidth(F.sum("byte_count")).alias("bw"))


def users_by_source(facts: DataFrame) -> DataFrame:
    """Distinct hosts per source and stamp (p8)."""
    return _by_stamp(facts, ["source"], F.count_distinct("target_address").alias("user_count"))


def bw_by_source(facts: DataFrame) -> DataFrame:
    """Bandwidth per source and stamp (p9)."""
    return _by_stamp(facts, ["source"], bandwidth(F.sum("byte_count")).alias("bw"))


def bw_by_app(facts: DataFrame) -> DataFrame:
    """Bandwidth per source, application and stamp (p10)."""
    return _by_stamp(facts, ["source", "application"], bandwidth(F.sum("byte_count")).alias("bw"))


def resample_peak(series: DataFrame, keys: list[str], value: str, daily: bool = True) -> DataFrame:
    """Each day's (or each stamp's) largest value of a series, as ``y``.

    Days with no non-null value are left out; ``ds`` becomes the day's
    midnight in UTC.
    """
    grain = F.date_trunc("day", F.col("ds")) if daily else F.col("ds")
    out = (series.where(F.col(value).isNotNull())
           .groupBy(*keys, grain.alias("ds"))
           .agg(F.max(F.col(value).cast("double")).alias("y")))
    return out.select(*keys, "ds", "y")
