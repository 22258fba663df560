"""Series catalogs, key listings and grain checks over the traffic fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions.columns import epoch_to_ts, threshold_flag
from flowcast.operators.joins import exclude_denied
from flowcast.operators.series import is_measured, measured_rsp, tracked

SERIES_KEY = ["source", "application", "target_address"]


def series_catalog(facts: DataFrame, deny: DataFrame, limit: int = 1400, cap: int = 100) -> DataFrame:
    """Measured keys with more than ``limit`` rows, minus denied sources, first ``cap`` by key."""
    counts = measured_rsp(facts).groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("count"))
    kept = exclude_denied(counts.where(F.col("count") > limit), deny, "source")
    top = kept.orderBy(*SERIES_KEY).limit(cap)
    return top.select("count", *SERIES_KEY, threshold_flag("count", limit).alias("count_flag"))


def tracked_catalog(facts: DataFrame, limit: int = 1400, applications: list[str] | None = None) -> DataFrame:
    """Keys of tracked applications with more than ``limit`` rows; no zero filter, deny list or cap."""
    counts = tracked(facts, applications).groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") > limit).select(
        "count", *SERIES_KEY, threshold_flag("count", limit).alias("count_flag"))


def catalog_applications(catalog: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` distinct applications of a catalog, in key order."""
    return catalog.select("application").distinct().orderBy("application").limit(n)


def catalog_sources(catalog: DataFrame, n: int = 2) -> DataFrame:
    """The first ``n`` distinct sources of a catalog, in key order."""
    return catalog.select("source").distinct().orderBy("source").limit(n)


def distinct_keys(facts: DataFrame) -> DataFrame:
    """Distinct fully non-null series keys with their row counts."""
    kept = facts.where(F.col("source").isNotNull() & F.col("application").isNotNull()
                       & F.col("target_address").isNotNull())
    return kept.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("rows"))


def grain_check(facts: DataFrame) -> DataFrame:
    """Per series: rows, distinct stamps and the most rows sharing one stamp."""
    per_stamp = facts.groupBy(*SERIES_KEY, "time_stamp").agg(F.count(F.lit(1)).alias("n"))
    return per_stamp.groupBy(*SERIES_KEY).agg(
        F.sum("n").alias("rows"),
        F.count("time_stamp").alias("stamps"),
        F.max(F.when(F.col("time_stamp").isNotNull(), F.col("n"))).alias("max_per_stamp"))


def key_strings(facts: DataFrame) -> DataFrame:
    """Path- and file-safe forms of each key's host address."""
    keys = facts.select(*SERIES_KEY).where(
        F.col("source").isNotNull() & F.col("application").isNotNull()
        & F.col("target_address").isNotNull()).distinct()
    plain = F.replace(F.col("target_address"), F.lit("/"), F.lit(""))
    return keys.select(
        *SERIES_KEY,
        F.translate("target_address", "/", "!").alias("target_url"),
        plain.alias("target_plain"),
        F.concat(F.col("source"), F.lit("_"), plain).alias("file_key"))


def most_points(points: DataFrame, n: int = 100) -> DataFrame:
    """Per source, the ``n`` targets with the most rows in ``points``."""
    counts = points.groupBy("source", "target_address").agg(F.count(F.lit(1)).alias("points"))
    w = Window.partitionBy("source").orderBy(F.col("points").desc(), F.col("target_address").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("source", "target_address", "points", "rank")


def top_targets(facts: DataFrame, n: int = 100) -> DataFrame:
    """Per source, the ``n`` targets with the most nonzero bandwidth points."""
    sums = measured_rsp(facts).groupBy("source", "target_address", "time_stamp").agg(F.sum("byte_count").alias("b"))
    return most_points(sums.where(is_measured("b")), n)


def sample_keys_per_app(facts: DataFrame, n: int = 12) -> DataFrame:
    """Up to ``n`` smallest (source, target) pairs per application, for dashboards."""
    pairs = facts.select("application", "source", "target_address").where(
        F.col("application").isNotNull() & F.col("source").isNotNull()
        & F.col("target_address").isNotNull()).distinct()
    w = Window.partitionBy("application").orderBy("source", "target_address")
    return pairs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def series_role_counts(facts: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per series, host records it uses by role: SERVER_COUNT and CLIENT_COUNT (NULL if none)."""
    series = facts.select(*SERIES_KEY).distinct()
    ids = (facts.select(*SERIES_KEY, "target_attribute_id")
           .where(F.col("target_attribute_id").isNotNull()).distinct())
    h = hosts.select("attribute_id", F.col("source").alias("h_source"), F.col("target_address").alias("h_target"), "target_type")
    matched = ids.join(h, (ids["target_attribute_id"] == h["attribute_id"])
                       & (ids["source"] == h["h_source"]) & (ids["target_address"] == h["h_target"]))
    counts = matched.groupBy(*SERIES_KEY).agg(
        F.sum(F.when(F.col("target_type") == "SERVER", F.lit(1))).cast("bigint").alias("SERVER_COUNT"),
        F.sum(F.when(F.col("target_type") == "CLIENT", F.lit(1))).cast("bigint").alias("CLIENT_COUNT"))
    return series.join(counts, [series[k].eqNullSafe(counts[k]) for k in SERIES_KEY], "left").select(
        *[series[k] for k in SERIES_KEY], "SERVER_COUNT", "CLIENT_COUNT")


def value_counts(facts: DataFrame, column: str = "application") -> DataFrame:
    """Frequencies of a column's non-null values, most frequent first, ties by value."""
    out = (facts.where(F.col(column).isNotNull())
           .groupBy(F.col(column).cast("string").alias("value"))
           .agg(F.count(F.lit(1)).alias("count")))
    return out.orderBy(F.col("count").desc(), F.col("value").asc())


def time_coverage(facts: DataFrame) -> DataFrame:
    """Distinct stamps, first and last stamp and the first plus 60 days."""
    agg = facts.agg(F.count_distinct("time_stamp").alias("n_stamps"),
                    F.min("time_stamp").alias("_lo"), F.max("time_stamp").alias("_hi"))
    first = epoch_to_ts("_lo")
    return agg.select("n_stamps", first.alias("first"), epoch_to_ts("_hi").alias("last"),
                      (first + F.expr("INTERVAL 60 DAYS")).alias("first_plus_60d"))


def calendar_features(facts: DataFrame) -> DataFrame:
    """Calendar fields of every distinct stamp: UTC date, hour, weekday with Monday 0."""
    stamps = facts.select("time_stamp").where(F.col("time_stamp").isNotNull()).distinct()
    ds = epoch_to_ts("time_stamp")
    return stamps.select("time_stamp", ds.alias("ds"), F.to_date(ds).alias("date"),
                         F.hour(ds).cast("int").alias("hour"), F.weekday(ds).cast("int").alias("weekday"))


def filter_time_range(facts: DataFrame, t: int, mode: str = "before") -> DataFrame:
    """Rows before stamp ``t`` (the replay that hides the newest hour) or exactly at it."""
    if mode == "before":
        return facts.where(F.col("time_stamp") < F.lit(t))
    if mode == "at":
        return facts.where(F.col("time_stamp") == F.lit(t))
    raise ValueError(f"mode must be 'before' or 'at', not {mode!r}")


def high_water(facts: DataFrame):
    """The greatest stored time stamp (None for an empty table)."""
    return facts.agg(F.max("time_stamp")).first()[0]

