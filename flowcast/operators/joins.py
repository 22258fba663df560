"""Joins against the host dimension, the deny list and series catalogs.

Spark picks each join by the measured size of its sides: small ones are broadcast, others are
shuffled and split where a key is skewed. Only catalogs that a limit bounds are always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def host_lookup(hosts: DataFrame, newest: bool = False) -> DataFrame:
    """(attribute_id, location, target_type) rows of the host dimension.

    By default every version and repeat of an id is kept, so a fact matching
    k host rows is counted k times. ``newest`` keeps only the rows carrying
    the greatest time stamp of each id.
    """
    h = hosts.select("attribute_id", "time_stamp", "location", "target_type").where(
        F.col("attribute_id").isNotNull())
    if newest:
        latest = F.max("time_stamp").over(Window.partitionBy("attribute_id"))
        h = h.withColumn("_latest", latest).where(F.col("time_stamp") == F.col("_latest"))
    return h.select("attribute_id", "location", "target_type")


def join_location(facts: DataFrame, hosts: DataFrame, newest: bool = False) -> DataFrame:
    """Every fact with its host rows' location and target_type (left join on the id).

    Facts without a match, or with a NULL id, keep NULL location and type.
    """
    lookup = host_lookup(hosts, newest).toDF("_host", "_location", "_target_type")
    joined = facts.join(lookup, F.col("target_attribute_id") == F.col("_host"), "left")
    return joined.select(*facts.columns, F.col("_location").alias("location"), F.col("_target_type").alias("target_type"))


def join_on(df: DataFrame, other: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal ``keys``, where NULL equals NULL, and keep one copy of them."""
    named = other.withColumnsRenamed({k: f"_same_{k}" for k in keys})
    joined = df.join(named, [F.col(k).eqNullSafe(F.col(f"_same_{k}")) for k in keys], how)
    return joined.drop(*[f"_same_{k}" for k in keys])


def deny_values(deny: DataFrame, column: str = "source") -> DataFrame:
    """Distinct non-null deny entries; a NULL entry denies nothing."""
    return deny.select(F.col(column).alias("_deny")).where(F.col("_deny").isNotNull()).distinct()


def exclude_denied(df: DataFrame, deny: DataFrame, column: str = "source") -> DataFrame:
    """Rows whose ``column`` is non-null and differs exactly from every deny entry."""
    denied = deny_values(deny, column)
    kept = df.where(F.col(column).isNotNull())
    return kept.join(denied, kept[column] == denied["_deny"], "left_anti")


def restrict_to_catalog(df: DataFrame, catalog: DataFrame, keys: list[str], bound: int | None = None) -> DataFrame:
    """Rows whose key appears in the catalog (a semi join).

    ``bound`` is a row bound the catalog has by construction (an ordered
    limit); such a catalog is always broadcast.
    """
    cat = catalog.select(*keys).distinct()
    if bound is not None:
        cat = F.broadcast(cat)
    cond = [df[k] == cat[k] for k in keys]
    return df.join(cat, cond, "left_semi")
