"""Ask for some series only: turn their keys into filters on the traffic rows they are built from.

A key names one or more of the series columns, as in ``{"source": "10.0.0.1", "application":
"DNS"}``. It picks every series that has all of its values, in each report that uses all of its
columns, so ``{"source": ...}`` picks all of a collector's series.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.plans.presets import ReportSpec

Key = dict[str, str]


def keys_of(spec: ReportSpec, keys: list[Key]) -> list[Key]:
    """The keys that pick series of this report."""
    return [k for k in keys if k and set(k) <= set(spec.keys)]


def matches(keys: list[Key]) -> Column:
    """Whether a row has all values of at least one key.

    Values of columns that all keys name are tested on their own as well: such tests are simple
    enough to reach the Parquet scan, however many keys there are.
    """
    if not keys:
        return F.lit(False)
    by_columns: dict[tuple, list[tuple]] = {}
    for key in keys:
        columns = tuple(sorted(key))
        by_columns.setdefault(columns, []).append(tuple(key[c] for c in columns))
    common = sorted(set.intersection(*(set(c) for c in by_columns)))
    tests = [F.col(c).isin(sorted({k[c] for k in keys if k[c] is not None})) for c in common]
    if list(by_columns) == [tuple(common)] and len(common) == 1:
        return tests[0]
    exact = [F.struct(*columns).isin([F.struct(*[F.lit(v).cast("string").alias(c) for c, v in zip(columns, row)]) for row in rows])
             if len(columns) > 1 else F.col(columns[0]).isin([v for v, in rows]) for columns, rows in by_columns.items()]
    return reduce(and_, [*tests, reduce(or_, exact)])


def rows_for(facts: DataFrame, hosts: DataFrame, specs: list[ReportSpec], keys: list[Key]) -> DataFrame:
    """The traffic that any picked series of ``specs`` is built from, and perhaps more.

    Sites are looked up in the host table, where a host may stand under several of them.
    """
    wanted = [k for spec in specs for k in keys_of(spec, keys)]
    sites = sorted({k["location"] for k in wanted if k.get("location") is not None})
    rest = [k for k in wanted if "location" not in k]
    if not sites:
        return facts.where(matches(rest))
    there = hosts.where(F.col("location").isin(sites)).select(F.col("attribute_id").alias("_host")).distinct()
    rows = facts.join(there, F.col("target_attribute_id") == F.col("_host"), "left")
    return rows.where(F.col("_host").isNotNull() | matches(rest)).drop("_host")
