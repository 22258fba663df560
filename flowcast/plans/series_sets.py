"""Build every preset's series into one long table ``(report, profile, keys..., ds, y, w)``.

All aggregated series come from two hourly sums of the facts, by application and by host, each
built in one scan however many presets use it. Only raw series scan the facts themselves. ``w``
is the multiplicity of a point: raw builders keep repeated rows, which are folded into one
weighted point so a hot series costs one row per stamp.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.functions.columns import DAY_MS, HOUR_MS, epoch_to_ts
from flowcast.operators import catalog as cat
from flowcast.operators import series as S
from flowcast.operators.joins import restrict_to_catalog
from flowcast.plans.presets import ReportSpec
from flowcast.plans.series_keys import Key, keys_of, matches, rows_for
from flowcast.schema import SERIES_KEYS
from flowcast.session import run_folder, shared_dir

GROUP = ["report", "profile", *SERIES_KEYS]

_MEASURE = {
    "rsp_by_target": "app_rsp_time", "rsp_by_app": "app_rsp_time", "apps_by_source": "app_count",
    "users_by_app": "user_count", "bw_by_target": "bw", "bw_by_target_app": "bw",
    "users_by_location": "user_count", "bw_by_location": "bw", "users_by_source": "user_count",
    "bw_by_source": "bw", "bw_by_app": "bw",
}


#: The hourly sums that each aggregated series comes from, and their keys.
SUM_KEYS = {"application": ["source", "application"], "host": ["source", "target_address", "target_attribute_id"]}
SUMS = {
    "rsp_by_app": "application", "apps_by_source": "application", "users_by_app": "application",
    "bw_by_source": "application", "bw_by_app": "application",
    "bw_by_target": "host", "users_by_source": "host", "users_by_location": "host", "bw_by_location": "host",
}


def row_filter(spec: ReportSpec, tracked: bool = True) -> Column:
    """Whether a fact passes a preset's row filters, that on applications only if ``tracked``."""
    tests = [F.lit(True)]
    if spec.rsp:
        tests.append(S.is_measured("app_rsp_time"))
    if spec.bytes:
        tests.append(S.is_measured("byte_count"))
    if spec.tracked and tracked:
        tests.append(S.is_tracked())
    return reduce(and_, tests)


def _tag(spec: ReportSpec) -> str:
    """Names the sums of facts that pass the same filters; sums by application are filtered by it later."""
    on = {"rsp": spec.rsp, "bytes": spec.bytes, "tracked": spec.tracked and SUMS[spec.builder] == "host"}
    return "_".join(["", *(name for name, used in on.items() if used)])


def hourly_sums(facts: DataFrame, specs: list[ReportSpec], by: str) -> DataFrame:
    """What ``specs`` need of the facts, for each key of ``SUM_KEYS[by]`` and stamp, in one scan."""
    measures = {}
    for spec in specs:
        kept, tag = row_filter(spec, tracked=by == "host"), _tag(spec)
        measures[f"rows{tag}"] = F.count_if(kept)
        if _MEASURE[spec.builder] == "bw":
            measures[f"byte_count{tag}"] = F.sum(F.when(kept, F.col("byte_count")))
        elif spec.builder == "users_by_app":
            measures[f"user_count{tag}"] = F.count_distinct(F.when(kept, F.col("target_address")))
        elif spec.builder == "rsp_by_app":
            measures[f"app_rsp_time{tag}"] = F.avg(F.when(kept, F.col("app_rsp_time").cast("double")))
    rows = facts.where(reduce(or_, [row_filter(s) for s in specs]))
    return rows.groupBy(*SUM_KEYS[by], "time_stamp").agg(*[m.alias(name) for name, m in measures.items()])


def _rows(spec: ReportSpec, facts: DataFrame, sums: dict[str, DataFrame]) -> DataFrame:
    """The facts that count for a preset, summed by hour unless its series is raw."""
    if spec.builder not in SUMS:
        return facts.where(row_filter(spec))
    by, tag = SUMS[spec.builder], _tag(spec)
    rows = sums[by].where(F.col(f"rows{tag}") > 0)
    if spec.tracked and by == "application":
        rows = S.tracked(rows)
    measures = [F.col(f"{m}{tag}").alias(m) for m in ("byte_count", "user_count", "app_rsp_time") if f"{m}{tag}" in rows.columns]
    return rows.select(*SUM_KEYS[by], "time_stamp", *measures)


def _build(spec: ReportSpec, rows: DataFrame, hosts: DataFrame | None) -> DataFrame:
    measure = _MEASURE[spec.builder]
    if spec.builder in ("users_by_app", "rsp_by_app"):
        series = rows.select(*spec.keys, epoch_to_ts("time_stamp").alias("ds"), measure)
        return series if measure == "user_count" else series.where(S.is_measured(measure))
    builder = getattr(S, spec.builder)
    return builder(rows, hosts) if "location" in spec.keys else builder(rows)


def preset_series(spec: ReportSpec, facts: DataFrame, sums: dict[str, DataFrame], hosts: DataFrame | None = None,
                  catalog: DataFrame | None = None, weighted: bool = True, catalog_cap: int = 100) -> DataFrame:
    """One preset's series after its builder and filters, before gates and masks.

    Output columns: report, profile, source, application, target_address,
    location, ds, y and (when ``weighted``) w. Keys the report does not
    use are NULL.
    """
    rows = _rows(spec, facts, sums)
    if spec.catalog == "keys":
        rows = restrict_to_catalog(rows, catalog, ["source", "application", "target_address"], bound=catalog_cap)
    elif spec.catalog == "applications":
        rows = restrict_to_catalog(rows, cat.catalog_applications(catalog, 10), ["application"], bound=10)
    elif spec.catalog == "sources_top_targets":
        rows = restrict_to_catalog(rows, cat.catalog_sources(catalog, 2), ["source"], bound=2)
    built = _build(spec, rows, hosts).withColumn("y", F.col(_MEASURE[spec.builder]).cast("double"))
    if spec.nonzero == "ne":
        built = built.where(F.col("y").isNotNull() & (F.col("y") != 0))
    elif spec.nonzero == "gt":
        built = built.where(F.col("y") > 0)
    if spec.catalog == "sources_top_targets":
        # Targets are ranked per source, so ranking only the two chosen sources' points
        # gives exactly their top targets: at most 2 x 100 rows.
        built = restrict_to_catalog(built, cat.most_points(built), ["source", "target_address"], bound=200)
    if "location" in spec.keys:
        built = built.where(F.col("location").isNotNull())
    keys = list(spec.keys)
    if spec.daily_peak:
        built = S.resample_peak(built, keys, "y", daily=True)
    out = built.select(*keys, "ds", "y")
    if weighted:
        if spec.raw:
            out = out.groupBy(*keys, "ds", "y").agg(F.count(F.lit(1)).alias("w"))
        else:
            out = out.withColumn("w", F.lit(1).cast("bigint"))
    cols = [F.lit(spec.report).alias("report"), F.lit(spec.profile).alias("profile")]
    for k in SERIES_KEYS:
        cols.append(F.col(k) if k in keys else F.lit(None).cast("string").alias(k))
    cols += [F.col("ds"), F.col("y")]
    if weighted:
        cols.append(F.col("w"))
    return out.select(*cols)


def with_spec_columns(df: DataFrame, spec: ReportSpec) -> DataFrame:
    """Attach the preset's gate, split and mask parameters as literal columns."""
    step_ms = HOUR_MS if spec.step == "hour" else DAY_MS
    return df.select(
        "*",
        F.lit(spec.limit).cast("bigint").alias("_limit"),
        F.lit(spec.delay).cast("bigint").alias("_delay"),
        F.lit(step_ms).cast("bigint").alias("_step_ms"),
        F.lit(spec.tail).cast("bigint").alias("_tail"),
        F.lit(spec.min_valid).cast("bigint").alias("_min_valid"),
        F.lit(spec.mask).cast("string").alias("_mask_train"),
        F.lit(spec.mask if spec.mask_forecast else None).cast("string").alias("_mask_fit"),
    )


def series_for(specs: list[ReportSpec], facts: DataFrame, hosts: DataFrame, deny: DataFrame,
               weighted: bool = True, spec_columns: bool = False, catalog_limit: int = 1400,
               catalog: DataFrame | None = None, chosen: list[Key] | None = None) -> DataFrame:
    """Union of several presets' series, or of those among them that the keys ``chosen`` pick.

    The catalog (at most 100 rows) is checkpointed and hourly sums that several presets use are
    written to the run's folder, so the presets share them instead of scanning the facts again.
    """
    spark = facts.sparkSession
    if any(s.catalog for s in specs) and catalog is None:
        shared_dir(spark)
        catalog = cat.series_catalog(facts, deny, limit=catalog_limit).checkpoint(eager=True)
    sums = {}
    for by in SUM_KEYS:
        users = [s for s in specs if SUMS.get(s.builder) == by]
        if users:
            sums[by] = hourly_sums(facts if chosen is None else rows_for(facts, hosts, users, chosen), users, by)
        if len(users) > 1:
            folder = run_folder(spark, f"sums-by-{by}")
            sums[by].write.parquet(folder)
            sums[by] = spark.read.parquet(folder)
    parts = []
    for spec in specs:
        rows = facts if chosen is None or spec.builder in SUMS else rows_for(facts, hosts, [spec], chosen)
        part = preset_series(spec, rows, sums, hosts, catalog, weighted=weighted)
        if chosen is not None:
            part = part.where(matches(keys_of(spec, chosen)))
        parts.append(with_spec_columns(part, spec) if spec_columns else part)
    return reduce(DataFrame.unionByName, parts)
