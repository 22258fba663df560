"""Publishing result tables: the accuracy history, the latest forecast, CSV and JSON exports.

Tables are partitioned by ``run_date`` (and report and profile for the
accuracy history) and written with Spark's partition-overwrite modes, so
publishing the same run twice leaves the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.schema import ACCURACY_COLUMNS, ddl
from flowcast.session import spread_groups

ACCURACY_PARTITIONS = ["run_date", "report", "profile"]
# Length in the row that stands for a run in the accuracy history, so that a run without series has a partition too.
NO_SERIES = -1
RESULTS = ["evaluation", "forecast", "history"]


def _dynamic(spark: SparkSession):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def _static(spark: SparkSession):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")


def read_accuracy_store(spark: SparkSession, path: str) -> DataFrame:
    kept = spark.read.schema(ddl(ACCURACY_COLUMNS)).parquet(path).select(*[c for c, _ in ACCURACY_COLUMNS])
    return kept.where(~F.col("length").eqNullSafe(NO_SERIES))


def publish_metrics(spark: SparkSession, path: str, rows: DataFrame, reset: bool = False,
                    runs: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Add a run's metric rows to the accuracy history at ``path``.

    Earlier runs stay as they are; rows of the same report, profile and run
    date are replaced, so a same-day rerun overwrites instead of adding.
    ``runs`` names the published runs (report, profile, run date), whose old rows go even
    if there are no new ones. ``reset`` empties the history first.
    """
    out = rows.select(*[F.col(c).cast(t).alias(c) for c, t in ACCURACY_COLUMNS])
    if runs:
        marks = spark.createDataFrame(runs, "report string, profile string, run_date string").withColumn("length", F.lit(NO_SERIES))
        out = out.unionByName(marks.select(*[(F.col(c) if c in marks.columns else F.lit(None)).cast(t).alias(c) for c, t in ACCURACY_COLUMNS]))
    writer = out.write.partitionBy(*ACCURACY_PARTITIONS).mode("overwrite")
    if reset:
        _static(spark)
    else:
        _dynamic(spark)
    try:
        writer.parquet(path)
    finally:
        _static(spark)
    return read_accuracy_store(spark, path)


def seed_accuracy_store(spark: SparkSession, path: str, history: DataFrame) -> None:
    """Write an existing accuracy history as a partitioned store (used when moving it to a new place)."""
    publish_metrics(spark, path, history, reset=True)


def publish_latest(spark: SparkSession, path: str, rows: DataFrame, run_date: str) -> DataFrame:
    """Publish a forecast so that only this run's rows remain, in its ``run_date`` partition."""
    stamped = rows.withColumn("run_date", F.to_date(F.lit(run_date)))
    _static(spark)
    stamped.write.partitionBy("run_date").mode("overwrite").parquet(path)
    return spark.read.schema(stamped.schema).parquet(path).select(*stamped.columns)


def replace_run(rows: DataFrame, path: str, run_date: str) -> None:
    """Put a run's rows in place of all that the table at ``path`` holds of that run date."""
    if rows.isEmpty():
        rows.write.mode("overwrite").parquet(f"{path}/run_date={run_date}")
        return
    (rows.withColumn("run_date", F.to_date(F.lit(run_date))).write.partitionBy("run_date")
     .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path))


def publish_results(spark: SparkSession, home: str, report: str, profile: str, **tables: DataFrame) -> None:
    """Put a run's ``evaluation``, ``forecast`` and ``history`` into the standing tables under ``home``.

    They replace all rows of that report and profile, also if there are no new ones; other
    reports stay as they are.
    """
    run = spark.createDataFrame([(report, profile)], "report string, profile string")
    for name in RESULTS:
        (tables[name].unionByName(run, allowMissingColumns=True).write.partitionBy("report", "profile")
         .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(f"{home}/{name}"))


def read_results(spark: SparkSession, home: str, name: str) -> DataFrame:
    """A standing result table; the rows that only stand for a run are left out."""
    return spark.read.parquet(f"{home}/{name}").where(F.col("ds").isNotNull())


# Marks a quoted empty field while reading CSV, so it is not mistaken for NULL.
_EMPTY_MARK = "\u0000empty\u0000"


def export_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headered CSV and read it back with the same schema.

    NULL is written as an empty unquoted field and the empty string as
    quoted ``""`` (Spark's defaults), so the two stay apart on the way back;
    doubles keep every digit; quotes, commas and line breaks survive in
    quoted fields, and outer white space stays.
    """
    spaces = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df.write.mode("overwrite").options(header="true", escape='"', **spaces).csv(path)
    back = (spark.read.options(**spaces).schema(df.schema).option("header", "true").option("escape", '"')
            .option("multiLine", "true").option("emptyValue", _EMPTY_MARK).csv(path))
    fixed = [F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
             if f.dataType.simpleString() == "string" else F.col(f.name) for f in df.schema.fields]
    return back.select(*fixed)


def json_bundles(keys: list[str], tasks: int | None = None, **tables: DataFrame) -> DataFrame:
    """One JSON document per series holding each table's rows for that series.

    The rows of all tables are dealt out by series key to ``tasks`` tasks and gathered there in one go
    (a series is bounded by its time steps, never by raw row volume). Keys that a report does not use (NULL) are equal, and a
    table without rows for a series is left out of its document.
    """
    rows = [df.select(*keys, F.struct(*[c for c in df.columns if c not in keys]).alias(name)) for name, df in tables.items()]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    out = spread_groups(together, keys, tasks).groupBy(*keys).agg(*[F.sort_array(F.collect_list(name)).alias(name) for name in tables])
    return out.select(*keys, F.to_json(F.struct(*[F.when(F.size(n) > 0, F.col(n)).alias(n) for n in tables])).alias("bundle"))
