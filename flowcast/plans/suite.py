"""The nightly run: gate on the beta switch, ingest, trim, then run and publish the daily reports.

One run folder (``home``) keeps the stores, the published tables and the
ledger, so the next night continues from them. All sixteen daily and
short-history reports run as one job over the trimmed store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.plans import presets as P
from flowcast.plans import publish as pub
from flowcast.plans.reports import run_reports
from flowcast.schema import ACCURACY_COLUMNS
from flowcast.session import run_folder
from flowcast.sources import ingest as I
from flowcast.sources.ingest_jobs import stores

# Option values that switch the nightly run on.
BETA_KEY = "BetaOptions.betaFeatures"
BETA_ON = ["true", "True", "TRUE"]


def beta_enabled(options: DataFrame) -> bool:
    """Whether the key-value options switch the nightly run on."""
    hit = options.where((F.col("optionkey") == BETA_KEY) & F.col("optionvalue").isin(BETA_ON)).limit(1)
    return hit.count() > 0


def nightly(spark: SparkSession, home: str, options: DataFrame, fact_source: DataFrame,
            host_source: DataFrame, deny: DataFrame, run_date: str, seed_facts: DataFrame | None = None,
            seed_hosts: DataFrame | None = None, model: str | None = None) -> DataFrame:
    """Run the nightly job; returns this run's ledger rows (none when the switch is off)."""
    ledger_schema = "report string, run_date date, run_time double"
    if not beta_enabled(options):
        return spark.createDataFrame([], ledger_schema)
    _, facts, hosts = stores(spark, f"{home}/store")
    for table, seed, source in ((hosts, seed_hosts, host_source), (facts, seed_facts, fact_source)):
        if seed is not None and table.high_water() is None:
            table.load(seed)
        I.ingest_incremental(table, source, run_date)
    I.retain(facts)
    specs = P.presets(P.DAILY) + P.presets(P.SHORT48)
    fact_rows = facts.read().drop("day")
    host_rows = hosts.read().drop("day")
    run = run_reports(spark, specs, fact_rows, host_rows, deny, run_folder(spark, "nightly"), run_date, model=model)
    metrics = run.metrics.select(
        *[F.col(c).cast(t).alias(c) if c in run.metrics.columns else F.lit(None).cast(t).alias(c)
          for c, t in ACCURACY_COLUMNS])
    runs = [(s.report, s.profile, run_date) for s in specs]
    pub.publish_metrics(spark, f"{home}/published/accuracy_history", metrics, runs=runs)
    pub.replace_run(run.failed, f"{home}/published/failed_fits", run_date)
    forecast = run.forecast.drop("run_date")
    pub.replace_run(forecast, f"{home}/published/forecast_history", run_date)
    pub.publish_latest(spark, f"{home}/published/forecast", forecast, run_date)
    minutes = max(run.minutes, 1e-6)
    ledger = spark.createDataFrame([(s.ledger_name, minutes) for s in specs], "report string, run_time double")
    pub.replace_run(ledger, f"{home}/ledger", run_date)
    return (spark.read.parquet(f"{home}/ledger").where(F.col("run_date") == F.to_date(F.lit(run_date)))
            .select("report", "run_date", "run_time"))
