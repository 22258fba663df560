"""Stores, ingest reruns, retention, exports and publishing behave as round trips."""

import csv
import io

from pyspark.sql import functions as F

from flowcast.plans import publish as pub
from flowcast.plans import report_jobs
from flowcast.schema import ACCURACY_COLUMNS
from flowcast.session import run_folder
from flowcast.sources import exports, ingest_jobs
from flowcast.sources.tables import read_table


def test_incremental_rerun_adds_nothing(spark, sf01):
    folder = run_folder(spark, "t-ingest")
    first = ingest_jobs.ingest_incremental(spark, sf01, store_dir=folder).count()
    again = ingest_jobs.ingest_incremental(spark, sf01, store_dir=folder).count()
    assert first == again > 0
    store = spark.read.parquet(f"{folder}/appid_datapoint")
    base = read_table(spark, sf01, "appid_datapoint").count()
    assert store.count() == base + first


def test_backfill_rerun_replaces(spark, sf01):
    folder = run_folder(spark, "t-backfill")
    a = ingest_jobs.ingest_backfill(spark, sf01, store_dir=folder).count()
    b = ingest_jobs.ingest_backfill(spark, sf01, store_dir=folder).count()
    assert a == b > 0
    assert spark.read.parquet(f"{folder}/appid_attribute").count() > 0


def test_retention_is_idempotent(spark, sf01):
    folder = run_folder(spark, "t-retain")
    once = ingest_jobs.retain_recent(spark, sf01, store_dir=folder)
    n1 = once.count()
    lo = once.agg(F.min("time_stamp"), F.max("time_stamp")).first()
    assert lo[1] - lo[0] <= 90 * 86_400_000
    twice = ingest_jobs.retain_recent(spark, sf01, store_dir=folder).count()
    assert n1 == twice


def test_scan_csv_matches_python_csv(spark, odd):
    lines = read_table(spark, odd, "export_lines").where(F.col("file_name").endswith(".csv")).toPandas()
    expected = []
    for _, grp in lines.groupby("file_name"):
        grp = grp.sort_values("line_no")
        header = next(csv.reader([grp.line.iloc[0]]))
        for line in grp.line.iloc[1:]:
            fields = next(csv.reader(io.StringIO(line)), [])
            if len(fields) == len(header):
                expected.append(tuple(None if f == "" else f for f in fields))
    got = ingest_jobs.scan_csv(spark, odd)
    rows = [tuple(None if v is None else str(v) for v in r) for r in got.collect()]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)
    assert dict(got.dtypes)["attribute_id"] == "bigint"


def test_dump_counts_add_up(spark, odd):
    lines = read_table(spark, odd, "export_lines")
    result = exports.dump_to_parquet(lines, run_folder(spark, "t-dump"))
    assert result.parsed + result.quarantined == lines.where(F.col("file_name").endswith(".tsv")).count()
    assert result.quarantined > 0


def test_export_csv_round_trip(spark, sf01):
    # made-up text with commas, quotes and a line break, plus NULL and empty strings
    df = spark.createDataFrame([("a,b", 'say "hi"', 1.2345678901234567, None),
                                ("line\nbreak", "", None, 3)],
                               "s string, t string, x double, n bigint")
    back = pub.export_csv(spark, df, f"{run_folder(spark, 't-csv')}/out")
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_publish_metrics_twice_equals_once(spark, sf01):
    path = f"{run_folder(spark, 't-pub')}/history"
    a = report_jobs.publish_metrics_history(spark, sf01, path=None).count()
    pub.seed_accuracy_store(spark, path, read_table(spark, sf01, "accuracy_history"))
    b = report_jobs.publish_metrics_history(spark, sf01, path=path).count()
    c = report_jobs.publish_metrics_history(spark, sf01, path=path).count()
    assert a == b == c
    fresh = report_jobs.publish_metrics_history(spark, sf01, path=path, reset=True)
    assert fresh.count() == report_jobs.mean_baseline(spark, sf01).count()


def test_publish_latest_keeps_only_newest(spark):
    path = f"{run_folder(spark, 't-latest')}/forecast"
    old = spark.createDataFrame([("s", 1.0)], "source string, yhat double")
    new = spark.createDataFrame([("s", 2.0), ("t", 3.0)], "source string, yhat double")
    pub.publish_latest(spark, path, old, "2026-08-29")
    out = pub.publish_latest(spark, path, new, "2026-08-30")
    assert out.count() == 2 and out.select("run_date").distinct().count() == 1


def test_rerun_without_rows_clears_the_run(spark):
    path = f"{run_folder(spark, 't-rerun')}/history"
    columns = [c for c, _ in ACCURACY_COLUMNS]
    rows = spark.createDataFrame([("p1", "daily", 5), ("p2", "daily", 6)], "report string, profile string, length bigint")
    rows = rows.select(*[F.lit("2026-08-30") if c == "run_date" else F.col(c) if c in rows.columns else F.lit(None) for c in columns]).toDF(*columns)
    assert pub.publish_metrics(spark, path, rows).count() == 2
    left = pub.publish_metrics(spark, path, rows.limit(0), runs=[("p1", "daily", "2026-08-30")])
    assert [r["report"] for r in left.collect()] == ["p2"]


def test_published_report_feeds_the_views(spark, sf01):
    home = run_folder(spark, "t-home")
    once = report_jobs.publish_report(spark, sf01, home=home, model="mean")
    first = {tuple(r) for r in once.collect()}
    again = report_jobs.publish_report(spark, sf01, home=home, model="mean")
    assert first == {tuple(r) for r in again.collect()}
    assert {r[0] for r in first} == {"evaluation", "forecast", "history", "metrics"}
    history = pub.read_results(spark, home, "history").groupBy("location").count().collect()
    assert history and {r["count"] for r in history} == {90}
    view = report_jobs.forecast_view(spark, sf01, report="p7", profile="short48", home=home)
    assert view.where("part = 'forecast'").count() == 48 * len(history)
    scored = report_jobs.evaluation_view(spark, sf01, report="p7", profile="short48", home=home)
    assert scored.where("part = 'holdout' and test_rmse is null").isEmpty() and not scored.isEmpty()


def test_second_nightly_run_of_a_date_changes_nothing(spark, sf01):
    home = run_folder(spark, "t-nights")
    tables = []
    for _ in range(2):
        ledger = report_jobs.run_suite(spark, sf01, home=home, model="mean")
        assert ledger.count() == 16
        metrics = pub.read_accuracy_store(spark, f"{home}/published/accuracy_history").drop("total_run_time")
        tables.append(sorted(map(tuple, metrics.collect()), key=repr))
    assert tables[0] == tables[1] != []
    assert spark.read.parquet(f"{home}/published/failed_fits").isEmpty()
    assert spark.read.parquet(f"{home}/ledger").count() == 16
    stored = spark.read.parquet(f"{home}/store/appid_datapoint").agg(F.min("time_stamp"), F.max("time_stamp")).first()
    assert 89 * 86_400_000 < stored[1] - stored[0] <= 90 * 86_400_000
