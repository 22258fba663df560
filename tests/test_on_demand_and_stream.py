"""On-demand forecasts for chosen keys, JSON bundles, and the exactly-once streaming ingest."""

import json

from pyspark.sql import functions as F

from flowcast.plans import report_jobs
from flowcast.plans.publish import export_csv
from flowcast.session import run_folder
from flowcast.sources import ingest_jobs
from flowcast.sources.tables import read_table


def test_on_demand_forecasts_only_long_series(spark, sf01):
    sources = [r["source"] for r in read_table(spark, sf01, "appid_datapoint").select("source").distinct().collect()]
    keys = [{"source": s} for s in sources] + [{"source": "no-such-collector"}]
    run = report_jobs.forecast_on_demand_run(spark, sf01, report="p9", keys=keys, model="mean")
    history = run.history.groupBy("source").count().collect()
    assert {r["source"] for r in history} <= set(sources)
    fc = run.forecast.groupBy("source").count().collect()
    long = {r["source"] for r in run.history.where(F.col("y") > 0).groupBy("source").count().where("count > 1400").collect()}
    assert {r["source"] for r in fc} == long
    assert all(r["count"] == 24 for r in fc)


def test_on_demand_keys_fit_each_report(spark, sf01):
    whole = report_jobs.forecast_on_demand_run(spark, sf01, report=["p2", "p6", "p9"], model="mean").history.cache()
    place = whole.where("report = 'p6' and location is not null").agg(F.min("location")).first()[0]
    source = whole.where("report = 'p9'").agg(F.min("source")).first()[0]
    keys = [{"location": place}, {"source": source}, {"source": source, "application": "DNS"}]
    some = report_jobs.forecast_on_demand_run(spark, sf01, report=["p2", "p6", "p9"], keys=keys, model="mean").history
    expected = whole.where((F.col("location") == place) | (F.col("source") == source))
    assert some.count() == expected.count() > 0 and some.exceptAll(expected).isEmpty()


def test_csv_round_trip_keeps_outer_spaces(spark):
    rows = [(" a ", 1), ("", 2), (None, 3), ('x,"y"\n z ', 4)]
    out = export_csv(spark, spark.createDataFrame(rows, "t string, n int"), f"{run_folder(spark, 't-csv')}/out")
    assert sorted(map(tuple, out.collect()), key=lambda r: r[1]) == rows


def test_json_bundle_per_series(spark, sf01):
    bundles = report_jobs.export_json_bundle(spark, sf01, report="p8")
    rows = bundles.collect()
    assert rows
    doc = json.loads(rows[0]["bundle"])
    assert set(doc) <= {"eval_df", "analysis_df", "forecast_df", "data"} and "data" in doc


def test_stream_ingest_is_exactly_once(spark, sf01):
    folder = run_folder(spark, "t-stream")
    first = ingest_jobs.ingest_stream(spark, sf01, store_dir=folder).count()
    again = ingest_jobs.ingest_stream(spark, sf01, store_dir=folder).count()
    hw = read_table(spark, sf01, "appid_datapoint").agg(F.max("time_stamp")).first()[0]
    expected = read_table(spark, sf01, "datapoint_backlog").where(F.col("time_stamp") > hw).count()
    assert first == again == expected


def test_batch_and_stream_ingest_share_a_store(spark, sf01):
    folder = run_folder(spark, "t-shared")
    batch = ingest_jobs.ingest_incremental(spark, sf01, store_dir=folder)
    stream = ingest_jobs.ingest_stream(spark, sf01, store_dir=folder)
    assert stream.count() == batch.count() > 0 and stream.exceptAll(batch).isEmpty()
    assert ingest_jobs.ingest_incremental(spark, sf01).exceptAll(batch).isEmpty()
