"""Jobs over the whole traffic move and write its rows no more often than they need."""

from collections import Counter

from pyspark.sql import functions as F

from flowcast import session
from flowcast.plans import presets, report_jobs, upkeep_jobs
from flowcast.plans.publish import json_bundles
from flowcast.plans.reports import long_enough
from flowcast.plans.series_sets import GROUP
from flowcast.schema import HOST_COLUMNS
from flowcast.session import run_folder
from flowcast.sources.day_table import DayTable, with_day
from flowcast.sources.tables import read_facts


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_rollup_copies_no_traffic_row_for_its_levels(spark, sf01):
    steps = plan(upkeep_jobs.usage_rollup(spark, sf01))
    assert "Aggregate" in steps and "Expand" not in steps and "Generate" not in steps


def test_a_stored_day_is_written_by_one_task(spark):
    ids = spark.range(0, 240, numPartitions=6)
    rows = ids.select(*[(F.col("id") % 4 * 86_400_000 if c == "time_stamp" else F.lit(None)).cast(t).alias(c) for c, t in HOST_COLUMNS])
    table = DayTable(spark, run_folder(spark, "t-days"), HOST_COLUMNS)
    table.load(rows)
    files = Counter(r.day for r in table.read().select("day", F.input_file_name().alias("file")).distinct().collect())
    assert table.read().count() == 240 and sorted(files.values()) == [1, 1, 1, 1]


def test_a_large_day_from_one_file_is_written_by_many_tasks(spark):
    ids = spark.range(0, 200_000, numPartitions=1)
    rows = ids.select(*[(F.lit(0) if c == "time_stamp" else F.xxhash64("id")).cast(t).alias(c) for c, t in HOST_COLUMNS])
    table = DayTable(spark, run_folder(spark, "t-large-day"), HOST_COLUMNS)
    table.load(rows)
    assert table.read().count() == 200_000 and len(table.read().inputFiles()) > 2


def test_a_repair_sorts_no_whole_files(spark, sf01):
    steps = plan(upkeep_jobs.by_key(with_day(read_facts(spark, sf01)), F.min(F.struct("byte_count", "zone"))))
    assert steps.count("Exchange") == 1 and steps.rindex("Aggregate") < steps.index("Exchange")


def test_documents_gather_each_row_once(spark):
    history = spark.createDataFrame([("a", 1, 2.0), ("a", 0, None), (None, 5, 1.0)], "k string, ds int, y double")
    ahead = spark.createDataFrame([(None, 6, 3.0)], "k string, ds int, yhat double")
    made = json_bundles(["k"], forecast=ahead, data=history)
    steps = plan(made)
    assert steps.count("Exchange") == 1 and "Join" not in steps
    assert {r.k: r.bundle for r in made.collect()} == {
        "a": '{"data":[{"ds":0},{"ds":1,"y":2.0}]}', None: '{"forecast":[{"ds":6,"yhat":3.0}],"data":[{"ds":5,"y":1.0}]}'}


def test_rows_of_documents_are_gathered_only_where_their_series_is(spark):
    rows = spark.range(100).select((F.col("id") % 7).alias("k"), "id")
    made = json_bundles(["k"], 5, data=rows)
    steps = plan(made)
    assert steps.count("Exchange") == 1 and steps.rindex("Aggregate") < steps.index("Exchange")
    assert made.count() == 7


def test_more_series_are_prepared_by_more_tasks(spark, sf01, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    run = report_jobs.run_profile(spark, sf01, presets.SHORT48, ["p10"], model="mean")
    assert len(run.fitted.inputFiles()) > 8


def test_only_series_that_pass_their_gate_go_on_to_the_fits(spark):
    # made-up series: name, points, gate, tail
    sizes = [("short", 3, 3, None), ("long", 4, 3, None), ("no tail", 4, 3, 5), ("tail", 5, 3, 5)]
    rows = [(name, limit, tail, 1) for name, n, limit, tail in sizes for _ in range(n)]
    series = spark.createDataFrame(rows, "report string, _limit long, _tail long, w long").select(
        *[F.col(c) if c == "report" else F.lit(None).cast("string").alias(c) for c in GROUP], "_limit", "_tail", "w")
    kept = long_enough(series, run_folder(spark, "t-long"))
    assert Counter(r.report for r in kept.collect()) == {"long": 4, "tail": 5}
