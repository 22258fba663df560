"""Chosen series equal those built without keys, and their keys reach the scan."""

import re

import pytest
from pyspark.sql import functions as F

from flowcast.plans import presets as P
from flowcast.plans.report_jobs import _on_demand_spec
from flowcast.plans.series_sets import series_for
from flowcast.sources.tables import read_deny_list, read_facts, read_hosts


def build(spark, data, reports, keys):
    specs = [_on_demand_spec(s) for s in P.presets(P.HOURLY, reports)]
    return series_for(specs, read_facts(spark, data), read_hosts(spark, data), read_deny_list(spark, data), chosen=keys)


@pytest.fixture(scope="module")
def whole(spark, sf01):
    return build(spark, sf01, None, None).cache()


def fits(key):
    tests = [F.col(c) == v for c, v in key.items()]
    return F.expr("true") if not tests else tests[0] if len(tests) == 1 else tests[0] & tests[1] if len(tests) == 2 else tests[0] & tests[1] & tests[2]


def test_chosen_series_equal_whole_ones(spark, sf01, whole):
    busy = whole.where("report = 'p1'").groupBy("source", "application", "target_address").count().orderBy(F.desc("count"), "source", "application", "target_address")
    first, second = (r.asDict() for r in busy.drop("count").limit(2).collect())
    place = whole.where("report = 'p6'").agg(F.max("location")).first()[0]
    other = {"source": second["source"], "target_address": second["target_address"]}
    keys = [first, other, {"location": place}, {"source": first["source"]}, {"source": "nowhere", "application": "DNS"}]
    for reports in (["p1"], ["p4", "p5"], ["p2", "p3", "p6", "p7", "p8", "p9"]):
        some = build(spark, sf01, reports, keys)
        wanted = whole.where(F.col("report").isin(reports)).where(
            (fits(first) | fits(other) | fits({"location": place}) | fits({"source": first["source"]})))
        assert some.count() == wanted.count() > 0 and some.exceptAll(wanted).isEmpty()


def test_keys_that_fit_no_report_pick_nothing(spark, sf01):
    assert build(spark, sf01, ["p9"], [{"location": "x"}, {"source": "a", "application": "b"}]).isEmpty()
    assert build(spark, sf01, ["p9"], []).isEmpty()


@pytest.mark.parametrize("report", ["p1", "p3", "p8"])
def test_keys_are_pushed_to_one_scan(spark, sf01, report, capsys):
    key = {"source": "10.0.0.1", "application": "DNS", "target_address": "h/"}
    key = {c: v for c, v in key.items() if c in P.preset(report, P.HOURLY).keys}
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    build(spark, sf01, [report], [key]).explain("formatted")
    scans = re.findall(r"PushedFilters: \[(.*)\]", capsys.readouterr().out)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert len(scans) == 1 and all(f"EqualTo({c},{v})" in scans[0] for c, v in key.items()), scans
