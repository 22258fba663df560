"""The paged-read predicates cover every row exactly once, NULL and out-of-range stamps included."""

from pyspark.sql import functions as F

from flowcast.sources.jdbc import hour_predicates
from flowcast.sources.tables import read_facts


def test_pages_partition_the_table(spark, odd):
    facts = read_facts(spark, odd).select("time_stamp")
    lo, hi = facts.agg(F.min("time_stamp"), F.max("time_stamp")).first()
    preds = hour_predicates("time_stamp", lo + 7 * 3_600_000, hi - 5 * 3_600_000, hours_per_page=24 * 7)
    pages = [facts.where(p).count() for p in preds]
    assert sum(pages) == facts.count()
    tagged = facts.select(sum(F.when(F.expr(p), 1).otherwise(0) for p in preds).alias("hits"))
    assert tagged.where(F.col("hits") != 1).count() == 0
