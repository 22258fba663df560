"""Connected components of links between many nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); a component's name is its smallest node.

    Each round points the larger neighbours of every node at its smallest one, then does the
    same among the smaller ones, until all nodes point at the smallest of their component. The
    links never grow in number; each round is written to ``folder``, so a lost executor costs
    no more than a round.
    """
    spark = links.sparkSession
    steps, state = 0, None
    edges = links.where("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).distinct()
    while True:
        edges.write.parquet(f"{folder}/round-{steps}")
        edges = spark.read.parquet(f"{folder}/round-{steps}")
        seen = tuple(edges.select(F.count("*"), F.sum(F.xxhash64("v", "m").cast("decimal(38,0)"))).first())
        if seen == state or not seen[0]:
            return edges.select(F.col("v").alias("node"), F.col("m").alias("component")).unionAll(
                edges.select(F.col("m").alias("node"), F.col("m").alias("component")).distinct())
        state, steps = seen, steps + 1
        both = edges.unionAll(edges.select(F.col("m").alias("v"), F.col("v").alias("m")))
        least = both.groupBy("v").agg(F.least(F.min("m"), F.col("v")).alias("least"))
        large = both.join(least, "v").where("m > v").select(F.col("m").alias("v"), F.col("least").alias("m")).distinct()
        low = large.groupBy("v").agg(F.min("m").alias("least"))
        edges = (large.join(low, "v").select(F.explode(F.array(F.struct(F.col("m").alias("v"), F.col("least").alias("m")), F.struct("v", F.col("least").alias("m")))).alias("e"))
                 .select("e.*").where("v != m").distinct())
