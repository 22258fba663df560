"""Exact quantiles of very large groups without sending a group to one task.

Spark's exact ``percentile`` merges every distinct value of a group in one task. Here the values
are counted, ordered by range partitions and numbered with the rows of earlier partitions as an
offset. Only the partitions that hold a wanted position are looked at again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.session import run_folder


def exact_quantiles(long: DataFrame, group: str, value: str, qs: list[float], partitions: int | None = None) -> DataFrame:
    """(group, q, value) for every group and wanted quantile; NULL values are ignored.

    Positions between two values are interpolated linearly, as ``percentile`` does.
    """
    spark = long.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = run_folder(spark, "quantiles")
    values = long.where(F.col(value).isNotNull()).select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
    (values.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
     .repartitionByRange(parts, "g", "v").withColumn("part", F.spark_partition_id()).write.parquet(folder))
    counts = spark.read.parquet(folder)

    in_order = Window.partitionBy("g").orderBy("part")
    offsets = (counts.groupBy("g", "part").agg(F.sum("c").alias("size"))  # one row for each group and partition
               .withColumn("before", F.sum("size").over(in_order) - F.col("size"))
               .withColumn("n", F.sum("size").over(Window.partitionBy("g"))))
    wanted = F.explode(F.array(*[F.lit(float(q)) for q in qs]))
    position = F.col("q") * (F.col("n") - 1)
    low = F.floor(position)
    ends = F.array(F.struct(low.alias("rank"), (1 - (position - low)).alias("share")),
                   F.struct((low + 1).alias("rank"), (position - low).alias("share")))
    places = (offsets.withColumn("q", wanted).withColumn("end", F.explode(ends)).select("g", "part", "q", "end.*", "before", "size")
              .where("share > 0 and rank >= before and rank < before + size"))

    upto = F.sum("c").over(Window.partitionBy("g", "part").orderBy("v"))
    ranked = (counts.join(places.select("g", "part", "before").distinct(), ["g", "part"])
              .select("g", "part", "v", (F.col("before") + upto).alias("upto"), "c"))
    hits = places.select("g", "part", "q", "rank", "share").join(ranked, ["g", "part"]).where("rank < upto and rank >= upto - c")
    return hits.groupBy(F.col("g").alias(group), "q").agg(F.sum(F.col("share") * F.col("v")).alias(value))
