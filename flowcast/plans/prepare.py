"""Gate, split and mask every series of a long series table in one partitioned pass.

Input: ``GROUP + [ds, y, w]`` plus the preset parameter columns. All
windows share the partitioning by series, so the whole step costs one
shuffle. The holdout is the last ``delay`` rows by ``ds``; with repeated
rows (weight w > 1) the boundary point is split between train and test,
since ties in time may break either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions.columns import ts_to_epoch
from flowcast.plans.series_sets import GROUP


def _bound(rule: Column, med: Column, q75: Column) -> Column:
    return (F.when(rule == "median", F.lit(2.0) * med)
            .when(rule == "q75", F.lit(2.0) * q75))


def _masked(y: Column, rule: Column, med: Column, q75: Column, mx: Column) -> Column:
    bound = _bound(rule, med, q75)
    spiky = rule.isNotNull() & ((mx - med) >= bound)
    return F.when(spiky & (y >= bound), F.lit(None).cast("double")).otherwise(y)


def prepare(series: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Add ``length``, ``is_test``, ``y_fit`` (whole-series mask) and ``y_train`` (train-part mask).

    Keeps series with more than ``_limit`` points (after the optional tail
    of ``_tail`` newest points, which series shorter than the tail fail),
    and, where ``_min_valid`` is set, at least that many values left after
    masking in both the history and the training part.
    """
    group = list(group or GROUP)
    g = Window.partitionBy(*group)
    newest_first = g.orderBy(F.col("ds").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = (series
          .withColumn("_cum", F.sum("w").over(newest_first))
          .withColumn("_n", F.sum("w").over(g)))
    has_tail = F.col("_tail").isNotNull()
    df = df.where(~has_tail | ((F.col("_cum") <= F.col("_tail")) & (F.col("_n") >= F.col("_tail"))))
    df = df.withColumn("length", F.when(has_tail, F.col("_tail")).otherwise(F.col("_n")))
    df = df.where(F.col("length") > F.col("_limit"))
    before = F.col("_cum") - F.col("w")
    test_w = F.least(F.greatest(F.col("_delay") - before, F.lit(0)), F.col("w"))
    parts = F.array(
        F.struct(F.lit(True).alias("is_test"), test_w.alias("w2")),
        F.struct(F.lit(False).alias("is_test"), (F.col("w") - test_w).alias("w2")))
    df = (df.withColumn("_part", F.explode(parts))
          .where(F.col("_part.w2") > 0)
          .withColumn("is_test", F.col("_part.is_test"))
          .withColumn("w", F.col("_part.w2").cast("bigint"))
          .drop("_part", "_cum", "_n"))
    y = F.col("y")
    y_tr = F.when(~F.col("is_test"), y)
    w = F.col("w")
    both = [0.5, 0.75]
    df = (df
          .withColumn("_q", F.percentile(y, both, w).over(g))
          .withColumn("_mx", F.max(y).over(g))
          .withColumn("_tq", F.percentile(y_tr, both, w).over(g))
          .withColumn("_tmx", F.max(y_tr).over(g)))
    df = (df.withColumn("y_fit", _masked(y, F.col("_mask_fit"), F.col("_q")[0], F.col("_q")[1], F.col("_mx")))
          .withColumn("y_train", F.when(~F.col("is_test"), _masked(
              y, F.col("_mask_train"), F.col("_tq")[0], F.col("_tq")[1], F.col("_tmx"))))
          .drop("_q", "_mx", "_tq", "_tmx"))
    valid_fit = F.sum(F.when(F.col("y_fit").isNotNull(), w).otherwise(F.lit(0))).over(g)
    valid_train = F.sum(F.when(F.col("y_train").isNotNull(), w).otherwise(F.lit(0))).over(g)
    mv = F.col("_min_valid")
    df = (df.withColumn("_vf", valid_fit).withColumn("_vt", valid_train)
          .where(mv.isNull() | ((F.col("_vf") >= mv) & (F.col("_vt") >= mv))).drop("_vf", "_vt"))
    return df.withColumn("ds_ms", ts_to_epoch("ds"))


def expand(df: DataFrame, weight: str = "w") -> DataFrame:
    """One row per unit of weight (restores repeated rows); drops the weight column."""
    reps = F.explode(F.array_repeat(F.lit(1), F.col(weight).cast("int")))
    return df.withColumn("_rep", reps).drop("_rep", weight)
