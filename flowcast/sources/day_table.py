"""Traffic and host records as plain Parquet tables partitioned by day.

Any Parquet reader sees the rows of such a table; nothing beside the files says which of them
count. Rows are added by writing whole days anew, from what is stored and what is new, with
Spark's dynamic partition overwrite. The stamp up to which all rows are in place is noted only
after that. A run that stopped half-way is therefore repaired by running it again: it starts from the
same stamp and replaces the same days.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowcast.functions.columns import epoch_to_ts
from flowcast.schema import ddl
from flowcast.session import path_exists

# Folder in the table that holds the noted stamp; readers pass over names with an underscore.
MARK = "_complete_up_to"


def with_day(df: DataFrame) -> DataFrame:
    """Add ``day``: the UTC calendar date of ``time_stamp``."""
    return df.withColumn("day", F.to_date(epoch_to_ts("time_stamp")))


def by_day(df: DataFrame) -> DataFrame:
    """Deal rows out in order of time into tasks of even size, however large the files, the days or single stamps are."""
    return df.repartitionByRange("time_stamp", F.xxhash64(*df.columns))


def day_of(stamp_ms: int) -> str:
    return str(datetime.fromtimestamp(stamp_ms / 1000, timezone.utc).date())


@dataclass
class DayTable:
    """The table at ``path`` with the declared ``columns`` and ``day``, which need not exist yet."""
    spark: SparkSession
    path: str
    columns: list

    def read(self) -> DataFrame:
        schema = ddl(self.columns) + ", day date"
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def high_water(self) -> int | None:
        """The stamp up to which the table is complete; None before its first load is."""
        noted = f"{self.path}/{MARK}"
        return self.spark.read.parquet(noted).agg(F.max("stamp")).first()[0] if path_exists(self.spark, noted) else None

    def note(self, stamp_ms: int | None) -> None:
        """Note that the table is complete up to ``stamp_ms``, on its own or with rows kept elsewhere."""
        if stamp_ms is not None:
            self.spark.createDataFrame([(int(stamp_ms),)], "stamp long").coalesce(1).write.mode("append").parquet(f"{self.path}/{MARK}")

    def write_days(self, rows: DataFrame) -> int | None:
        """Replace the days of ``rows`` by them and return their newest stamp; rows without a stamp are left out.

        Days are brought together first, so a task sorts a few of them at most and none leaves a file for each day.
        """
        seen = Observation()
        typed = with_day(rows.select(*[F.col(c).cast(t).alias(c) for c, t in self.columns])).where(F.col("time_stamp").isNotNull())
        (by_day(typed.observe(seen, F.max("time_stamp").alias("newest"))).write.partitionBy("day")
         .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(self.path))
        return seen.get["newest"]

    def load(self, rows: DataFrame) -> None:
        """Put ``rows`` in place of all stored rows of their days."""
        self.note(self.write_days(rows))

    def append(self, rows: DataFrame) -> None:
        """Add the rows above the high-water mark. Of the stored days, only that of the mark is written anew."""
        mark = self.high_water()
        new = rows.where(F.col("time_stamp") > F.lit(mark)).select(*[c for c, _ in self.columns])
        if new.isEmpty():
            return
        kept = self.read().where((F.col("day") == F.lit(day_of(mark)).cast("date")) & (F.col("time_stamp") <= F.lit(mark)))
        self.note(self.write_days(kept.drop("day").unionByName(new)))

    def retain(self, oldest_ms: int) -> None:
        """Drop all rows before ``oldest_ms``: whole days, and the first part of the day it falls on.

        Expired days are overwritten with no rows, so only their empty folders stay.
        """
        stored, first = self.read(), day_of(oldest_ms)
        old = stored.where((F.col("day") <= F.lit(first).cast("date")) & (F.col("time_stamp") < F.lit(oldest_ms)))
        for day in sorted(str(r["day"]) for r in old.select("day").distinct().collect()):
            kept = stored.where((F.col("day") == F.lit(day).cast("date")) & (F.col("time_stamp") >= F.lit(oldest_ms)))
            if day < first or kept.isEmpty():
                stored.limit(0).drop("day").write.mode("overwrite").parquet(f"{self.path}/day={day}")
            else:
                self.write_days(kept)
