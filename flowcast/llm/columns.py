"""Add result columns to a table from one function over batches of values."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import shutil
import tempfile
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import flowcast


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so their Python can import it."""
    context = spark.sparkContext
    if not hasattr(context, "_flowcast_archive"):
        folder = tempfile.TemporaryDirectory(prefix="flowcast-code-")  # the driver serves the file from here until it ends
        context.addPyFile(shutil.make_archive(f"{folder.name}/flowcast", "zip", Path(flowcast.__file__).parents[1], "flowcast"))
        context._flowcast_archive = folder


def send_few_rows(spark: SparkSession, most: int = 200) -> None:
    """Let Python get at most ``most`` rows at a time in this session, since a worker holds a whole batch of texts.

    A smaller number that is already set stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= most:
        spark.conf.set(name, str(most))


def with_results(df: DataFrame, inputs: list[Column], schema: str,
                 make: Callable[[], Callable[..., list[dict]]]) -> DataFrame:
    """``df`` with the columns of ``schema`` that a batch function returns.

    ``make`` runs once in each task and returns the function, which takes one list per input
    column and returns one dictionary per row. Only the input columns travel to Python. A
    column of ``df`` that already has the name of a result is replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType

    ship_package(df.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow, n = to_arrow_type(fields), len(inputs)

    @F.arrow_udf(fields)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = make()
        for batch in batches:
            yield pa.array(run(*(batch.field(k).to_pylist() for k in range(n))), type=arrow)

    names = {f.name.lower() for f in fields}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in names]
    result = df.select(*kept, apply(F.struct(*[c.alias(f"c{k}") for k, c in enumerate(inputs)])).alias("__result"))
    return result.select(*kept, *[F.col(f"__result.{f.name}").alias(f.name) for f in fields])
