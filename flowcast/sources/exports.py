"""Text exports stored one line per row: headered CSV host records and headerless TSV facts.

Lines stay in Spark the whole way: fields are split with built-in
functions, well-formedness is a column expression, and malformed lines go
to a quarantine table next to the parsed rows, so parsed plus quarantined
lines always add up to the input.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.schema import FACT_COLUMNS

# Holds a line that does not fit its header while it is parsed.
CORRUPT = "_corrupt_line"
# A base-10 integer, optionally signed.
INTEGER = r"^[+-]?[0-9]+$"
# The NULL marker of the TSV dumps.
TSV_NULL = "\\N"


def parse_csv(lines: DataFrame, header: str) -> DataFrame:
    """The well-formed ones of ``lines`` (column ``line``) as text columns named by ``header``."""
    names = next(csv.reader([header]))
    schema = ", ".join(f"`{n}` string" for n in [*names, CORRUPT])
    options = {"columnNameOfCorruptRecord": CORRUPT, "escape": '"', "maxCharsPerColumn": "-1"}
    told = lines if len(names) == 1 else lines.where("line != ''")  # an empty line has one field
    parsed = told.select(F.from_csv("line", schema, options).alias("_p"))
    return parsed.where(F.col("_p").isNotNull() & F.col(f"_p.{CORRUPT}").isNull()).select("_p.*").drop(CORRUPT)


def scan_csv(lines: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Parse headered CSV exports held as ``(file_name, line_no, line)`` rows.

    Each file's first line names its columns, so files may order them differently; columns that a
    file lacks are NULL. A data line whose field count differs from its header's is dropped; an
    empty field is NULL; a column whose non-null values are all base-10 integers (and has one)
    becomes bigint, every other column stays text, verbatim. There is one pass over the lines for
    each distinct header.
    """
    files = lines.where(F.col("file_name").endswith(suffix))
    first = files.groupBy("file_name").agg(F.min("line_no").alias("_first"), F.min_by("line", "line_no").alias("_header"))
    headers = [r["_header"] for r in first.groupBy("_header").agg(F.min("file_name").alias("f")).orderBy("f").collect()]
    if not headers:
        return lines.sparkSession.createDataFrame([], "value string")
    data = files.join(first, "file_name").where(F.col("line_no") != F.col("_first"))
    parts = [parse_csv(data.where(F.col("_header") == h), h) for h in headers]
    cells = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    names = [f"`{c}`" for c in cells.columns]
    whole = [F.bool_and(F.when(F.col(n).isNotNull(), F.col(n).rlike(INTEGER) & F.col(n).try_cast("bigint").isNotNull())) for n in names]
    numbers = cells.agg(*[w.alias(str(k)) for k, w in enumerate(whole)]).first()
    return cells.select(*[F.col(n).cast("bigint").alias(c) if numbers[k] else F.col(n) for k, (n, c) in enumerate(zip(names, cells.columns))])


@dataclass
class DumpResult:
    rows: DataFrame
    quarantine: DataFrame
    parsed: int
    quarantined: int
    total: int


def parse_tsv(lines: DataFrame, suffix: str = ".tsv") -> tuple[DataFrame, DataFrame]:
    """Split headerless tab-separated fact lines into (parsed rows, quarantined lines).

    A line is well formed with exactly 16 fields where every bigint field
    is a base-10 integer in range or the ``\\N`` marker; ``\\N`` is NULL in
    every field.
    """
    files = lines.where(F.col("file_name").endswith(suffix))
    parts = files.select("file_name", "line_no", "line", F.split(F.col("line"), "\t", -1).alias("_p"))
    cols = []
    checks = [F.size("_p") == F.lit(len(FACT_COLUMNS))]
    for i, (name, typ) in enumerate(FACT_COLUMNS):
        raw = F.element_at("_p", i + 1)
        value = F.when(raw == F.lit(TSV_NULL), F.lit(None)).otherwise(raw)
        if typ == "bigint":
            num = F.expr(f"try_cast(element_at(_p, {i + 1}) AS BIGINT)")
            checks.append((raw == F.lit(TSV_NULL)) | (raw.rlike(INTEGER) & num.isNotNull()))
            cols.append(F.when(raw == F.lit(TSV_NULL), F.lit(None).cast("bigint")).otherwise(num).alias(name))
        else:
            cols.append(value.cast("string").alias(name))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & F.coalesce(c, F.lit(False))
    flagged = parts.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    rows = flagged.where("_ok").select(*cols)
    bad = flagged.where(~F.col("_ok")).select("file_name", "line_no", "line")
    return rows, bad


def dump_to_parquet(lines: DataFrame, out_dir: str) -> DumpResult:
    """Parse TSV dumps, write parsed rows and quarantined lines as Parquet, report the counts."""
    spark = lines.sparkSession
    rows, bad = parse_tsv(lines)
    rows.write.mode("errorifexists").parquet(f"{out_dir}/rows")
    bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    rows_back = spark.read.parquet(f"{out_dir}/rows")
    bad_back = spark.read.parquet(f"{out_dir}/quarantine")
    parsed, quarantined = rows_back.count(), bad_back.count()
    spark.createDataFrame([(parsed, quarantined, parsed + quarantined)],
                          "parsed bigint, quarantined bigint, total bigint").write.parquet(f"{out_dir}/counts")
    return DumpResult(rows_back, bad_back, parsed, quarantined, parsed + quarantined)
