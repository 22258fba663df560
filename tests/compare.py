"""Helpers comparing a Spark result with DuckDB running reference SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["appid_datapoint", "datapoint_backlog", "appid_attribute", "attribute_backlog",
          "application_usage_default", "export_lines", "accuracy_history", "filter_db", "nsoptions"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return ("~null",)
    if isinstance(v, (bool,)):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("~null",)
        if math.isinf(v):
            return ("inf", v > 0)
        if v.is_integer() and abs(v) < 2 ** 53:
            return ("num", int(v))
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return ("ts", (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).isoformat())
    if isinstance(v, dt.date):
        return ("ts", pd.Timestamp(v).isoformat())
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("str", str(v))


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return repr(tuple((c[0], round(c[1], 4)) if c[0] == "num" and isinstance(c[1], float) else c for c in row))


def close(a, b, rel=1e-6) -> bool:
    if a == b:
        return True
    if a[0] == "num" and b[0] == "num":
        return math.isclose(float(a[1]), float(b[1]), rel_tol=rel, abs_tol=1e-9)
    return False


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows(got), rows(expected)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    bad = [(x, y) for x, y in zip(a, b) if not all(close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
