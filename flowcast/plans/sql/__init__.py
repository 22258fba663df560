"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each ``<name>.sql`` reads the tables as views named after them and returns
the same columns as the job of that name; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def baseline_sql(name: str) -> str:
    """SQL for a report run with the train-mean model, which makes the whole run deterministic."""
    return (_HERE / "baseline" / f"{name}.sql").read_text()


def baselines() -> list[str]:
    return sorted(p.stem for p in (_HERE / "baseline").glob("*.sql"))
