"""Reference SQL for the queries whose result is fully specified.

Each ``<query>.sql`` states, in DuckDB's dialect over the input tables
registered as views under their own names, what the query of the same name
returns with its default parameters.  Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
