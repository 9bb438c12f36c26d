"""Writing dated job outputs.

Each report date has a folder of its own, ``report_date=<date>``, with further
``<name>=<value>`` folders below it where a job is run for one group.  A rerun
replaces exactly that folder, also when its result is empty.
"""

from __future__ import annotations

from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame

from fleetlens.functions.time import to_utc_datetime


def report_date(as_of) -> date:
    return to_utc_datetime(as_of).date()


def write_dated(df: DataFrame, path: str, day: date, part: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` for ``day`` (and ``part``), replacing a previous run, and return the rows as written."""
    names = {"report_date": day.isoformat(), **(part or {})}
    folder = "/".join([path.rstrip("/"), *(f"{k}={quote(v, safe='')}" for k, v in names.items())])
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
