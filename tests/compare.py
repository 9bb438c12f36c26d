"""Helpers to compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

INPUT_TABLES = (
    "target_groups", "updates", "approvals", "computers", "memberships", "install_states",
    "servers", "sync_history", "cluster_outputs", "scrub_requests", "host_probes", "envelopes",
    "planned_syncs", "update_supersedence",
)


def duckdb_rows(sql: str, base_dir: str, columns: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = Path(base_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def norm(v, json_col: bool = False):
    if v is None:
        return None
    if json_col and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return f"{float(v):.4f}"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return f"{v:.6g}"
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def as_multiset(rows, json_cols: set[int] | None = None) -> Counter:
    jc = json_cols or set()
    return Counter(tuple(norm(v, i in jc) for i, v in enumerate(r)) for r in rows)


def diff_report(spark_rows: Counter, ref_rows: Counter, limit: int = 5) -> str:
    only_s = list((spark_rows - ref_rows).elements())[:limit]
    only_r = list((ref_rows - spark_rows).elements())[:limit]
    return f"only in Spark ({sum((spark_rows - ref_rows).values())}): {only_s}\nonly in reference ({sum((ref_rows - spark_rows).values())}): {only_r}"
