"""Checks for the summary jobs whose result is not pinned down by SQL.

Quantile jobs are checked against exact ranks computed by brute force, the
cache policy summary against a plain regrouping of the latest cache rows, and
the report jobs for their section counts and for reruns replacing a date.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from fleetlens.functions.time import AS_OF
from fleetlens.operators import cache as CA
from fleetlens.operators import scrub as SC
from fleetlens.plans import cache as cache_jobs
from fleetlens.plans import health as health_jobs
from fleetlens.plans import scrub as scrub_jobs
from fleetlens.sources import read_table


def rank_ok(values: list[float], got: float, q: float) -> bool:
    """True when some rank of ``got`` in sorted ``values`` is within 1% of n of the exact q-rank."""
    n = len(values)
    lo = sum(v < got for v in values)
    hi = sum(v <= got for v in values)
    if hi == lo:
        return False
    target = q * n
    slack = 0.01 * n + 1
    return lo - slack <= target <= hi + slack


@pytest.fixture(params=["small", "odd"])
def base(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_deep_scrub_age_quantiles_ranks(spark, base):
    pgs = SC.parse_pg_dump(read_table(spark, base, "cluster_outputs"))
    ages = defaultdict(list)
    as_of_s = AS_OF.timestamp()
    for r in pgs.select("cluster_id", "last_deep_scrub").collect():
        if r["last_deep_scrub"] is not None:
            ages[r["cluster_id"]].append((as_of_s - r["last_deep_scrub"].timestamp()) / 3600.0)
    got = {r["cluster_id"]: r for r in scrub_jobs.deep_scrub_age_quantiles(spark, base).collect()}
    assert set(got) == set(ages)
    for cluster, values in ages.items():
        row = got[cluster]
        assert row["n"] == len(values)
        for col, q in (("p50_hours", 0.5), ("p90_hours", 0.9), ("p99_hours", 0.99)):
            assert rank_ok(values, row[col], q), (cluster, col)


def test_cache_policy_summary_regroups_latest_rows(spark, base):
    lines = CA.cache_lines(read_table(spark, base, "host_probes"))
    latest = CA.latest_cache_health(CA.cache_health(CA.parse_cache_status(lines))).collect()
    want = defaultdict(lambda: [0, []])
    for r in latest:
        slot = want[(r["policy"], r["features"] or "")]
        slot[0] += 1
        if r["cache_pct"] is not None:
            slot[1].append(float(r["cache_pct"]))
    got = {(r["policy"], r["features"]): r for r in cache_jobs.cache_policy_summary(spark, base).collect()}
    assert set(got) == set(want)
    for key, (volumes, pcts) in want.items():
        assert got[key]["volumes"] == volumes
        if pcts:
            assert math.isclose(got[key]["avg_cache_pct"], sum(pcts) / len(pcts), rel_tol=1e-9)
        else:
            assert got[key]["avg_cache_pct"] is None


def test_publish_report_counts_sections_and_rerun_replaces(spark, odd_dir, scratch):
    sections, cached = health_jobs.health_sections(spark, odd_dir)
    try:
        want = {name: df.count() for name, df in sections.items()}
    finally:
        for df in cached:
            df.unpersist()
    assert len(want) == 17
    for _ in range(2):
        got = {r["section"]: r["rows"] for r in health_jobs.publish_report(spark, odd_dir, output_dir=scratch).collect()}
    assert got == {k: v for k, v in want.items() if v}


def test_health_report_rows_are_json_of_sections(spark, small_dir, scratch):
    rows = health_jobs.health_report(spark, small_dir, output_dir=scratch)
    assert rows.columns == ["report_date", "section", "row_json"]
    dates = {r["report_date"] for r in rows.select("report_date").distinct().collect()}
    assert dates == {AS_OF.date().isoformat()}
    stats = rows.where("section = 'os_distribution'").count()
    assert stats == health_jobs.os_distribution(spark, small_dir).count()
