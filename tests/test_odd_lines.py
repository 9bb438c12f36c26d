"""Absurd numbers in probe lines and status texts give null or flagged values, never a failed job.

The lines are made up for the test.
"""

from __future__ import annotations

from datetime import datetime, timezone

from fleetlens.operators import cache as CA
from fleetlens.operators import scrub as SC

NOW = datetime(2024, 1, 31, tzinfo=timezone.utc)
BIGGEST = 2**63 - 1


def cache_table(spark, *tails: str):
    start = "0 100 cache 8 5/10 128 20/40"
    rows = [(f"h{k}", "dmsetup status", "vol", NOW, f"{start} {tail}") for k, tail in enumerate(tails)]
    table = spark.createDataFrame(rows, "host string, probe string, subject string, observed_at timestamp, output string")
    return CA.parse_cache_status(CA.cache_lines(table))


def test_counts_longer_than_the_line(spark):
    counters = "1 2 3 4 5 6 7"
    parsed = cache_table(spark, f"{counters} 2147483647 a b", f"{counters} {'9' * 30} a b", f"{counters} 1 a 2147483647 k v smq 0",
                         f"{counters} 1 a 2 k v smq 99999999999 x y")
    rows = {r.host: r for r in CA.with_arg_lists(parsed).collect()}
    assert rows["h0"].features == rows["h1"].features == ["a", "b"]
    assert rows["h0"].policy is None and rows["h1"].core_args == []
    assert rows["h2"].core_args == ["k", "v", "smq", "0"] and rows["h2"].policy is None
    assert rows["h3"].policy == "smq" and rows["h3"].policy_args == ["x", "y"]
    assert CA.parse_cache_args(CA.with_arg_lists(parsed)).count() == 2 + 2 + 3 + 3


def test_counters_whose_sum_exceeds_a_bigint(spark):
    row = CA.cache_health(cache_table(spark, f"{BIGGEST} {BIGGEST} {BIGGEST} 0 0 0 0 0 0 smq 0")).first()
    assert row.parse_ok and (float(row.read_hit_pct), float(row.write_hit_pct)) == (50.0, 100.0)


def test_group_counts_beyond_a_bigint(spark):
    bodies = [f"pgs: {'9' * 25} active+clean, 3 active+clean+scrubbing+deep", f"pgs: {BIGGEST} active+clean; {BIGGEST} active+clean"]
    rows = [(f"c{k}", "status", None, NOW, 0, body) for k, body in enumerate(bodies)]
    table = spark.createDataFrame(rows, "cluster_id string, command string, pg_id string, captured_at timestamp, line_no int, body string")
    assert [r.pg_count for r in SC.parse_cluster_status(table).where("cluster_id = 'c0'").collect()] == [None, 3]
    assert {r.cluster_id: r.deep_scrubbing for r in SC.scrub_slots(table).collect()} == {"c0": 3, "c1": 0}
    assert {r.cluster_id: r.clean_count for r in SC.latest_clean_counts(table).collect()} == {"c0": 0, "c1": None}
    pgs = spark.createDataFrame([("c1", "1.a", "active+clean", NOW)], "cluster_id string, pg_id string, state string, last_deep_scrub timestamp")
    counts = spark.createDataFrame([("c1", BIGGEST)], "cluster_id string, clean_count long")
    assert SC.deep_scrub_calendar(pgs, counts, NOW).count() == 1
