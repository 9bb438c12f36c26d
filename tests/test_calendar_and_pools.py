"""Hand-worked cases for the certificate expiry calendar and the per-pool scrub backlog."""

from __future__ import annotations

from datetime import date, datetime, timezone

from fleetlens.operators import certs as CE
from fleetlens.operators import scrub as SC


def ts(*a):
    return datetime(*a, tzinfo=timezone.utc)


def test_calendar_weeks_start_on_monday_and_use_newest_dump(spark):
    rows = [
        # Sunday 23:59:59 belongs to the week that began on Monday 2024-01-22
        ("a.example", "h1", ts(2024, 1, 1), ts(2024, 1, 28, 23, 59, 59)),
        # Monday 00:00:00 starts a new week
        ("b.example", "h1", ts(2024, 1, 1), ts(2024, 1, 29, 0, 0, 0)),
        # an older dump of b with an earlier expiry does not count
        ("b.example", "h2", ts(2023, 12, 1), ts(2024, 1, 10)),
        # same observation time twice: the later expiry wins
        ("c.example", "h1", ts(2024, 1, 5), ts(2024, 1, 24)),
        ("c.example", "h2", ts(2024, 1, 5), ts(2024, 1, 23)),
        # already expired at the report time
        ("d.example", "h3", ts(2024, 1, 2), ts(2024, 1, 30)),
    ]
    exp = spark.createDataFrame(rows, "domain string, host string, observed_at timestamp, not_after timestamp")
    got = {r["week_start"]: r for r in CE.cert_expiry_calendar(exp, ts(2024, 1, 31, 12)).collect()}
    assert sorted(got) == [date(2024, 1, 22), date(2024, 1, 29)]
    week1, week2 = got[date(2024, 1, 22)], got[date(2024, 1, 29)]
    assert (week1["domains"], week1["expired"]) == (2, 2)
    assert week1["first_not_after"] == datetime(2024, 1, 24) and week1["last_not_after"] == datetime(2024, 1, 28, 23, 59, 59)
    assert (week2["domains"], week2["expired"]) == (2, 2)


def test_pool_backlog_splits_pools_and_keeps_never_scrubbed_apart(spark):
    rows = [
        ("c1", "1.0", "active+clean", ts(2024, 1, 30)),
        ("c1", "1.1f", "active+clean", ts(2024, 1, 24, 11, 59, 59)),  # just over 7 days old
        ("c1", "1.2", "active+clean", ts(2024, 1, 24, 12, 0, 0)),  # exactly 7 days: not overdue
        ("c1", "12.0", None, None),  # pool 12 is not pool 1
        ("c2", "1.0", "active+clean+scrubbing", ts(2023, 12, 1)),
    ]
    pgs = spark.createDataFrame(rows, "cluster_id string, pg_id string, state string, last_deep_scrub timestamp")
    got = {(r["cluster_id"], r["pool"]): r for r in SC.deep_scrub_pool_backlog(pgs, ts(2024, 1, 31, 12)).collect()}
    assert set(got) == {("c1", "1"), ("c1", "12"), ("c2", "1")}
    p1 = got[("c1", "1")]
    assert (p1["pgs"], p1["never_or_unreadable"], p1["overdue"], p1["overdue_pct"]) == (3, 0, 1, 33.3)
    assert p1["oldest_deep_scrub"] == datetime(2024, 1, 24, 11, 59, 59)
    p12 = got[("c1", "12")]
    assert (p12["pgs"], p12["never_or_unreadable"], p12["overdue"], p12["oldest_deep_scrub"]) == (1, 1, 0, None)
    assert got[("c2", "1")]["overdue_pct"] == 100.0
