"""Hand-worked cases for state periods, superseding chains, catalogue age and scrub schedules."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import hotspots, state_history
from fleetlens.operators.rollout import replaced_by_any
from fleetlens.operators.scrub import deep_scrub_calendar, scrub_plan
from fleetlens.operators.state_history import StateHistoryTable, states_at

REPORT = "computer_id string, update_id string, state int, changed_at timestamp"


def ts(*a):
    return datetime(*a, tzinfo=timezone.utc)


def test_late_and_repeated_reports_reshape_periods(spark, scratch):
    table = StateHistoryTable(scratch)

    def after(*reports):
        table.merge(spark.createDataFrame([("c", "u", s, ts(2024, 1, d)) for s, d in reports], REPORT))
        return [(r["state"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["reports"])
                for r in table.write(spark).orderBy("valid_from").collect()]

    assert after((2, 5), (2, 9)) == [(2, 5, None, 2)]
    assert after((4, 7), (9, 8)) == [(2, 5, 7, 1), (4, 7, 9, 1), (2, 9, None, 1)]  # splits; state 9 is unknown
    assert after((4, 7), (2, 3)) == [(2, 3, 7, 2), (4, 7, 9, 1), (2, 9, None, 1)]  # a repeat, and an earlier start
    table.compact(spark)
    periods = table.write(spark)
    assert [r["state"] for r in states_at(periods, ts(2024, 1, 8)).collect()] == [4]
    assert states_at(periods, ts(2024, 1, 2)).isEmpty()


def test_periods_need_one_shuffle(spark, scratch, monkeypatch, capsys):
    table = StateHistoryTable(scratch)
    for day in (3, 5):
        table.merge(spark.createDataFrame([("c", "u", 2, ts(2024, 1, day))], REPORT))
    derive = state_history._periods
    monkeypatch.setattr(state_history, "_periods", lambda changes: [derive(changes), derive(changes).explain()][0])
    assert [r["reports"] for r in table.write(spark).collect()] == [2]
    assert capsys.readouterr().out.count("Exchange") == 1


def test_periods_take_two_passes_over_a_pair(spark, capsys):
    reports = spark.createDataFrame([("c", "u", 2, ts(2024, 1, 3)), (None, "u", 2, None), (None, "u", 4, ts(2024, 1, 3))], REPORT)
    periods = state_history.state_periods(reports)
    periods.explain()
    assert capsys.readouterr().out.count("Window [") == 2
    assert sorted((r["computer_id"] or "", r["state"], r["reports"]) for r in periods.collect()) == [("", 2, 1), ("", 4, 1), ("c", 2, 1)]


def test_failures_near_installs_are_counted_for_each(spark):
    reports = [("c", "x", 2, 1), ("c", "x", 2, 29), ("c", "u", 4, 15), ("c", "u", 4, 15), ("c", "u", 4, 16), ("d", "u", 4, 15), ("d", "u", 4, 2),
               ("c", "v", 5, 8), ("c", "v", 5, 8), ("c", "w", 5, 7), ("c", "w", 5, 15), ("c", "w", 5, 22), ("c", "v", 5, 23), ("c", "u", 5, 14), ("c", "v", 5, None),
               ("c", None, 4, 15), (None, "u", 4, 15), (None, "v", 5, 14), (None, "u", 5, 14)]
    states = spark.createDataFrame([(c, u, s, day and ts(2024, 1, day)) for c, u, s, day in reports], REPORT)
    got = hotspots.update_side_effects(states, spark.createDataFrame([("v", "V")], "update_id string, title string"))
    # both ends of the week count, the moment of the install doesn't; without a computer id, no failure is known to be the update's own
    assert [tuple(r) for r in got.collect()] == [("u", None, 2, 3, 1, 1 / 3)]


def test_an_install_is_one_row_of_the_running_counts(spark, monkeypatch):
    reports = [("c", "x", 2, 1), ("c", "x", 2, 29), ("c", "v", 5, 14), *[("c", f"u{i}", 4, 15) for i in range(6)]]
    sizes, counts = [], hotspots.running_within
    monkeypatch.setattr(hotspots, "running_within", lambda rows, *how: [counts(rows, *how), sizes.append(rows.count())][0])
    got = hotspots.update_side_effects(spark.createDataFrame([(c, u, s, ts(2024, 1, day)) for c, u, s, day in reports], REPORT),
                                       spark.createDataFrame([], "update_id string, title string"))
    assert [r["failures_before"] for r in got.collect()] == [1] * 6
    assert sizes == [6 + 4]  # a failure marks where it begins and ends to be before and after installs


def test_superseding_chains_may_loop(spark):
    links = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("x", "y")], "update_id string, superseding_update_id string")
    approved = spark.createDataFrame([("g", "c")], "group_id string, update_id string")
    assert sorted(tuple(r) for r in replaced_by_any(approved, links).collect()) == [("g", "a"), ("g", "b"), ("g", "c")]


SERVER = "server_id long, server_name string, parent_server_id long"
SYNC = "server_id long, sync_id long, started_at timestamp, finished_at timestamp, result string"


def test_calendar_gives_each_group_one_turn(spark):
    pgs = spark.createDataFrame(
        [("c", f"1.{i:02d}", "active+clean", ts(2024, 1, 1, 0, 0, i)) for i in range(30)]
        + [("c", "1.never", "active+clean", None), ("c", "1.busy", "active+clean+scrubbing", None), ("new", "1.0", "active+clean", None),
           ("new", "1.1", "active+clean", None)],
        "cluster_id string, pg_id string, state string, last_deep_scrub timestamp")
    counts = spark.createDataFrame([("c", 20)], "cluster_id string, clean_count long")
    # Saturday noon: the first two runs are on Sunday and Monday and take 6 each, the others 3
    rows = deep_scrub_calendar(pgs, counts, ts(2024, 1, 6, 12)).collect()
    days = [r["run_at"].day for r in sorted(rows, key=lambda r: r["turn"]) if r["cluster_id"] == "c"]
    assert days == [7] * 6 + [8] * 6 + [9] * 3 + [10] * 3 + [11] * 3 + [12] * 3 + [13] * 3 + [14] * 4
    first = next(r for r in rows if r["pg_id"] == "1.never")
    assert (first["turn"], first["run_at"], first["age_days"]) == (1, datetime(2024, 1, 7, 1), None)
    assert sorted(r["run_at"].day for r in rows if r["cluster_id"] == "new") == [7, 8]


def test_each_cluster_may_have_its_own_ratio(spark):
    pgs = spark.createDataFrame([(c, f"1.{i}", "active+clean", None) for c in "abc" for i in range(9)],
                                "cluster_id string, pg_id string, state string, last_deep_scrub timestamp")
    counts = spark.createDataFrame([("a", 8, 4), ("b", 8, 2), ("c", 8, None)], "cluster_id string, clean_count long, ratio int")
    plan = scrub_plan(pgs, counts, F.col("ratio")).groupBy("cluster_id", "quota", "percent").count()
    assert {tuple(r) for r in plan.collect()} == {("a", 3, 25, 3), ("b", 5, 50, 5), ("c", 1, None, 1)}
