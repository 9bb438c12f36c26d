"""Dated outputs, name-based readers, and parsers on odd input (made up for the tests)."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.ranking import ranked_within
from fleetlens.operators.certs import parse_cert_expiry
from fleetlens.operators.installs import current_install_states
from fleetlens.operators.scrub import parse_cluster_status
from fleetlens.operators.tree import CycleError, ancestor_paths
from fleetlens.plans import compliance
from fleetlens.plans.output import write_dated
from fleetlens.sources import load_inventory
from fleetlens.sources.tables import MissingColumnError

DAY = date(2024, 1, 31)


def test_a_rerun_replaces_its_own_folder_even_when_empty(spark, scratch):
    rows = spark.range(3)
    assert write_dated(rows.where("false"), scratch, DAY).count() == 0
    assert write_dated(rows, scratch, DAY, {"group_id": "007"}).count() == 3
    assert write_dated(rows, scratch, DAY, {"group_id": "a/b"}).count() == 3
    assert write_dated(rows.where("false"), scratch, DAY, {"group_id": "007"}).count() == 0
    assert write_dated(rows.where("id = 1"), scratch, DAY, {"group_id": "a/b"}).count() == 1


def test_reports_of_two_fleets_stay_apart(spark, small_dir, odd_dir):
    first = compliance.compliance_report(spark, small_dir)
    want = first.collect()
    compliance.compliance_report(spark, odd_dir)
    assert first.collect() == want


def test_history_is_cut_to_approved_updates_before_it_is_reduced(spark, small_dir):
    for job in (compliance.outstanding_installs, compliance.compliance_all_groups):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString().split("\n")
        scan = next(k for k, line in enumerate(plan) if "changed_at" in line and "Relation" in line)
        above = [line for line in plan[:scan] if "LeftSemi" in line or "Aggregate" in line and "max(" in line]
        assert "LeftSemi" in above[-1]


def test_csv_columns_are_matched_by_name_in_every_file(spark, scratch):
    path = os.path.join(scratch, "target_groups.csv")
    for header, line in (("name,group_id,parent_group_id", "web,g1,"), ("parent_group_id,group_id,name,extra", "g1,g2,db,x")):
        spark.createDataFrame([(header,), (line,)], "value string").coalesce(1).sortWithinPartitions(F.length("value") < 12).write.mode("append").text(path)
    got = load_inventory(spark, path, "target_groups", "csv")
    assert sorted((r.group_id, r.name, r.parent_group_id) for r in got.collect()) == [("g1", "web", None), ("g2", "db", "g1")]
    spark.createDataFrame([("name,group_id",)], "value string").coalesce(1).write.mode("append").text(path)
    with pytest.raises(MissingColumnError):
        load_inventory(spark, path, "target_groups", "csv")


def test_cycle_above_the_start_is_found(spark):
    links = spark.createDataFrame([("web", "eu"), ("eu", "am"), ("am", "eu"), ("root", None)], "id string, parent string")
    start = spark.createDataFrame([("web",)], "id string")
    with pytest.raises(CycleError):
        ancestor_paths(links, "id", "parent", starts=start)
    chain = spark.createDataFrame([(k, k + 1) for k in range(11)] + [(11, None)], "id int, parent int")
    assert ancestor_paths(chain, "id", "parent").count() == 12 * 13 // 2
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_status_pairs_after_a_bare_comma_and_dates_on_the_same_line(spark):
    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    status = spark.createDataFrame([("c", "status", None, at, 0, "pgs: 5 active+clean,2 active+clean+scrubbing+deep")],
                                   "cluster_id string, command string, pg_id string, captured_at timestamp, line_no int, body string")
    assert len(parse_cluster_status(status).collect()) == 2
    line = "Not After : Feb  8 12:00:00 2024 GMT"
    dumps = [("a.org", line), ("A.org.", line), ("b.org", line.replace(": ", ":\n"))]
    probes = spark.createDataFrame([("h", "x509 text", s, at, o) for s, o in dumps], "host string, probe string, subject string, observed_at timestamp, output string")
    assert [r.domain for r in parse_cert_expiry(probes).collect()] == ["a.org", "a.org"]


def test_far_future_change_keeps_its_time(spark):
    at = datetime(2050, 1, 1, 0, 0, 0, 1, tzinfo=timezone.utc)
    rows = spark.createDataFrame([("c", "u", 6, at)], "computer_id string, update_id string, state int, changed_at timestamp")
    got = current_install_states(rows).select(F.unix_micros("changed_at"), "state").first()
    assert tuple(got) == (int(at.timestamp()) * 1_000_000 + 1, 6)


def test_rank_of_many_rows_with_other_columns(spark):
    rows = spark.range(300_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("k"), F.rand(1).alias("other"))
    ranked = ranked_within(rows, ["g"], [F.col("k")])
    wrong = ranked.selectExpr("rank", "row_number() over (partition by g order by k) as want").where("rank <> want").count()
    assert (ranked.count(), wrong) == (300_000, 0)
