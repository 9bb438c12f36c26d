"""Streams end equal to the batch result, restarts add nothing, late files are taken in."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from fleetlens.operators.installs import current_install_states, install_state_validation, unpacked_states
from fleetlens.operators.merged_table import MergedTable
from fleetlens.operators.state_table import CurrentStateTable
from fleetlens.plans import compliance, scrub
from fleetlens.schemas import TABLES
from fleetlens.sources import read_table
from fleetlens.streaming import scrub_alerts, stateful
from fleetlens.streaming.sources import read_stream


def bag(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


@pytest.mark.parametrize("stream, batch", [
    (stateful.install_state_stream, compliance.current_install_states_query),
    (stateful.cluster_state_timeline, scrub.cluster_state_timeline_batch),
    (stateful.scrub_confirmations, scrub.scrub_confirmations),
    (scrub_alerts.scrub_timeout_alerts, scrub.scrub_timeout_alerts_batch),
])
def test_stream_equals_batch_and_restart_adds_nothing(spark, odd_dir, scratch, stream, batch):
    first = stream(spark, odd_dir, output_dir=scratch)
    cols = first.columns
    want = bag(batch(spark, odd_dir), cols)
    assert bag(first) == want
    assert bag(stream(spark, odd_dir, output_dir=scratch)) == want


def test_late_files_are_merged_by_time_not_arrival(spark, small_dir, scratch):
    """Install changes arrive in two files, the newer changes first."""
    rows = read_table(spark, small_dir, "install_states")
    cut = datetime(2023, 11, 1, tzinfo=timezone.utc)
    src = os.path.join(scratch, "input")
    rows.where(rows.changed_at >= cut).write.parquet(os.path.join(src, "install_states.parquet"))
    root = os.path.join(scratch, "job")
    stateful.start_install_state_stream(read_stream(spark, src, "install_states"), root, available_now=True).awaitTermination()
    rows.where(rows.changed_at < cut).write.mode("append").parquet(os.path.join(src, "install_states.parquet"))
    stateful.start_install_state_stream(read_stream(spark, src, "install_states"), root, available_now=True).awaitTermination()
    got = unpacked_states(stateful.install_state_table(root).read(spark))
    assert bag(got) == bag(current_install_states(rows))


def test_merge_is_order_free_and_redelivery_harmless(spark, odd_dir, scratch):
    rows = read_table(spark, odd_dir, "install_states")
    table = CurrentStateTable(scratch)
    cut = datetime(2023, 12, 1, tzinfo=timezone.utc)
    table.merge(rows.where(rows.changed_at >= cut))
    table.merge(rows.where(rows.changed_at < cut))
    table.merge(rows.where(rows.changed_at >= cut))
    assert bag(table.read(spark)) == bag(current_install_states(rows))


@pytest.mark.parametrize("tables, order, stream, batch", [
    (["install_states"], "changed_at", stateful.install_state_stream, compliance.current_install_states_query),
    (["cluster_outputs"], "captured_at", stateful.cluster_state_timeline, scrub.cluster_state_timeline_batch),
    (["cluster_outputs", "scrub_requests"], None, stateful.scrub_confirmations, scrub.scrub_confirmations),
    (["cluster_outputs", "scrub_requests"], None, scrub_alerts.scrub_timeout_alerts, scrub.scrub_timeout_alerts_batch),
])
def test_input_in_three_files_newest_first(spark, small_dir, scratch, monkeypatch, tables, order, stream, batch):
    """Restarted after each file, and compacted after the second."""
    monkeypatch.setattr(stateful, "COMPACT_EVERY", 2)
    src, out = os.path.join(scratch, "input"), os.path.join(scratch, "out")
    for part in (2, 1, 0):
        for name in tables:
            rows = read_table(spark, small_dir, name)
            if order:
                bounds = rows.selectExpr(f"percentile(unix_micros({order}), array(0.33, 0.66))").first()[0]
                place = f"int(unix_micros({order}) > {bounds[0]}) + int(unix_micros({order}) > {bounds[1]})"
            else:  # requests before, between and after their polls
                place = "pmod(xxhash64(cluster_id, pg_id, " + ("captured_at" if name == "cluster_outputs" else "requested_at") + "), 3)"
            rows.where(f"{place} = {part}").write.mode("append").parquet(os.path.join(src, f"{name}.parquet"))
        got = stream(spark, src, output_dir=out)
    assert bag(got) == bag(batch(spark, small_dir), got.columns)


def test_part_of_a_day_keeps_the_other_part(spark, small_dir, scratch):
    rows = read_table(spark, small_dir, "install_states")
    table = CurrentStateTable(scratch)
    half = "pmod(xxhash64(computer_id, update_id, changed_at), 2)"
    table.merge(rows.where(f"{half} = 0"))
    table.compact(spark)
    table.merge(rows.where(f"{half} = 1"))
    assert bag(table.read(spark)) == bag(current_install_states(rows))
    table.compact(spark)
    assert bag(table.read(spark)) == bag(current_install_states(rows))


def test_a_snapshot_alone_is_read_without_a_shuffle(spark, small_dir, scratch, capsys):
    rows = read_table(spark, small_dir, "install_states")
    table = CurrentStateTable(scratch)
    table.merge(rows)
    table.compact(spark)
    table.read(spark).explain()
    assert "Exchange" not in capsys.readouterr().out
    assert bag(table.read(spark)) == bag(current_install_states(rows))


def test_newest_folders_are_found_without_reading_rows(spark, scratch, monkeypatch):
    table = MergedTable(scratch, "k string, n long", {"n": F.max})
    for n in (1, 3, 2):
        table.add(spark.createDataFrame([("a", n), (None, n)], "k string, n long"))
    table.add(spark.createDataFrame([], "k string, n long"))
    with monkeypatch.context() as only:
        only.setattr(type(table.read(spark)), "agg", None)  # nothing is summed up over all rows
        table.compact(spark)
        assert bag(table.read(spark)) == bag(spark.createDataFrame([("a", 3), (None, 3)], "k string, n long"))
    table.compact(spark)
    table.add(spark.createDataFrame([("a", 4)], "k string, n long"))
    table.compact(spark)
    assert bag(table.read(spark)) == bag(spark.createDataFrame([("a", 4), (None, 3)], "k string, n long"))


def test_known_rows_are_not_shuffled_to_find_problems(spark, small_dir, capsys):
    install_state_validation(*(read_table(spark, small_dir, n) for n in ("install_states", "computers", "updates"))).explain()
    plan = capsys.readouterr().out
    # the plan prints the last step first: rows are joined below the one shuffle that counts them
    assert plan.index("Exchange hashpartitioning(computer_id") < plan.index("BroadcastHashJoin")
