"""Hand-worked compliance cases: inheritance, day boundaries, duplicates, name errors."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from fleetlens.operators import compliance as C
from fleetlens.operators import groups as G
from fleetlens.operators.installs import current_install_states
from fleetlens.operators.tree import CycleError
from fleetlens.schemas import TABLES


def ts(*a):
    return datetime(*a, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def inv(spark):
    groups = [
        ("g0", "All Computers", None), ("g1", "Unassigned Computers", "g0"), ("eu", "Europe", "g0"),
        ("am", "America", "g0"), ("web", "Web", "eu"),
    ]
    computers = [
        ("c1", "a", None, None, None, None), ("c2", "b", None, None, None, None),
        ("c3", "B", None, None, None, None), ("c4", "d", None, None, None, None),
    ]
    members = [("c1", "g0"), ("c2", "g0"), ("c3", "g0"), ("c4", "g0")] + [
        (c, g) for c in ("c1", "c2", "c3") for g in ("eu", "web")
    ]
    t0 = ts(2023, 1, 1)

    def upd(uid, sev):
        return (uid, f"title {uid}", sev, "c", "p", t0, False, False, False, [])

    updates = [upd("u1", "Critical"), upd("u2", "Low"), upd("u3", None), upd("u4", "Critical"),
               upd("u5", "Critical"), upd("u6", "Critical")]
    approvals = [
        ("u1", "g0", "Install", ts(2024, 1, 1)), ("u1", "eu", "Install", ts(2024, 1, 2)),
        ("u2", "web", "Install", ts(2024, 1, 23, 23, 59, 59)),
        ("u3", "g0", "Install", ts(2024, 1, 1)),
        ("u4", "web", "Install", ts(2024, 1, 24)),
        ("u5", "am", "Install", ts(2024, 1, 1)),
        ("u6", "web", "Uninstall", ts(2024, 1, 1)),
        ("u1", "gone", "Install", ts(2024, 1, 1)),
    ]
    t1 = ts(2024, 1, 10)
    states = [
        ("c1", "u1", 2, t1), ("c2", "u1", 5, t1), ("c4", "u1", 3, t1),
        ("c1", "u2", 4, t1), ("c3", "u2", 6, t1), ("c1", "u3", 2, t1), ("c1", "u4", 2, t1),
        ("c2", "u5", 2, t1), ("c3", "u6", 3, t1),
        # an exact repeat and a later invalid state must not change anything
        ("c1", "u1", 2, t1), ("c1", "u1", 99, ts(2024, 1, 20)),
        # made up for the test: a computer that is not in the inventory
        ("zz", "u1", 2, t1),
    ]
    mk = spark.createDataFrame
    return dict(
        tg=mk(groups, TABLES["target_groups"]), co=mk(computers, TABLES["computers"]),
        me=mk(members, TABLES["memberships"]), up=mk(updates, TABLES["updates"]),
        ap=mk(approvals, TABLES["approvals"]), ins=mk(states, TABLES["install_states"]),
    )


def outstanding(inv, group):
    return C.compliance_for_group(inv["tg"], inv["up"], inv["ap"], inv["co"], inv["me"], inv["ins"], group=group)


def test_web_inherits_approvals_and_counts_day_boundaries(inv):
    anc = G.group_ancestors(inv["tg"], "web")
    assert sorted((r.group_id, r.depth) for r in anc.collect()) == [("eu", 1), ("g0", 2), ("web", 0)]
    approved = C.approved_security_updates(inv["up"], inv["ap"], anc)
    # u2 approved 8 midnights before is in; u4 with 7 is out; u3 has no severity
    assert sorted(r.update_id for r in approved.collect()) == ["u1", "u2"]
    out = outstanding(inv, "Web")
    by_name = {r.computer_name: r.missing_updates for r in C.missing_updates_by_computer(out).collect()}
    assert by_name == {"B": 2, "a": 1}
    by_update = {r.update_id: r.num_computers for r in C.missing_computers_by_update(out, inv["up"]).collect()}
    assert by_update == {"u1": 2, "u2": 1}


def test_root_group(inv):
    approved = C.approved_security_updates(inv["up"], inv["ap"], G.group_ancestors(inv["tg"], "ALL COMPUTERS"))
    assert [r.update_id for r in approved.collect()] == ["u1"]
    rows = C.missing_updates_by_computer(outstanding(inv, "All Computers")).collect()
    assert sorted((r.computer_name, r.missing_updates) for r in rows) == [("a", 1), ("b", 1), ("d", 1)]


def test_flagship_is_sorted_largest_first(inv):
    counts = [r.missing_updates for r in C.missing_updates_by_computer(outstanding(inv, "Web")).collect()]
    assert counts == sorted(counts, reverse=True)


def test_empty_groups(inv):
    assert [r.name for r in G.empty_groups(inv["tg"], inv["me"]).collect()] == ["America"]
    stats = G.group_stats(inv["tg"], inv["me"]).first()
    assert (stats.total_groups, stats.empty_groups) == (5, 1)


def test_group_name_errors(spark, inv):
    with pytest.raises(G.GroupNameError):
        G.resolve_group(inv["tg"], "Nowhere")
    twins = inv["tg"].unionByName(spark.createDataFrame([("x", "web", "g0")], TABLES["target_groups"]))
    with pytest.raises(G.GroupNameError):
        G.resolve_group(twins, "Web")
    # white space counts
    with pytest.raises(G.GroupNameError):
        G.resolve_group(inv["tg"], "Web ")


def test_parent_cycle_is_an_error(spark):
    loop = spark.createDataFrame([("a", "A", "b"), ("b", "B", "c"), ("c", "C", "a"), ("r", "R", None)],
                                 TABLES["target_groups"])
    with pytest.raises(CycleError):
        G.group_ancestors(loop, "A").collect()
    with pytest.raises(CycleError):
        G.group_descendants(loop).collect()


def test_current_state_ignores_invalid_and_repeats(inv):
    cur = {(r.computer_id, r.update_id): r.state for r in current_install_states(inv["ins"]).collect()}
    assert cur[("c1", "u1")] == 2
    assert ("zz", "u1") in cur


def test_all_groups_agrees_with_single_group(inv):
    allg = {r.group_id: (r.computers, r.pairs, r.updates) for r in C.compliance_all_groups(
        inv["tg"], inv["up"], inv["ap"], inv["co"], inv["me"], inv["ins"]).collect()}
    web = outstanding(inv, "Web").collect()
    assert allg["web"] == (len({r.computer_id for r in web}), len(web), len({r.update_id for r in web}))
    assert allg["am"] == (0, 0, 0)


def test_effective_members(inv):
    rows = {(r.group_id, r.computer_id): (r.direct, r.min_depth) for r in G.effective_group_members(
        inv["tg"], inv["me"], inv["co"]).collect()}
    assert rows[("eu", "c1")] == (True, 0)
    assert rows[("g0", "c4")] == (True, 0)
    assert ("am", "c1") not in rows


def test_deep_chain_walks_past_checkpoints(spark):
    # A chain of 11 groups is deeper than the walk's checkpoint interval.
    from fleetlens.operators.tree import CHECKPOINT_EVERY, ancestor_paths

    n = 3 * CHECKPOINT_EVERY - 1
    rows = [("n0", None)] + [(f"n{i}", f"n{i - 1}") for i in range(1, n)]
    nodes = spark.createDataFrame(rows, "id string, parent string")
    starts = spark.createDataFrame([(f"n{n - 1}",)], "id string")
    got = sorted((r["node"], r["depth"]) for r in ancestor_paths(nodes, "id", "parent", starts=starts).collect())
    assert got == sorted((f"n{n - 1 - d}", d) for d in range(n))
    every = ancestor_paths(nodes, "id", "parent")
    assert every.count() == n * (n + 1) // 2
