"""Security-patch compliance: which approved security updates are still missing.

The plan for one group:

1. resolve the group by name and walk its ancestors (small tree);
2. keep security updates with an ``Install`` approval to one of those groups
   made more than ``days`` calendar days before ``as_of``;
3. reduce the install history to current states, keep outstanding pairs of
   approved updates, and keep computers listed as members of the group;
4. count per computer name and per update.

The approved-update set is bounded by the update catalogue, so it is
broadcast after a size check; the fact side is only ever shuffled by its keys.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import name_key
from fleetlens.functions.time import AS_OF, calendar_days_between, instant, utc_date
from fleetlens.operators.groups import group_ancestors, resolve_group
from fleetlens.operators.installs import current_install_states, is_outstanding
from fleetlens.operators.tree import ancestor_paths
from fleetlens.schemas import INSTALL_ACTION, ROOT_GROUP


def qualifying_approvals(approvals: DataFrame, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Install approvals made more than ``days`` calendar days before ``as_of``."""
    return approvals.where(
        (F.col("action") == INSTALL_ACTION)
        & (calendar_days_between(F.col("created_at"), instant(as_of)) > days)
    )


def security_updates(updates: DataFrame, severities: Iterable[str] | None = None) -> DataFrame:
    sec = updates.where(F.col("severity").isNotNull())
    if severities is not None:
        sec = sec.where(F.col("severity").isin(list(severities)))
    return sec


def approved_security_updates(updates: DataFrame, approvals: DataFrame, ancestors: DataFrame,
                              as_of=AS_OF, days: int = 7, severities: Iterable[str] | None = None) -> DataFrame:
    """Security updates approved for the group or an ancestor more than ``days`` days ago.

    ``ancestors`` is the result of :func:`group_ancestors`.  One row per
    update_id, however many approvals qualify.
    """
    ok = qualifying_approvals(approvals, as_of, days).join(
        ancestors.select("group_id"), "group_id", "left_semi"
    )
    return security_updates(updates, severities).select("update_id").join(ok.select("update_id"), "update_id", "left_semi")


def outstanding_installs(install_states: DataFrame, memberships: DataFrame, computers: DataFrame,
                         approved: DataFrame, group_id: str) -> DataFrame:
    """Outstanding (computer, update) pairs of approved updates among the group's listed members.

    The state history is cut to the approved updates before it is reduced.
    Columns: computer_id, computer_name, update_id, state.
    """
    members = memberships.where(F.col("group_id") == F.lit(group_id)).select("computer_id")
    history = install_states.join(approved.select("update_id"), "update_id", "left_semi")
    return (
        current_install_states(history).where(is_outstanding())
        .join(members, "computer_id", "left_semi")
        .join(computers.select("computer_id", F.col("name").alias("computer_name")), "computer_id")
        .select("computer_id", "computer_name", "update_id", "state")
    )


def missing_updates_by_computer(outstanding: DataFrame) -> DataFrame:
    """Outstanding pairs per computer name (case-insensitive), largest first.

    Computers sharing a name merge; the smallest original spelling is shown.
    """
    return (
        outstanding.groupBy(name_key("computer_name").alias("_k"))
        .agg(F.min("computer_name").alias("computer_name"), F.count(F.lit(1)).alias("missing_updates"))
        .select("computer_name", "missing_updates")
        .orderBy(F.desc("missing_updates"), "computer_name")
    )


def missing_computers_by_update(outstanding: DataFrame, updates: DataFrame) -> DataFrame:
    """Computers lacking each update, with its title, largest first.

    Counting happens before the title is joined back, so the join only sees
    one row per update.  Pairs are unique, so the row count per update is the
    distinct computer count.
    """
    counts = outstanding.groupBy("update_id").agg(F.count(F.lit(1)).alias("num_computers"))
    titles = updates.select("update_id", F.col("title").alias("update_title"))
    return (
        counts.join(titles, "update_id")
        .select("update_title", "update_id", "num_computers")
        .orderBy(F.desc("num_computers"), "update_id")
    )


def compliance_for_group(target_groups: DataFrame, updates: DataFrame, approvals: DataFrame,
                         computers: DataFrame, memberships: DataFrame, install_states: DataFrame,
                         group: str = ROOT_GROUP, as_of=AS_OF, days: int = 7,
                         severities: Iterable[str] | None = None) -> DataFrame:
    """Outstanding pairs for one named group (the shared start of both reports)."""
    gid = resolve_group(target_groups, group)
    ancestors = group_ancestors(target_groups, group)
    approved = approved_security_updates(updates, approvals, ancestors, as_of, days, severities)
    return outstanding_installs(install_states, memberships, computers, approved, gid)


def outstanding_by_group(target_groups: DataFrame, updates: DataFrame, approvals: DataFrame, computers: DataFrame,
                         memberships: DataFrame, install_states: DataFrame, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Outstanding (group_id, update_id, computer_id) of every group, from its own ancestors' approvals and listed members."""
    paths = ancestor_paths(target_groups, "group_id", "parent_group_id")
    ok = qualifying_approvals(approvals, as_of, days).select("update_id", F.col("group_id").alias("node"))
    group_approved = (
        paths.select(F.col("start").alias("group_id"), "node")
        .join(ok, "node")
        .join(security_updates(updates).select("update_id"), "update_id", "left_semi")
        .select("group_id", "update_id")
        .distinct()
    )
    approved = group_approved.select("update_id").distinct()
    current = current_install_states(install_states.join(approved, "update_id", "left_semi"))
    return (
        current.where(is_outstanding())
        .join(computers.select("computer_id"), "computer_id", "left_semi")
        .select("computer_id", "update_id")
        .join(memberships.select("computer_id", "group_id"), "computer_id")
        .join(group_approved, ["group_id", "update_id"], "left_semi")
    )


def compliance_all_groups(target_groups: DataFrame, updates: DataFrame, approvals: DataFrame,
                          computers: DataFrame, memberships: DataFrame, install_states: DataFrame,
                          as_of=AS_OF, days: int = 7) -> DataFrame:
    """Outstanding security installs for every group at once.

    Each group uses its own ancestors' approvals and its listed members.  The
    (group, approved update) set is at most groups times updates, both
    catalogue-sized; the history is cut to updates approved for any group; outstanding pairs
    are joined to memberships by computer and then counted per group in one
    aggregate.  Its two distinct counts are planned as one shuffle keyed by
    (group, computer or update), each combined map-side first, so the input
    is scanned once and a huge group never lands in one task.  Columns: group_id, group_name, computers, pairs, updates.
    """
    pairs = outstanding_by_group(target_groups, updates, approvals, computers, memberships, install_states, as_of, days)
    by_group = pairs.groupBy("group_id").agg(
        F.count_distinct("computer_id").alias("computers"),
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("update_id").alias("updates"),
    )
    return (
        target_groups.select("group_id", F.col("name").alias("group_name"))
        .join(by_group, "group_id", "left")
        .select(
            "group_id", "group_name",
            F.coalesce("computers", F.lit(0)).cast("long").alias("computers"),
            F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
            F.coalesce("updates", F.lit(0)).cast("long").alias("updates"),
        )
    )


def outstanding_age_by_computer(target_groups: DataFrame, updates: DataFrame, approvals: DataFrame,
                                computers: DataFrame, memberships: DataFrame, install_states: DataFrame,
                                group: str = ROOT_GROUP, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Per computer: outstanding approved security updates and how long the oldest has been approved.

    Columns: computer_id, computer_name, outstanding, oldest_approved_at, days_exposed.
    """
    ancestors = group_ancestors(target_groups, group)
    ok = qualifying_approvals(approvals, as_of, days).join(
        ancestors.select("group_id"), "group_id", "left_semi"
    )
    first_ok = (
        ok.join(security_updates(updates).select("update_id"), "update_id", "left_semi")
        .groupBy("update_id")
        .agg(F.min("created_at").alias("approved_at"))
    )
    gid = resolve_group(target_groups, group)
    outstanding = outstanding_installs(install_states, memberships, computers, first_ok.select("update_id"), gid)
    return (
        outstanding.join(first_ok, "update_id")
        .groupBy("computer_id")
        .agg(
            F.min("computer_name").alias("computer_name"),
            F.count(F.lit(1)).alias("outstanding"),
            F.min("approved_at").alias("oldest_approved_at"),
        )
        .withColumn("days_exposed", F.datediff(utc_date(instant(as_of)), utc_date("oldest_approved_at")))
    )
