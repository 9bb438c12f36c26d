"""Client side of the patch-server health report.

Stale, rebooting, unassigned and failing computers, group problem counts,
operating systems and the one-row fleet summaries.  All inputs are the
inventory tables and the current states from
:func:`fleetlens.operators.installs.current_install_states`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import joined_sorted, name_key
from fleetlens.functions.time import AS_OF, days_before
from fleetlens.operators.groups import unassigned_group_ids
from fleetlens.operators.installs import computer_flags, is_outstanding
from fleetlens.schemas import INSTALL_ACTION, STATE_FAILED, STATE_PENDING_REBOOT


def is_stale(as_of=AS_OF, days: int = 30):
    """Never reported, or last reported at or before ``as_of`` minus ``days`` x 24 h."""
    return F.col("last_reported").isNull() | (F.col("last_reported") <= days_before(as_of, days))


def stale_computers(computers: DataFrame, group_lists: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Computers that have not reported for ``days`` days or never reported, with their groups."""
    return (
        computers.where(is_stale(as_of, days))
        .join(group_lists, "computer_id", "left")
        .select(
            F.col("name").alias("computer_name"), "computer_id", "ip_address",
            "last_reported", "last_sync", "target_groups",
        )
    )


def pending_reboot_computers(computers: DataFrame, current: DataFrame, group_lists: DataFrame) -> DataFrame:
    """Computers with an update installed but awaiting a restart."""
    waiting = current.where(F.col("state") == STATE_PENDING_REBOOT).select("computer_id")
    return (
        computers.join(waiting, "computer_id", "left_semi")
        .join(group_lists, "computer_id", "left")
        .select(F.col("name").alias("computer_name"), "computer_id", "ip_address", "target_groups")
    )


def unassigned_computers(computers: DataFrame, memberships: DataFrame, target_groups: DataFrame) -> DataFrame:
    """Computers listed in a group named Unassigned Computers (any case)."""
    ids = unassigned_group_ids(target_groups)
    listed = memberships.join(ids, "group_id", "left_semi").select("computer_id")
    return computers.join(listed, "computer_id", "left_semi").select(
        F.col("name").alias("computer_name"), F.col("os_description").alias("operating_system"),
        "computer_id", "ip_address", "last_reported", "last_sync",
    )


def failed_installs_by_computer(computers: DataFrame, current: DataFrame, updates: DataFrame,
                                group_lists: DataFrame) -> DataFrame:
    """Per computer, the titles of its failed updates (sorted, joined)."""
    titles = updates.select("update_id", "title")
    failed = (
        current.where(F.col("state") == STATE_FAILED)
        .join(titles, "update_id")
        .groupBy("computer_id")
        .agg(joined_sorted(F.collect_list("title")).alias("updates"))
    )
    return (
        computers.join(failed, "computer_id")
        .join(group_lists, "computer_id", "left")
        .select(F.col("name").alias("computer_name"), "computer_id", "ip_address", "target_groups", "updates")
    )


def failed_installs_by_update(computers: DataFrame, current: DataFrame, updates: DataFrame) -> DataFrame:
    """Per update title (case-insensitive), the names of computers where it failed.

    Repeats are kept.  Names are first counted per (title, name) with a
    map-side combine, then joined in range slices of (title, name), so a
    title that failed on a large share of the fleet is sorted and joined
    across many tasks; its last step concatenates one piece per slice.
    """
    titles = updates.select("update_id", "title")
    failed = (
        current.where(F.col("state") == STATE_FAILED)
        .join(titles, "update_id")
        .join(computers.select("computer_id", "name"), "computer_id")
    )
    per_name = failed.groupBy(name_key("title").alias("_k"), "name").agg(
        F.min("title").alias("title"), F.count(F.lit(1)).alias("n")
    )
    # Range slices of (title, name) hold consecutive names of one title, so
    # each slice joins its own sorted names and the title's final step only
    # joins one piece per slice, in slice order.
    sliced = per_name.repartitionByRange("_k", "name").withColumn("_slice", F.spark_partition_id())
    piece = F.array_join(
        F.flatten(F.transform(
            F.array_sort(F.collect_list(F.struct("name", "n"))),
            lambda e: F.array_repeat(e["name"], e["n"].cast("int")),
        )),
        ", ",
    )
    pieces = sliced.groupBy("_k", "_slice").agg(F.min("title").alias("title"), piece.alias("piece"))
    return pieces.groupBy("_k").agg(
        F.min("title").alias("update_title"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_slice", "piece"))),
                        lambda e: F.when(e["piece"] != "", e["piece"])),
            ", ",
        ).alias("computer_names"),
    ).select("update_title", "computer_names")


def group_problem_counts(current: DataFrame, memberships: DataFrame, target_groups: DataFrame) -> DataFrame:
    """Per group name (case-insensitive), member computers awaiting a reboot and with a failure.

    Each computer counts once per name.  Only names with a nonzero count.
    """
    flags = computer_flags(current).where(F.col("has_failure") | F.col("awaits_reboot"))
    names = target_groups.select("group_id", "name")
    per = (
        memberships.join(names, "group_id")
        .join(flags, "computer_id")
        .groupBy(name_key("name").alias("_k"), "computer_id")
        .agg(
            F.min("name").alias("name"),
            F.bool_or("awaits_reboot").alias("r"),
            F.bool_or("has_failure").alias("f"),
        )
    )
    return (
        per.groupBy("_k")
        .agg(F.min("name").alias("group_name"), F.count_if("r").alias("pending_reboot"), F.count_if("f").alias("failed"))
        .where((F.col("pending_reboot") > 0) | (F.col("failed") > 0))
        .select("group_name", "pending_reboot", "failed")
    )


def os_distribution(computers: DataFrame) -> DataFrame:
    """Computers per operating system, grouped without regard to case (white space counts)."""
    return (
        computers.groupBy(name_key("os_description").alias("_k"))
        .agg(F.min("os_description").alias("operating_system"), F.count(F.lit(1)).alias("computers"))
        .select("operating_system", "computers")
    )


def computer_stats(computers: DataFrame, current: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """One row: computers, stale, needing updates, with a failed install, awaiting reboot."""
    flagged = computers.select("computer_id", "last_reported").join(computer_flags(current), "computer_id", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_stale(as_of, days)).alias("stale"),
        F.count_if(F.coalesce("needs_updates", F.lit(False))).alias("needing_updates"),
        F.count_if(F.coalesce("has_failure", F.lit(False))).alias("failed_install"),
        F.count_if(F.coalesce("awaits_reboot", F.lit(False))).alias("pending_reboot"),
    )


def update_stats(updates: DataFrame, approvals: DataFrame, current: DataFrame) -> DataFrame:
    """One row: updates in all, needed, approved, declined, with client errors, expired."""
    per_update = current.groupBy("update_id").agg(
        F.bool_or(is_outstanding()).alias("needed"), F.bool_or(F.col("state") == STATE_FAILED).alias("errors")
    )
    approved = approvals.where(F.col("action") == INSTALL_ACTION).select("update_id").distinct().withColumn("approved", F.lit(True))
    flagged = updates.select("update_id", "is_declined", "is_expired").join(per_update, "update_id", "left").join(
        approved, "update_id", "left"
    )
    return flagged.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce("needed", F.lit(False))).alias("needed"),
        F.count_if(F.coalesce("approved", F.lit(False))).alias("approved"),
        F.count_if(F.col("is_declined")).alias("declined"),
        F.count_if(F.coalesce("errors", F.lit(False))).alias("client_errors"),
        F.count_if(F.col("is_expired")).alias("expired"),
    )
