"""How approved updates reach the fleet: delays until installation, and updates replaced by unapproved ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.ranking import values_at
from fleetlens.functions.text import int_div
from fleetlens.functions.time import AS_OF, instant, utc_date
from fleetlens.operators.compliance import security_updates
from fleetlens.operators.installs import PAIR, STATE_SLOTS, current_install_states, is_outstanding, packed_changes
from fleetlens.operators.tree import ancestor_paths
from fleetlens.schemas import INSTALL_ACTION, STATE_INSTALLED
from fleetlens.session import checkpointed

MICROS_PER_DAY = 86_400_000_000


def _share(percent: int):
    """The place of the smallest value that at least ``percent`` of all values don't exceed."""
    return lambda n: int_div(n * percent + 99, F.lit(100))


def install_waits(target_groups: DataFrame, updates: DataFrame, approvals: DataFrame, computers: DataFrame,
                  memberships: DataFrame, install_states: DataFrame) -> DataFrame:
    """Time from the approval of a security update for a computer to its installation.

    A computer's update counts from its earliest Install approval for one of the computer's
    groups or their ancestors.  It is installed if it first was so after that, and open if it
    never was and is outstanding.  The history is cut to approved updates and reduced to
    one row per pair before it meets the groups.
    Columns: severity, approved_at and ``wait`` in microseconds, null for an open pair.
    """
    wanted = approvals.where(F.col("action") == INSTALL_ACTION).join(
        security_updates(updates).select("update_id", "severity"), "update_id")
    paths = ancestor_paths(target_groups, "group_id", "parent_group_id").select(F.col("start").alias("member_group"), F.col("node").alias("group_id"))
    approved = paths.join(wanted, "group_id").groupBy("member_group", "update_id").agg(
        F.min("severity").alias("severity"), F.min("created_at").alias("approved_at"))

    state = F.pmod("cur", F.lit(STATE_SLOTS))
    pairs = (
        packed_changes(install_states.join(wanted.select("update_id"), "update_id", "left_semi"))
        .groupBy(*PAIR).agg(F.min(F.when(state == STATE_INSTALLED, F.col("cur"))).alias("first_installed"), F.max("cur").alias("cur"))
        .withColumn("state", state)
        .where(F.col("first_installed").isNotNull() | is_outstanding())
        .select(*PAIR, int_div(F.col("first_installed") - STATE_INSTALLED, F.lit(STATE_SLOTS)).alias("installed_micros"))
        .join(computers.select("computer_id"), "computer_id", "left_semi")
        .join(memberships.select("computer_id", F.col("group_id").alias("member_group")), "computer_id")
        .join(approved, ["member_group", "update_id"])
        .groupBy(*PAIR).agg(*[F.min(c).alias(c) for c in ("severity", "approved_at", "installed_micros")])
    )
    waits = pairs.select("severity", "approved_at", (F.col("installed_micros") - F.unix_micros("approved_at")).alias("wait"))
    return waits.where(F.col("wait").isNull() | (F.col("wait") >= 0))


def patch_latency(waits: DataFrame) -> DataFrame:
    """How long the pairs of :func:`install_waits` took, by severity and month of approval.

    Columns: severity, approved_month, installed, open, median_days, p90_days.
    """
    waits = waits.select("severity", F.trunc(utc_date("approved_at"), "month").alias("approved_month"), "wait")
    spread = values_at(waits, ["severity", "approved_month"], "wait", {"median": _share(50), "p90": _share(90)})
    return spread.select(
        "severity", "approved_month", F.col("values").alias("installed"), F.col("nulls").alias("open"),
        (F.col("median") / MICROS_PER_DAY).alias("median_days"), (F.col("p90") / MICROS_PER_DAY).alias("p90_days"),
    )


def patch_install_odds(waits: DataFrame, as_of=AS_OF) -> DataFrame:
    """The share of computers that have a security update n days after its approval, by severity.

    Open pairs of :func:`install_waits` count as unfinished after as many days as they have
    been open, not as failures: the share still without the update is the product of what each day left over.
    All pairs are first counted by severity and day, so the windows see a few rows.
    Columns: severity, days, at_risk, installed, share_installed.
    """
    waited = F.coalesce("wait", F.unix_micros(instant(as_of)) - F.unix_micros("approved_at"))
    by_day = waits.groupBy("severity", int_div(waited, F.lit(MICROS_PER_DAY)).cast("int").alias("days")).agg(
        F.count("wait").alias("installed"), F.count(F.lit(1)).alias("_pairs"))
    later = Window.partitionBy("severity").orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    earlier = Window.partitionBy("severity").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    risks = by_day.withColumn("at_risk", F.sum("_pairs").over(later)).where("installed > 0")
    left = F.product(1 - F.col("installed") / F.col("at_risk")).over(earlier)
    return risks.select("severity", "days", "at_risk", "installed", (1 - left).alias("share_installed"))


def replaced_by_any(updates: DataFrame, links: DataFrame) -> DataFrame:
    """Updates that one of ``updates`` supersedes, directly or through others, per group.

    ``updates`` holds (group_id, update_id) and ``links`` (update_id,
    superseding_update_id).  Each step follows the links by one and keeps only
    what is new, so loops end and no chain is stored more than once.
    """
    found, newest = None, updates
    while True:
        newest = newest.withColumnRenamed("update_id", "superseding_update_id").join(links, "superseding_update_id")
        newest = newest.select("group_id", "update_id").distinct()
        newest = checkpointed(newest if found is None else newest.join(found, ["group_id", "update_id"], "left_anti"))
        found = newest if found is None else found.unionByName(newest)
        if newest.isEmpty():
            return found


def update_supersedence_gaps(target_groups: DataFrame, updates: DataFrame, approvals: DataFrame,
                             update_supersedence: DataFrame, computers: DataFrame, memberships: DataFrame,
                             install_states: DataFrame) -> DataFrame:
    """Updates approved for a group whose superseding update is not, with the computers that lack it.

    Columns: group_id, group_name, update_id, superseding_update_id, superseding_title, later_approved
    (whether an update further along the chain is approved for the group), computers_lacking.
    """
    paths = ancestor_paths(target_groups, "group_id", "parent_group_id")
    inherits = paths.select(F.col("start").alias("member_group"), F.col("node").alias("group_id"))
    direct = approvals.where(F.col("action") == INSTALL_ACTION).select("group_id", "update_id").distinct()
    links = update_supersedence.select("update_id", "superseding_update_id").distinct()
    newer = ["group_id", "superseding_update_id"]

    def for_members(rows: DataFrame) -> DataFrame:
        rows = inherits.join(rows, "group_id").drop("group_id").distinct()
        return rows.withColumnRenamed("member_group", "group_id")

    approved = for_members(direct)
    gaps = checkpointed(approved.join(links, "update_id").join(
        approved.withColumnRenamed("update_id", "superseding_update_id"), newer, "left_anti"))
    missing = gaps.select("superseding_update_id").distinct()
    later = replaced_by_any(direct, links).withColumnRenamed("update_id", "superseding_update_id")
    later = for_members(later.join(missing, "superseding_update_id", "left_semi")).withColumn("later_approved", F.lit(True))
    lacking = (
        current_install_states(install_states.join(missing.toDF("update_id"), "update_id", "left_semi"))
        .where(is_outstanding())
        .join(computers.select("computer_id"), "computer_id", "left_semi")
        .join(memberships.select("computer_id", "group_id").distinct(), "computer_id")
        .groupBy("group_id", F.col("update_id").alias("superseding_update_id")).agg(F.count(F.lit(1)).alias("lacking"))
    )
    titles = updates.select(F.col("update_id").alias("superseding_update_id"), F.col("title").alias("superseding_title"))
    return (
        gaps.join(target_groups.select("group_id", F.col("name").alias("group_name")), "group_id")
        .join(titles, "superseding_update_id", "left").join(later, newer, "left").join(lacking, newer, "left")
        .select(
            "group_id", "group_name", "update_id", "superseding_update_id", "superseding_title",
            F.coalesce("later_approved", F.lit(False)).alias("later_approved"),
            F.coalesce("lacking", F.lit(0)).cast("long").alias("computers_lacking"),
        )
    )
