"""Compliance jobs over the patch inventory."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.time import AS_OF, instant
from fleetlens.operators import auto_approvals as AA
from fleetlens.operators import compliance as C
from fleetlens.operators import groups as G
from fleetlens.operators import rollout as R
from fleetlens.operators import rollout_plan as RP
from fleetlens.operators.installs import current_install_states
from fleetlens.plans.output import report_date, write_dated
from fleetlens.schemas import ROOT_GROUP
from fleetlens.session import input_key, job_dir
from fleetlens.sources import read_table

CORE = ("target_groups", "updates", "approvals", "computers", "memberships", "install_states")


def _core(spark: SparkSession, base_dir: str):
    return [read_table(spark, base_dir, n) for n in CORE]


def group_ancestors(spark: SparkSession, base_dir: str, group: str = ROOT_GROUP) -> DataFrame:
    return G.group_ancestors(read_table(spark, base_dir, "target_groups"), group)


def approved_security_updates(spark: SparkSession, base_dir: str, group: str = ROOT_GROUP, days: int = 7,
                              as_of=AS_OF, severities=None) -> DataFrame:
    tg, up, ap = (read_table(spark, base_dir, n) for n in ("target_groups", "updates", "approvals"))
    return C.approved_security_updates(up, ap, G.group_ancestors(tg, group), as_of, days, severities)


def current_install_states_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_install_states(read_table(spark, base_dir, "install_states"))


def outstanding_installs(spark: SparkSession, base_dir: str, group: str = ROOT_GROUP, days: int = 7,
                         as_of=AS_OF) -> DataFrame:
    return C.compliance_for_group(*_core(spark, base_dir), group=group, as_of=as_of, days=days)


def missing_updates_by_computer(spark: SparkSession, base_dir: str, group: str = ROOT_GROUP, days: int = 7,
                                as_of=AS_OF) -> DataFrame:
    return C.missing_updates_by_computer(outstanding_installs(spark, base_dir, group, days, as_of))


def missing_computers_by_update(spark: SparkSession, base_dir: str, group: str = ROOT_GROUP, days: int = 7,
                                as_of=AS_OF) -> DataFrame:
    return C.missing_computers_by_update(
        outstanding_installs(spark, base_dir, group, days, as_of), read_table(spark, base_dir, "updates")
    )


def compliance_all_groups(spark: SparkSession, base_dir: str, days: int = 7, as_of=AS_OF) -> DataFrame:
    return C.compliance_all_groups(*_core(spark, base_dir), as_of=as_of, days=days)


def outstanding_age_by_computer(spark: SparkSession, base_dir: str, group: str = ROOT_GROUP, days: int = 7,
                                as_of=AS_OF) -> DataFrame:
    return C.outstanding_age_by_computer(*_core(spark, base_dir), group=group, as_of=as_of, days=days)


def patch_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.patch_latency(R.install_waits(*_core(spark, base_dir)))


def patch_install_odds(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Odds of having a security update by days since its approval, as known at ``as_of``."""
    groups, updates, approvals, computers, memberships, states = _core(spark, base_dir)
    known = R.install_waits(groups, updates, approvals.where(F.col("created_at") <= instant(as_of)), computers, memberships,
                            states.where(F.col("changed_at") <= instant(as_of)))
    return R.patch_install_odds(known, as_of)


def patch_rollout_plan(spark: SparkSession, base_dir: str, days: int = 7, as_of=AS_OF, output_dir: str | None = None) -> DataFrame:
    """Whole job: write the order in which to roll out updates, and return it as written."""
    groups, updates, approvals, computers, memberships, states = _core(spark, base_dir)
    open_pairs = C.outstanding_by_group(groups, updates, approvals, computers, memberships, states, as_of, days)
    plan = RP.patch_rollout_plan(open_pairs, updates, read_table(spark, base_dir, "update_supersedence"), states)
    return write_dated(plan, output_dir or job_dir(spark, "patch_rollout_plan", input_key(base_dir)), report_date(as_of))


def update_supersedence_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    groups, updates, approvals, *fleet = _core(spark, base_dir)
    return R.update_supersedence_gaps(groups, updates, approvals, read_table(spark, base_dir, "update_supersedence"), *fleet)


def compliance_report(spark: SparkSession, base_dir: str, group: str = ROOT_GROUP, days: int = 7,
                      as_of=AS_OF, output_dir: str | None = None) -> DataFrame:
    """Whole job: both compliance tables for one group, written for the report date.

    The outstanding pairs are computed once and shared by both tables.  A
    rerun for the same group and date replaces both tables.  Returns the
    per-computer table as written.
    """
    tg = read_table(spark, base_dir, "target_groups")
    gid = G.resolve_group(tg, group)
    out_dir = output_dir or job_dir(spark, "compliance_report", input_key(base_dir))
    outstanding = C.compliance_for_group(*_core(spark, base_dir), group=group, as_of=as_of, days=days)
    outstanding = outstanding.persist(StorageLevel.MEMORY_AND_DISK)
    day = report_date(as_of)
    part = {"group_id": gid}
    try:
        by_computer = write_dated(C.missing_updates_by_computer(outstanding), f"{out_dir}/by_computer", day, part)
        write_dated(C.missing_computers_by_update(outstanding, read_table(spark, base_dir, "updates")),
                    f"{out_dir}/by_update", day, part)
    finally:
        outstanding.unpersist()
    return by_computer.orderBy(F.desc("missing_updates"), "computer_name")


def auto_approval_run(spark: SparkSession, base_dir: str, as_of=AS_OF, output_dir: str | None = None) -> DataFrame:
    """Whole job: write the approvals that the servers' rules would newly make, and return them as written."""
    groups, updates, approvals, computers, memberships, states = _core(spark, base_dir)
    new = AA.new_rule_approvals(read_table(spark, base_dir, "servers"), updates, approvals, groups, memberships, computers, states)
    return write_dated(new, output_dir or job_dir(spark, "auto_approval_run", input_key(base_dir)), report_date(as_of))
