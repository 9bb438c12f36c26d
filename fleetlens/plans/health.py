"""The patch-server health report: seventeen section tables, published per report date."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.time import AS_OF
from fleetlens.operators import groups as G
from fleetlens.operators import health as H
from fleetlens.operators import restarts as RS
from fleetlens.operators import servers as SV
from fleetlens.operators.installs import current_install_states
from fleetlens.plans.output import report_date, write_dated
from fleetlens.session import input_key, job_dir
from fleetlens.sources import read_table


def _t(spark, base_dir, *names):
    return [read_table(spark, base_dir, n) for n in names]


def computer_group_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.computer_group_lists(*_t(spark, base_dir, "memberships", "target_groups"))


def group_descendants(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.group_descendants(read_table(spark, base_dir, "target_groups"))


def effective_group_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.effective_group_members(*_t(spark, base_dir, "target_groups", "memberships", "computers"))


def empty_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.empty_groups(*_t(spark, base_dir, "target_groups", "memberships"))


def group_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.group_stats(*_t(spark, base_dir, "target_groups", "memberships"))


def stale_computers(spark: SparkSession, base_dir: str, days: int = 30, as_of=AS_OF) -> DataFrame:
    co, me, tg = _t(spark, base_dir, "computers", "memberships", "target_groups")
    return H.stale_computers(co, G.computer_group_lists(me, tg), as_of, days)


def pending_reboot_computers(spark: SparkSession, base_dir: str) -> DataFrame:
    co, ins, me, tg = _t(spark, base_dir, "computers", "install_states", "memberships", "target_groups")
    found = H.pending_reboot_computers(co, current_install_states(ins), G.computer_group_lists(me, tg))
    return found.orderBy("computer_name", "computer_id")


def unassigned_computers(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.unassigned_computers(*_t(spark, base_dir, "computers", "memberships", "target_groups"))


def failed_installs_by_computer(spark: SparkSession, base_dir: str) -> DataFrame:
    co, ins, up, me, tg = _t(spark, base_dir, "computers", "install_states", "updates", "memberships", "target_groups")
    found = H.failed_installs_by_computer(co, current_install_states(ins), up, G.computer_group_lists(me, tg))
    return found.orderBy("computer_name", "computer_id")


def failed_installs_by_update(spark: SparkSession, base_dir: str) -> DataFrame:
    co, ins, up = _t(spark, base_dir, "computers", "install_states", "updates")
    return H.failed_installs_by_update(co, current_install_states(ins), up)


def group_problem_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    ins, me, tg = _t(spark, base_dir, "install_states", "memberships", "target_groups")
    return H.group_problem_counts(current_install_states(ins), me, tg)


def os_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.os_distribution(read_table(spark, base_dir, "computers"))


def computer_stats(spark: SparkSession, base_dir: str, days: int = 30, as_of=AS_OF) -> DataFrame:
    co, ins = _t(spark, base_dir, "computers", "install_states")
    return H.computer_stats(co, current_install_states(ins), as_of, days)


def update_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    up, ap, ins = _t(spark, base_dir, "updates", "approvals", "install_states")
    return H.update_stats(up, ap, current_install_states(ins))


def health_sections(spark: SparkSession, base_dir: str, as_of=AS_OF, stale_days: int = 30) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """The seventeen section tables of the health report, in report order.

    The current states and the group lists feed several sections, so they
    are persisted for the duration of the report; the second return value
    lists what to unpersist afterwards.
    """
    tg, up, ap, co, me, ins, sv, sh = _t(
        spark, base_dir, "target_groups", "updates", "approvals", "computers", "memberships",
        "install_states", "servers", "sync_history",
    )
    current = current_install_states(ins).persist(StorageLevel.MEMORY_AND_DISK)
    lists = G.computer_group_lists(me, tg).persist(StorageLevel.MEMORY_AND_DISK)
    inventory = SV.server_inventory(sv)
    sections = {
        "server_identity": inventory.select("server_name", "version", "port", "protocol_version"),
        "content_volume": SV.content_volume_capacity(sv),
        "latest_sync": SV.latest_sync(sv, sh),
        "upstream_server": inventory.select("server_name", "syncs_from_vendor", "upstream_name", "upstream_port", "upstream_ssl"),
        "approval_rules": SV.approval_rule_summary(sv),
        "child_servers": SV.child_servers(sv),
        "database": inventory.select("server_name", "db_name", "db_server", "db_is_embedded", "db_auth"),
        "computer_stats": H.computer_stats(co, current, as_of, stale_days),
        "os_distribution": H.os_distribution(co),
        "unassigned_computers": H.unassigned_computers(co, me, tg),
        "stale_computers": H.stale_computers(co, lists, as_of, stale_days),
        "pending_reboot_computers": H.pending_reboot_computers(co, current, lists),
        "failed_installs_by_computer": H.failed_installs_by_computer(co, current, up, lists),
        "update_stats": H.update_stats(up, ap, current),
        "failed_installs_by_update": H.failed_installs_by_update(co, current, up),
        "group_stats": G.group_stats(tg, me),
        "empty_groups": G.empty_groups(tg, me),
    }
    return sections, [current, lists]


def publish_sections(sections: dict[str, DataFrame], path: str, as_of=AS_OF) -> DataFrame:
    """Write report sections as one dataset partitioned by report date, and return that date's rows.

    Each row is (section, row_json); null members are kept in the JSON.  A
    rerun for the same date replaces that date only.
    """
    day = report_date(as_of)
    rows = None
    for name, df in sections.items():
        part = df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_json"))
        rows = part if rows is None else rows.unionByName(part)
    return write_dated(rows, path, day).select(F.lit(day.isoformat()).alias("report_date"), "section", "row_json")


def health_report(spark: SparkSession, base_dir: str, as_of=AS_OF, output_dir: str | None = None) -> DataFrame:
    """Whole job: build the seventeen sections and publish them for the report date.

    Returns the published rows of that date: report_date, section, row_json.
    """
    path = output_dir or job_dir(spark, "health_report", input_key(base_dir))
    sections, cached = health_sections(spark, base_dir, as_of)
    try:
        written = publish_sections(sections, path, as_of)
    finally:
        for df in cached:
            df.unpersist()
    return written


def publish_report(spark: SparkSession, base_dir: str, as_of=AS_OF, output_dir: str | None = None) -> DataFrame:
    """Publish the health sections and summarise what was written: rows per section for the date."""
    path = output_dir or job_dir(spark, "published_report", input_key(base_dir))
    sections, cached = health_sections(spark, base_dir, as_of)
    try:
        written = publish_sections(sections, path, as_of)
    finally:
        for df in cached:
            df.unpersist()
    return written.groupBy("report_date", "section").agg(F.count(F.lit(1)).alias("rows"))


def restart_waves(spark: SparkSession, base_dir: str, as_of=AS_OF, output_dir: str | None = None) -> DataFrame:
    """Whole job: write a restart wave for every computer that awaits one, and return the plan as written."""
    computers, members, groups = _t(spark, base_dir, "computers", "memberships", "target_groups")
    plan = RS.restart_waves(pending_reboot_computers(spark, base_dir), computers, members, groups)
    return write_dated(plan, output_dir or job_dir(spark, "restart_waves", input_key(base_dir)), report_date(as_of))
