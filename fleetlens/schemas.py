"""Declared schemas of the input tables and the shared code values.

Tables are read with these schemas, never inferred, so a job sees the same
types whatever files it is given.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, I, L, B, T = StringType(), IntegerType(), LongType(), BooleanType(), TimestampType()


def _struct(*fields) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


TABLES: dict[str, StructType] = {
    "target_groups": _struct(("group_id", S, False), ("name", S, False), ("parent_group_id", S, True)),
    "updates": _struct(
        ("update_id", S, False), ("title", S, False), ("severity", S, True),
        ("classification", S, False), ("product", S, False), ("released_at", T, False),
        ("is_declined", B, False), ("is_expired", B, False), ("is_superseded", B, False),
        ("files", ArrayType(_struct(("revision", I, True), ("file_id", S, True), ("size_bytes", L, True))), False),
    ),
    "approvals": _struct(("update_id", S, False), ("group_id", S, False), ("action", S, False), ("created_at", T, False)),
    "update_supersedence": _struct(("update_id", S, False), ("superseding_update_id", S, False)),
    "computers": _struct(
        ("computer_id", S, False), ("name", S, False), ("ip_address", S, True),
        ("os_description", S, True), ("last_reported", T, True), ("last_sync", T, True),
    ),
    "memberships": _struct(("computer_id", S, False), ("group_id", S, False)),
    "install_states": _struct(("computer_id", S, False), ("update_id", S, False), ("state", I, False), ("changed_at", T, False)),
    "servers": _struct(
        ("server_id", L, False), ("server_name", S, False), ("version", S, False), ("port", I, False),
        ("protocol_version", S, False), ("content_path", S, False), ("syncs_from_vendor", B, False),
        ("upstream_name", S, True), ("upstream_port", I, True), ("upstream_ssl", B, False),
        ("db_name", S, False), ("db_server", S, False), ("db_is_embedded", B, False), ("db_auth", S, False),
        ("is_auto", B, False), ("sync_time", S, False), ("last_sync", T, True), ("parent_server_id", L, True),
        ("syncs_from_downstream", B, False), ("last_rollup", T, True), ("is_replica", B, False),
        ("volumes", ArrayType(_struct(("device_id", S, True), ("size_bytes", L, True), ("free_bytes", L, True))), False),
        ("approval_rules", ArrayType(_struct(
            ("rule_id", I, True), ("name", S, True), ("enabled", B, True), ("action", S, True),
            ("categories", ArrayType(S), True), ("classifications", ArrayType(S), True),
            ("target_groups", ArrayType(S), True),
        )), False),
        ("backup_files", ArrayType(_struct(("path", S, True), ("size_bytes", L, True), ("modified_at", T, True))), False),
    ),
    "sync_history": _struct(
        ("server_id", L, False), ("sync_id", L, False), ("started_at", T, False), ("finished_at", T, True),
        ("result", S, False), ("error_type", S, True), ("error_text", S, True),
    ),
    "planned_syncs": _struct(("sync_id", L, False), ("server_id", L, False), ("planned_at", T, False)),
    "cluster_outputs": _struct(
        ("cluster_id", S, False), ("command", S, False), ("pg_id", S, True),
        ("captured_at", T, False), ("line_no", I, False), ("body", S, False),
    ),
    "scrub_requests": _struct(("cluster_id", S, False), ("pg_id", S, False), ("requested_at", T, False), ("old_stamp", T, False)),
    "host_probes": _struct(("host", S, False), ("probe", S, False), ("subject", S, False), ("observed_at", T, False), ("output", S, True)),
    "envelopes": _struct(("envelope_id", L, False), ("received_at", T, False), ("body", S, False)),
}

# The patch-inventory exports; these can also come as CSV or JSON files.
INVENTORY_TABLES = (
    "target_groups", "updates", "approvals", "computers",
    "memberships", "install_states", "servers", "sync_history",
)

# Installation state codes reported by clients.
STATE_UNKNOWN = 0
STATE_NOT_APPLICABLE = 1
STATE_NOT_INSTALLED = 2
STATE_DOWNLOADED = 3
STATE_INSTALLED = 4
STATE_FAILED = 5
STATE_PENDING_REBOOT = 6
VALID_STATES = (0, 1, 2, 3, 4, 5, 6)
# A pair is outstanding while the update is not installed, only downloaded,
# failed, or installed but waiting for a restart.
OUTSTANDING_STATES = (STATE_NOT_INSTALLED, STATE_DOWNLOADED, STATE_FAILED, STATE_PENDING_REBOOT)

ROOT_GROUP = "All Computers"
UNASSIGNED_GROUP = "Unassigned Computers"
INSTALL_ACTION = "Install"

# Probe names in host_probes and commands in cluster_outputs.
PROBE_CACHE_STATUS = "dmsetup status"
PROBE_CERT_TEXT = "x509 text"
CMD_PG_DUMP = "pg dump pgs"
CMD_PG_QUERY = "pg query"
CMD_STATUS = "status"
CMD_PG_STAT = "pg stat"
CLEAN_STATE = "active+clean"
DEEP_SCRUB_MARK = "scrubbing+deep"
