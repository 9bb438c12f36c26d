"""Retention and cleanup candidates.  These list what a cleanup would touch; they change nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.time import AS_OF, calendar_days_between, days_before, instant
from fleetlens.operators.installs import is_outstanding
from fleetlens.schemas import INSTALL_ACTION


def backup_files(servers: DataFrame) -> DataFrame:
    """Distinct backup files per server.  Columns: host, path, size_bytes, modified_at."""
    return (
        servers.select(F.col("server_name").alias("host"), F.explode("backup_files").alias("f"))
        .select("host", "f.path", "f.size_bytes", "f.modified_at")
        .distinct()
    )


def expired_backups(files: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Backup files whose modification date is at least ``days`` calendar days before ``as_of``."""
    age = calendar_days_between(F.col("modified_at"), instant(as_of))
    return files.select("host", "path", "size_bytes", age.alias("age_days")).where(F.col("age_days") >= days)


def backup_retention_summary(servers: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Per server: backup files and bytes kept, and how many would go under the retention rule."""
    files = backup_files(servers)
    age = calendar_days_between(F.col("modified_at"), instant(as_of))
    old = age >= days
    per = files.groupBy("host").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.count_if(old).alias("expired_files"),
        F.sum(F.when(old, F.col("size_bytes"))).alias("expired_bytes"),
        F.max("modified_at").alias("newest_backup_at"),
    )
    return servers.select(F.col("server_name").alias("host")).join(per, "host", "left").select(
        F.col("host").alias("server_name"),
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
        F.coalesce("expired_files", F.lit(0)).cast("long").alias("expired_files"),
        F.coalesce("expired_bytes", F.lit(0)).cast("long").alias("expired_bytes"),
        "newest_backup_at",
    )


def cleanup_plan(updates: DataFrame, approvals: DataFrame, current: DataFrame, computers: DataFrame,
                 as_of=AS_OF, days: int = 30) -> DataFrame:
    """Cleanup candidates for six reasons.  Columns: reason, object_id.

    * ``decline_expired``: expired and not declined;
    * ``decline_superseded``: superseded, not declined, not approved, outstanding nowhere;
    * ``obsolete_update``: expired, declined, no approval created in the last ``days``;
    * ``obsolete_computer``: last sync null or at or before ``as_of`` minus ``days``;
    * ``unneeded_file``: a file used by no approved, undeclined update;
    * ``old_revision``: ``update:revision`` for each revision below the update's highest.
    """
    cutoff = days_before(as_of, days)
    installs = approvals.where(F.col("action") == INSTALL_ACTION)
    approved = installs.select("update_id").distinct().withColumn("approved", F.lit(True))
    recent = approvals.where(F.col("created_at") > cutoff).select("update_id").distinct().withColumn("recent", F.lit(True))
    needed = current.where(is_outstanding()).select("update_id").distinct().withColumn("needed", F.lit(True))
    u = (
        updates.select("update_id", "is_declined", "is_expired", "is_superseded", "files")
        .join(approved, "update_id", "left")
        .join(recent, "update_id", "left")
        .join(needed, "update_id", "left")
    )
    is_approved = F.coalesce("approved", F.lit(False))
    decline_expired = u.where(F.col("is_expired") & ~F.col("is_declined")).select(
        F.lit("decline_expired").alias("reason"), F.col("update_id").alias("object_id"))
    decline_superseded = u.where(
        F.col("is_superseded") & ~F.col("is_declined") & ~is_approved & ~F.coalesce("needed", F.lit(False))
    ).select(F.lit("decline_superseded").alias("reason"), F.col("update_id").alias("object_id"))
    obsolete_update = u.where(
        F.col("is_expired") & F.col("is_declined") & ~F.coalesce("recent", F.lit(False))
    ).select(F.lit("obsolete_update").alias("reason"), F.col("update_id").alias("object_id"))
    obsolete_computer = computers.where(F.col("last_sync").isNull() | (F.col("last_sync") <= cutoff)).select(
        F.lit("obsolete_computer").alias("reason"), F.col("computer_id").alias("object_id"))
    files = u.select("update_id", "is_declined", is_approved.alias("is_approved"), F.explode("files").alias("f")).select(
        "update_id", "is_declined", "is_approved", F.col("f.file_id").alias("file_id"), F.col("f.revision").alias("revision"))
    used = files.where(F.col("is_approved") & ~F.col("is_declined")).select("file_id").distinct()
    unneeded_file = (
        files.where(F.col("file_id").isNotNull()).select("file_id").distinct()
        .join(used, "file_id", "left_anti")
        .select(F.lit("unneeded_file").alias("reason"), F.col("file_id").alias("object_id"))
    )
    top = files.groupBy("update_id").agg(F.max("revision").alias("top"))
    old_revision = (
        files.where(F.col("revision").isNotNull()).select("update_id", "revision").distinct()
        .join(top, "update_id")
        .where(F.col("revision") < F.col("top"))
        .select(F.lit("old_revision").alias("reason"),
                F.concat(F.col("update_id"), F.lit(":"), F.col("revision").cast("string")).alias("object_id"))
    )
    return (
        decline_expired.unionByName(decline_superseded).unionByName(obsolete_update)
        .unionByName(obsolete_computer).unionByName(unneeded_file).unionByName(old_revision)
        .distinct()
    )
