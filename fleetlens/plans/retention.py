"""Retention and cleanup listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.time import AS_OF
from fleetlens.operators import retention as R
from fleetlens.operators.installs import current_install_states
from fleetlens.sources import read_table


def expired_backups(spark: SparkSession, base_dir: str, days: int = 30, as_of=AS_OF) -> DataFrame:
    return R.expired_backups(R.backup_files(read_table(spark, base_dir, "servers")), as_of, days)


def backup_retention_summary(spark: SparkSession, base_dir: str, days: int = 30, as_of=AS_OF) -> DataFrame:
    return R.backup_retention_summary(read_table(spark, base_dir, "servers"), as_of, days)


def cleanup_plan(spark: SparkSession, base_dir: str, days: int = 30, as_of=AS_OF) -> DataFrame:
    up, ap, ins, co = (read_table(spark, base_dir, n) for n in ("updates", "approvals", "install_states", "computers"))
    return R.cleanup_plan(up, ap, current_install_states(ins), co, as_of, days)
