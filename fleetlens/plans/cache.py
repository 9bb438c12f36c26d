"""Cache statistics jobs over ``dmsetup status`` probes."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.time import AS_OF
from fleetlens.operators import cache as CA
from fleetlens.operators import cache_changes
from fleetlens.plans.output import report_date, write_dated
from fleetlens.session import input_key, job_dir
from fleetlens.sources import read_table


def _parsed(spark, base_dir):
    return CA.parse_cache_status(CA.cache_lines(read_table(spark, base_dir, "host_probes")))


def parse_cache_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parsed(spark, base_dir).select(*CA.KEYS, *CA.COUNTERS, "parse_ok")


def parse_cache_args(spark: SparkSession, base_dir: str) -> DataFrame:
    return CA.parse_cache_args(CA.with_arg_lists(_parsed(spark, base_dir)))


def _health(spark, base_dir):
    return CA.cache_health(_parsed(spark, base_dir))


def cache_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return _health(spark, base_dir).select(*CA.HEALTH_COLUMNS)


def latest_cache_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return CA.latest_cache_health(_health(spark, base_dir)).select(*CA.HEALTH_COLUMNS)


def cache_interval_hit_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return CA.cache_interval_hit_rates(_parsed(spark, base_dir))


def cache_policy_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return CA.cache_policy_summary(CA.latest_cache_health(_health(spark, base_dir)))


RUN_COLUMNS = [
    "host", "volume", "observed_at", "parse_ok", "cache_pct", "metadata_pct", "read_hit_pct", "write_hit_pct",
    "demotions", "promotions", "dirty", "features",
]


def cache_statistics_run(spark: SparkSession, base_dir: str, as_of=AS_OF, output_dir: str | None = None) -> DataFrame:
    """Whole job: parse every cache status line and write the dated cache report.

    Unparsable lines stay as rows with ``parse_ok = false``.  A rerun for the
    same date replaces the report.  Returns the report as written.
    """
    out = output_dir or job_dir(spark, "cache_statistics_run", input_key(base_dir))
    parsed = _parsed(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_dated(CA.cache_health(parsed).select(*RUN_COLUMNS), out, report_date(as_of))
    finally:
        parsed.unpersist()


def cache_behaviour_changes(spark: SparkSession, base_dir: str, penalty: float = 8.5) -> DataFrame:
    return cache_changes.cache_behaviour_changes(cache_interval_hit_rates(spark, base_dir), penalty)
