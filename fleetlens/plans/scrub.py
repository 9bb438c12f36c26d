"""Deep-scrub jobs over raw storage-cluster output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.time import AS_OF
from fleetlens.operators import scrub as SC
from fleetlens.plans.output import report_date, write_dated
from fleetlens.session import input_key, job_dir
from fleetlens.sources import read_table


def _co(spark, base_dir):
    return read_table(spark, base_dir, "cluster_outputs")


def parse_pg_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.parse_pg_dump(_co(spark, base_dir))


def parse_pg_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.parse_pg_query(_co(spark, base_dir))


def parse_cluster_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.parse_cluster_status(_co(spark, base_dir))


def scrub_slots(spark: SparkSession, base_dir: str, max_scrubs: int = 2) -> DataFrame:
    return SC.scrub_slots(_co(spark, base_dir), max_scrubs)


def scrub_plan(spark: SparkSession, base_dir: str, ratio: int = 7, limit: int | None = None) -> DataFrame:
    co = _co(spark, base_dir)
    return SC.scrub_plan(SC.parse_pg_dump(co), SC.latest_clean_counts(co), ratio, limit)


def scrub_stamp_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    co = _co(spark, base_dir)
    return SC.scrub_stamp_changes(SC.parse_pg_dump(co), SC.parse_pg_query(co))


def scrub_confirmations(spark: SparkSession, base_dir: str, timeout_s: int = 151) -> DataFrame:
    co = _co(spark, base_dir)
    return SC.scrub_confirmations(read_table(spark, base_dir, "scrub_requests"), SC.parse_pg_query(co), timeout_s)


def scrub_timeout_alerts_batch(spark: SparkSession, base_dir: str, timeout_s: int = 151) -> DataFrame:
    return SC.timeout_alerts(read_table(spark, base_dir, "scrub_requests"), _co(spark, base_dir), timeout_s)


def scrub_outcome_summary(spark: SparkSession, base_dir: str, timeout_s: int = 151) -> DataFrame:
    return SC.scrub_outcome_summary(scrub_confirmations(spark, base_dir, timeout_s))


def scrub_backlog_by_cluster(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return SC.scrub_backlog_by_cluster(SC.parse_pg_dump(_co(spark, base_dir)), as_of)


def deep_scrub_age_quantiles(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return SC.deep_scrub_age_quantiles(SC.parse_pg_dump(_co(spark, base_dir)), as_of)


def deep_scrub_pool_backlog(spark: SparkSession, base_dir: str, as_of=AS_OF, interval_days: int = 7) -> DataFrame:
    return SC.deep_scrub_pool_backlog(SC.parse_pg_dump(_co(spark, base_dir)), as_of, interval_days)


def cluster_state_timeline_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.cluster_state_timeline(_co(spark, base_dir))


def deep_scrub_run(spark: SparkSession, base_dir: str, ratio: int | None = 7, as_of=AS_OF,
                   output_dir: str | None = None) -> DataFrame:
    """Whole job: this run's deep-scrub plan and the free scrub slots per cluster.

    ``ratio=None`` picks the weekday ratio (4 on Sunday and Monday, else 10).
    Writes ``plan`` and ``slots`` for the run date (a rerun replaces them)
    and returns the plan as written.
    """
    use_ratio = SC.weekday_ratio(as_of) if ratio is None else ratio
    out_dir = output_dir or job_dir(spark, "deep_scrub_run", input_key(base_dir))
    co = _co(spark, base_dir)
    day = report_date(as_of)
    slots = SC.scrub_slots(co)
    latest_slots = slots.groupBy("cluster_id").agg(F.max(F.struct("observed_at", "deep_scrubbing", "has_slot")).alias("s")).select(
        "cluster_id", "s.observed_at", "s.deep_scrubbing", "s.has_slot"
    )
    write_dated(latest_slots, f"{out_dir}/slots", day)
    plan = SC.scrub_plan(SC.parse_pg_dump(co), SC.latest_clean_counts(co), use_ratio)
    return write_dated(plan, f"{out_dir}/plan", day)


def deep_scrub_timetable(spark: SparkSession, base_dir: str, start="2024-02-01 01:00:00", max_scrubs: int = 2,
                         rate: int = 100_000_000, output_dir: str | None = None) -> DataFrame:
    """Whole job: write when each clean placement group starts and ends its deep scrub, and return it as written."""
    timetable = SC.deep_scrub_timetable(SC.parse_pg_dump(_co(spark, base_dir), bytes_field=7), start, max_scrubs, rate)
    return write_dated(timetable, output_dir or job_dir(spark, "deep_scrub_timetable", input_key(base_dir)), report_date(start))


def deep_scrub_calendar(spark: SparkSession, base_dir: str, as_of=AS_OF, output_dir: str | None = None) -> DataFrame:
    """Whole job: write when each clean placement group gets its next deep scrub, and return it as written."""
    co = _co(spark, base_dir)
    calendar = SC.deep_scrub_calendar(SC.parse_pg_dump(co), SC.latest_clean_counts(co), as_of)
    return write_dated(calendar, output_dir or job_dir(spark, "deep_scrub_calendar", input_key(base_dir)), report_date(as_of))
