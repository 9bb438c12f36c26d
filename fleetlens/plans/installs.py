"""Jobs over the installation-state history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.time import AS_OF
from fleetlens.operators import hotspots as HS
from fleetlens.operators import installs as I
from fleetlens.operators.problem_days import ProblemDays
from fleetlens.operators.state_history import StateHistoryTable
from fleetlens.plans.output import report_date, write_dated
from fleetlens.session import input_key, job_dir
from fleetlens.sources import read_table, read_tables


def install_state_validation(spark: SparkSession, base_dir: str, as_of=AS_OF, output_dir: str | None = None) -> DataFrame:
    """Whole job: write the quarantine table of the report date and return it as written."""
    found = I.install_state_validation(*(read_table(spark, base_dir, n) for n in ("install_states", "computers", "updates")))
    return write_dated(found, output_dir or job_dir(spark, "install_quarantine", input_key(base_dir)), report_date(as_of))


def install_state_history(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole job: merge the reports of ``base_dir`` into the history table and return its periods as written.

    Pass one ``output_dir`` for exports of the same fleet, so that they build up one history.
    """
    table = StateHistoryTable(output_dir or job_dir(spark, "install_state_history", input_key(base_dir)))
    table.merge(read_table(spark, base_dir, "install_states"))
    return table.write(spark)


def state_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.state_transitions(read_table(spark, base_dir, "install_states"))


def compliance_trend_daily(spark: SparkSession, base_dir: str, first_day: date = date(2023, 8, 1),
                           last_day: date = date(2024, 1, 31)) -> DataFrame:
    return I.compliance_trend_daily(read_table(spark, base_dir, "install_states"), first_day, last_day)


def update_rollout_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    current = I.current_install_states(read_table(spark, base_dir, "install_states"))
    return I.update_rollout_progress(current, read_table(spark, base_dir, "updates"))


def approx_outstanding_by_update(spark: SparkSession, base_dir: str) -> DataFrame:
    current = I.current_install_states(read_table(spark, base_dir, "install_states"))
    return I.outstanding_by_update(current, read_table(spark, base_dir, "updates"))


def failure_hotspots(spark: SparkSession, base_dir: str, min_failed: int = 20, min_lift: float = 1.25) -> DataFrame:
    states, computers, updates, members, groups = read_tables(spark, base_dir, "install_states", "computers", "updates", "memberships", "target_groups")
    attempts = HS.install_attempts(I.current_install_states(states), computers, updates)
    return HS.failure_hotspots(attempts, members, groups, min_failed, min_lift)


def update_side_effects(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    return HS.update_side_effects(*read_tables(spark, base_dir, "install_states", "updates"), days)


def problem_computers_by_period(spark: SparkSession, base_dir: str, first: date = date(2023, 8, 1), last: date = date(2024, 1, 31),
                                output_dir: str | None = None) -> DataFrame:
    """Whole job: add the export to the stored daily summaries and answer every period from them."""
    days = ProblemDays(output_dir or job_dir(spark, "problem_days", input_key(base_dir)))
    days.add(read_table(spark, base_dir, "install_states"))
    return days.periods(spark, first, last)
