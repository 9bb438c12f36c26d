"""A table of how long each installation state lasted, kept while reports arrive.

A late report can split a period, join two or move a start, so periods alone
can't be merged.  The table therefore keeps each distinct report once, in a form
that merges in any order, and writes the periods anew from there.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.time import instant
from fleetlens.operators.installs import PAIR, distinct_changes
from fleetlens.operators.merged_table import MergedTable

REPORTS = "computer_id string, update_id string, state int, changed_at timestamp"


def state_periods(install_states: DataFrame) -> DataFrame:
    """The periods in which each (computer, update) pair kept one state.

    Columns: computer_id, update_id, state, valid_from, valid_to (null for the
    current one), reports (how many distinct rows reported it).
    """
    return _periods(distinct_changes(install_states))


def _periods(changes: DataFrame) -> DataFrame:
    order = Window.partitionBy(*PAIR).orderBy("changed_at", "state")
    # in the same order as the others, so that one pass over a pair serves them all
    pair = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = changes.select(
        *PAIR, "state", "changed_at", F.lag("state").over(order).alias("last_state"),
        F.row_number().over(order).alias("place"), F.count(F.lit(1)).over(pair).alias("size"),
    )
    starts = rows.where(F.col("last_state").isNull() | (F.col("last_state") != F.col("state")))
    after = F.coalesce(F.lead("place").over(order), F.col("size") + 1)
    return starts.select(
        *PAIR, "state", F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(order).alias("valid_to"),
        (after - F.col("place")).alias("reports"),
    )


def states_at(periods: DataFrame, moment) -> DataFrame:
    """The state of every pair at a past moment.  Columns: computer_id, update_id, state, valid_from."""
    t = instant(moment)
    held = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return periods.where(held).select(*PAIR, "state", "valid_from")


class StateHistoryTable:
    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.reports = MergedTable(f"{self.path}/reports", REPORTS, {})

    def merge(self, batch: DataFrame) -> None:
        """Add a batch of raw ``install_states`` rows.  Order doesn't matter, and repeats change nothing."""
        self.reports.add(distinct_changes(batch))

    def compact(self, spark: SparkSession) -> None:
        self.reports.compact(spark)

    def write(self, spark: SparkSession) -> DataFrame:
        """Write the periods of all reports so far to a folder of their own and return them as written.

        Readers of an earlier version are not disturbed.
        """
        periods = _periods(self.reports.read(spark, together=PAIR))
        folder = f"{self.path}/periods/version={time.time_ns()}"
        periods.write.parquet(folder)
        return spark.read.schema(periods.schema).parquet(folder)
