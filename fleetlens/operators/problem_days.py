"""How many computers had a problem in any period of days, from one stored summary per day.

A day's summary is a distinct-count sketch of a few kilobytes, however many
computers it stands for.  Sketches merge without counting a computer twice, so
late rows are added to their day, and a period is the union of its days.  The
standard error is about 1.6 percent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.time import utc_date
from fleetlens.operators.merged_table import MergedTable
from fleetlens.schemas import STATE_FAILED, STATE_PENDING_REBOOT

PRECISION = 12


class ProblemDays:
    """Daily sketches of the computers with a failed install or a restart to come."""

    def __init__(self, path: str):
        self.table = MergedTable(path, "day date, computers binary", {"computers": F.hll_union_agg})

    def add(self, install_states: DataFrame) -> None:
        """Add the problems of a batch to their days.  A batch added again changes nothing."""
        problems = install_states.where(F.col("state").isin(STATE_FAILED, STATE_PENDING_REBOOT))
        self.table.add(problems.groupBy(utc_date("changed_at").alias("day")).agg(F.hll_sketch_agg("computer_id", F.lit(PRECISION)).alias("computers")))

    def periods(self, spark: SparkSession, first: date, last: date) -> DataFrame:
        """``(from_day, to_day, computers)`` for every period within ``first`` and ``last``."""
        start, end = (F.lit(d).cast("date") for d in (first, last))
        days = spark.range(1).select(F.explode(F.sequence(start, end)).alias("to_day"))
        stored = self.table.read(spark).where(F.col("day").between(start, end))
        ends = days.join(stored, F.col("to_day") == F.col("day"), "left").select("to_day", "computers")
        growing = Window.partitionBy("from_day").orderBy("to_day").rowsBetween(Window.unboundedPreceding, 0)
        merged = ends.withColumn("from_day", F.explode(F.sequence(start, F.col("to_day")))).withColumn("computers", F.hll_union_agg("computers").over(growing))
        return merged.select("from_day", "to_day", F.coalesce(F.hll_sketch_estimate("computers"), F.lit(0)).cast("bigint").alias("computers"))
