"""Alerts for scrub requests that ran out of time, raised while the stream runs.

Time passes with the newest row of any cluster.  So every micro-batch looks
at the requests that have just run out of time and at those that its own rows
touch, and writes what became of them.  Nobody has to ask for an alert, and a late row
can still resolve or withdraw it.
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.time import utc_date
from fleetlens.operators import scrub as SC
from fleetlens.operators.merged_table import MergedTable
from fleetlens.session import input_key, job_dir
from fleetlens.streaming.sources import read_stream
from fleetlens.streaming.stateful import _POLL, _REQUEST, run_batches

KEY = ["cluster_id", "pg_id", "requested_at"]
UNSETTLED = date(9999, 12, 31)


class AlertTables:
    """What the alert stream keeps.

    Requests lie in folders by their day and by that of their first answer.  A poll can only
    change those that weren't answered before its own day, so a batch leaves most folders out.
    """

    def __init__(self, root: str):
        first = {"old_stamp": F.min, "in_time": F.min, "late": F.min, "settled": F.min}
        answers = "old_stamp timestamp, in_time timestamp, late timestamp, settled date"
        self.requests = MergedTable(f"{root}/requests", f"{_REQUEST}, day date, {answers}", first, folders=("day", "settled"))
        self.polls = MergedTable(f"{root}/polls", f"{_POLL}, day date", {}, folders=("day",))
        self.clock = MergedTable(f"{root}/clock", "clock string, newest timestamp", {"newest": F.max})
        self.alerts = MergedTable(f"{root}/alerts", f"{_REQUEST}, last struct<version:bigint,due:boolean,late:timestamp>", {"last": F.max})

    def all(self) -> list[MergedTable]:
        return [self.requests, self.polls, self.clock, self.alerts]


def start_scrub_alerts(scrub_requests: DataFrame, cluster_outputs: DataFrame, root: str, timeout_s: int = 151,
                       available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Raise, resolve and withdraw alerts while requests and cluster output arrive in any order."""
    tables = AlertTables(root)
    asked = scrub_requests.select("cluster_id", "pg_id", F.struct("requested_at", "old_stamp").alias("request"))
    seen = cluster_outputs.select("cluster_id", "pg_id", "captured_at", "command", F.when(F.col("command") == SC.CMD_PG_QUERY, F.col("body")).alias("body"))

    def watch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            new_requests = batch.where("request is not null").select("cluster_id", "pg_id", "request.*")
            new_polls = SC.parse_pg_query(batch.where("captured_at is not null"))
            tables.polls.add(new_polls.withColumn("day", utc_date("observed_at")), batch_id)
            tables.clock.add(batch.select(F.lit("all").alias("clock"), F.col("captured_at").alias("newest")).where("newest is not null"), batch_id)
            # on a replay, this batch's own part doesn't count as earlier
            before = tables.clock.read(spark, F.col("batch") < batch_id).agg(F.max("newest").alias("newest"))
            earlier, open_day = before.select("newest", utc_date(F.timestamp_seconds(F.unix_seconds("newest") - timeout_s - 1))).first()
            first_request = new_requests.agg(F.min(utc_date("requested_at"))).first()[0] or UNSETTLED
            first_poll = new_polls.agg(F.min(utc_date("observed_at"))).first()[0] or UNSETTLED

            known = tables.requests.read(spark, (F.col("batch") < batch_id) & (F.col("settled") >= F.lit(first_poll)))
            known = known.join(new_polls, ["cluster_id", "pg_id"], "left_semi")
            answers = SC.request_answers(new_requests, tables.polls.read(spark, F.col("day") >= F.lit(first_request)), timeout_s).unionByName(
                SC.request_answers(known, new_polls, timeout_s).where("in_time is not null or late is not null"))
            settled = F.coalesce(utc_date(F.least("in_time", "late")), F.lit(UNSETTLED))
            tables.requests.add(answers.withColumns({"day": utc_date("requested_at"), "settled": settled}), batch_id)

            # all that is known of the requests that this batch touches and of those that may just have run out of time
            touched = tables.requests.read(spark, F.col("batch") == batch_id).select(*KEY, "day", F.lit(True).alias("touched"))
            days = F.col("day").isin([r["day"] for r in touched.select("day").distinct().collect()])
            newest = tables.clock.read(spark).agg(F.max("newest").alias("newest"))
            state = tables.requests.read(spark, days | (F.col("day") >= F.lit(open_day or UNSETTLED))).join(newest).join(touched.drop("day"), KEY, "left")
            runs_out = SC.alert_time(timeout_s)
            changed = F.col("touched").isNotNull() | (runs_out >= F.lit(earlier) if earlier else F.lit(True))
            due = F.col("in_time").isNull() & (runs_out < F.col("newest"))
            last = F.struct(F.lit(batch_id).cast("bigint").alias("version"), F.coalesce(due, F.lit(False)).alias("due"), "late")
            tables.alerts.add(state.where(changed).select(*KEY, last.alias("last")), batch_id)
        finally:
            batch.unpersist()

    both = asked.unionByName(seen, allowMissingColumns=True)
    return run_batches(both, f"{root}/checkpoint", watch, tables.all(), available_now, processing_time)


def current_alerts(spark: SparkSession, root: str, timeout_s: int = 151) -> DataFrame:
    """The alerts raised and not withdrawn.  Columns: cluster_id, pg_id, requested_at, alert_at, resolved_at."""
    return AlertTables(root).alerts.read(spark).where("last.due").select(*KEY, SC.alert_time(timeout_s).alias("alert_at"), F.col("last.late").alias("resolved_at"))


def scrub_timeout_alerts(spark: SparkSession, base_dir: str, timeout_s: int = 151, output_dir: str | None = None) -> DataFrame:
    """Run the alert stream over everything available and return the alerts."""
    root = output_dir or job_dir(spark, "scrub_timeout_alerts", input_key(base_dir), f"timeout-{timeout_s}")
    start_scrub_alerts(read_stream(spark, base_dir, "scrub_requests"), read_stream(spark, base_dir, "cluster_outputs"), root, timeout_s,
                       available_now=True).awaitTermination()
    return current_alerts(spark, root, timeout_s)
