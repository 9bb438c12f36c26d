"""Streaming jobs that keep a running result: install states, cluster timeline, push counts, scrub outcomes.

Each micro-batch is reduced to partial results, which a
:class:`~fleetlens.operators.merged_table.MergedTable` combines.  So no row is
ever too late, no state store grows, and the result equals that of the batch job
whatever order the input arrives in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.time import utc_date, utc_floor
from fleetlens.operators import notify as N
from fleetlens.operators import scrub as SC
from fleetlens.operators.installs import packed_changes, unpacked_states
from fleetlens.operators.merged_table import MergedTable
from fleetlens.operators.state_table import CURRENT
from fleetlens.schemas import CMD_PG_QUERY, CMD_PG_STAT, CMD_STATUS
from fleetlens.session import input_key, job_dir
from fleetlens.streaming.sources import read_stream

COMPACT_EVERY = 20


def run_batches(rows: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], tables: list[MergedTable],
                available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Start a query that gives every micro-batch to ``sink`` and compacts ``tables`` from time to time."""

    def run(batch: DataFrame, batch_id: int) -> None:
        sink(batch, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            for table in tables:
                table.compact(batch.sparkSession)

    writer = rows.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def install_state_table(root: str) -> MergedTable:
    return MergedTable(f"{root}/current", CURRENT, {"cur": F.max})


def start_install_state_stream(changes: DataFrame, root: str, available_now: bool = False,
                               processing_time: str = "1 minute") -> StreamingQuery:
    """Keep the current state per (computer, update) while state changes arrive in any order."""
    table = install_state_table(root)
    return run_batches(changes, f"{root}/checkpoint", lambda batch, k: table.add(packed_changes(batch), k), [table],
                       available_now, processing_time)


def install_state_stream(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the current-state stream over everything available and return the current table."""
    root = output_dir or job_dir(spark, "install_state_stream", input_key(base_dir))
    start_install_state_stream(read_stream(spark, base_dir, "install_states"), root, available_now=True).awaitTermination()
    return unpacked_states(install_state_table(root).read(spark))


def timeline_table(root: str) -> MergedTable:
    snapshot = "s struct<captured_at:timestamp,is_status:boolean,body:string>"
    return MergedTable(f"{root}/timeline", f"cluster_id string, window_start timestamp, {snapshot}", {"s": F.max})


def start_cluster_state_timeline(cluster_outputs: DataFrame, root: str, available_now: bool = False,
                                 processing_time: str = "1 minute") -> StreamingQuery:
    """Per cluster and ten-minute window, keep the latest status snapshot: then a ``status`` one, then the greatest text."""
    table = timeline_table(root)
    snapshots = cluster_outputs.where(F.col("command").isin(CMD_STATUS, CMD_PG_STAT)).select(
        "cluster_id", utc_floor("captured_at", 600).alias("window_start"),
        F.struct("captured_at", (F.col("command") == CMD_STATUS).alias("is_status"), "body").alias("s"))
    return run_batches(snapshots, f"{root}/checkpoint", table.add, [table], available_now, processing_time)


def cluster_state_timeline(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    root = output_dir or job_dir(spark, "cluster_state_timeline", input_key(base_dir))
    start_cluster_state_timeline(read_stream(spark, base_dir, "cluster_outputs"), root, available_now=True).awaitTermination()
    return SC.timeline_measures(timeline_table(root).read(spark))


def push_count_table(root: str) -> MergedTable:
    schema = "repository string, hour_start timestamp, records bigint, envelopes bigint"
    return MergedTable(f"{root}/counts", schema, {"records": F.sum, "envelopes": F.sum})


def start_push_counts(envelope_stream: DataFrame, root: str, available_now: bool = False,
                      processing_time: str = "1 minute") -> StreamingQuery:
    """Records and envelopes per repository and send hour.  An envelope id arrives once, so counts of batches add up."""
    table = push_count_table(root)
    records = N.explode_notifications(envelope_stream, keep_received=True)
    return run_batches(records, f"{root}/checkpoint", lambda batch, k: table.add(N.repository_push_counts_hourly(batch), k), [table],
                       available_now, processing_time)


def repository_push_counts_hourly(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    root = output_dir or job_dir(spark, "repository_push_counts_hourly", input_key(base_dir))
    start_push_counts(read_stream(spark, base_dir, "envelopes"), root, available_now=True).awaitTermination()
    return push_count_table(root).read(spark)


_REQUEST = "cluster_id string, pg_id string, requested_at timestamp"
_POLL = "cluster_id string, pg_id string, observed_at timestamp, state string, last_deep_scrub timestamp"


def near_days(rows: DataFrame, moment: str, before_s: int, after_s: int) -> Column:
    """A condition for ``day``: the UTC days that lie up to so many seconds before or after a moment in ``rows``."""
    ends = (utc_date(F.timestamp_seconds(F.unix_seconds(moment) + s)) for s in (-before_s, after_s))
    days = rows.select(F.explode(F.sequence(*ends)).alias("day")).distinct().collect()
    return F.col("day").isin([r["day"] for r in days])


def scrub_tables(root: str) -> tuple[MergedTable, MergedTable, MergedTable]:
    """All requests and polls by day, and per request the poll that decides so far."""
    return (
        MergedTable(f"{root}/requests", f"{_REQUEST}, day date, old_stamp timestamp", {"old_stamp": F.min}, folders=("day",)),
        MergedTable(f"{root}/polls", f"{_POLL}, day date", {}, folders=("day",)),
        MergedTable(f"{root}/outcomes", f"{_REQUEST}, hit struct<observed_at:timestamp,v:int>", {"hit": F.min}),
    )


def start_scrub_confirmations(scrub_requests: DataFrame, cluster_outputs: DataFrame, root: str, timeout_s: int = 151,
                              available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Judge scrub requests while they and the polls arrive in any order.

    New requests meet the polls of the days in which they can be decided, and
    new polls the requests that they can decide, so a batch reads a day or two of history.  The
    earliest poll that decides a request wins, whenever it came.
    """
    requests, polls, outcomes = scrub_tables(root)
    asked = scrub_requests.select("cluster_id", "pg_id", F.struct("requested_at", "old_stamp").alias("request"))
    seen = SC.parse_pg_query(cluster_outputs.where(F.col("command") == CMD_PG_QUERY)).select(
        "cluster_id", "pg_id", F.struct("observed_at", "state", "last_deep_scrub").alias("poll"))

    def judge(batch: DataFrame, batch_id: int) -> None:
        new_requests = batch.where("request is not null").select("cluster_id", "pg_id", "request.*")
        new_polls = batch.where("poll is not null").select("cluster_id", "pg_id", "poll.*")
        requests.add(new_requests.withColumn("day", utc_date("requested_at")), batch_id)
        polls.add(new_polls.withColumn("day", utc_date("observed_at")), batch_id)
        spark = batch.sparkSession
        known_polls = polls.read(spark, near_days(new_requests, "requested_at", 0, timeout_s + 1))
        known_requests = requests.read(spark, near_days(new_polls, "observed_at", timeout_s + 1, 0))
        hits = SC.deciding_polls(new_requests, known_polls, timeout_s).unionByName(
            SC.deciding_polls(known_requests, new_polls, timeout_s).where("hit is not null"))
        outcomes.add(hits, batch_id)

    both = asked.unionByName(seen, allowMissingColumns=True)
    return run_batches(both, f"{root}/checkpoint", judge, [requests, polls, outcomes], available_now, processing_time)


def scrub_confirmations(spark: SparkSession, base_dir: str, timeout_s: int = 151, output_dir: str | None = None) -> DataFrame:
    """Run the confirmation stream over everything available and return each request's outcome."""
    root = output_dir or job_dir(spark, "scrub_confirmations", input_key(base_dir), f"timeout-{timeout_s}")
    start_scrub_confirmations(read_stream(spark, base_dir, "scrub_requests"), read_stream(spark, base_dir, "cluster_outputs"),
                              root, timeout_s, available_now=True).awaitTermination()
    return SC.request_outcomes(scrub_tables(root)[2].read(spark))
