"""The notification outbox: envelopes in, one chat payload per notification record out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from fleetlens.operators import notify as N
from fleetlens.operators.digests import notification_digests as notification_digests_of
from fleetlens.operators.merged_table import MergedTable
from fleetlens.session import input_key, job_dir
from fleetlens.streaming.sources import read_stream
from fleetlens.streaming.stateful import run_batches

OUTBOX_SCHEMA = StructType([
    StructField("envelope_id", LongType()), StructField("pos", IntegerType()), StructField("payload", StringType()),
])


def start_outbox(envelope_stream: DataFrame, path: str, checkpoint: str, username: str = N.DEFAULT_USERNAME,
                 color: str = N.DEFAULT_COLOR, available_now: bool = False,
                 processing_time: str = "1 minute") -> StreamingQuery:
    """Continuously turn envelopes into payloads and append them to the outbox at ``path``.

    Stateless: unreadable bodies simply yield no rows.  The file sink and its
    checkpoint make the append exactly-once across restarts, however late an
    envelope arrives.
    """
    payloads = N.notification_payloads(N.explode_notifications(envelope_stream), username, color)
    writer = payloads.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(path)


def notification_outbox(spark: SparkSession, base_dir: str, username: str = N.DEFAULT_USERNAME,
                        color: str = N.DEFAULT_COLOR, output_dir: str | None = None) -> DataFrame:
    """Run the outbox over everything available in ``envelopes`` and return the outbox table.

    A second run on the same input resumes from the checkpoint and adds nothing.
    """
    root = output_dir or job_dir(spark, "notification_outbox", input_key(base_dir))
    q = start_outbox(read_stream(spark, base_dir, "envelopes"), f"{root}/outbox", f"{root}/checkpoint",
                     username, color, available_now=True)
    q.awaitTermination()
    return spark.read.schema(OUTBOX_SCHEMA).parquet(f"{root}/outbox")


def first_post_table(root: str) -> MergedTable:
    """Per message id the payloads of its first delivery; records without an id are kept by envelope."""
    first = "first struct<received_at:timestamp,envelope_id:bigint,records:array<struct<pos:int,payload:string>>>"
    return MergedTable(f"{root}/posts", f"message_id string, own_envelope bigint, {first}", {"first": F.min})


def start_outbox_once(envelope_stream: DataFrame, root: str, username: str = N.DEFAULT_USERNAME, color: str = N.DEFAULT_COLOR,
                      available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Keep one post per message id, that of its first delivery, even if that arrives later."""
    table = first_post_table(root)

    def post(batch: DataFrame, batch_id: int) -> None:
        records = batch.select("message_id", F.when(F.col("message_id").isNull(), F.col("envelope_id")).alias("own_envelope"),
                               "received_at", "envelope_id", F.struct("pos", N.payload_json(username, color).alias("payload")).alias("r"))
        by_envelope = records.groupBy("message_id", "own_envelope", "received_at", "envelope_id").agg(F.sort_array(F.collect_list("r")).alias("records"))
        table.add(by_envelope.select("message_id", "own_envelope", F.struct("received_at", "envelope_id", "records").alias("first")), batch_id)

    return run_batches(N.explode_notifications(envelope_stream, keep_received=True), f"{root}/checkpoint", post, [table],
                       available_now, processing_time)


def notification_outbox_once(spark: SparkSession, base_dir: str, username: str = N.DEFAULT_USERNAME,
                             color: str = N.DEFAULT_COLOR, output_dir: str | None = None) -> DataFrame:
    """Outbox that holds each message id once, from its first delivery (received_at, then envelope id).

    Records without a message id are all in it.
    """
    root = output_dir or job_dir(spark, "notification_outbox_once", input_key(base_dir))
    start_outbox_once(read_stream(spark, base_dir, "envelopes"), root, username, color, available_now=True).awaitTermination()
    return first_post_table(root).read(spark).select(F.col("first.envelope_id").alias("envelope_id"), F.explode("first.records").alias("r")).select(
        "envelope_id", "r.pos", "r.payload")


def digest_table(root: str) -> MergedTable:
    """Per message id what its first delivery says; records without an id are kept by envelope."""
    said = "records:array<struct<pos:int,repository:string,sent_at:timestamp,message:string>>"
    return MergedTable(f"{root}/messages", f"message_id string, own_envelope bigint, first struct<received_at:timestamp,envelope_id:bigint,{said}>", {"first": F.min})


def start_digests(envelope_stream: DataFrame, root: str, available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Keep each message once, from its first delivery, for :func:`current_digests` to join into bursts."""
    table = digest_table(root)

    def keep(batch: DataFrame, batch_id: int) -> None:
        own = F.when(F.col("message_id").isNull(), F.col("envelope_id")).alias("own_envelope")
        said = F.struct("pos", N.repository_of("message").alias("repository"), "sent_at", "message")
        by_envelope = batch.groupBy("message_id", own, "received_at", "envelope_id").agg(F.sort_array(F.collect_list(said)).alias("records"))
        table.add(by_envelope.select("message_id", "own_envelope", F.struct("received_at", "envelope_id", "records").alias("first")), batch_id)

    return run_batches(N.explode_notifications(envelope_stream, keep_received=True), f"{root}/checkpoint", keep, [table],
                       available_now, processing_time)


def current_digests(spark: SparkSession, root: str, gap_s: int = 300) -> DataFrame:
    """The bursts of all messages so far; a late message may have joined two of them."""
    rows = digest_table(root).read(spark).select("first.envelope_id", F.explode("first.records").alias("r")).select("envelope_id", "r.*")
    return notification_digests_of(rows, gap_s)


def notification_digests(spark: SparkSession, base_dir: str, gap_s: int = 300, output_dir: str | None = None) -> DataFrame:
    """Run the digest stream over everything available and return one chat message per burst."""
    root = output_dir or job_dir(spark, "notification_digests", input_key(base_dir))
    start_digests(read_stream(spark, base_dir, "envelopes"), root, available_now=True).awaitTermination()
    return current_digests(spark, root, gap_s)
