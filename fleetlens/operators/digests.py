"""Bursts of notifications joined into one chat message each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.ranking import previous_within, running_within
from fleetlens.operators.notify import DEFAULT_COLOR

DIGEST_USERNAME = "Repository Event"
ORDER = ["sent_at", "envelope_id", "pos"]


def notification_digests(messages: DataFrame, gap_s: int = 300, username: str = DIGEST_USERNAME, color: str = DEFAULT_COLOR) -> DataFrame:
    """One row per burst of (repository, sent_at, envelope_id, pos, message) rows.

    A burst is a series of one repository's messages that are at most ``gap_s`` seconds
    apart.  Messages without a time are a burst of their own.  A busy repository is cut into
    slices to find its bursts; only a burst itself is gathered, since it is one message.
    Columns: repository, first_sent_at, last_sent_at, messages, payload.
    """
    timed = previous_within(messages.where("sent_at is not null"), ["repository"], ORDER, ["sent_at"], "before")
    apart = F.unix_micros("sent_at") - F.unix_micros("before.sent_at") > gap_s * 1_000_000
    begins = F.when(F.col("before").isNull() | apart, 1).otherwise(0)
    bursts = running_within(timed.withColumn("begins", begins).drop("before"), ["repository"], ORDER, "begins", "sum", "burst")
    rows = bursts.drop("begins").unionByName(messages.where("sent_at is null").withColumn("burst", F.lit(0).cast("bigint")))
    found = rows.groupBy("repository", "burst").agg(
        F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at"), F.count(F.lit(1)).alias("messages"),
        F.array_sort(F.collect_list(F.struct(*ORDER, "message"))).alias("m"))
    attachments = F.transform("m", lambda x: F.struct(F.lit(color).alias("color"), x["message"].alias("text")))
    text = F.concat(F.lit("*"), F.coalesce("repository", F.lit("")), F.lit("*"))
    body = F.struct(F.lit(username).alias("username"), text.alias("text"), attachments.alias("attachments"))
    return found.select("repository", "first_sent_at", "last_sent_at", "messages", F.to_json(body, {"ignoreNullFields": "false"}).alias("payload"))
