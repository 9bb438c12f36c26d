"""Late rows change alerts; bursts follow the gap.  Requests, polls and messages are made up for the test."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

from fleetlens.operators.digests import notification_digests
from fleetlens.schemas import TABLES
from fleetlens.streaming.scrub_alerts import scrub_timeout_alerts

START = datetime(2024, 1, 30, 23, 55, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def test_late_rows_raise_resolve_and_withdraw_alerts(spark, scratch):
    src, out = os.path.join(scratch, "input"), os.path.join(scratch, "out")

    def arrive(requests: list, rows: list) -> dict:
        """Deliver rows, run the stream on and return each alert's resolution in seconds."""
        for name, new in (("scrub_requests", requests), ("cluster_outputs", rows)):
            spark.createDataFrame(new, TABLES[name]).write.mode("append").parquet(os.path.join(src, f"{name}.parquet"))
        found = scrub_timeout_alerts(spark, src, output_dir=out).collect()
        return {r.pg_id: r.resolved_at and (r.resolved_at.replace(tzinfo=timezone.utc) - START).total_seconds() for r in found}

    def poll(pg: str, seconds: float) -> tuple:
        return "c", "pg query", pg, at(seconds), 0, json.dumps({"state": "active+clean+scrubbing+deep"})

    def other(seconds: float) -> tuple:
        return "another", "status", None, at(seconds), 0, "pgs: 1 active+clean"

    asked = [("c", pg, at(0), at(-9000)) for pg in ("1.a", "1.b", "1.c")]
    assert arrive(asked, [other(151)]) == {}
    assert arrive([], [other(152)]) == {"1.a": None, "1.b": None, "1.c": None}
    assert arrive([], [poll("1.a", 90_000), poll("1.b", 400)]) == {"1.a": 90_000, "1.b": 400, "1.c": None}
    assert arrive([], [poll("1.a", 500), poll("1.b", 151), poll("1.c", -1)]) == {"1.a": 500, "1.c": None}
    assert arrive([("c", "1.d", at(10), at(-9000)), *asked], []) == {"1.a": 500, "1.c": None, "1.d": None}
    # a request answered in time stays so when its group is scrubbed again days later
    assert arrive([], [poll("1.b", 400_000), poll("1.c", 400_000)]) == {"1.a": 500, "1.c": 400_000, "1.d": None}


def test_bursts_follow_the_gap(spark):
    rows = [("r", at(0), 1, 0, "a"), ("r", at(300), 2, 0, None), ("r", at(600.5), 3, 0, "c"), ("r", None, 4, 0, "d"), ("r", None, 4, 1, "e"),
            (None, at(1), 5, 0, "f"), (None, at(1), 5, 1, "g"), ("s", at(2), 6, 0, "h")]
    found = notification_digests(spark.createDataFrame(rows, "repository string, sent_at timestamp, envelope_id long, pos int, message string")).collect()
    got = {(r.repository, r.messages, tuple(a["text"] for a in json.loads(r.payload)["attachments"])) for r in found}
    assert got == {("r", 2, ("a", None)), ("r", 1, ("c",)), ("r", 2, ("d", "e")), (None, 2, ("f", "g")), ("s", 1, ("h",))}
    assert {json.loads(r.payload)["text"] for r in found} == {"*r*", "**", "*s*"}
    assert len(found) == 5
