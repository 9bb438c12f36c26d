"""Storage-cluster deep-scrub analytics from raw command output.

``cluster_outputs`` holds what the cluster tools printed: placement-group
(PG) dumps one line per row, status snapshots, and PG query JSON polled after
a scrub request.  Parsers turn these into typed rows (bad lines give nulls or
are skipped, never errors); the planners pick the PGs deep-scrubbed longest
ago, count free scrub slots and judge scrub requests.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from heapq import heapreplace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.ranking import ranked_within
from fleetlens.functions.text import int_div, ws_tokens
from fleetlens.functions.time import AS_OF, SECONDS_PER_DAY, instant, parse_utc_stamp, to_utc_datetime, utc_date, utc_floor
from fleetlens.schemas import (
    CLEAN_STATE,
    CMD_PG_DUMP,
    CMD_PG_QUERY,
    CMD_PG_STAT,
    CMD_STATUS,
    DEEP_SCRUB_MARK,
)

# A PG line starts with the pool number, a dot and the PG's hex-like suffix.
PG_LINE = r"^\d+\.[a-z0-9]+\s"
# One "count state" pair of a status text: a count, white space, then states
# of lower-case letters and underscores joined by "+", ending at a comma,
# semicolon or line end.
STATE_PAIR = r"(?<![^\s,;])(\d+)\s+([a-z_]+(?:\+[a-z_]+)*)(?=[,;\r\n]|$)"


def parse_pg_dump(cluster_outputs: DataFrame, id_field: int = 1, state_field: int = 12,
                  date_field: int = 25, time_field: int = 26, bytes_field: int | None = None) -> DataFrame:
    """PG id, state and last deep-scrub time from each cluster's latest dump.

    Field numbers count from 1 and can be changed for other dump layouts.
    Columns: cluster_id, pg_id, state, last_deep_scrub, and ``bytes`` if its field is given (0 if unreadable).
    """
    dumps = cluster_outputs.where(F.col("command") == CMD_PG_DUMP)
    latest = dumps.groupBy("cluster_id").agg(F.max("captured_at").alias("captured_at"))
    lines = dumps.join(latest, ["cluster_id", "captured_at"], "left_semi").where(
        F.col("body").rlike(PG_LINE)
    )
    tok = ws_tokens("body")
    stamp = F.concat_ws(" ", F.get(tok, date_field - 1), F.get(tok, time_field - 1))
    size = [] if bytes_field is None else [F.get(tok, bytes_field - 1)]
    return lines.select(
        "cluster_id",
        F.get(tok, id_field - 1).alias("pg_id"),
        F.get(tok, state_field - 1).alias("state"),
        parse_utc_stamp(stamp).alias("last_deep_scrub"),
        *[F.when(t.rlike(r"^\d{1,15}$"), t.try_cast("long")).otherwise(0).alias("bytes") for t in size],
    )


def parse_pg_query(cluster_outputs: DataFrame) -> DataFrame:
    """State and last deep-scrub time of each polled PG JSON document.

    Columns: cluster_id, pg_id, observed_at, state, last_deep_scrub.
    """
    return cluster_outputs.where(F.col("command") == CMD_PG_QUERY).select(
        "cluster_id", "pg_id", F.col("captured_at").alias("observed_at"),
        F.get_json_object("body", "$.state").alias("state"),
        parse_utc_stamp(F.get_json_object("body", "$.info.stats.last_deep_scrub_stamp")).alias("last_deep_scrub"),
    )


def status_text(body) -> Column:
    """The part of a status text after its first ``pgs:``; empty when absent."""
    b = F.col(body) if isinstance(body, str) else body
    pos = F.instr(b, "pgs:")
    return F.when(pos > 0, F.substring(b, pos + 4, 1 << 30)).otherwise(F.lit(""))


def state_pairs(body) -> Column:
    """Array of (pg_count, state) structs found in a status text.  A count beyond bigint is null."""
    text = status_text(body)
    counts = F.regexp_extract_all(text, F.lit(STATE_PAIR), 1)
    states = F.regexp_extract_all(text, F.lit(STATE_PAIR), 2)
    return F.arrays_zip(F.transform(counts, lambda c: c.try_cast("long")).alias("pg_count"), states.alias("state"))


def status_snapshots(cluster_outputs: DataFrame) -> DataFrame:
    """Status and pg-stat snapshots with their parsed pairs."""
    return cluster_outputs.where(F.col("command").isin(CMD_STATUS, CMD_PG_STAT)).select(
        "cluster_id", F.col("captured_at").alias("observed_at"), "command", "body",
        state_pairs("body").alias("pairs"),
    )


def parse_cluster_status(cluster_outputs: DataFrame) -> DataFrame:
    """One row per (count, state) pair of each snapshot; a snapshot without pairs keeps one null row.

    Columns: cluster_id, observed_at, state, pg_count.
    """
    return status_snapshots(cluster_outputs).select(
        "cluster_id", "observed_at", F.explode_outer("pairs").alias("p")
    ).select("cluster_id", "observed_at", F.col("p.state").alias("state"), F.col("p.pg_count").alias("pg_count"))


def _sum_pairs(pairs: Column, keep) -> Column:
    """The sum of the readable counts to ``keep``; null if it exceeds a bigint."""
    counted = lambda p: F.when(keep(p["state"]), F.coalesce(p["pg_count"], F.lit(0))).otherwise(0)
    return F.aggregate(pairs, F.lit(0).cast("long"), lambda acc, p: F.try_add(acc, counted(p)))


def deep_scrubbing(pairs: Column) -> Column:
    return _sum_pairs(pairs, lambda s: s.contains(DEEP_SCRUB_MARK))


def clean_count(pairs: Column) -> Column:
    return _sum_pairs(pairs, lambda s: s == CLEAN_STATE)


def scrub_slots(cluster_outputs: DataFrame, max_scrubs: int = 2) -> DataFrame:
    """Per snapshot: PGs deep scrubbing, and whether another deep scrub may start."""
    per = status_snapshots(cluster_outputs).groupBy("cluster_id", "observed_at").agg(
        F.try_sum(deep_scrubbing(F.col("pairs"))).alias("deep_scrubbing")
    )
    return per.select(
        "cluster_id", "observed_at", F.coalesce("deep_scrubbing", F.lit(0)).cast("long").alias("deep_scrubbing"),
        (F.coalesce("deep_scrubbing", F.lit(0)) < max_scrubs).alias("has_slot"),
    )


def latest_clean_counts(cluster_outputs: DataFrame) -> DataFrame:
    """Per cluster, the active+clean count of its latest snapshot that has pairs.

    Among snapshots sharing that time, a ``status`` one wins, then the
    greatest text.  Columns: cluster_id, clean_count.
    """
    snaps = status_snapshots(cluster_outputs).where(F.size("pairs") > 0)
    best = snaps.groupBy("cluster_id").agg(
        F.max(F.struct("observed_at", (F.col("command") == CMD_STATUS).alias("is_status"), "body")).alias("s")
    )
    return best.select("cluster_id", clean_count(state_pairs(F.col("s.body"))).alias("clean_count"))


def weekday_ratio(as_of=AS_OF) -> int:
    """Scrub 1/4 of clean PGs on Sunday and Monday, 1/10 on other days."""
    return 4 if to_utc_datetime(as_of).weekday() in (6, 0) else 10


def scrub_plan(pgs: DataFrame, clean_counts: DataFrame, ratio: int | Column = 7, limit: int | None = None) -> DataFrame:
    """Per cluster, the ``quota`` active+clean PGs deep-scrubbed longest ago.

    ``quota = clean_count div ratio + 1`` (or ``limit``), ``percent = 100 div
    ratio``.  ``ratio`` may be a column of ``clean_counts``, so that clusters differ; where it is
    null or zero, the quota is 1.  Unreadable stamps rank oldest; ties go by pg_id.  Ranking is
    exact and skew-safe (see :func:`fleetlens.functions.ranking.ranked_within`).
    Columns: cluster_id, pg_id, last_deep_scrub, rank, clean_count, quota, percent.
    """
    if isinstance(ratio, int) and ratio <= 0:
        raise ValueError("ratio must be positive")
    eligible = pgs.where(F.col("state") == CLEAN_STATE).select("cluster_id", "pg_id", "last_deep_scrub")
    share = ratio if isinstance(ratio, Column) else F.lit(ratio)
    quotas = clean_counts.select(
        "cluster_id", "clean_count", int_div(F.lit(100), share).alias("percent"),
        (F.lit(limit).cast("long") if limit is not None else (int_div(F.col("clean_count"), share) + 1)).alias("quota"),
    )
    ranked = ranked_within(eligible, ["cluster_id"], [F.col("last_deep_scrub").asc_nulls_first(), F.col("pg_id").asc()])
    usual = F.lit(None if isinstance(ratio, Column) else 100 // ratio)
    return (
        ranked.join(quotas, "cluster_id", "left")
        .select(
            "cluster_id", "pg_id", "last_deep_scrub", "rank",
            F.coalesce("clean_count", F.lit(0)).cast("long").alias("clean_count"),
            F.coalesce("quota", F.lit(limit if limit is not None else 1)).cast("long").alias("quota"),
            F.coalesce("percent", usual).cast("int").alias("percent"),
        )
        .where(F.col("rank") <= F.col("quota"))
    )


def deep_scrub_calendar(pgs: DataFrame, clean_counts: DataFrame, as_of=AS_OF, run_hour: int = 1) -> DataFrame:
    """When each active+clean PG gets its deep scrub in the coming nightly runs.

    A run starts at ``run_hour`` UTC each day after ``as_of`` and takes
    ``clean_count div ratio + 1`` PGs of each cluster in the order of
    :func:`scrub_plan`, with the ratio of its weekday.  Seven runs in a row
    always take the same number, so the run of a PG follows from its place by
    division.  Columns: cluster_id, pg_id, last_deep_scrub, turn, run_at, age_days.
    """
    start = to_utc_datetime(as_of)
    first = start.replace(hour=run_hour, minute=0, second=0, microsecond=0)
    first += timedelta(days=int(first <= start))
    # more than any cluster can hold, so that a week's sum stays within a bigint
    clean = F.least(F.coalesce("clean_count", F.lit(0)), F.lit(10**15))
    taken, ends = F.lit(0), []
    for day in range(7):
        taken = taken + int_div(clean, F.lit(weekday_ratio(first + timedelta(days=day)))) + 1
        ends.append(taken)
    eligible = pgs.where(F.col("state") == CLEAN_STATE).select("cluster_id", "pg_id", "last_deep_scrub").distinct()
    order = [F.col("last_deep_scrub").asc_nulls_first(), F.col("pg_id").asc()]
    weeks = clean_counts.select("cluster_id", F.array(*ends).alias("ends"))
    turns = ranked_within(eligible, ["cluster_id"], order, "turn").join(weeks, "cluster_id", "left")
    # a cluster without a status snapshot has no clean count and scrubs one PG a night
    turns = turns.withColumn("ends", F.coalesce("ends", F.array(*[F.lit(n + 1).cast("long") for n in range(7)])))
    before, week = F.col("turn") - 1, F.element_at("ends", -1)
    nights = int_div(before, week) * 7 + F.size(F.filter("ends", lambda end: end <= before % week))
    run_at = instant(first) + F.make_dt_interval(nights.cast("int"))
    return turns.withColumn("run_at", run_at).select(
        "cluster_id", "pg_id", "last_deep_scrub", "turn", "run_at",
        int_div(F.unix_seconds("run_at") - F.unix_seconds("last_deep_scrub"), F.lit(SECONDS_PER_DAY)).cast("int").alias("age_days"),
    )


def deep_scrub_timetable(pgs: DataFrame, start, max_scrubs: int = 2, rate: int = 100_000_000) -> DataFrame:
    """When each active+clean PG starts and ends its deep scrub if a cluster scrubs all of them without a pause.

    PGs go in the order of :func:`scrub_plan`.  Each starts as soon as one of
    ``max_scrubs`` slots is free and takes ``bytes div rate + 1`` seconds.  A cluster's PGs
    pass by in sorted order; only the times at which its slots become free are kept.
    Columns: cluster_id, pg_id, turn, starts_at, ends_at.
    """
    eligible = pgs.where(F.col("state") == CLEAN_STATE).select(
        "cluster_id", "pg_id", "last_deep_scrub", (int_div("bytes", F.lit(rate)) + 1).alias("seconds")).distinct()
    order = [F.col("cluster_id"), F.col("last_deep_scrub").asc_nulls_first(), F.col("pg_id"), F.col("seconds")]
    queue = eligible.repartition("cluster_id").sortWithinPartitions(*order).select("cluster_id", "pg_id", "seconds")
    first = int(to_utc_datetime(start).timestamp())

    def scheduled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cluster, turn, free = None, 0, []
        for batch in batches:
            turns, starts, ends = [], [], []
            for owner, seconds in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if owner != cluster or not turn:
                    cluster, turn, free = owner, 0, [first] * max_scrubs
                turn += 1
                turns.append(turn)
                starts.append(free[0])
                ends.append(free[0] + seconds)
                heapreplace(free, ends[-1])
            columns = [batch.column(0), batch.column(1), pa.array(turns, pa.int32()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["cluster_id", "pg_id", "turn", "starts", "ends"])

    timed = queue.mapInArrow(scheduled, "cluster_id string, pg_id string, turn int, starts bigint, ends bigint")
    return timed.select("cluster_id", "pg_id", "turn", F.timestamp_seconds("starts").alias("starts_at"), F.timestamp_seconds("ends").alias("ends_at"))


def scrub_stamp_changes(pgs: DataFrame, observations: DataFrame) -> DataFrame:
    """Whether each dumped PG's deep-scrub time differs in its latest polled document with a stamp."""
    latest = (
        observations.where(F.col("last_deep_scrub").isNotNull())
        .groupBy("cluster_id", "pg_id")
        .agg(F.max(F.struct("observed_at", "last_deep_scrub")).alias("o"))
        .select("cluster_id", "pg_id", F.col("o.last_deep_scrub").alias("new_stamp"))
    )
    old, new = F.col("last_deep_scrub"), F.col("new_stamp")
    return pgs.join(latest, ["cluster_id", "pg_id"], "left").select(
        "cluster_id", "pg_id", old.alias("old_stamp"), new,
        F.when(new.isNull(), F.lit(None).cast("boolean")).otherwise(~old.eqNullSafe(new)).alias("changed"),
    )


# Outcome codes in the order they win when two polls share a time.
STARTED, COMPLETED, TIMED_OUT = "started", "completed", "timed_out"


def poll_verdict(state: Column, stamp: Column, old_stamp: Column) -> Column:
    """0 = started (deep scrubbing), 1 = completed (stamp changed), null = undecided."""
    return (
        F.when(state.contains(DEEP_SCRUB_MARK), F.lit(0))
        .when(stamp.isNotNull() & ~stamp.eqNullSafe(old_stamp), F.lit(1))
    )


def deciding_polls(scrub_requests: DataFrame, observations: DataFrame, timeout_s: int = 151) -> DataFrame:
    """Per scrub request, the poll that decides it: ``hit`` with its time and verdict, or null.

    The first poll of the PG from ``requested_at`` to ``requested_at +
    timeout_s`` (both inclusive) that shows deep scrubbing or a changed stamp
    decides.  The join is an equi-join on (cluster, PG) with the time range
    as a residual condition, so it never pairs unrelated PGs.
    Columns: cluster_id, pg_id, requested_at, hit.
    """
    req = scrub_requests.dropDuplicates(["cluster_id", "pg_id", "requested_at"])
    obs = observations.select(
        "cluster_id", "pg_id", F.col("observed_at"), F.col("state").alias("obs_state"),
        F.col("last_deep_scrub").alias("obs_stamp"),
    )
    cond = [
        req.cluster_id == obs.cluster_id, req.pg_id == obs.pg_id,
        obs.observed_at >= req.requested_at,
        obs.observed_at <= req.requested_at + F.make_dt_interval(secs=F.lit(timeout_s)),
    ]
    joined = req.join(obs, cond, "left").select(
        req.cluster_id, req.pg_id, req.requested_at,
        F.when(
            poll_verdict(F.col("obs_state"), F.col("obs_stamp"), req.old_stamp).isNotNull(),
            F.struct(F.col("observed_at"), poll_verdict(F.col("obs_state"), F.col("obs_stamp"), req.old_stamp).alias("v")),
        ).alias("hit"),
    )
    return joined.groupBy("cluster_id", "pg_id", "requested_at").agg(F.min("hit").alias("hit"))


def request_answers(scrub_requests: DataFrame, observations: DataFrame, timeout_s: int = 151) -> DataFrame:
    """Per scrub request, the first poll that answers it in time and the first that does so later.

    An answer shows deep scrubbing or a changed stamp.
    Columns: cluster_id, pg_id, requested_at, old_stamp, in_time, late.
    """
    key = ["cluster_id", "pg_id", "requested_at"]
    polls = observations.select("cluster_id", "pg_id", "observed_at", "state", "last_deep_scrub")
    met = scrub_requests.select(*key, "old_stamp").join(polls, ["cluster_id", "pg_id"], "left")
    answer = poll_verdict(F.col("state"), F.col("last_deep_scrub"), F.col("old_stamp")).isNotNull() & (F.col("observed_at") >= F.col("requested_at"))
    late = F.col("observed_at") > alert_time(timeout_s)
    return met.groupBy(*key).agg(
        F.min("old_stamp").alias("old_stamp"), F.min(F.when(answer & ~late, F.col("observed_at"))).alias("in_time"),
        F.min(F.when(answer & late, F.col("observed_at"))).alias("late"))


def timeout_alerts(scrub_requests: DataFrame, cluster_outputs: DataFrame, timeout_s: int = 151) -> DataFrame:
    """Requests that ran out of time before the newest row of any cluster, and when the scrub showed up after all.

    Columns: cluster_id, pg_id, requested_at, alert_at, resolved_at.
    """
    answers = request_answers(scrub_requests, parse_pg_query(cluster_outputs), timeout_s)
    newest = cluster_outputs.agg(F.max("captured_at").alias("_newest"))
    return answers.join(newest).where(F.col("in_time").isNull() & (alert_time(timeout_s) < F.col("_newest"))).select(
        "cluster_id", "pg_id", "requested_at", alert_time(timeout_s).alias("alert_at"), F.col("late").alias("resolved_at"))


def alert_time(timeout_s: int) -> Column:
    return F.col("requested_at") + F.make_dt_interval(secs=F.lit(timeout_s))


def request_outcomes(decided: DataFrame) -> DataFrame:
    """The outcome of each request from its deciding poll.  Columns: cluster_id, pg_id, requested_at, outcome."""
    return decided.select(
        "cluster_id", "pg_id", "requested_at",
        F.when(F.col("hit.v") == 0, F.lit(STARTED)).when(F.col("hit.v") == 1, F.lit(COMPLETED)).otherwise(F.lit(TIMED_OUT)).alias("outcome"),
    )


def scrub_confirmations(scrub_requests: DataFrame, observations: DataFrame, timeout_s: int = 151) -> DataFrame:
    """Whether each scrub request started, completed or timed out."""
    return request_outcomes(deciding_polls(scrub_requests, observations, timeout_s))


def scrub_outcome_summary(confirmations: DataFrame) -> DataFrame:
    """Per cluster and UTC request day: requests started, completed and timed out."""
    o = F.col("outcome")
    return confirmations.groupBy("cluster_id", utc_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(o == STARTED).alias("started"),
        F.count_if(o == COMPLETED).alias("completed"),
        F.count_if(o == TIMED_OUT).alias("timed_out"),
    )


def scrub_backlog_by_cluster(pgs: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per cluster: PGs by deep-scrub age band, never-scrubbed ones, and the oldest clean PG."""
    stamp = F.col("last_deep_scrub")
    now = instant(as_of)

    def older(days):
        return F.count_if(stamp < now - F.make_dt_interval(F.lit(days))).alias(f"older_{days}d")

    clean = F.col("state") == CLEAN_STATE
    return pgs.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("pgs"),
        F.count_if(stamp.isNull()).alias("never_or_unreadable"),
        older(7), older(14), older(21),
        F.min(F.when(clean, stamp)).alias("oldest_clean"),
        F.count_if(~F.coalesce(clean, F.lit(False))).alias("not_clean"),
    )


def deep_scrub_pool_backlog(pgs: DataFrame, as_of=AS_OF, interval_days: int = 7) -> DataFrame:
    """Per cluster and pool: PGs, never-scrubbed ones, those overdue for a deep scrub, and the oldest stamp.

    The pool is the part of ``pg_id`` before the dot.  A PG is overdue when its
    last deep scrub is more than ``interval_days`` times 24 hours before
    ``as_of``; a PG without a readable stamp counts as never scrubbed, not as
    overdue.  This is the drill-down below the per-cluster backlog.
    """
    stamp = F.col("last_deep_scrub")
    overdue = stamp < instant(as_of) - F.make_dt_interval(F.lit(interval_days))
    return (
        pgs.groupBy("cluster_id", F.substring_index("pg_id", ".", 1).alias("pool"))
        .agg(
            F.count(F.lit(1)).alias("pgs"),
            F.count_if(stamp.isNull()).alias("never_or_unreadable"),
            F.count_if(overdue).alias("overdue"),
            F.min(stamp).alias("oldest_deep_scrub"),
        )
        .withColumn("overdue_pct", F.round(F.col("overdue") * 100.0 / F.col("pgs"), 1))
    )


def deep_scrub_age_quantiles(pgs: DataFrame, as_of=AS_OF, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of deep-scrub age (hours) per cluster.

    ``percentile_approx`` keeps a mergeable sketch per task, so a cluster with
    a third of all PGs is still summarised in parallel.  Rank error is about
    ``1 / accuracy`` of the count.
    """
    age = (F.unix_micros(instant(as_of)) - F.unix_micros("last_deep_scrub")) / 3_600_000_000.0
    q = F.percentile_approx(age, [0.5, 0.9, 0.99], accuracy)
    return (
        pgs.where(F.col("last_deep_scrub").isNotNull())
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("cluster_id", "n", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"), F.col("q")[2].alias("p99_hours"))
    )


def cluster_state_timeline(cluster_outputs: DataFrame, window_s: int = 600) -> DataFrame:
    """Per cluster and ten-minute window: clean, deep-scrubbing and other PGs of the latest snapshot.

    The snapshot is chosen before parsing (latest time, then ``status``, then
    greatest text), so only one text per window is parsed.  Works on a batch
    or a streaming frame.
    """
    snaps = cluster_outputs.where(F.col("command").isin(CMD_STATUS, CMD_PG_STAT)).select(
        "cluster_id", utc_floor("captured_at", window_s).alias("window_start"),
        F.struct(F.col("captured_at"), (F.col("command") == CMD_STATUS).alias("is_status"), F.col("body")).alias("s"),
    )
    chosen = snaps.groupBy("cluster_id", "window_start").agg(F.max("s").alias("s"))
    return timeline_measures(chosen)


def timeline_measures(chosen: DataFrame) -> DataFrame:
    pairs = state_pairs(F.col("s.body"))
    total = _sum_pairs(pairs, lambda s: F.lit(True))
    clean = clean_count(pairs)
    deep = deep_scrubbing(pairs)
    return chosen.select(
        "cluster_id", "window_start",
        clean.alias("clean"), deep.alias("deep_scrubbing"),
        _sum_pairs(pairs, lambda s: (s != CLEAN_STATE) & ~s.contains(DEEP_SCRUB_MARK)).alias("other"),
        (F.size(pairs) == 0).alias("error_snapshot"),
    )
